"""Page extraction as Spark jobs.

``parse_pages`` crosses into Python once per Arrow batch to tokenize each page;
everything after it (triage, reject reasons, ids, names, years, ratings,
durations, the fan-out to catalog tables) is native Spark expressions. Exact
duplicate responses (same url and fetched_at) are removed after parsing, so the
shuffle that removes them carries the small extracted fields, not the page bodies.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratedig.functions import expressions as E
from cratedig.functions.pages import FIELDS, page_fields
from cratedig.session import ensure_importable

_STRS = T.ArrayType(T.StringType())
LINK = T.StructType([T.StructField("href", T.StringType()), T.StructField("text", T.StringType())])
CREDIT_ITEM = T.StructType([T.StructField("role", T.StringType()), T.StructField("links", T.ArrayType(LINK))])

KEY_FIELDS = [
    T.StructField("url", T.StringType()),
    T.StructField("final_url", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
]
RAW_FIELDS = [
    T.StructField("title", T.StringType()),
    T.StructField("year_text", T.StringType()),
    T.StructField("rating_text", T.StringType()),
    T.StructField("artist_found", T.BooleanType()),
    T.StructField("artist_href", T.StringType()),
    T.StructField("artist_text", T.StringType()),
    T.StructField("next_href", T.StringType()),
    T.StructField("card_hrefs", _STRS),
    T.StructField("track_hrefs", _STRS),
    T.StructField("track_titles", _STRS),
    T.StructField("track_durations", _STRS),
    T.StructField("genres", _STRS),
    T.StructField("styles", _STRS),
    T.StructField("roles", _STRS),
    T.StructField("version_hrefs", _STRS),
    T.StructField("credits", T.ArrayType(CREDIT_ITEM)),
    T.StructField("parse_error", T.StringType()),
]
PAGE_SCHEMA = T.StructType(KEY_FIELDS + RAW_FIELDS)
assert [f.name for f in RAW_FIELDS] == FIELDS


def _arrow_schema() -> pa.Schema:
    link = pa.struct([("href", pa.string()), ("text", pa.string())])
    credit = pa.struct([("role", pa.string()), ("links", pa.list_(link))])
    strs = pa.list_(pa.string())
    types = {
        "artist_found": pa.bool_(),
        "card_hrefs": strs, "track_hrefs": strs, "track_titles": strs, "track_durations": strs,
        "genres": strs, "styles": strs, "roles": strs, "version_hrefs": strs,
        "credits": pa.list_(credit),
    }
    fields = [
        ("url", pa.string()), ("final_url", pa.string()), ("kind", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC")),
    ] + [(f, types.get(f, pa.string())) for f in FIELDS]
    return pa.schema(fields)


PAGES = 128  # pages parsed and returned at a time, so that a worker's memory does not grow with the batches it is sent


def _parse_batches(batches):
    schema = _arrow_schema()
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES):
            part = batch.slice(start, PAGES)
            cols = part.to_pydict()
            out = {name: [] for name in schema.names}
            for i in range(part.num_rows):
                rec = page_fields(cols["html"][i], cols["kind"][i])
                for k in ("url", "final_url", "kind", "fetched_at"):
                    out[k].append(cols[k][i])
                for f in FIELDS:
                    out[f].append(rec[f])
            yield pa.RecordBatch.from_pydict(out, schema=schema)


def processable(responses: DataFrame) -> DataFrame:
    """Responses to extract: status 200 with a body."""
    return responses.filter((F.col("status") == 200) & F.col("html").isNotNull())


def parse_pages(responses: DataFrame, dedupe: bool = True, partitions: int | None = None) -> DataFrame:
    """Parse each status-200 page with a body once into raw fields (no html column).

    Exact duplicate fetches (same url and fetched_at) are kept once. Pages are parsed where they are read;
    ``partitions`` deals them out first, for an input in fewer files than there are cores.
    """
    ensure_importable(responses.sparkSession)
    src = processable(responses).select("url", "final_url", "kind", "fetched_at", "html")
    if partitions:
        src = src.repartition(partitions)
    parsed = src.mapInArrow(_parse_batches, PAGE_SCHEMA)
    return parsed.dropDuplicates(["url", "fetched_at"]) if dedupe else parsed


def reject_reason() -> Column:
    """First reason a detail page cannot be used, or NULL when it is accepted."""
    kind = F.col("kind")
    bad_duration = F.exists(
        "track_durations", lambda d: (d != "") & ~d.rlike(E.DURATION_PATTERN)
    )
    no_separator = F.col("title").isNull() | F.when(
        kind == "master", ~F.col("title").contains("-")
    ).otherwise(~F.col("title").contains(" - "))
    bad_year = (kind == "release") & F.col("year_text").isNotNull() & ~F.col("year_text").rlike("[1-3][0-9]{3}")
    return (
        F.when(F.col("parse_error").isNotNull(), "parse_error")
        .when(E.entity_id("final_url").isNull(), "bad_id")
        .when(~F.col("artist_found"), "no_artist")
        .when(no_separator, "no_title_separator")
        .when(bad_duration, "bad_duration")
        .when(bad_year, "bad_year")
    )


def detail_pages(pages: DataFrame) -> DataFrame:
    """Parsed master and release pages with their id and reject reason."""
    return pages.filter(F.col("kind").isin("master", "release")).select(
        "*", E.entity_id("final_url").alias("page_id"), reject_reason().alias("reason")
    )


def rejected(details: DataFrame) -> DataFrame:
    return details.filter(F.col("reason").isNotNull()).select("url", "fetched_at", "kind", "reason")


def accepted(details: DataFrame) -> DataFrame:
    """Accepted detail pages with the cleaned page artist id (all-or-nothing per page)."""
    return details.filter(F.col("reason").isNull()).withColumn("page_artist", E.artist_id("artist_href"))


# Fan-out: one incoming-rows frame per catalog table, each with the ordering columns
# (fetched_at, final_url, position) that decide which page wins a new key.


def master_rows(acc: DataFrame) -> DataFrame:
    m = acc.filter(F.col("kind") == "master")
    return m.select(
        F.col("page_id").alias("id_master"),
        F.col("page_artist").alias("id_artist"),
        E.master_title("title").alias("name"),
        F.col("year_text").try_cast("int").alias("year"),
        E.rating("rating_text").alias("rating"),
        "fetched_at",
        "final_url",
        F.lit(0).alias("pos"),
    )


def release_rows(acc: DataFrame) -> DataFrame:
    r = acc.filter(F.col("kind") == "release")
    return r.select(
        F.col("page_id").alias("id_release"),
        F.col("page_artist").alias("id_artist"),
        E.release_title("title").alias("name"),
        E.release_year("year_text").alias("year"),
        E.rating("rating_text").alias("rating"),
        "fetched_at",
        "final_url",
        F.lit(0).alias("pos"),
    )


def track_rows(acc: DataFrame) -> DataFrame:
    """Track ids, titles and durations zipped by position and cut to the shortest list."""
    n = F.least(F.size("track_hrefs"), F.size("track_titles"), F.size("track_durations"))
    zipped = F.slice(F.arrays_zip("track_hrefs", "track_titles", "track_durations"), 1, n)
    t = acc.select("kind", "page_artist", "fetched_at", "final_url", F.posexplode(zipped).alias("pos", "t"))
    title = F.col("t.track_titles")
    return t.select(
        E.path_segment("t.track_hrefs", 2).alias("id_composition"),
        F.col("page_artist").alias("id_artist"),
        F.when(F.col("kind") == "release", E.strip_quotes(title)).otherwise(title).alias("name"),
        E.duration_seconds("t.track_durations").alias("length"),
        "fetched_at",
        "final_url",
        "pos",
    ).filter(F.col("id_composition").isNotNull())


def artist_rows(acc: DataFrame) -> DataFrame:
    """Primary artists (quotes deleted) and, on release pages, credited artists (names as they are)."""
    primary = acc.select(
        F.col("page_artist").alias("id_artist"),
        E.strip_quotes("artist_text").alias("name"),
        "fetched_at",
        "final_url",
        F.lit(0).cast("bigint").alias("pos"),
    )
    items = acc.filter(F.col("kind") == "release").select(
        "fetched_at", "final_url", F.posexplode("credits").alias("i", "item")
    )
    links = items.select("fetched_at", "final_url", "i", F.posexplode("item.links").alias("j", "link"))
    credited = links.select(
        E.artist_id("link.href").alias("id_artist"),
        F.col("link.text").alias("name"),
        "fetched_at",
        "final_url",
        # primary first, then credited artists in document order
        (F.shiftleft((F.col("i") + 1).cast("bigint"), 32) + F.col("j")).alias("pos"),
    )
    return primary.unionByName(credited)


def _tag_pairs(acc: DataFrame, kind: str, key: str, field: str, name: str) -> DataFrame:
    return (
        acc.filter(F.col("kind") == kind)
        .select(F.col("page_id").alias(key), F.explode(field).alias("v"))
        .select(key, E.strip_quotes("v").alias(name))
    )


def master_genre_rows(acc):
    return _tag_pairs(acc, "master", "id_master", "genres", "genre_name")


def master_style_rows(acc):
    return _tag_pairs(acc, "master", "id_master", "styles", "style_name")


def release_genre_rows(acc):
    return _tag_pairs(acc, "release", "id_release", "genres", "genre_name")


def release_style_rows(acc):
    return _tag_pairs(acc, "release", "id_release", "styles", "style_name")


def genre_rows(acc):
    return acc.select(F.explode("genres").alias("v")).select(E.strip_quotes("v").alias("name"))


def style_rows(acc):
    return acc.select(F.explode("styles").alias("v")).select(E.strip_quotes("v").alias("name"))


def role_rows(acc):
    return (
        acc.filter(F.col("kind") == "release")
        .select(F.explode("roles").alias("v"))
        .select(E.role_name("v").alias("name"))
    )


def master_release_rows(acc):
    return (
        acc.filter(F.col("kind") == "master")
        .select(F.col("page_id").alias("id_master"), F.explode("version_hrefs").alias("h"))
        .select("id_master", E.digits_to_long(E.last_segment("h")).alias("id_release"))
        .filter(F.col("id_release").isNotNull())
    )


def _track_links(acc, kind, key):
    return (
        acc.filter(F.col("kind") == kind)
        .select(F.col("page_id").alias(key), F.explode("track_hrefs").alias("h"))
        .select(key, E.path_segment("h", 2).alias("id_composition"))
        .filter(F.col("id_composition").isNotNull())
    )


def master_composition_rows(acc):
    return _track_links(acc, "master", "id_master")


def release_composition_rows(acc):
    return _track_links(acc, "release", "id_release")


def credit_rows(acc):
    items = acc.filter(F.col("kind") == "release").select("page_id", F.explode("credits").alias("item"))
    return (
        items.select("page_id", E.role_name("item.role").alias("role_name"), F.explode("item.links").alias("link"))
        .select(E.artist_id("link.href").alias("id_artist"), F.col("page_id").alias("id_release"), "role_name")
        .filter(F.col("role_name").isNotNull())
    )


INCOMING = {
    "master": master_rows,
    "release": release_rows,
    "composition": track_rows,
    "artist": artist_rows,
    "genre": genre_rows,
    "style": style_rows,
    "role": role_rows,
    "master_release": master_release_rows,
    "master_genre": master_genre_rows,
    "master_style": master_style_rows,
    "master_composition": master_composition_rows,
    "release_genre": release_genre_rows,
    "release_style": release_style_rows,
    "release_composition": release_composition_rows,
    "credit": credit_rows,
}
