"""What belongs together in the catalog: merged ids, editions of one work, artists who share releases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions import expressions as E
from cratedig.functions.text import title_key
from cratedig.operators.graph import chain_ends, components, member_distances
from cratedig.plans.analytics import top_credited_artists
from cratedig.session import Materializer, ensure_importable, new_work_dir
from cratedig.sources.catalog import Catalog, table_path

# Stored tables with a master's or release's id: the entity's own table first, then those that refer to it.
NAMED_IN = {
    "master": ("masters", "master_genres", "master_styles", "master_versions"),
    "release": ("releases", "release_genres", "release_styles", "release_tracks", "master_versions", "credits"),
}


def merged_ids(responses: DataFrame, kind: str, keep: Materializer) -> DataFrame:
    """(id, last) for each master or release id that the site now answers with another one's page.

    An id's newest status-200 fetch that led to an id counts. Chains are followed to their end; ids in or before a loop stay.
    """
    seen = responses.where((F.col("kind") == kind) & (F.col("status") == 200)).select(
        E.entity_id("url").alias("node"), E.entity_id("final_url").alias("next"), F.struct(-F.unix_micros("fetched_at"), "final_url").alias("age")
    )
    steps = seen.where("node IS NOT NULL AND next IS NOT NULL").groupBy("node").agg(F.min_by("next", "age").alias("next"))
    return chain_ends(steps, keep).select(F.col("node").alias("id"), F.col("end").alias("last"))


def _renamed(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``rows`` with merged ids in ``column`` replaced by their last ids."""
    new = merged.select(F.col("id").alias(column), "last")
    return rows.join(new, column, "left").withColumn(column, F.coalesce("last", column)).select(*rows.columns)


def _merged_entities(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """One row per last id: its own, else that of the smallest id merged into it. Rows without a merger stay as they are."""
    lasts = merged.select("last").distinct()
    places = merged.unionByName(lasts.select(F.col("last").alias("id"), "last")).withColumnRenamed("id", column)
    values = [c for c in rows.columns if c != column]
    age = F.struct(F.col(column) != F.col("last"), column, *values)
    joint = rows.join(places, column).groupBy("last").agg(F.min_by(F.struct(*values), age).alias("row"))
    return rows.join(places, column, "left_anti").unionByName(joint.select(F.col("last").alias(column), "row.*"))


def merge_redirects(catalog: Catalog, out_dir: str) -> DataFrame:
    """Folds merged masters and releases onto their last id and writes all tables that name them to ``out_dir``.

    The tables are written in the stored layout (``<name>.parquet``), bridge rows and credits once each. Returns a row per
    last id that took the place of others in the tables: these ids, its own row, and how many bridge rows name it now.
    """
    keep = Materializer(catalog.spark, "redirects")
    merged = {kind: keep(merged_ids(catalog.responses, kind, keep)) for kind in NAMED_IN}
    after = {}
    for name in dict.fromkeys(t for tables in NAMED_IN.values() for t in tables):
        rows = getattr(catalog, name)
        if name in ("masters", "releases"):
            kind = name[:-1]
            rows = _merged_entities(rows, f"id_{kind}", merged[kind])
        else:
            for kind in (k for k, tables in NAMED_IN.items() if name in tables):
                rows = _renamed(rows, f"id_{kind}", merged[kind])
            rows = rows.distinct()
        path = table_path(out_dir, name)
        rows.write.mode("errorifexists").parquet(path)
        after[name] = catalog.spark.read.schema(rows.schema).parquet(path)

    reports = []
    for kind, (own, *bridges) in NAMED_IN.items():
        key = f"id_{kind}"
        named = reduce(DataFrame.unionByName, [getattr(catalog, t).select(F.col(key).alias("id")).join(merged[kind], "id").distinct() for t in (own, *bridges)])
        found = named.groupBy(F.col("last").alias("id")).agg(F.array_sort(F.collect_set("id")).alias("merged_ids"))
        uses = reduce(DataFrame.unionByName, [after[t].select(F.col(key).alias("id")).join(found, "id", "left_semi").groupBy("id").count() for t in bridges])
        uses = uses.groupBy("id").agg(F.sum("count").alias("bridge_rows"))
        rows = found.join(after[own].withColumnRenamed(key, "id"), "id", "left").join(uses, "id", "left")
        reports.append(
            rows.select(F.lit(kind).alias("kind"), "id", "merged_ids", "id_artist", "name", "year", "rating", F.coalesce("bridge_rows", F.lit(0)).cast("long").alias("bridge_rows"))
        )
    return reduce(DataFrame.unionByName, reports)


def merge_redirects_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored catalog's merged ids, folded in a copy of the tables that name them."""
    return merge_redirects(Catalog(spark, base_dir), new_work_dir(spark, "merged"))


def group_editions(releases: DataFrame, master_versions: DataFrame) -> DataFrame:
    """Each stored release's work (its smallest release id) and the work's number of stored releases.

    Releases belong together if a master lists both, or if one artist other than 0 has them under titles that are equal
    but for case, the form of accents and outer white space. Each group is linked to its smallest release, never in pairs.
    """
    ensure_importable(releases.sparkSession)
    keep = Materializer(releases.sparkSession, "editions")
    ids = releases.select("id_release").distinct()
    titled = releases.where("id_artist <> 0 AND name IS NOT NULL").select("id_release", "id_artist", title_key("name").alias("title")).where("title <> ''")
    listed = master_versions.select("id_release", "id_master").distinct().join(ids, "id_release", "left_semi")
    links = []
    for rows, group in ((keep(titled), ["id_artist", "title"]), (keep(listed), ["id_master"])):
        first = rows.groupBy(*group).agg(F.min("id_release").alias("b"))
        links.append(rows.join(first, group).select(F.col("id_release").alias("a"), "b"))
    roots = components(links[0].unionByName(links[1]), keep).select(F.col("node").alias("id_release"), "root")
    works = keep(ids.join(roots, "id_release", "left").select("id_release", F.coalesce("root", "id_release").alias("work")))
    return works.join(works.groupBy("work").agg(F.count(F.lit(1)).alias("editions")), "work").select("id_release", "work", "editions")


def group_editions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The works that the stored releases are editions of."""
    catalog = Catalog(spark, base_dir)
    return group_editions(catalog.releases, catalog.master_versions)


def artist_distances(credits: DataFrame, releases: DataFrame, artists: DataFrame, id_artist: int | None = None) -> DataFrame:
    """Every artist whom shared releases join to ``id_artist``: in how many steps, and through whom.

    A release's artists are its own and those credited on it; 0 is nobody. Without ``id_artist`` the artist credited on
    the most releases is the start. If there is none, no row comes back.
    """
    keep = Materializer(credits.sparkSession, "distances")
    if id_artist is None:
        top = top_credited_artists(credits, artists, 1).first()
        if top is None:
            return credits.sparkSession.createDataFrame([], "id_artist long, name string, distance int, via long")
        id_artist = top.id_artist
    both = credits.select("id_release", "id_artist").unionByName(releases.select("id_release", "id_artist"))
    members = keep(both.where("id_artist <> 0").distinct().select(F.col("id_release").alias("team"), F.col("id_artist").alias("node")))
    reached = member_distances(members, id_artist, keep).withColumnRenamed("node", "id_artist")
    names = artists.groupBy("id_artist").agg(F.min("name").alias("name"))
    return reached.join(names, "id_artist", "left").select("id_artist", "name", "distance", "via")


def artist_distances_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far every artist is from the one credited on the most releases."""
    catalog = Catalog(spark, base_dir)
    return artist_distances(catalog.credits, catalog.releases, catalog.artists)
