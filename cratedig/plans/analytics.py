"""Catalog analytics: discographies, tag statistics, ratings, lengths and credits.

All jobs read the stored catalog tables and are expressed as joins and partial
aggregations. Hot keys (artist 0, the most common genres) are absorbed by
map-side partial aggregation; per-group rankings are computed in two phases so
that no single genre is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedig.functions import expressions as E
from cratedig.functions.text import name_key, title_key
from cratedig.session import ensure_importable
from cratedig.sources.catalog import Catalog

def _count(alias: str):
    return F.count(F.lit(1)).alias(alias)


def artist_discography(artists: DataFrame, masters: DataFrame, releases: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per stored artist: numbers of masters, releases and tracks, and the span of their work years."""
    m = masters.groupBy("id_artist").agg(_count("masters"), F.min("year").alias("m_min"), F.max("year").alias("m_max"))
    r = releases.groupBy("id_artist").agg(_count("releases"), F.min("year").alias("r_min"), F.max("year").alias("r_max"))
    t = tracks.groupBy("id_artist").agg(_count("tracks"))
    zero = F.lit(0).cast("bigint")
    return (
        artists.select("id_artist", "name")
        .join(m, "id_artist", "left")
        .join(r, "id_artist", "left")
        .join(t, "id_artist", "left")
        .select(
            "id_artist",
            "name",
            F.coalesce("masters", zero).alias("masters"),
            F.coalesce("releases", zero).alias("releases"),
            F.coalesce("tracks", zero).alias("tracks"),
            F.least("m_min", "r_min").alias("first_year"),
            F.greatest("m_max", "r_max").alias("last_year"),
        )
    )


def releases_per_year(releases: DataFrame) -> DataFrame:
    """Releases, rated releases and mean rating per release year (NULL year is a group)."""
    return releases.groupBy("year").agg(
        _count("releases"),
        F.count("rating").alias("rated"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
    )


def _stored_pairs(tags: DataFrame, entity: DataFrame, key: str, tag: str) -> DataFrame:
    """Distinct (key, tag) rows whose entity is stored, with the entity's columns."""
    return tags.select(key, tag).distinct().join(entity, key, "inner")


def genre_by_decade(masters: DataFrame, master_genres: DataFrame) -> DataFrame:
    """Distinct stored masters per genre and decade."""
    pairs = _stored_pairs(master_genres, masters.select("id_master", "year"), "id_master", "genre_name")
    return pairs.groupBy(F.col("genre_name").alias("genre"), E.decade("year").alias("decade")).agg(_count("masters"))


def style_by_decade(masters: DataFrame, master_styles: DataFrame) -> DataFrame:
    """Distinct stored masters per style and decade."""
    pairs = _stored_pairs(master_styles, masters.select("id_master", "year"), "id_master", "style_name")
    return pairs.groupBy(F.col("style_name").alias("style"), E.decade("year").alias("decade")).agg(_count("masters"))


def rating_by_genre(masters: DataFrame, master_genres: DataFrame) -> DataFrame:
    """Per genre: stored masters, rated masters and their mean rating."""
    pairs = _stored_pairs(master_genres, masters.select("id_master", "rating"), "id_master", "genre_name")
    return pairs.groupBy(F.col("genre_name").alias("genre")).agg(
        _count("masters"), F.count("rating").alias("rated"), F.avg(F.col("rating").cast("double")).alias("avg_rating")
    )


def rating_histogram(releases: DataFrame) -> DataFrame:
    """Stored releases per whole-star rating step; NULL rating is its own row."""
    return releases.groupBy(F.floor("rating").cast("int").alias("stars")).agg(_count("releases"))


def _tag_sets(tags: DataFrame, entity_keys: DataFrame, key: str, tag: str, alias: str) -> DataFrame:
    """Per stored entity, its sorted set of distinct tag names."""
    return (
        tags.select(key, tag)
        .distinct()
        .join(entity_keys, key, "left_semi")
        .groupBy(key)
        .agg(F.array_sort(F.collect_list(tag)).alias(alias))
    )


def style_cooccurrence(releases: DataFrame, release_styles: DataFrame) -> DataFrame:
    """Unordered pairs of styles found together on stored releases, with their release count.

    Releases are first grouped by their exact style set, so a pair is emitted once
    per distinct set (weighted by how many releases carry it), not once per release.
    """
    sets = _tag_sets(release_styles, releases.select("id_release"), "id_release", "style_name", "styles")
    weighted = sets.filter(F.size("styles") >= 2).groupBy("styles").agg(_count("n"))
    idx = F.sequence(F.lit(0), F.size("styles") - 1)
    pairs = weighted.select(
        "n",
        F.explode(
            F.flatten(
                F.transform(
                    idx,
                    lambda i: F.transform(
                        F.slice("styles", i + 2, F.size("styles")),
                        lambda b: F.struct(F.get("styles", i).alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.a").alias("style_a"), F.col("p.b").alias("style_b")).agg(
        F.sum("n").cast("bigint").alias("releases")
    )


def genre_style_matrix(releases: DataFrame, release_genres: DataFrame, release_styles: DataFrame) -> DataFrame:
    """Stored releases per (genre, style) combination; repeated tag rows count once.

    Releases are grouped by their (genre set, style set) signature first, and the
    cross product of the two small sets is formed once per signature.
    """
    keys = releases.select("id_release")
    g = _tag_sets(release_genres, keys, "id_release", "genre_name", "genres")
    s = _tag_sets(release_styles, keys, "id_release", "style_name", "styles")
    weighted = g.join(s, "id_release").groupBy("genres", "styles").agg(_count("n"))
    pairs = weighted.select("n", F.explode("genres").alias("genre"), "styles").select(
        "n", "genre", F.explode("styles").alias("style")
    )
    return pairs.groupBy("genre", "style").agg(F.sum("n").cast("bigint").alias("releases"))


def _carried_tracks(releases: DataFrame, release_tracks: DataFrame, tracks: DataFrame, track_cols: list[str]) -> DataFrame:
    """Distinct (release, track) pairs with both sides stored, with release year and track columns."""
    return (
        release_tracks.select("id_release", "id_composition")
        .distinct()
        .join(releases.select("id_release", "year"), "id_release")
        .join(tracks.select("id_composition", *track_cols), "id_composition")
    )


def track_length_by_decade(releases: DataFrame, release_tracks: DataFrame, tracks: DataFrame) -> DataFrame:
    """Track count, mean and longest length of carried tracks per decade of release."""
    pairs = _carried_tracks(releases, release_tracks, tracks.filter(F.col("length").isNotNull()), ["length"])
    return pairs.groupBy(E.decade("year").alias("decade")).agg(
        _count("tracks"), F.avg(F.col("length").cast("double")).alias("avg_length"), F.max("length").alias("max_length")
    )


def script_share_by_decade(releases: DataFrame, release_tracks: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per decade of release, carried tracks with Cyrillic-or-Greek, other, or missing titles."""
    pairs = _carried_tracks(releases, release_tracks, tracks, ["name"]).withColumn("kind", E.script_kind("name"))
    return pairs.groupBy(E.decade("year").alias("decade")).agg(
        F.count(F.when(F.col("kind") == "cyrilic", 1)).alias("cyrilic"),
        F.count(F.when(F.col("kind") == "latin", 1)).alias("latin"),
        F.count(F.when(F.col("kind").isNull(), 1)).alias("unnamed"),
    )


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_length_quantiles(tracks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate track-length percentiles (rank error at most 1/accuracy of N)."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = tracks.filter(F.col("length").isNotNull()).agg(
        F.percentile_approx("length", qs, accuracy).alias("v")
    )
    return agg.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("length"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.length").cast("int").alias("length")
    ).filter(F.col("length").isNotNull())


def approx_artists_per_genre(masters: DataFrame, master_genres: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct artists of stored masters per genre (HLL sketch; exact while small)."""
    pairs = master_genres.select("id_master", "genre_name").join(masters.select("id_master", "id_artist"), "id_master")
    return pairs.groupBy(F.col("genre_name").alias("genre")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id_artist", lg_k)).cast("double").alias("artists")
    )


def credits_per_role(credits: DataFrame) -> DataFrame:
    """Per role: distinct credits, distinct credited artists and distinct releases."""
    d = credits.distinct()
    return d.groupBy("role_name").agg(
        _count("credits"), F.count_distinct("id_artist").alias("artists"), F.count_distinct("id_release").alias("releases")
    )


def artist_role_profile(credits: DataFrame) -> DataFrame:
    """Per credited artist (not 0) and role: the number of distinct releases."""
    d = credits.filter(F.col("id_artist") != 0).select("id_artist", "role_name", "id_release").distinct()
    return d.groupBy("id_artist", "role_name").agg(_count("releases"))


def top_credited_artists(credits: DataFrame, artists: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` artists (not 0) credited on most distinct releases, ties by id."""
    per = (
        credits.filter(F.col("id_artist") != 0)
        .select("id_artist", "id_release")
        .distinct()
        .groupBy("id_artist")
        .agg(_count("releases"))
        .orderBy(F.col("releases").desc(), F.col("id_artist").asc())
        .limit(n)
    )
    return per.join(artists.select("id_artist", "name"), "id_artist", "left").select("id_artist", "name", "releases")


ARTIST_BLOCKS = 8


def collaborator_pairs(credits: DataFrame, min_releases: int = 2) -> DataFrame:
    """Pairs of artists (not 0) credited together on at least ``min_releases`` releases.

    Artists on fewer than ``min_releases`` releases cannot be in a result pair and are dropped first. The others meet on
    their releases. Each release's artists are dealt over ``ARTIST_BLOCKS`` blocks, which spreads the pairs of a release
    with very many artists over as many tasks.
    """
    d = credits.filter(F.col("id_artist") != 0).select("id_release", "id_artist").distinct()
    busy = d.groupBy("id_artist").agg(_count("n")).filter(F.col("n") >= min_releases).select("id_artist")
    d = d.join(busy, "id_artist", "left_semi")
    a = d.select("id_release", F.col("id_artist").alias("artist_a"), F.pmod(F.hash("id_artist"), F.lit(ARTIST_BLOCKS)).alias("block"))
    b = d.select("id_release", F.col("id_artist").alias("artist_b"), F.explode(F.sequence(F.lit(0), F.lit(ARTIST_BLOCKS - 1))).alias("block"))
    return (
        a.join(b, ["id_release", "block"])
        .filter(F.col("artist_a") < F.col("artist_b"))
        .groupBy("artist_a", "artist_b")
        .agg(_count("releases"))
        .filter(F.col("releases") >= min_releases)
    )


def versions_per_master(master_versions: DataFrame, releases: DataFrame) -> DataFrame:
    """Per master in the version bridge: distinct editions listed and how many are stored."""
    d = master_versions.select("id_master", "id_release").distinct()
    stored = releases.select("id_release", F.lit(1).alias("s"))
    return (
        d.join(stored, "id_release", "left")
        .groupBy("id_master")
        .agg(_count("versions"), F.count("s").alias("stored_versions"))
    )


def genre_count_kinds(entity: DataFrame, tags: DataFrame, key: str) -> DataFrame:
    per = tags.groupBy(key).agg(_count("genre_count")).join(entity.select(key), key)
    return per.groupBy(E.genre_count_bucket("genre_count").alias("kind")).agg(_count("count"))


def release_genre_count_distribution(releases: DataFrame, release_genres: DataFrame) -> DataFrame:
    """How many stored releases have one, two, three, or four or more genre tag rows."""
    return genre_count_kinds(releases, release_genres, "id_release")


def release_style_count_distribution(releases: DataFrame, release_styles: DataFrame) -> DataFrame:
    """Stored releases by their number of style tag rows (repeats count); untagged releases are absent."""
    per = release_styles.groupBy("id_release").agg(_count("style_count")).join(releases.select("id_release"), "id_release")
    return per.groupBy("style_count").agg(_count("releases"))


def master_overview(
    masters: DataFrame, artists: DataFrame, master_genres: DataFrame, master_styles: DataFrame, master_versions: DataFrame
) -> DataFrame:
    """One wide row per stored master: artist name, sorted genres and styles, listed editions."""
    keys = masters.select("id_master")
    g = _tag_sets(master_genres, keys, "id_master", "genre_name", "genres")
    s = _tag_sets(master_styles, keys, "id_master", "style_name", "styles")
    v = master_versions.select("id_master", "id_release").distinct().groupBy("id_master").agg(_count("versions"))
    empty = F.array().cast("array<string>")
    return (
        masters.join(artists.select("id_artist", F.col("name").alias("artist_name")), "id_artist", "left")
        .join(g, "id_master", "left")
        .join(s, "id_master", "left")
        .join(v, "id_master", "left")
        .select(
            "id_master",
            "name",
            "artist_name",
            "year",
            "rating",
            F.coalesce("genres", empty).alias("genres"),
            F.coalesce("styles", empty).alias("styles"),
            F.coalesce("versions", F.lit(0).cast("bigint")).alias("versions"),
        )
    )


def cover_titles(tracks: DataFrame) -> DataFrame:
    """Track titles (folded) recorded under two or more named artists."""
    ensure_importable(tracks.sparkSession)
    keyed = tracks.filter(F.col("name").isNotNull() & (F.col("id_artist") != 0)).select(
        title_key("name").alias("title_key"), "id_artist"
    ).filter(F.col("title_key") != "")
    per_artist = keyed.groupBy("title_key", "id_artist").agg(_count("n"))
    return (
        per_artist.groupBy("title_key")
        .agg(_count("artists"), F.sum("n").cast("bigint").alias("tracks"))
        .filter(F.col("artists") >= 2)
    )


def artist_name_variants(artists: DataFrame) -> DataFrame:
    """Stored artists whose folded name is shared with an artist of another id."""
    ensure_importable(artists.sparkSession)
    keyed = artists.filter(F.col("name").isNotNull()).select("id_artist", "name", name_key("name").alias("name_key"))
    shared = (
        keyed.select("name_key", "id_artist").distinct().groupBy("name_key").agg(_count("ids")).filter(F.col("ids") >= 2)
    )
    return keyed.join(shared.select("name_key"), "name_key", "left_semi").select("name_key", "id_artist", "name")


def top_rated_masters_per_genre(masters: DataFrame, master_genres: DataFrame, n: int = 3, buckets: int = 64) -> DataFrame:
    """Per genre, the ``n`` best-rated stored masters (ties by id).

    Ranked in two phases: first within (genre, hash bucket of master), so a hot
    genre is spread over many tasks, then over the at most ``n * buckets`` survivors.
    """
    rated = masters.filter(F.col("rating").isNotNull()).select("id_master", "rating")
    pairs = _stored_pairs(master_genres, rated, "id_master", "genre_name")
    order = [F.col("rating").desc(), F.col("id_master").asc()]
    bucket = F.pmod(F.xxhash64("id_master"), F.lit(buckets))
    w1 = Window.partitionBy("genre_name", "b").orderBy(*order)
    local = pairs.withColumn("b", bucket).withColumn("r", F.row_number().over(w1)).filter(F.col("r") <= n)
    w2 = Window.partitionBy("genre_name").orderBy(*order)
    return (
        local.withColumn("rank", F.row_number().over(w2))
        .filter(F.col("rank") <= n)
        .select(F.col("genre_name").alias("genre"), F.col("rank").cast("int"), "id_master", "rating")
    )


def release_before_master(masters: DataFrame, releases: DataFrame, master_versions: DataFrame) -> DataFrame:
    """Editions dated before their master (both stored with years)."""
    m = masters.filter(F.col("year").isNotNull()).select("id_master", F.col("year").alias("master_year"))
    r = releases.filter(F.col("year").isNotNull()).select("id_release", F.col("year").alias("release_year"))
    return (
        master_versions.select("id_master", "id_release")
        .distinct()
        .join(m, "id_master")
        .join(r, "id_release")
        .filter(F.col("release_year") < F.col("master_year"))
        .select("id_master", "id_release", "master_year", "release_year")
    )


def various_artist_share(releases: DataFrame) -> DataFrame:
    """Per decade, the share of stored releases by the placeholder artist 0."""
    per = releases.groupBy(E.decade("year").alias("decade")).agg(
        _count("releases"), F.count(F.when(F.col("id_artist") == 0, 1)).alias("various")
    )
    return per.select("decade", "releases", "various", E.percent_half_up("various", "releases").alias("share"))


def tracks_per_release(releases: DataFrame, release_tracks: DataFrame) -> DataFrame:
    """Stored releases by their number of distinct tracks (0 included)."""
    per = release_tracks.select("id_release", "id_composition").distinct().groupBy("id_release").agg(_count("n"))
    counted = releases.select("id_release").join(per, "id_release", "left")
    return counted.groupBy(F.coalesce("n", F.lit(0).cast("bigint")).alias("track_count")).agg(_count("releases"))


# (spark, base_dir) entry points.


def _q(fn, *tables):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        c = Catalog(spark, base_dir)
        return fn(*[getattr(c, t) for t in tables])

    run.__name__ = fn.__name__ + "_query"
    run.__doc__ = fn.__doc__
    return run


artist_discography_query = _q(artist_discography, "artists", "masters", "releases", "tracks")
releases_per_year_query = _q(releases_per_year, "releases")
genre_by_decade_query = _q(genre_by_decade, "masters", "master_genres")
style_cooccurrence_query = _q(style_cooccurrence, "releases", "release_styles")
genre_style_matrix_query = _q(genre_style_matrix, "releases", "release_genres", "release_styles")
rating_by_genre_query = _q(rating_by_genre, "masters", "master_genres")
style_by_decade_query = _q(style_by_decade, "masters", "master_styles")
release_style_count_distribution_query = _q(release_style_count_distribution, "releases", "release_styles")
rating_histogram_query = _q(rating_histogram, "releases")
track_length_by_decade_query = _q(track_length_by_decade, "releases", "release_tracks", "tracks")
script_share_by_decade_query = _q(script_share_by_decade, "releases", "release_tracks", "tracks")
approx_length_quantiles_query = _q(approx_length_quantiles, "tracks")
approx_artists_per_genre_query = _q(approx_artists_per_genre, "masters", "master_genres")
credits_per_role_query = _q(credits_per_role, "credits")
artist_role_profile_query = _q(artist_role_profile, "credits")
top_credited_artists_query = _q(top_credited_artists, "credits", "artists")
collaborator_pairs_query = _q(collaborator_pairs, "credits")
versions_per_master_query = _q(versions_per_master, "master_versions", "releases")
release_genre_count_distribution_query = _q(release_genre_count_distribution, "releases", "release_genres")
master_overview_query = _q(master_overview, "masters", "artists", "master_genres", "master_styles", "master_versions")
cover_titles_query = _q(cover_titles, "tracks")
artist_name_variants_query = _q(artist_name_variants, "artists")
top_rated_masters_per_genre_query = _q(top_rated_masters_per_genre, "masters", "master_genres")
release_before_master_query = _q(release_before_master, "masters", "releases", "master_versions")
various_artist_share_query = _q(various_artist_share, "releases")
tracks_per_release_query = _q(tracks_per_release, "releases", "release_tracks")


# Expected-result SQL (DuckDB dialect) stating what each job returns, used by the tests.
_DEC = "CAST(floor(year / 10) * 10 AS BIGINT) || 's'"

ARTIST_DISCOGRAPHY_SQL = """
SELECT a.id_artist, a.name,
       (SELECT count(*) FROM masters m WHERE m.id_artist = a.id_artist) AS masters,
       (SELECT count(*) FROM releases r WHERE r.id_artist = a.id_artist) AS releases,
       (SELECT count(*) FROM tracks t WHERE t.id_artist = a.id_artist) AS tracks,
       (SELECT min(y) FROM (SELECT year AS y FROM masters WHERE id_artist = a.id_artist
                            UNION ALL SELECT year FROM releases WHERE id_artist = a.id_artist)) AS first_year,
       (SELECT max(y) FROM (SELECT year AS y FROM masters WHERE id_artist = a.id_artist
                            UNION ALL SELECT year FROM releases WHERE id_artist = a.id_artist)) AS last_year
FROM artists a
"""

RELEASES_PER_YEAR_SQL = """
SELECT year, count(*) AS releases, count(rating) AS rated, avg(CAST(rating AS DOUBLE)) AS avg_rating
FROM releases GROUP BY year
"""

GENRE_BY_DECADE_SQL = f"""
SELECT p.genre_name AS genre, {_DEC} AS decade, count(*) AS masters
FROM (SELECT DISTINCT id_master, genre_name FROM master_genres) p JOIN masters USING (id_master)
GROUP BY 1, 2
"""

STYLE_BY_DECADE_SQL = f"""
SELECT p.style_name AS style, {_DEC} AS decade, count(*) AS masters
FROM (SELECT DISTINCT id_master, style_name FROM master_styles) p JOIN masters USING (id_master)
GROUP BY 1, 2
"""

RELEASE_STYLE_COUNT_DISTRIBUTION_SQL = """
SELECT style_count, count(*) AS releases
FROM (SELECT s.id_release, count(*) AS style_count FROM release_styles s JOIN releases USING (id_release) GROUP BY 1)
GROUP BY 1
"""

RATING_BY_GENRE_SQL = """
SELECT p.genre_name AS genre, count(*) AS masters, count(rating) AS rated, avg(CAST(rating AS DOUBLE)) AS avg_rating
FROM (SELECT DISTINCT id_master, genre_name FROM master_genres) p JOIN masters USING (id_master)
GROUP BY 1
"""

RATING_HISTOGRAM_SQL = "SELECT CAST(floor(rating) AS INT) AS stars, count(*) AS releases FROM releases GROUP BY 1"

STYLE_COOCCURRENCE_SQL = """
WITH s AS (SELECT DISTINCT id_release, style_name FROM release_styles
           WHERE id_release IN (SELECT id_release FROM releases))
SELECT a.style_name AS style_a, b.style_name AS style_b, count(*) AS releases
FROM s a JOIN s b ON a.id_release = b.id_release AND a.style_name < b.style_name
GROUP BY 1, 2
"""

GENRE_STYLE_MATRIX_SQL = """
WITH g AS (SELECT DISTINCT id_release, genre_name FROM release_genres
           WHERE id_release IN (SELECT id_release FROM releases)),
     s AS (SELECT DISTINCT id_release, style_name FROM release_styles)
SELECT g.genre_name AS genre, s.style_name AS style, count(*) AS releases
FROM g JOIN s USING (id_release) GROUP BY 1, 2
"""

TRACK_LENGTH_BY_DECADE_SQL = f"""
SELECT {_DEC} AS decade, count(*) AS tracks, avg(CAST(length AS DOUBLE)) AS avg_length, max(length) AS max_length
FROM (SELECT DISTINCT id_release, id_composition FROM release_tracks) p
JOIN releases USING (id_release) JOIN tracks USING (id_composition)
WHERE length IS NOT NULL GROUP BY 1
"""

SCRIPT_SHARE_BY_DECADE_SQL = f"""
WITH p AS (
  SELECT {_DEC} AS decade,
         CASE WHEN regexp_matches(t.name, '[Α-Ωα-ωА-я]') THEN 'cyrilic' WHEN t.name IS NOT NULL THEN 'latin' END AS kind
  FROM (SELECT DISTINCT id_release, id_composition FROM release_tracks) p
  JOIN releases USING (id_release) JOIN tracks t USING (id_composition))
SELECT decade, count(*) FILTER (WHERE kind = 'cyrilic') AS cyrilic, count(*) FILTER (WHERE kind = 'latin') AS latin,
       count(*) FILTER (WHERE kind IS NULL) AS unnamed
FROM p GROUP BY 1
"""

CREDITS_PER_ROLE_SQL = """
SELECT role_name, count(*) AS credits, count(DISTINCT id_artist) AS artists, count(DISTINCT id_release) AS releases
FROM (SELECT DISTINCT * FROM credits) GROUP BY 1
"""

ARTIST_ROLE_PROFILE_SQL = """
SELECT id_artist, role_name, count(DISTINCT id_release) AS releases FROM credits WHERE id_artist <> 0 GROUP BY 1, 2
"""

TOP_CREDITED_ARTISTS_SQL = """
WITH per AS (SELECT id_artist, count(DISTINCT id_release) AS releases FROM credits WHERE id_artist <> 0
             GROUP BY 1 ORDER BY releases DESC, id_artist LIMIT 20)
SELECT per.id_artist, a.name, per.releases FROM per LEFT JOIN artists a USING (id_artist)
"""

COLLABORATOR_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT id_release, id_artist FROM credits WHERE id_artist <> 0)
SELECT a.id_artist AS artist_a, b.id_artist AS artist_b, count(*) AS releases
FROM d a JOIN d b ON a.id_release = b.id_release AND a.id_artist < b.id_artist
GROUP BY 1, 2 HAVING count(*) >= 2
"""

VERSIONS_PER_MASTER_SQL = """
SELECT v.id_master, count(*) AS versions, count(r.id_release) AS stored_versions
FROM (SELECT DISTINCT id_master, id_release FROM master_versions) v LEFT JOIN releases r USING (id_release)
GROUP BY 1
"""

RELEASE_GENRE_COUNT_DISTRIBUTION_SQL = """
WITH per AS (SELECT g.id_release, count(*) AS genre_count FROM release_genres g JOIN releases USING (id_release) GROUP BY 1)
SELECT CASE genre_count WHEN 1 THEN 'one_genre' WHEN 2 THEN 'two_genres' WHEN 3 THEN 'three_genres'
            ELSE 'four_and_more_genres' END AS kind, count(*) AS count
FROM per GROUP BY 1
"""

MASTER_OVERVIEW_SQL = """
SELECT m.id_master, m.name, a.name AS artist_name, m.year, m.rating,
       coalesce((SELECT list(DISTINCT genre_name ORDER BY genre_name) FROM master_genres g WHERE g.id_master = m.id_master), []) AS genres,
       coalesce((SELECT list(DISTINCT style_name ORDER BY style_name) FROM master_styles s WHERE s.id_master = m.id_master), []) AS styles,
       (SELECT count(DISTINCT id_release) FROM master_versions v WHERE v.id_master = m.id_master) AS versions
FROM masters m LEFT JOIN artists a ON a.id_artist = m.id_artist
"""

TOP_RATED_MASTERS_PER_GENRE_SQL = """
WITH p AS (SELECT g.genre_name, m.id_master, m.rating,
                  row_number() OVER (PARTITION BY g.genre_name ORDER BY m.rating DESC, m.id_master) AS rank
           FROM (SELECT DISTINCT id_master, genre_name FROM master_genres) g JOIN masters m USING (id_master)
           WHERE m.rating IS NOT NULL)
SELECT genre_name AS genre, CAST(rank AS INT) AS rank, id_master, rating FROM p WHERE rank <= 3
"""

RELEASE_BEFORE_MASTER_SQL = """
SELECT v.id_master, v.id_release, m.year AS master_year, r.year AS release_year
FROM (SELECT DISTINCT id_master, id_release FROM master_versions) v
JOIN masters m USING (id_master) JOIN releases r USING (id_release)
WHERE m.year IS NOT NULL AND r.year IS NOT NULL AND r.year < m.year
"""

VARIOUS_ARTIST_SHARE_SQL = f"""
WITH per AS (SELECT {_DEC} AS decade, count(*) AS releases, count(*) FILTER (WHERE id_artist = 0) AS various
             FROM releases GROUP BY 1)
SELECT decade, releases, various, CAST(((20000 * various + releases) // (2 * releases)) / 100.0 AS DECIMAL(38,2)) AS share
FROM per
"""

TRACKS_PER_RELEASE_SQL = """
SELECT coalesce(n, 0) AS track_count, count(*) AS releases
FROM releases r LEFT JOIN (SELECT id_release, count(DISTINCT id_composition) AS n FROM release_tracks GROUP BY 1) t
USING (id_release) GROUP BY 1
"""
