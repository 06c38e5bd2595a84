"""Insert-if-absent loading of extracted pages into the fifteen catalog tables.

Entity tables (master, release, composition, artist, genre, style, role) gain one
row per key not yet stored; the winning page for a new key is the earliest
``fetched_at``, then the smallest ``final_url``, then document position. The
choice is a ``min_by`` aggregate, so hot keys (artist 0) are reduced map-side
before the shuffle. Bridge tables keep every stored row and gain each distinct
extracted row not already present. Stored rows are never updated or deleted.

A persistent catalog folder holds, per table, the rows added by each load batch
under ``batch=<id>``, plus a ``_commits`` record written last. Readers only see
committed batches, so a batch that crashed half-way is invisible, and replaying
it (same id) or re-running the load (new id) adds nothing twice.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratedig import schemas
from cratedig.operators import extract as X
from cratedig.session import Materializer, new_work_dir
from cratedig.sources.catalog import scan_catalog, scan_responses
from cratedig.sources.page_store import DAY, FETCH, PageStore, fetch_day, fetch_days

ORDER = ["fetched_at", "final_url", "pos"]
Existing = DataFrame | list[DataFrame]  # stored rows, in one table or several that are looked up one by one


def new_entity_rows(existing: Existing | None, incoming: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One winning incoming row per key absent from ``existing``."""
    values = [c for c in columns if c not in keys]
    has_order = all(c in incoming.columns for c in ORDER)
    if has_order and values:
        order = F.struct(*[F.col(c) for c in ORDER])
        winners = (
            incoming.filter(F.col(keys[0]).isNotNull())
            .groupBy(*keys)
            .agg(F.min_by(F.struct(*[F.col(c) for c in values]), order).alias("w"))
            .select(*keys, *[F.col(f"w.{c}").alias(c) for c in values])
        )
    elif values:
        # no fetch order to go by: the smallest row per key wins, deterministically
        winners = (
            incoming.filter(F.col(keys[0]).isNotNull())
            .groupBy(*keys)
            .agg(F.min(F.struct(*[F.col(c) for c in values])).alias("w"))
            .select(*keys, *[F.col(f"w.{c}").alias(c) for c in values])
        )
    else:
        winners = incoming.select(*columns).filter(F.col(keys[0]).isNotNull()).distinct()
    if existing is None:
        return winners.select(*columns)
    return _absent(winners, existing, keys).select(*columns)


def _absent(incoming: DataFrame, existing: Existing, keys: list[str]) -> DataFrame:
    """Rows of ``incoming`` whose ``keys`` do not occur in ``existing``.

    The candidates are written once, so Spark knows their size. A stored table is cut down to their keys first: Spark
    broadcasts a small batch's keys, and the stored table is then read without being shuffled. A large batch is shuffled to
    the buckets of a table that is bucketed by ``keys``, which isn't shuffled either.
    """
    rows = candidates = Materializer(incoming.sparkSession, "candidates")(incoming)
    for stored in existing if isinstance(existing, list) else [existing]:
        present = stored.select(*keys).join(candidates.select(*keys), keys, "left_semi").distinct()
        rows = rows.join(present, keys, "left_anti")
    return rows


def new_bridge_rows(existing: Existing | None, incoming: DataFrame, columns: list[str]) -> DataFrame:
    """Each distinct incoming row not already present in ``existing``."""
    rows = incoming.select(*columns).distinct()
    if existing is None:
        return rows
    return _absent(rows, existing, columns)


def insert_if_absent(
    existing: DataFrame | None, incoming: DataFrame, keys: list[str] | None = None, columns: list[str] | None = None
) -> DataFrame:
    """``existing`` plus the rows of ``incoming`` it lacks.

    With ``keys``, one row per absent key (the first by ``fetched_at, final_url,
    pos`` when ``incoming`` carries them); without, each distinct absent row.
    Existing rows are never changed, and an empty ``incoming`` changes nothing.
    """
    columns = columns or (existing.columns if existing is not None else [c for c in incoming.columns if c not in ORDER])
    added = new_entity_rows(existing, incoming, keys, columns) if keys else new_bridge_rows(existing, incoming, columns)
    return added if existing is None else existing.unionByName(added)


def new_rows(table: str, existing: Existing | None, acc: DataFrame) -> DataFrame:
    schema, keys, _ = schemas.CATALOG[table]
    incoming = X.INCOMING[table](acc)
    columns = [f.name for f in schema.fields]
    if keys is None:
        return new_bridge_rows(existing, incoming, columns)
    return new_entity_rows(existing, incoming, keys, columns)


def stored_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame | None]:
    """The stored catalog under ``base_dir`` keyed by catalog table name (None where none is stored)."""
    out = {}
    for table, (_schema, _keys, stored) in schemas.CATALOG.items():
        out[table] = scan_catalog(spark, base_dir, stored) if stored else None
    return out


def accepted_pages(responses: DataFrame, stage: bool = False) -> DataFrame:
    """Accepted detail pages; with ``stage`` the parse is written once to the checkpoint folder.

    Staging keeps a job that uses the pages on several sides (winners, keys,
    tables) from parsing them more than once.
    """
    # Exact duplicate fetches are identical, so they choose the same winners and the
    # same distinct bridge rows: loading needs no de-duplication shuffle of the pages.
    pages = X.parse_pages(responses, dedupe=False)
    if stage:
        pages = Materializer(responses.sparkSession, "pages")(pages)
    return X.accepted(X.detail_pages(pages))


def loaded_table(table: str, existing: DataFrame | None, acc: DataFrame) -> DataFrame:
    """The table after loading: stored rows unchanged plus the new rows."""
    added = new_rows(table, existing, acc)
    return added if existing is None else existing.unionByName(added)


# Page kinds that feed each table; a job for one table parses only those pages.
SOURCE_KINDS = {
    "master": ["master"], "master_release": ["master"], "master_genre": ["master"], "master_style": ["master"],
    "master_composition": ["master"],
    "release": ["release"], "release_genre": ["release"], "release_style": ["release"],
    "release_composition": ["release"], "credit": ["release"], "role": ["release"],
    "composition": ["master", "release"], "artist": ["master", "release"], "genre": ["master", "release"],
    "style": ["master", "release"],
}


def pages_for(responses: DataFrame, tables) -> DataFrame:
    """Only the responses whose page kind feeds one of ``tables`` (filtered before parsing)."""
    kinds = sorted({k for t in tables for k in SOURCE_KINDS[t]})
    return responses.filter(F.col("kind").isin(kinds))


def load_table_query(table: str):
    """A (spark, base_dir) job returning one catalog table after loading the stored responses."""

    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        stored = stored_tables(spark, base_dir)[table]
        pages = accepted_pages(pages_for(scan_responses(spark, base_dir), [table]), stage=True)
        return loaded_table(table, stored, pages)

    run.__name__ = f"load_{table}_query"
    run.__doc__ = f"The {table} table after loading the stored responses insert-if-absent."
    return run


load_masters_query = load_table_query("master")
load_releases_query = load_table_query("release")
load_tracks_query = load_table_query("composition")
load_artists_query = load_table_query("artist")
load_genres_query = load_table_query("genre")
load_styles_query = load_table_query("style")
load_roles_query = load_table_query("role")
load_master_versions_query = load_table_query("master_release")
load_master_genres_query = load_table_query("master_genre")
load_master_styles_query = load_table_query("master_style")
load_master_tracks_query = load_table_query("master_composition")
load_release_genres_query = load_table_query("release_genre")
load_release_styles_query = load_table_query("release_style")
load_release_tracks_query = load_table_query("release_composition")
load_credits_query = load_table_query("credit")


def rejected_pages_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail pages extraction cannot use, with the first reason (they add no catalog rows).

    They are written to a quarantine table of this run, which is what comes back.
    """
    rejected = X.rejected(X.detail_pages(X.parse_pages(scan_responses(spark, base_dir))))
    return Materializer(spark, "quarantine")(rejected)


def page_raw_fields_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every processable page parsed once into raw strings and arrays."""
    return X.parse_pages(scan_responses(spark, base_dir))


# Conflicts between stored rows and the pages that insert-if-absent ignores.

_ENTITIES = {"master": "id_master", "release": "id_release", "composition": "id_composition", "artist": "id_artist"}


def _as_text(c):
    return c.cast("string")


def load_conflicts(stored: dict[str, DataFrame | None], acc: DataFrame) -> DataFrame:
    """Per entity table, key and column: where the winning page row differs from the stored row."""
    parts = []
    for table, key in _ENTITIES.items():
        schema, keys, _ = schemas.CATALOG[table]
        columns = [f.name for f in schema.fields]
        winners = new_entity_rows(None, X.INCOMING[table](acc), keys, columns)
        s = stored[table]
        values = [c for c in columns if c != key]
        j = s.select(*[F.col(c).alias(f"s_{c}") if c != key else F.col(c) for c in columns]).join(
            winners.select(*[F.col(c).alias(f"i_{c}") if c != key else F.col(c) for c in columns]), key
        )
        diffs = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    _as_text(F.col(f"s_{c}")).alias("stored_value"),
                    _as_text(F.col(f"i_{c}")).alias("incoming_value"),
                    (~F.col(f"s_{c}").eqNullSafe(F.col(f"i_{c}"))).alias("differs"),
                )
                for c in values
            ]
        )
        parts.append(
            j.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("entity_key"), F.explode(diffs).alias("d"))
            .filter("d.differs")
            .select("table_name", "entity_key", "d.column_name", "d.stored_value", "d.incoming_value")
        )
    return reduce(DataFrame.unionByName, parts)


def load_conflicts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    stored = stored_tables(spark, base_dir)
    keep = Materializer(spark, "conflicts")
    pages = keep(X.parse_pages(pages_for(scan_responses(spark, base_dir), list(_ENTITIES)), dedupe=False))
    return load_conflicts(stored, X.accepted(X.detail_pages(pages)))


# The persistent catalog with committed load batches.

COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("rows_added", T.LongType())]
)


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


SUPERSEDED = "_superseded"
SUPERSEDED_SCHEMA = T.StructType([T.StructField("superseded", T.StringType()), T.StructField("batch", T.StringType())])


def _commit_ids(spark: SparkSession, catalog_dir: str) -> list[str]:
    schema = T.StructType(COMMIT_SCHEMA.fields + [T.StructField("batch", T.StringType())])
    commits = _read_or_none(spark, f"{catalog_dir}/{COMMITS}", schema)
    if commits is None:
        return []
    return sorted(r.batch for r in commits.select("batch").distinct().collect())


def committed_batches(spark: SparkSession, catalog_dir: str) -> list[str]:
    """Ids of the live load batches: committed, and not replaced by a committed compaction.

    The lists are small (one entry per batch), so they are collected.
    """
    ids = _commit_ids(spark, catalog_dir)
    if not ids:
        return []
    sup = _read_or_none(spark, f"{catalog_dir}/{SUPERSEDED}", SUPERSEDED_SCHEMA)
    gone = set()
    if sup is not None:
        gone = {r.superseded for r in sup.filter(F.col("batch").isin(ids)).select("superseded").distinct().collect()}
    return [b for b in ids if b not in gone]


def catalog_table(
    spark: SparkSession, catalog_dir: str, table: str, stored: DataFrame | None, batches: list[str] | None = None
) -> DataFrame | None:
    """A catalog table as committed: stored rows plus rows added by committed batches."""
    if batches is None:
        batches = committed_batches(spark, catalog_dir)
    schema = schemas.CATALOG[table][0]
    added = None
    if batches:
        full = T.StructType(schema.fields + [T.StructField("batch", T.StringType())])
        added = _read_or_none(spark, f"{catalog_dir}/{table}", full)
        if added is not None:
            added = added.filter(F.col("batch").isin(batches)).drop("batch")
    if stored is None:
        return added
    return stored if added is None else stored.unionByName(added)


def load_batch(
    spark: SparkSession,
    responses: DataFrame,
    stored: dict[str, DataFrame | None],
    catalog_dir: str,
    batch_id: str,
    tables: list[str] | None = None,
    on_added=None,
    parallel_tables: int = 8,
    pages_dir: str | None = None,
) -> DataFrame:
    """Load one batch of responses into the catalog; returns (table_name, rows_added).

    Every table's new rows are computed against the catalog as committed before
    this batch, written under ``batch=<batch_id>``, and made visible by one commit
    record written last. Replaying a committed batch id writes nothing and returns
    its recorded counts; replaying an uncommitted one overwrites its partial output.
    ``on_added(table, rows, batch_id)`` may write derived outputs before the commit.
    Parsed pages are kept under ``pages_dir``, by default within the catalog folder;
    loads that share it parse each page once between them.
    """
    tables = tables or schemas.CATALOG_TABLES
    commit_path = f"{catalog_dir}/{COMMITS}/batch={batch_id}"
    batches = committed_batches(spark, catalog_dir)
    if batch_id not in _commit_ids(spark, catalog_dir):
        pages = PageStore(spark, pages_dir or f"{catalog_dir}/_pages").pages(pages_for(responses, tables))
        details = X.detail_pages(pages)
        # every fetch's action (process, drop or retry), so the next crawl can pick up the retries
        from cratedig.operators.crawl import triage_responses

        days = fetch_days(responses)  # only their part of the history can hold the same fetches
        for folder, rows in (("_triage", triage_responses(responses)), ("_rejected", X.rejected(details).dropDuplicates(FETCH))):
            seen = _committed_side(spark, catalog_dir, folder, SIDE_TABLES[folder], batches, days)
            if seen is not None:
                rows = rows.join(seen.select(*FETCH), FETCH, "left_anti")
            _write_side(rows, f"{catalog_dir}/{folder}/batch={batch_id}")
        acc = X.accepted(details)

        def write_table(table: str) -> tuple[str, int]:
            parts = [stored.get(table), catalog_table(spark, catalog_dir, table, None, batches)]
            current = [part for part in parts if part is not None] or None
            out = f"{catalog_dir}/{table}/batch={batch_id}"
            new_rows(table, current, acc).write.mode("overwrite").parquet(out)
            added = spark.read.schema(schemas.CATALOG[table][0]).parquet(out)
            if on_added is not None:
                on_added(table, added, batch_id)
            return table, added.count()

        # The tables depend only on the committed catalog and this batch's pages, so
        # their jobs are submitted together and share the cluster.
        with ThreadPoolExecutor(max_workers=min(len(tables), parallel_tables)) as pool:
            counts = list(pool.map(write_table, tables))
        spark.createDataFrame(counts, COMMIT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(commit_path)
    return spark.read.schema(COMMIT_SCHEMA).parquet(commit_path)


def rows_added(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Rows added per table over all committed batches of a catalog folder."""
    schema = T.StructType(COMMIT_SCHEMA.fields + [T.StructField("batch", T.StringType())])
    commits = _read_or_none(spark, f"{catalog_dir}/{COMMITS}", schema)
    if commits is None:
        return spark.createDataFrame([(t, 0) for t in schemas.CATALOG_TABLES], COMMIT_SCHEMA)
    return commits.groupBy("table_name").agg(F.sum("rows_added").cast("bigint").alias("rows_added"))


def rejected_table(spark: SparkSession, catalog_dir: str) -> DataFrame | None:
    """Quarantined pages of committed batches, each rejected fetch once."""
    return _committed_side(spark, catalog_dir, "_rejected", SIDE_TABLES["_rejected"], committed_batches(spark, catalog_dir))


def load_catalog(spark: SparkSession, base_dir: str, catalog_dir: str, batch_id: str | None = None, pages_dir: str | None = None) -> DataFrame:
    """Batch job: load the stored responses under ``base_dir`` into the catalog at ``catalog_dir``."""
    stored = stored_tables(spark, base_dir)
    return load_batch(spark, scan_responses(spark, base_dir), stored, catalog_dir, batch_id or uuid.uuid4().hex, pages_dir=pages_dir)


def load_catalog_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows added per table by one load of the stored responses into a fresh catalog folder."""
    return load_catalog(spark, base_dir, new_work_dir(spark, "catalog"))


def load_quarantine_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine table of a catalog that took the stored responses in two successive loads.

    URLs are dealt to the loads by hash. A fetch rejected in several loads is kept once.
    """
    catalog_dir = new_work_dir(spark, "catalog")
    stored = stored_tables(spark, base_dir)
    responses = scan_responses(spark, base_dir)
    half = F.pmod(F.xxhash64("url"), F.lit(2))
    for part in range(2):
        load_batch(spark, responses.filter(half == part), stored, catalog_dir, f"part-{part}")
    return rejected_table(spark, catalog_dir)


# Side tables kept per batch next to the catalog tables: (folder, schema).
TRIAGE_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("action", T.StringType()),
    ]
)


def _committed_side(spark, catalog_dir, folder, schema, batches, days: list[str] | None = None) -> DataFrame | None:
    """A side table's rows of ``batches``; with ``days``, only what was fetched then is read."""
    if not batches:
        return None
    full = T.StructType([*schema.fields, T.StructField("batch", T.StringType()), T.StructField(DAY, T.StringType())])
    df = _read_or_none(spark, f"{catalog_dir}/{folder}", full)
    if df is None:
        return None
    df = df.filter(F.col("batch").isin(batches))
    return (df if days is None else df.filter(F.col(DAY).isin(days))).drop("batch", DAY)


def _write_side(rows: DataFrame, path: str) -> None:
    """Writes a side table's rows; those about fetches are filed by day."""
    if "fetched_at" in rows.columns:
        rows.withColumn(DAY, fetch_day()).write.mode("overwrite").partitionBy(DAY).parquet(path)
    else:
        rows.write.mode("overwrite").parquet(path)


def triage_table(spark: SparkSession, catalog_dir: str) -> DataFrame | None:
    """The action (process, drop, retry) of every fetch seen by the committed batches, once each."""
    return _committed_side(spark, catalog_dir, "_triage", TRIAGE_SCHEMA, committed_batches(spark, catalog_dir))


SIDE_TABLES = {
    "_triage": TRIAGE_SCHEMA,
    "_rejected": T.StructType(
        [
            T.StructField("url", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("kind", T.StringType()),
            T.StructField("reason", T.StringType()),
        ]
    ),
    "_decades": T.StructType([T.StructField("decade", T.StringType()), T.StructField("count", T.LongType())]),
}


def compact_catalog(spark: SparkSession, catalog_dir: str, compaction_id: str | None = None) -> list[str]:
    """Rewrite every live batch of each catalog and side table into one new batch.

    The new batch's rows are the union of the live batches' rows; a list of the
    batches it replaces is written next, and its commit record (adding 0 rows)
    last. Until that commit exists readers keep using the old batches, so a crash
    at any point leaves the catalog as it was. Old folders are left in place for
    the operator to remove. Returns the replaced batch ids.
    """
    live = committed_batches(spark, catalog_dir)
    if len(live) < 2:
        return []
    cid = compaction_id or f"compact-{uuid.uuid4().hex}"
    for table in schemas.CATALOG_TABLES:
        rows = catalog_table(spark, catalog_dir, table, None, live)
        if rows is not None:
            rows.write.mode("overwrite").parquet(f"{catalog_dir}/{table}/batch={cid}")
    for folder, schema in SIDE_TABLES.items():
        side = _committed_side(spark, catalog_dir, folder, schema, live)
        if side is not None:
            _write_side(side, f"{catalog_dir}/{folder}/batch={cid}")
    spark.createDataFrame([(b,) for b in live], "superseded string").coalesce(1).write.mode("overwrite").parquet(
        f"{catalog_dir}/{SUPERSEDED}/batch={cid}"
    )
    spark.createDataFrame([(t, 0) for t in schemas.CATALOG_TABLES], COMMIT_SCHEMA).coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{catalog_dir}/{COMMITS}/batch={cid}")
    return live


class LoadedCatalog:
    """The catalog after loads, under the stored table names (``masters``, ``credits`` ...).

    Each table is the stored rows plus the rows of the committed load batches in
    ``catalog_dir``, so every report and analytics job runs on it unchanged.
    """

    _NAMES = {stored: table for table, (_s, _k, stored) in schemas.CATALOG.items() if stored}

    def __init__(self, spark: SparkSession, base_dir: str, catalog_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.catalog_dir = catalog_dir
        self._batches = committed_batches(spark, catalog_dir)

    def __getattr__(self, name: str) -> DataFrame:
        if name == "responses":
            return scan_responses(self.spark, self.base_dir)
        if name not in self._NAMES:
            raise AttributeError(name)
        stored = scan_catalog(self.spark, self.base_dir, name)
        return catalog_table(self.spark, self.catalog_dir, self._NAMES[name], stored, self._batches)


def export_catalog(
    spark: SparkSession, base_dir: str, catalog_dir: str, out_dir: str, include_responses: bool = False
) -> list[str]:
    """Write the loaded catalog as a full snapshot in the stored-table layout.

    Each stored table becomes ``<out_dir>/<name>.parquet`` (stored rows plus the
    committed batches), so every job here, and the next load, can read the snapshot
    as its input folder. Returns the table names written.
    """
    loaded = LoadedCatalog(spark, base_dir, catalog_dir)
    written = []
    for name in LoadedCatalog._NAMES:
        getattr(loaded, name).write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}.parquet")
        written.append(name)
    if include_responses:
        scan_responses(spark, base_dir).write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/responses.parquet")
        written.append("responses")
    return written


def snapshot_catalog(spark: SparkSession, base_dir: str, catalog_dir: str, out_dir: str) -> DataFrame:
    """Write all fifteen catalog tables in full to ``<out_dir>/<table>``; returns each one's rows and different rows.

    A table holds its stored rows, repeats included, plus those of the committed load batches. One that has neither is
    written empty, with its declared columns.
    """
    batches = committed_batches(spark, catalog_dir)
    stored = stored_tables(spark, base_dir)
    sizes = []
    for table, (schema, _keys, _stored) in schemas.CATALOG.items():
        rows = catalog_table(spark, catalog_dir, table, stored[table], batches)
        if rows is None:
            rows = spark.createDataFrame([], schema)
        path = f"{out_dir.rstrip('/')}/{table}"
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("errorifexists").parquet(path)
        different = spark.read.schema(schema).parquet(path).groupBy(*schema.names).agg(F.count(F.lit(1)).alias("repeats"))
        total = F.coalesce(F.sum("repeats"), F.lit(0)).cast("bigint")
        sizes.append(different.agg(total.alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, sizes)


def export_catalog_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the stored responses, write the whole catalog as a snapshot, and report its tables' sizes."""
    catalog_dir = new_work_dir(spark, "catalog")
    load_catalog(spark, base_dir, catalog_dir)
    return snapshot_catalog(spark, base_dir, catalog_dir, new_work_dir(spark, "snapshot"))


def entity_history(acc: DataFrame) -> DataFrame:
    """Periods in which a master's or release's artist, name, year and rating stayed the same, from fetch to fetch.

    ``acc`` holds accepted pages. Of an entity's fetches at one time, that of the smallest ``final_url``, then ``url``,
    counts. Values that come back after a change begin a new period; the last period has no end.
    """
    # the row functions pass final_url through, so both parts of the order can travel in it
    ordered = acc.withColumn("final_url", F.struct("final_url", "url"))
    values = ["id_artist", "name", "year", "rating"]
    rows = reduce(
        DataFrame.unionByName,
        [
            X.INCOMING[kind](ordered).select(F.lit(kind).alias("kind"), F.col(f"id_{kind}").alias("id"), "fetched_at", "final_url", F.struct(*values).alias("v"))
            for kind in ("master", "release")
        ],
    )
    entity = ["kind", "id"]
    fetches = rows.groupBy(*entity, "fetched_at").agg(F.min_by("v", "final_url").alias("v"))
    in_time = Window.partitionBy(*entity).orderBy("fetched_at")
    changed = (~F.col("v").eqNullSafe(F.lag("v").over(in_time))).cast("int")
    numbered = fetches.withColumn("changed", changed).withColumn("period", F.sum("changed").over(in_time))
    periods = numbered.groupBy(*entity, "period").agg(
        F.min("fetched_at").alias("valid_from"), F.min_by("v", "fetched_at").alias("v"), F.count(F.lit(1)).alias("fetches")
    )
    ends = F.lead("valid_from").over(Window.partitionBy(*entity).orderBy("period"))
    return periods.select(*entity, "valid_from", ends.alias("valid_to"), "v.*", "fetches")


def entity_history_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the stored pages' masters and releases changed over time."""
    return entity_history(accepted_pages(pages_for(scan_responses(spark, base_dir), ["master", "release"]), stage=True))
