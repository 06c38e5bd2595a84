"""Insert-if-absent semantics and the committed, replayable catalog load."""

import os
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cratedig import schemas
from cratedig.operators import extract as X
from cratedig.operators import load as LD
from cratedig.sources.catalog import scan_responses


def test_stored_row_wins_then_first_incoming(spark):
    stored = spark.createDataFrame([(7, "Ana")], schemas.ARTIST)
    t = datetime(2026, 3, 1)
    incoming = spark.createDataFrame(
        [(7, "Anna", t, "u1", 0), (8, "Bo", t, "u1", 1), (8, "Bob", t, "u1", 2), (9, "Cy", t.replace(day=2), "u0", 0),
         (9, "Cyd", t.replace(day=3), "a", 0)],
        "id_artist long, name string, fetched_at timestamp, final_url string, pos long",
    )
    new = LD.new_entity_rows(stored, incoming, ["id_artist"], ["id_artist", "name"])
    assert sorted(tuple(r) for r in stored.unionByName(new).collect()) == [(7, "Ana"), (8, "Bo"), (9, "Cy")]


def test_bridge_keeps_stored_repeats_and_adds_distinct(spark):
    stored = spark.createDataFrame([(1, "Rock"), (1, "Rock")], schemas.MASTER_GENRE)
    incoming = spark.createDataFrame([(1, "Rock"), (2, "Pop"), (2, "Pop")], schemas.MASTER_GENRE)
    new = LD.new_bridge_rows(stored, incoming, ["id_master", "genre_name"])
    assert sorted(tuple(r) for r in stored.unionByName(new).collect()) == [(1, "Rock"), (1, "Rock"), (2, "Pop")]


def _fresh(spark, base):
    root = spark.conf.get("spark.checkpoint.dir")
    return os.path.join(root, f"catalog-test-{uuid.uuid4().hex[:8]}")


def _counts(df):
    return {r.table_name: r.rows_added for r in df.collect()}


@pytest.fixture(scope="module")
def first_load(spark, sf001):
    catalog = _fresh(spark, sf001)
    return catalog, _counts(LD.load_catalog(spark, sf001, catalog))


def test_load_matches_per_table_jobs(spark, sf001, first_load):
    catalog, counts = first_load
    assert set(counts) == set(schemas.CATALOG_TABLES)
    stored = LD.stored_tables(spark, sf001)
    acc = LD.accepted_pages(scan_responses(spark, sf001))
    for table in ("master", "artist", "credit", "genre"):
        assert counts[table] == LD.new_rows(table, stored[table], acc).count()
        loaded = LD.catalog_table(spark, catalog, table, stored[table])
        want = LD.loaded_table(table, stored[table], acc)
        assert loaded.exceptAll(want).count() == 0 and want.exceptAll(loaded).count() == 0


def test_second_run_adds_nothing(spark, sf001, first_load):
    catalog, _ = first_load
    assert set(_counts(LD.load_catalog(spark, sf001, catalog)).values()) == {0}


def test_replay_of_committed_batch_writes_nothing(spark, sf001):
    catalog = _fresh(spark, sf001)
    first = _counts(LD.load_catalog(spark, sf001, catalog, batch_id="b1"))
    again = _counts(LD.load_catalog(spark, sf001, catalog, batch_id="b1"))
    assert first == again
    assert LD.catalog_table(spark, catalog, "master", None).count() == first["master"]


def test_crash_before_commit_is_invisible_and_completed_by_rerun(spark, sf001):
    catalog = _fresh(spark, sf001)
    stored = LD.stored_tables(spark, sf001)
    acc = LD.accepted_pages(scan_responses(spark, sf001))
    # a batch that wrote two tables and died before its commit record
    for table in ("master", "release"):
        LD.new_rows(table, stored[table], acc).write.parquet(f"{catalog}/{table}/batch=crashed")
    assert LD.catalog_table(spark, catalog, "master", stored["master"]).count() == stored["master"].count()
    counts = _counts(LD.load_catalog(spark, sf001, catalog))
    assert counts["master"] == LD.new_rows("master", stored["master"], acc).count()
    loaded = LD.catalog_table(spark, catalog, "master", stored["master"])
    assert loaded.groupBy("id_master").count().filter("count > 1").count() == 0


def test_rejected_pages_are_quarantined(spark, sf001, first_load):
    catalog, _ = first_load
    quarantined = LD.rejected_table(spark, catalog)
    direct = X.rejected(X.detail_pages(X.parse_pages(scan_responses(spark, sf001))))
    assert quarantined.drop("batch").exceptAll(direct).count() == 0
    assert direct.count() == quarantined.count()


def test_entity_keys_stay_unique_after_load(spark, sf001):
    for q in (LD.load_masters_query, LD.load_releases_query, LD.load_tracks_query, LD.load_artists_query):
        df = q(spark, sf001)
        key = df.columns[0]
        assert df.groupBy(key).count().filter(F.col("count") > 1).count() == 0


def test_compaction_keeps_the_catalog(spark, sf001):
    catalog = _fresh(spark, sf001)
    stored = LD.stored_tables(spark, sf001)
    responses = scan_responses(spark, sf001)
    halves = responses.randomSplit([0.5, 0.5], seed=3)
    for i, part in enumerate(halves):
        LD.load_batch(spark, part, stored, catalog, f"b{i}")
    before = {t: sorted(map(tuple, LD.catalog_table(spark, catalog, t, None).collect()), key=str) for t in schemas.CATALOG_TABLES}
    rejects = sorted(map(tuple, LD.rejected_table(spark, catalog).drop("batch").collect()), key=str)
    added = _counts(LD.rows_added(spark, catalog))
    replaced = LD.compact_catalog(spark, catalog)
    assert sorted(replaced) == ["b0", "b1"]
    assert len(LD.committed_batches(spark, catalog)) == 1
    after = {t: sorted(map(tuple, LD.catalog_table(spark, catalog, t, None).collect()), key=str) for t in schemas.CATALOG_TABLES}
    assert after == before
    assert sorted(map(tuple, LD.rejected_table(spark, catalog).drop("batch").collect()), key=str) == rejects
    assert _counts(LD.rows_added(spark, catalog)) == added
    # replaying an old batch, or loading everything again, adds nothing
    LD.load_batch(spark, halves[0], stored, catalog, "b0")
    replayed = {t: sorted(map(tuple, LD.catalog_table(spark, catalog, t, None).collect()), key=str) for t in schemas.CATALOG_TABLES}
    assert replayed == before
    assert set(_counts(LD.load_catalog(spark, sf001, catalog)).values()) == {0}
    assert LD.compact_catalog(spark, catalog) != []


def test_reports_over_the_loaded_catalog(spark, sf001, first_load):
    from cratedig.plans import analytics as A
    from cratedig.plans import reports as R

    catalog, _ = first_load
    loaded = LD.LoadedCatalog(spark, sf001, catalog)
    got = sorted(map(tuple, R.decade_distribution(loaded.masters).collect()), key=str)
    want = sorted(map(tuple, R.decade_distribution(LD.load_masters_query(spark, sf001)).collect()), key=str)
    assert got == want
    assert R.REPORTS["genre_count_share"](loaded).count() > 0
    assert A.credits_per_role(loaded.credits).count() == LD.load_credits_query(spark, sf001).select("role_name").distinct().count()


def test_export_is_a_valid_input_folder(spark, sf001, first_load, tmp_path):
    from cratedig.plans import reports as R

    catalog, counts = first_load
    out = str(tmp_path / "snapshot")
    names = LD.export_catalog(spark, sf001, catalog, out, include_responses=True)
    assert len(names) == 12
    want = sorted(map(tuple, R.decade_distribution(LD.LoadedCatalog(spark, sf001, catalog).masters).collect()), key=str)
    assert sorted(map(tuple, R.decade_distribution_query(spark, out).collect()), key=str) == want
    assert LD.load_masters_query(spark, out).count() == LD.load_masters_query(spark, sf001).count()
    # the bridges without a stored table (master tracks) and the dimensions are re-derived from pages
    again = _counts(LD.load_catalog(spark, out, _fresh(spark, out)))
    assert {t: n for t, n in again.items() if schemas.CATALOG[t][2]} == {t: 0 for t in again if schemas.CATALOG[t][2]}


def test_load_records_the_triage(spark, sf001, first_load):
    from cratedig.operators import crawl as C

    catalog, _ = first_load
    triage = LD.triage_table(spark, catalog)
    direct = C.triage_responses(scan_responses(spark, sf001))
    assert triage.exceptAll(direct).count() == 0
    assert triage.select("url", "fetched_at").distinct().count() == direct.count()


def test_a_second_load_parses_no_page(spark, sf0001, tmp_path):
    from cratedig.sources.page_store import PageStore

    pages = str(tmp_path / "pages")
    first = _counts(LD.load_catalog(spark, sf0001, str(tmp_path / "one"), pages_dir=pages))
    files = {p for p in (tmp_path / "pages").rglob("*.parquet")}
    assert _counts(LD.load_catalog(spark, sf0001, str(tmp_path / "two"), pages_dir=pages)) == first
    assert files == {p for p in (tmp_path / "pages").rglob("*.parquet")}
    # pages of a day that is only partly kept are completed
    responses = scan_responses(spark, sf0001)
    store = PageStore(spark, str(tmp_path / "partly"))
    store.pages(responses.where("kind = 'master'"))
    key = ["url", "fetched_at"]
    got = sorted(map(tuple, store.pages(responses).dropDuplicates(key).collect()), key=str)
    assert got == sorted(map(tuple, X.parse_pages(responses).collect()), key=str)


def test_large_batches_leave_a_bucketed_table_in_place(spark, sf0001, tmp_path):
    from cratedig.sources.bucketed import bucket_catalog, open_bucketed

    plain = LD.stored_tables(spark, sf0001)
    bucket_catalog(spark, sf0001, str(tmp_path / "buckets"), 8, "first_")
    bucketed = open_bucketed(spark, str(tmp_path / "buckets"), 8, "again_")
    acc = LD.accepted_pages(scan_responses(spark, sf0001), stage=True)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a batch too large to broadcast
    try:
        for table in ("release", "credit"):
            rows = LD.new_rows(table, bucketed[table], acc)
            plan = rows._jdf.queryExecution().executedPlan().toString().split("\n")
            depth = [len(line) - len(line.lstrip(" :+-*()0123456789")) for line in plan]
            scans = [i for i, line in enumerate(plan) if "Scan parquet" in line and "again_" in line]
            assert scans
            for scan in scans:
                above, at = [], depth[scan]
                for i in range(scan - 1, -1, -1):
                    if depth[i] < at:
                        above.append(plan[i])
                        at = depth[i]
                    if "Join" in plan[i] and depth[i] <= at:
                        break
                assert not any("Exchange" in line for line in above), above
            assert sorted(map(tuple, rows.collect()), key=str) == sorted(map(tuple, LD.new_rows(table, plain[table], acc).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
