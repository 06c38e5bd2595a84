"""Streaming jobs equal their batch counterparts, also across a stop and restart."""

import os
import shutil
import uuid

import pytest

import oracle
from cratedig import schemas
from cratedig.operators import load as LD
from cratedig.plans import reports as R
from cratedig.sources.catalog import scan_catalog, scan_responses, stream_responses
from cratedig.streaming import catalog_stream as CS
from cratedig.streaming import monitors as M


@pytest.fixture(scope="module")
def split_input(spark, sf001, tmp_path_factory):
    """The sf0.01 responses written as several files, to stream in more than one micro-batch."""
    src = str(tmp_path_factory.mktemp("split") / "responses.parquet")
    scan_responses(spark, sf001).repartition(4).write.parquet(src)
    return src, sorted(f for f in os.listdir(src) if f.endswith(".parquet"))


def _stage(files_dir, names, target):
    os.makedirs(target, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(files_dir, n), os.path.join(target, n))


def _counts(df):
    return {r.table_name: r.rows_added for r in df.collect()}


def test_stream_equals_batch_after_restart(spark, sf001, split_input, tmp_path):
    files_dir, names = split_input
    in_dir = str(tmp_path / "in")
    responses_dir = os.path.join(in_dir, "responses.parquet")
    work = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"stream-test-{uuid.uuid4().hex[:8]}")
    stored = LD.stored_tables(spark, sf001)

    def run():
        q = CS.stream_catalog(stream_responses(spark, in_dir, 1), stored, f"{work}/catalog", f"{work}/ckpt")
        q.awaitTermination()

    _stage(files_dir, names[:2], responses_dir)
    run()
    _stage(files_dir, names[2:], responses_dir)
    run()
    run()  # nothing new: nothing changes
    streamed = _counts(LD.rows_added(spark, f"{work}/catalog"))
    batch = _counts(LD.load_catalog(spark, sf001, f"{work}-batch"))
    assert set(streamed) == set(batch)
    for table, (_schema, keys, _stored) in schemas.CATALOG.items():
        s = LD.catalog_table(spark, f"{work}/catalog", table, None)
        b = LD.catalog_table(spark, f"{work}-batch", table, None)
        cols = keys or s.columns
        assert s.select(*cols).exceptAll(b.select(*cols)).count() == 0, table
        assert b.select(*cols).exceptAll(s.select(*cols)).count() == 0, table
        assert streamed[table] == batch[table], table


def test_stream_decades_equal_batch(spark, sf001, split_input, tmp_path):
    files_dir, names = split_input
    in_dir = str(tmp_path / "in")
    _stage(files_dir, names, os.path.join(in_dir, "responses.parquet"))
    work = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"decades-test-{uuid.uuid4().hex[:8]}")
    masters = scan_catalog(spark, sf001, "masters")
    q, report = CS.stream_decade_distribution(spark, stream_responses(spark, in_dir, 1), masters, work)
    q.awaitTermination()
    got = {r.decade: r["count"] for r in report().collect()}
    loaded = LD.load_masters_query(spark, sf001)
    assert sum(got.values()) == loaded.count()
    want = {r.decade: r["count"] for r in R.decade_distribution(loaded).collect()}
    assert set(got) == set(want)


def test_fetch_windows_match_sql_after_restart(spark, sf001, split_input, tmp_path):
    files_dir, names = split_input
    in_dir = str(tmp_path / "in")
    responses_dir = os.path.join(in_dir, "responses.parquet")
    work = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"windows-test-{uuid.uuid4().hex[:8]}")
    _stage(files_dir, names[:1], responses_dir)
    M.start_fetch_windows(stream_responses(spark, in_dir, 1), f"{work}/out", f"{work}/ckpt").awaitTermination()
    _stage(files_dir, names[1:], responses_dir)
    M.start_fetch_windows(stream_responses(spark, in_dir, 1), f"{work}/out", f"{work}/ckpt").awaitTermination()
    oracle.assert_same(M.latest_windows(spark, f"{work}/out"), oracle.duck(sf001), M.FETCH_WINDOWS_SQL)


def test_crash_inside_a_micro_batch_then_restart(spark, sf001, split_input, tmp_path):
    files_dir, names = split_input
    in_dir = str(tmp_path / "in")
    _stage(files_dir, names, os.path.join(in_dir, "responses.parquet"))
    work = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"crash-test-{uuid.uuid4().hex[:8]}")
    stored = LD.stored_tables(spark, sf001)
    state = {"written": 0, "armed": True}

    def fail_once(table, added, batch_id):
        # the second micro-batch dies after some of its tables are written, before its commit
        if state["armed"] and batch_id.endswith("000000000001"):
            state["written"] += 1
            if state["written"] == 3:
                raise RuntimeError("injected failure for the test")

    q = CS.stream_catalog(stream_responses(spark, in_dir, 1), stored, f"{work}/catalog", f"{work}/ckpt", on_added=fail_once)
    with pytest.raises(Exception):
        q.awaitTermination()
    state["armed"] = False
    q = CS.stream_catalog(stream_responses(spark, in_dir, 1), stored, f"{work}/catalog", f"{work}/ckpt")
    q.awaitTermination()
    streamed = _counts(LD.rows_added(spark, f"{work}/catalog"))
    batch = _counts(LD.load_catalog(spark, sf001, f"{work}-batch"))
    assert streamed == batch
    for table, (_schema, keys, _stored) in schemas.CATALOG.items():
        s = LD.catalog_table(spark, f"{work}/catalog", table, None)
        cols = keys or s.columns
        assert s.groupBy(*cols).count().filter("count > 1").count() == 0, table


def test_responses_from_json_lines(spark, sf0001, tmp_path):
    from cratedig.operators import extract as X
    from cratedig.sources.catalog import read_responses, read_responses_stream

    src = scan_responses(spark, sf0001)
    out = str(tmp_path / "responses-json")
    src.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(out)
    back = read_responses(spark, out, "json")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    assert X.parse_pages(back).count() == X.parse_pages(src).count()
    rows = []
    q = (
        read_responses_stream(spark, out, "json", 1)
        .writeStream.foreachBatch(lambda df, _id: rows.append(df.count()))
        .trigger(availableNow=True)
        .option("checkpointLocation", str(tmp_path / "ckpt"))
        .start()
    )
    q.awaitTermination()
    assert sum(rows) == src.count()
    with pytest.raises(ValueError):
        read_responses(spark, out, "csv")


def test_decade_report_survives_compaction(spark, sf001, split_input, tmp_path):
    files_dir, names = split_input
    in_dir = str(tmp_path / "in")
    _stage(files_dir, names, os.path.join(in_dir, "responses.parquet"))
    work = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"decades-compact-{uuid.uuid4().hex[:8]}")
    masters = scan_catalog(spark, sf001, "masters")
    q, report = CS.stream_decade_distribution(spark, stream_responses(spark, in_dir, 1), masters, work)
    q.awaitTermination()
    before = sorted(map(tuple, report().collect()), key=str)
    assert len(LD.compact_catalog(spark, f"{work}/catalog")) >= 2
    assert sorted(map(tuple, report().collect()), key=str) == before
