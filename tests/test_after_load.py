"""Jobs over a loaded catalog: quarantine, snapshot, reports, entity history, the next crawl's plan, cluster profiles."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cratedig import schemas
from cratedig.operators import crawl, load
from cratedig.plans import reports

MAY = [datetime(2026, 5, day) for day in range(1, 9)]


def test_quarantine_of_two_loads_equals_rejected_pages(spark, sf0001):
    kept = load.load_quarantine_query(spark, sf0001).collect()
    assert len(kept) == len({(r.url, r.fetched_at) for r in kept})
    assert {tuple(r) for r in kept} == {tuple(r) for r in load.rejected_pages_query(spark, sf0001).collect()}


def test_snapshot_holds_stored_and_added_rows(spark, sf0001, tmp_path):
    added = {r.table_name: r.rows_added for r in load.load_catalog(spark, sf0001, str(tmp_path / "catalog")).collect()}
    sizes = load.snapshot_catalog(spark, sf0001, str(tmp_path / "catalog"), str(tmp_path / "out")).collect()
    assert {r.table_name for r in sizes} == set(schemas.CATALOG)
    stored = load.stored_tables(spark, sf0001)
    for r in sizes:
        rows = [tuple(x) for x in spark.read.parquet(str(tmp_path / "out" / r.table_name)).collect()]
        before = stored[r.table_name].count() if stored[r.table_name] is not None else 0
        assert (r.rows, r.distinct_rows) == (len(rows), len(set(rows))) == (before + added[r.table_name], r.distinct_rows)


def test_empty_catalog_gives_fifteen_empty_tables(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(load, "stored_tables", lambda *_: dict.fromkeys(schemas.CATALOG))
    sizes = load.snapshot_catalog(spark, sf0001, str(tmp_path / "none"), str(tmp_path / "out")).collect()
    assert [(r.rows, r.distinct_rows) for r in sizes] == [(0, 0)] * 15
    assert spark.read.parquet(str(tmp_path / "out" / "master")).schema == schemas.MASTER


def test_reports_cover_loaded_rows(spark, sf0001):
    rows = reports.reports_after_load(spark, sf0001).collect()
    assert {r.report for r in rows} == set(reports.REPORTS)
    masters = Counter(None if r.year is None else f"{r.year // 10 * 10}s" for r in load.load_masters_query(spark, sf0001).collect())
    assert {r.label: int(r.value) for r in rows if r.report == "decade_distribution"} == masters
    assert sum(r.value for r in rows if r.report == "script_counts") == load.load_tracks_query(spark, sf0001).count()


def test_history_has_a_period_per_run_of_equal_values(spark):
    def page(day, rating, url="u", kind="release", final_url="/release/5"):
        return (kind, 5, 7, "Ana - Leto" if kind == "release" else "Ana - Leto at shop", "1984", rating, MAY[day], final_url, url)

    pages = [page(4, "3.00"), page(0, "3.00"), page(1, "3.00"), page(1, "3.00"), page(2, "4.00"), page(3, None), page(5, None)]
    pages += [page(2, "1.00", url="v"), page(2, "2.00", final_url="/z/release/5"), page(6, None), page(0, "5.00", kind="master")]
    acc = spark.createDataFrame(
        pages,
        "kind string, page_id long, page_artist long, title string, year_text string, rating_text string, "
        "fetched_at timestamp, final_url string, url string",
    )
    rows = sorted(load.entity_history(acc).collect(), key=lambda r: (r.kind, r.valid_from))
    assert [(r.kind, r.valid_from, r.valid_to, r.rating, r.fetches) for r in rows] == [
        ("master", MAY[0], None, Decimal("5.00"), 1),
        ("release", MAY[0], MAY[2], Decimal("3.00"), 2),
        ("release", MAY[2], MAY[3], Decimal("4.00"), 1),
        ("release", MAY[3], MAY[4], None, 1),
        ("release", MAY[4], MAY[5], Decimal("3.00"), 1),
        ("release", MAY[5], None, None, 2),
    ]
    assert {(r.id, r.id_artist, r.name, r.year) for r in rows} == {(5, 7, "Leto", 1984)}


def test_plan_lists_urls_without_an_answer(spark):
    site = crawl.BASE_URL
    cards = '<div class="cards">' + "".join(f'<div class="card"><h4><a href="/x/{c}">c</a></h4></div>' for c in ("release/1", "release/2", "master/3")) + "</div>"
    listing = cards + '<a class="pagination_next" href="/search/?page=2">n</a>'
    rows = [
        (f"{site}/search/?page=1", None, "listing", 200, listing, MAY[0]),
        (f"{site}/search/?page=1", None, "listing", 200, listing, MAY[0]),
        (f"{site}/search/?page=9", None, "listing", 200, cards, MAY[0]),
        (f"{site}/x/release/1", None, "release", 429, None, MAY[0]),
        (f"{site}/x/release/1", None, "release", 429, None, MAY[0]),
        (f"{site}/x/release/1", None, "release", 500, None, MAY[1]),
        (f"{site}/x/release/2", None, "release", 503, None, MAY[0]),
        (f"{site}/x/release/2", None, "release", 404, None, MAY[1]),
        (f"{site}/x/master/8", None, "master", 502, None, MAY[1]),
    ]
    masters = spark.createDataFrame([(1, 0, None, None, None), (8, 0, None, None, None)], schemas.MASTER)
    releases = spark.createDataFrame([(1, 0, None, None, None), (3, 0, None, None, None)], schemas.RELEASE)
    plan = crawl.crawl_plan(spark.createDataFrame(rows, schemas.RESPONSES), masters, releases)
    assert {tuple(r) for r in plan.collect()} == {
        (f"{site}/search/?page=2", "listing", 0, 1, False),
        (f"{site}/x/release/1", "release", 2, 2, True),
        (f"{site}/x/master/3", "master", 0, 2, False),
        (f"{site}/x/master/8", "master", 1, 0, True),
    }
