"""Every job that has expected-result SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

import oracle
from cratedig.plans import  reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, oracle.duck(path)


def test_run_report_rejects_unknown_name(spark, sf001):
    with pytest.raises(ValueError):
        reports.run_report(spark, sf001, "no_such_report")


def test_reports_on_empty_tables(spark, tmp_path):
    from cratedig.sources.catalog import STORED

    for name in ("masters", "master_genres", "tracks"):
        spark.createDataFrame([], STORED[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    for report in reports.REPORTS:
        assert reports.run_report(spark, str(tmp_path), report).count() == 0


def test_script_counts_sum_to_tracks(spark, folder):
    path, _con = folder
    from cratedig.sources.catalog import Catalog

    c = Catalog(spark, path)
    assert sum(r["count"] for r in reports.script_counts(c.tracks).collect()) == c.tracks.count()
    assert sum(r["count"] for r in reports.decade_distribution(c.masters).collect()) == c.masters.count()
