"""Merged ids, works, artist distances, refreshed catalogs and database dumps, against plain versions and hand-made rows."""

from collections import defaultdict, deque
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import chain
from types import SimpleNamespace

from cratedig import schemas
from cratedig.functions.text import _title_key
from cratedig.operators import load, refresh
from cratedig.plans import identity
from cratedig.sources import dump
from cratedig.sources.catalog import STORED, Catalog

T0 = datetime(2026, 5, 1)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, STORED[name])


def made_catalog(spark, **tables):
    return SimpleNamespace(spark=spark, **{n: frame(spark, n, tables.get(n, [])) for n in STORED})


def fetched(url, final, hours, kind="master", status=200):
    return (f"x/{kind}/{url}", final and f"x/{kind}/{final}", kind, status, None, T0 + timedelta(hours=hours))


def test_merged_ids_are_folded_in_all_tables(spark, tmp_path):
    catalog = made_catalog(
        spark,
        responses=[
            fetched(1, 2, 0), fetched(2, 3, 0), fetched(3, 3, 0),  # a chain; 3 has no stored row
            fetched(5, 6, 0), fetched(6, 5, 0), fetched(7, 5, 0),  # a loop and a way into it
            fetched(8, 9, 0), fetched(8, 8, 1),  # came back
            fetched(10, 11, 0), fetched(10, 12, 0), fetched(10, "n", 3), fetched(10, 13, 4, status=500),
            fetched(1, 4, 0, "release"), fetched(4, 4, 0, "release"), fetched(99, 98, 0, "release"),
        ],
        masters=[(2, 7, "two", 1990, None), (1, 7, "one", None, Decimal("4.00")), (5, 1, "five", 1, None), (11, 1, "own", 2, None), (10, 1, "gone", 3, None)],
        releases=[(1, 7, "a", 1990, None), (4, 7, "b", 1991, None), (9, 0, None, None, None)],
        master_genres=[(1, "Rock"), (2, "Rock"), (3, "Rock"), (3, "Pop"), (7, "Pop"), (7, "Pop")],
        master_versions=[(1, 1), (3, 4), (2, 9)],
        credits=[(5, 1, "Bass"), (5, 4, "Bass"), (6, 1, "Drums")],
    )
    got = {(r.kind, r.id): tuple(r)[2:] for r in identity.merge_redirects(catalog, str(tmp_path)).collect()}
    assert got == {
        ("master", 3): ([1, 2], 7, "one", None, Decimal("4.00"), 4),
        ("master", 11): ([10], 1, "own", 2, None, 0),
        ("release", 4): ([1], 7, "b", 1991, None, 3),
    }

    def written(name):
        return sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / f"{name}.parquet")).collect())

    assert [r[0] for r in written("masters")] == [3, 5, 11]
    assert written("master_genres") == [(3, "Pop"), (3, "Rock"), (7, "Pop")]
    assert written("master_versions") == [(3, 4), (3, 9)]
    assert written("credits") == [(5, 4, "Bass"), (6, 4, "Drums")]


def smallest_reachable(nodes, links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    root = {}
    for node in sorted(nodes):
        if node not in root:
            root[node], open_ = node, [node]
            while open_:
                for x in near[open_.pop()] - root.keys():
                    root[x] = node
                    open_.append(x)
    return root


def test_works_equal_a_plain_search(spark, sf0001):
    catalog = Catalog(spark, sf0001)
    releases, versions = catalog.releases.collect(), catalog.master_versions.collect()
    stored = {r.id_release for r in releases}
    groups = defaultdict(list)
    for r in releases:
        if r.id_artist and r.name is not None and _title_key(r.name):
            groups[r.id_artist, _title_key(r.name)].append(r.id_release)
    for v in versions:
        if v.id_release in stored:
            groups[v.id_master].append(v.id_release)
    root = smallest_reachable(stored, [(g[0], x) for g in groups.values() for x in g[1:]])
    got = {r.id_release: r for r in identity.group_editions(catalog.releases, catalog.master_versions).collect()}
    assert {i: r.work for i, r in got.items()} == root
    sizes = defaultdict(int)
    for r in root.values():
        sizes[r] += 1
    assert all(r.editions == sizes[r.work] for r in got.values()) and max(sizes.values()) > 1


def test_titles_join_editions_whatever_their_accents(spark):
    rows = [(1, 5, "Café", None, None), (2, 5, " CAFÉ", None, None), (3, 0, "x", None, None), (4, 0, "x", None, None), (5, 5, " ", None, None), (6, 5, " ", None, None)]
    got = identity.group_editions(frame(spark, "releases", rows), frame(spark, "master_versions", [(8, 3), (8, 2), (8, 77), (8, 3)])).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]


def test_artist_distances_equal_a_plain_search(spark, sf0001):
    catalog = Catalog(spark, sf0001)
    on, by = defaultdict(set), defaultdict(set)
    for r in chain(catalog.credits.collect(), catalog.releases.collect()):
        if r.id_artist:
            on[r.id_release].add(r.id_artist)
            by[r.id_artist].add(r.id_release)
    got = {r.id_artist: r for r in identity.artist_distances(catalog.credits, catalog.releases, catalog.artists).collect()}
    start = next(i for i, r in got.items() if r.distance == 0)
    far, queue = {start: 0}, deque([start])
    while queue:
        a = queue.popleft()
        for b in {b for r in by[a] for b in on[r]} - far.keys():
            far[b] = far[a] + 1
            queue.append(b)
    assert {i: r.distance for i, r in got.items()} == far and len(far) > 1
    for i, r in got.items():
        nearer = [b for x in by[i] for b in on[x] if far[b] == far[i] - 1]
        assert r.via == (min(nearer) if nearer else None)
    names = {a.id_artist: a.name for a in catalog.artists.collect()}
    assert all(r.name == names.get(i) for i, r in got.items())


def test_artist_without_releases_or_credits(spark):
    none = [frame(spark, n, []) for n in ("credits", "releases", "artists")]
    assert identity.artist_distances(*none).collect() == []
    assert [tuple(r) for r in identity.artist_distances(*none, id_artist=3).collect()] == [(3, None, 0, None)]


def test_refresh_takes_newest_pages_and_settles(spark, sf0001, tmp_path):
    from cratedig.operators import extract as X
    from cratedig.sources.catalog import scan_responses

    responses, stored = scan_responses(spark, sf0001), load.stored_tables(spark, sf0001)
    first = {r.table_name: tuple(r)[1:] for r in refresh.refresh_catalog(spark, responses, stored, str(tmp_path / "a")).collect()}
    assert set(first) == set(schemas.CATALOG) and first["master"][1] > 0 and first["release"][2] == 0
    after = {t: spark.read.schema(s).parquet(str(tmp_path / "a" / t)) for t, (s, _, _) in schemas.CATALOG.items()}

    acc = load.accepted_pages(responses, stage=True)
    newest = {}
    for p in acc.collect():
        key, age = (p.kind, p.page_id), (T0 - p.fetched_at, p.final_url, p.url)
        if key not in newest or age < newest[key]:
            newest[key] = age
    for table in refresh.PAGE_TABLES:
        kind = refresh.PAGE_TABLES[table][3:]
        new = defaultdict(set)
        wanted = acc.where(acc.kind == kind)
        marked = wanted.withColumn("final_url", X.F.struct("final_url", "url"))
        if table in ("master", "release"):
            for r in X.INCOMING[table](marked).collect():
                if newest[kind, r[0]] == (T0 - r.fetched_at, *r.final_url):
                    new[r[0]].add(tuple(r)[:5])
            old = {tuple(r) for r in stored[table].collect()}
            want = {r for r in old if r[0] not in new} | set(chain(*new.values()))
            assert {tuple(r) for r in after[table].collect()} == want
            ids = {r[0] for r in old}
            assert first[table] == (len(new.keys() - ids), len([i for i in new.keys() & ids if not new[i] <= old]), 0)
    for table in ("composition", "artist"):
        loaded = load.loaded_table(table, stored[table], acc)
        assert {tuple(r) for r in after[table].collect()} == {tuple(r) for r in loaded.collect()}
    again = refresh.refresh_catalog(spark, responses, after, str(tmp_path / "b")).collect()
    assert {tuple(r)[1:] for r in again} == {(0, 0, 0)}


def test_dump_returns_every_text(spark, tmp_path):
    # made-up names with everything the dump's form has to escape
    names = ["", None, "NULL", "None", "\\N", "\\", "\\\\", "a\tb", "line\nfeed", "\n\n\\\n", "end\\", "\r\n", " x ", "\x01m\x01", "'q\"", "é", "y" * 5000 + "\n" * 300]
    rows = [(i, n) for i, n in enumerate(names * 20)]
    dump.write_dump(spark.createDataFrame(rows, schemas.ARTIST).coalesce(1), str(tmp_path), "artist")
    dump.write_dump(spark.createDataFrame([(n,) for n in names], schemas.NAME_ONLY), str(tmp_path), "role")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "1000"):  # whole files, and blocks that end within texts
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = dump.read_dump(spark, str(tmp_path), "artist")
            assert got.schema == schemas.ARTIST and sorted(map(tuple, got.collect())) == rows
            assert sorted(map(str, (r.name for r in dump.read_dump(spark, str(tmp_path), "role").collect()))) == sorted(map(str, names))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_import_keeps_types_and_describes_columns(spark, tmp_path):
    made = {"master": [(1, 2, "a", None, Decimal("4.50")), (1, 2, "a", None, Decimal("4.50")), (2, 0, None, 1990, None)]}
    for table, (schema, _, _) in schemas.CATALOG.items():
        dump.write_dump(spark.createDataFrame(made.get(table, []), schema), str(tmp_path / "dump"), table)
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in dump.import_database(spark, str(tmp_path / "dump"), str(tmp_path / "out")).collect()}
    assert len(found) == sum(len(s.fields) for s, _, _ in schemas.CATALOG.values())
    assert found["master", "rating"] == ("decimal(3,2)", 3, 1, 1) and found["master", "name"] == ("string", 3, 1, 1)
    assert found["master", "year"] == ("int", 3, 2, 1) and found["credit", "id_artist"] == ("bigint", 0, 0, 0)
    assert sorted(map(str, spark.read.parquet(str(tmp_path / "out" / "master")).collect())) == sorted(map(str, spark.createDataFrame(made["master"], schemas.MASTER).collect()))
