"""Unicode-folding jobs against plain Python, and the approximate aggregates' error bounds."""

import unicodedata
from collections import defaultdict

from cratedig.plans import analytics as A
from cratedig.sources.catalog import Catalog


def test_cover_titles_brute_force(spark, sf001):
    tracks = Catalog(spark, sf001).tracks
    by_key = defaultdict(lambda: [set(), 0])
    for r in tracks.collect():
        if r.name is None or r.id_artist == 0:
            continue
        key = unicodedata.normalize("NFC", r.name).strip().lower()
        if key:
            by_key[key][0].add(r.id_artist)
            by_key[key][1] += 1
    want = {k: (len(a), n) for k, (a, n) in by_key.items() if len(a) >= 2}
    got = {r.title_key: (r.artists, r.tracks) for r in A.cover_titles(tracks).collect()}
    assert got == want


def test_cover_titles_laws(spark):
    # made-up titles that differ only in case, accent composition and outer spaces
    rows = [("a", 1, "Café", 1), ("b", 2, " CAFÉ ", 1), ("c", 3, None, 1), ("d", 0, "café", 1)]
    tracks = spark.createDataFrame(rows, "id_composition string, id_artist long, name string, length int")
    assert [tuple(r) for r in A.cover_titles(tracks).collect()] == [("café", 2, 2)]


def test_artist_name_variants(spark):
    rows = [(1, "Ćaholi  Šineić"), (2, " caholi sineic"), (3, "Đoka"), (4, "Doka"), (5, None), (6, "Solo")]
    artists = spark.createDataFrame(rows, "id_artist long, name string")
    got = sorted((r.name_key, r.id_artist) for r in A.artist_name_variants(artists).collect())
    assert got == [("caholi sineic", 1), ("caholi sineic", 2)]


def test_length_quantiles_rank_error(spark, sf001):
    tracks = Catalog(spark, sf001).tracks
    values = sorted(r.length for r in tracks.select("length").collect() if r.length is not None)
    n = len(values)
    for r in A.approx_length_quantiles(tracks).collect():
        lo = sum(1 for v in values if v < r.length)
        hi = sum(1 for v in values if v <= r.length)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.q, r.length)


def test_artists_per_genre_error(spark, sf001):
    c = Catalog(spark, sf001)
    pairs = c.master_genres.join(c.masters, "id_master").select("genre_name", "id_artist").collect()
    exact = defaultdict(set)
    for p in pairs:
        exact[p.genre_name].add(p.id_artist)
    got = {r.genre: r.artists for r in A.approx_artists_per_genre(c.masters, c.master_genres).collect()}
    assert set(got) == set(exact)
    for g, ids in exact.items():
        if len(ids) < 100:
            assert got[g] == len(ids)
        else:
            assert abs(got[g] - len(ids)) <= 0.05 * len(ids)


def _pairs_brute(rows, min_releases=2):
    from itertools import combinations

    by_release = defaultdict(set)
    for artist, release in rows:
        if artist != 0:
            by_release[release].add(artist)
    counts = defaultdict(int)
    for artists in by_release.values():
        for a, b in combinations(sorted(artists), 2):
            counts[(a, b)] += 1
    return {k: v for k, v in counts.items() if v >= min_releases}


def test_collaborator_pairs_are_exact_on_large_releases(spark):
    import random

    rnd = random.Random(3)
    rows = set()
    for release in range(40):
        size = rnd.choice([2, 3, 5, 30, 40]) if release % 7 else 60
        for artist in rnd.sample(range(0, 80), size):
            rows.add((artist, release))
    credits = spark.createDataFrame([(a, r, "Producer") for a, r in rows], "id_artist long, id_release long, role_name string")
    want = _pairs_brute(rows)
    got = {(r.artist_a, r.artist_b): r.releases for r in A.collaborator_pairs(credits).collect()}
    assert got == want
    got = {(r.artist_a, r.artist_b): r.releases for r in A.collaborator_pairs(credits, min_releases=1).collect()}
    assert got == _pairs_brute(rows, 1)
