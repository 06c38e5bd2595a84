"""Loaded tables against a plain-Python statement of the loading rules.

The rules are written here a second time, in Python over the parsed page fields,
and the Spark jobs must return the same rows on the stored tables.
"""

import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from cratedig.functions.pages import page_fields
from cratedig.operators import load as LD
from cratedig.sources.catalog import scan_catalog, scan_responses

DIGITS = re.compile(r"^[0-9]+\Z")
DURATION = re.compile(r"^[0-9]+:[0-9]+(:[0-9]+)?\Z")


def _strip_quotes(s):
    return None if s is None else s.replace("'", "").replace('"', "")


def _artist(href):
    parts = (href or "").split("/")
    seg = parts[2].split("-")[0] if len(parts) > 2 else ""
    return int(seg) if DIGITS.match(seg) else 0


def _before_place(name):
    """A title without the words that say where it was found."""
    end = name.find(" at ")
    return name if end < 0 else name[:end]


def _last_year(text):
    """The last four digits in a row that make a year from 1000 to 3999."""
    fours = (text[i : i + 4] for i in range(len(text) - 3, 0 - 1, -1))
    return next(int(x) for x in fours if DIGITS.match(x) and len(x) == 4 and x[0] in "123")


def _rating(text):
    if text is None or text == "--":
        return None
    try:
        return Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def _reason(kind, final_url, f):
    last = (final_url or "").split("/")[-1]
    if not final_url or not DIGITS.match(last):
        return "bad_id"
    if not f["artist_found"]:
        return "no_artist"
    title = f["title"]
    if title is None or (kind == "master" and "-" not in title) or (kind == "release" and " - " not in title):
        return "no_title_separator"
    if any(d != "" and not DURATION.match(d) for d in f["track_durations"]):
        return "bad_duration"
    if kind == "release" and f["year_text"] is not None and not re.search("[1-3][0-9]{3}", f["year_text"]):
        return "bad_year"
    return None


def expected(rows):
    """New rows per table, by the rules, from (url, final_url, kind, fetched_at, html) rows."""
    seen, pages = set(), []
    for url, final_url, kind, fetched_at, html in rows:
        if (url, fetched_at) in seen:
            continue
        seen.add((url, fetched_at))
        f = page_fields(html, kind)
        if _reason(kind, final_url, f) is None:
            pages.append((fetched_at, final_url, kind, int(final_url.split("/")[-1]), f))
    pages.sort(key=lambda p: (p[0], p[1]))
    masters, releases, tracks, artists = {}, {}, {}, {}
    bridges = {t: set() for t in ("master_genre", "master_style", "release_genre", "release_style", "credit", "role")}
    for fetched_at, final_url, kind, pid, f in pages:
        aid = _artist(f["artist_href"])
        title = f["title"]
        if kind == "master":
            year = f["year_text"]
            try:
                year = int(year.strip()) if year is not None else None
            except ValueError:
                year = None
            row = (pid, aid, _before_place(title.partition("-")[2].partition("-")[0].strip()), year, _rating(f["rating_text"]))
            masters.setdefault(pid, row)
        else:
            y = f["year_text"]
            year = None if y is None else _last_year(y)
            name = _strip_quotes(_before_place(title.partition(" - ")[2].partition(" - ")[0]))
            releases.setdefault(pid, (pid, aid, name, year, _rating(f["rating_text"])))
        n = min(len(f["track_hrefs"]), len(f["track_titles"]), len(f["track_durations"]))
        for i in range(n):
            parts = (f["track_hrefs"][i] or "").split("/")
            if len(parts) < 3:
                continue
            d = f["track_durations"][i]
            minutes, seconds = map(int, d.split(":")[:2]) if d else (0, 0)
            length = 60 * minutes + seconds if d else None
            name = f["track_titles"][i]
            tracks.setdefault(parts[2], (parts[2], aid, _strip_quotes(name) if kind == "release" else name, length))
        artists.setdefault(aid, (aid, _strip_quotes(f["artist_text"])))
        for g in f["genres"]:
            bridges[f"{kind}_genre"].add((pid, _strip_quotes(g)))
        for s in f["styles"]:
            bridges[f"{kind}_style"].add((pid, _strip_quotes(s)))
        if kind == "release":
            for r in f["roles"]:
                bridges["role"].add((_strip_quotes(r.split(" [")[0]),))
            for item in f["credits"]:
                for link in item["links"]:
                    artists.setdefault(_artist(link["href"]), (_artist(link["href"]), link["text"]))
                    if item["role"] is not None:
                        bridges["credit"].add((_artist(link["href"]), pid, _strip_quotes(item["role"].split(" [")[0])))
    return masters, releases, tracks, artists, bridges


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    rows = [
        (r.url, r.final_url, r.kind, r.fetched_at, r.html)
        for r in scan_responses(spark, path)
        .filter("status = 200 AND html IS NOT NULL AND kind IN ('master', 'release')")
        .collect()
    ]
    return path, expected(rows)


def _stored_keys(spark, path, table, key):
    return {r[0] for r in scan_catalog(spark, path, table).select(key).collect()}


@pytest.mark.parametrize(
    "job,stored,key,index",
    [
        (LD.load_masters_query, "masters", "id_master", 0),
        (LD.load_releases_query, "releases", "id_release", 1),
        (LD.load_tracks_query, "tracks", "id_composition", 2),
        (LD.load_artists_query, "artists", "id_artist", 3),
    ],
)
def test_entity_tables(spark, case, job, stored, key, index):
    path, exp = case
    keys = _stored_keys(spark, path, stored, key)
    want = {k: v for k, v in exp[index].items() if k not in keys}
    got = {tuple(r)[0]: tuple(r) for r in job(spark, path).collect() if tuple(r)[0] not in keys}
    assert got == want


@pytest.mark.parametrize(
    "job,stored,name",
    [
        (LD.load_master_genres_query, "master_genres", "master_genre"),
        (LD.load_master_styles_query, "master_styles", "master_style"),
        (LD.load_release_genres_query, "release_genres", "release_genre"),
        (LD.load_release_styles_query, "release_styles", "release_style"),
        (LD.load_credits_query, "credits", "credit"),
        (LD.load_roles_query, None, "role"),
    ],
)
def test_bridge_tables(spark, case, job, stored, name):
    path, exp = case
    base = [tuple(r) for r in scan_catalog(spark, path, stored).collect()] if stored else []
    want = sorted(base + sorted(exp[4][name] - set(base)))
    assert sorted(tuple(r) for r in job(spark, path).collect()) == want


def test_conflicts(spark, case):
    path, exp = case
    cols = {"master": ["id_master", "id_artist", "name", "year", "rating"],
            "release": ["id_release", "id_artist", "name", "year", "rating"],
            "composition": ["id_composition", "id_artist", "name", "length"],
            "artist": ["id_artist", "name"]}
    stored_names = {"master": "masters", "release": "releases", "composition": "tracks", "artist": "artists"}
    want = set()
    for index, table in enumerate(["master", "release", "composition", "artist"]):
        stored = {tuple(r)[0]: tuple(r) for r in scan_catalog(spark, path, stored_names[table]).collect()}
        for key, row in exp[index].items():
            if key not in stored:
                continue
            for i, col in enumerate(cols[table][1:], start=1):
                a, b = stored[key][i], row[i]
                if a != b:
                    want.add((table, str(key), col, None if a is None else str(a), None if b is None else str(b)))
    got = {tuple(r) for r in LD.load_conflicts_query(spark, path).collect()}
    assert got == want


def test_rejected_pages_follow_the_rules(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        want = {}
        for r in scan_responses(spark, path).filter(
            "status = 200 AND html IS NOT NULL AND kind IN ('master', 'release')"
        ).collect():
            reason = _reason(r.kind, r.final_url, page_fields(r.html, r.kind))
            if reason:
                want[(r.url, r.fetched_at)] = (r.kind, reason)
        got = [((r.url, r.fetched_at), (r.kind, r.reason)) for r in LD.rejected_pages_query(spark, path).collect()]
        assert len(got) == len(dict(got))
        assert dict(got) == want


def test_page_raw_fields_one_row_per_fetch(spark, sf001):
    pages = LD.page_raw_fields_query(spark, sf001)
    want = scan_responses(spark, sf001).filter("status = 200 AND html IS NOT NULL").select("url", "fetched_at").distinct()
    assert pages.count() == want.count()
    assert pages.select("url", "fetched_at").exceptAll(want).count() == 0
