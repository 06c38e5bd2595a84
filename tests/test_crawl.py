"""Crawl frontier against a brute-force breadth-first search."""

import random
from collections import deque
from datetime import datetime

import pytest

from cratedig import schemas
from cratedig.operators import crawl as C

BASE = C.BASE_URL


def listing(next_page, cards=()):
    cards_html = "".join(f'<div class="card"><h4><a href="{c}">c</a></h4></div>' for c in cards)
    nxt = f'<a class="pagination_next" href="/search/?page={next_page}">n</a>' if next_page else ""
    return f'<div class="cards">{cards_html}</div>{nxt}'


def url(page):
    return f"{BASE}/search/?page={page}"


def bfs(seeds, adj):
    dist = {s: 0 for s in seeds}
    q = deque(seeds)
    while q:
        u = q.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


def test_cycle_orphan_and_unfetched(spark):
    t = datetime(2026, 3, 1)
    rows = [
        (url(1), url(1), "listing", 200, listing(2, ["/x/master/5", "/x/release/6", "/artist/1-A"]), t),
        (url(2), url(2), "listing", 200, listing(1, ["/x/release/6", "/x/release/7"]), t),
        (url(3), url(3), "listing", 200, listing(None), t),
        (url(10), url(10), "listing", 200, listing(11), t),
        (f"{BASE}/x/master/5", f"{BASE}/x/master/5", "master", 404, None, t),
        (f"{BASE}/x/release/6", f"{BASE}/x/release/6", "release", 429, None, t),
    ]
    df = spark.createDataFrame(rows, schemas.RESPONSES)
    got = {r.url: (r.kind, r.depth, r.needs_fetch) for r in C.crawl_frontier(df).collect()}
    assert got == {
        url(1): ("listing", 0, False),
        url(2): ("listing", 1, False),
        f"{BASE}/x/master/5": ("master", 1, False),
        f"{BASE}/x/release/6": ("release", 1, True),
        f"{BASE}/x/release/7": ("release", 2, True),
    }


@pytest.mark.parametrize("fanout", [[1], [0, 1, 1, 1], [1, 1, 1, 2]])
def test_random_graphs_match_bfs(spark, fanout):
    rnd = random.Random(7 + len(fanout))
    t = datetime(2026, 3, 1)
    for _ in range(3):
        n = rnd.randint(5, 60)
        adj, rows = {}, []
        for p in range(1, n + 1):
            for k in range(rnd.choice(fanout)):
                nxt = rnd.randint(1, n + 5)
                adj.setdefault(url(p), []).append(url(nxt))
                rows.append((url(p), url(p), "listing", 200, listing(nxt), t.replace(second=k)))
        df = spark.createDataFrame(rows, schemas.RESPONSES)
        want = bfs([url(1)], adj)
        got = {r.url: r.depth for r in C.crawl_frontier(df).collect()}
        assert got == want


def test_chains_rings_and_shortcuts(spark):
    adj = {f"u{i}": [f"u{i + 1}"] for i in range(60)}
    adj |= {"u60": ["u3"], "u5": ["u6", "u40"], "v1": ["v2"], "r1": ["r2"], "r2": ["r1"], "u7": ["u7", "w1", "w2"], "w2": ["w1"]}
    edges = spark.createDataFrame([(a, b) for a, all_ in adj.items() for b in all_] * 2, "src string, dst string")
    seeds = spark.createDataFrame([("u0",), ("v1",), ("u0",), ("alone",)], "url string")
    got = C.listing_depths(seeds, edges).collect()
    assert sorted(map(tuple, got)) == sorted(bfs(["u0", "v1", "alone"], adj).items())


def test_one_more_link_adds_few_rounds(spark):
    from cratedig.session import Materializer

    written = []
    for extra in ([], [("u5", "u40")]):
        keep = Materializer(spark, "rounds")
        edges = spark.createDataFrame([(f"u{i}", f"u{i + 1}") for i in range(60)] + extra, "src string, dst string")
        C.listing_depths(spark.createDataFrame([("u0",)], "url string"), edges, keep)
        written.append(keep.n)
    assert written[1] <= written[0] + 6 < 25


def test_frontier_on_stored_responses_matches_bfs(spark, sf001):
    from urllib.parse import parse_qs, urlparse

    from cratedig.functions.pages import page_fields
    from cratedig.sources.catalog import scan_responses

    rows = scan_responses(spark, sf001).select("url", "kind", "status", "html").collect()
    adj, cards = {}, {}
    for r in rows:
        if r.kind == "listing" and r.status == 200 and r.html is not None:
            f = page_fields(r.html, "listing")
            if f["next_href"] is not None:
                adj.setdefault(r.url, set()).add(BASE + f["next_href"])
            for h in f["card_hrefs"]:
                u = BASE + h
                kind = "master" if "/master/" in u else "release" if "/release/" in u else None
                if kind:
                    cards.setdefault(r.url, set()).add((u, kind))
    seeds = {r.url for r in rows if r.kind == "listing" and parse_qs(urlparse(r.url).query).get("page", [None])[0] == "1"}
    depth = bfs(sorted(seeds), {k: sorted(v) for k, v in adj.items()})
    want = {u: ("listing", d) for u, d in depth.items()}
    for src, links in cards.items():
        if src not in depth:
            continue
        for u, kind in links:
            if u in depth:
                continue
            d = depth[src] + 1
            if u not in want or (d, kind) < (want[u][1], want[u][0]):
                want[u] = (kind, d)
    done = {r.url for r in rows if r.status in (200, 404)}
    got = {r.url: (r.kind, r.depth, r.needs_fetch) for r in C.crawl_frontier_query(spark, sf001).collect()}
    assert got == {u: (k, d, u not in done) for u, (k, d) in want.items()}
