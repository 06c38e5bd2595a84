"""Hand-written pages: parsing and the rows each catalog table receives."""

import gc
from datetime import datetime
from decimal import Decimal

import pyarrow as pa

from cratedig import schemas
from cratedig.functions.pages import page_fields
from cratedig.operators import crawl as C
from cratedig.operators import extract as X
from cratedig.operators import load as LD

BASE = "https://records.example.test"

LISTING = """<div class="cards">
  <div class="card"><h4><a href="/a/master/10">M</a></h4></div>
  <div class="card"><h4><a href="/a/release/20">R</a></h4></div>
  <div class="card"><h4><a href="/artist/7-Ana">A</a></h4></div>
</div>
<a class="pagination_next" href="/search/?page=2&amp;x=1">Next</a>"""

MASTER = """<title>Ana - Ana's Songs at Example</title>
<div class="profile">
  <h1 id="profile_title"><span><span><a href="/artist/7-Ana">Ana</a></span></span></h1>
  <a href="/genre/rock">Rock</a> <a href="/style/punk">Punk</a> <a href="/search/?year=1987">1987</a>
</div>
<span class="rating_value">4.25</span><br>
<table>
  <tr><td class="tracklist_track_title"><a href="/track/t1"><span class="tracklist_track_title">Љубав</span></a></td>
      <td class="tracklist_track_duration"><span>3:05</span></td></tr>
  <tr><td class="tracklist_track_title"><a href="/track/t2"><span class="tracklist_track_title">Two</span></a></td></tr>
</table>
<table><tr class="release"><td class="title"><a href="/a/release/20">LP</a></td></tr></table>
<table><tbody><tr class="release"><td class="title"><a href="/a/release/21">LP</a></td></tr></tbody></table>"""

RELEASE = """<title>Various - Ana's Songs at Example</title>
<div class="profile">
  <h1 id="profile_title"><span><spanitemprop><a href="/artist/Various">Various</a></spanitemprop></span></h1>
  <a href="/genre/childrens">Children's</a> <a href="/search/?year=1988">12 Mar 1988</a>
</div>
<span class="rating_value">--</span>
<script>var s = "<a href='/genre/fake'>x</a>";</script>
<table><tr><td class="tracklist_track_title"><a href="/track/t3"><span class="tracklist_track_title">It's On</span></a></td>
           <td class="tracklist_track_duration"><span></span></td></tr></table>
<div id="credits"><div class="section_content"><ul>
  <li><span class="role">Guitar [Lead]</span> <a href="/artist/8-Bo">Bo</a>, <a href="/artist/9-Cy">Cy</a></li>
</ul></div></div>"""

# Made-up broken pages for the reject path.
NO_ARTIST = MASTER.replace('<span><span><a href="/artist/7-Ana">Ana</a></span></span>', "<span><span></span></span>")
BAD_DURATION = RELEASE.replace("<span></span></td>", "<span>abc</span></td>")
BAD_YEAR = RELEASE.replace("12 Mar 1988", "n/a")
NO_SEPARATOR = RELEASE.replace("Various - Ana's", "Various Ana's")


def responses(spark, rows):
    t = datetime(2026, 3, 1, 12, 0, 0)
    data = [(u, f, k, s, h, t.replace(minute=i)) for i, (u, f, k, s, h) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.RESPONSES)


def test_parse_listing():
    rec = page_fields(LISTING, "listing")
    assert rec["next_href"] == "/search/?page=2&x=1"
    assert rec["card_hrefs"] == ["/a/master/10", "/a/release/20", "/artist/7-Ana"]


def test_parse_release_ignores_script_text():
    rec = page_fields(RELEASE, "release")
    assert rec["genres"] == ["Children's"]
    assert rec["credits"][0]["links"] == [{"href": "/artist/8-Bo", "text": "Bo"}, {"href": "/artist/9-Cy", "text": "Cy"}]
    assert rec["version_hrefs"] == []


def test_listing_links(spark):
    df = responses(spark, [(f"{BASE}/search/?page=1", f"{BASE}/search/?page=1", "listing", 200, LISTING)])
    listings = C.listing_pages(df)
    nxt = [tuple(r) for r in C.next_page_links(listings).collect()]
    assert nxt == [(f"{BASE}/search/?page=1", f"{BASE}/search/?page=2&x=1", "listing")]
    det = sorted(tuple(r) for r in C.detail_links(listings).collect())
    assert det == [(f"{BASE}/search/?page=1", f"{BASE}/a/master/10", "master"),
                   (f"{BASE}/search/?page=1", f"{BASE}/a/release/20", "release")]


def _acc(spark, rows):
    return LD.accepted_pages(responses(spark, rows))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_master_and_release_fan_out(spark):
    acc = _acc(spark, [
        (f"{BASE}/a/master/10", f"{BASE}/a/master/10", "master", 200, MASTER),
        (f"{BASE}/a/release/20", f"{BASE}/a/release/20", "release", 200, RELEASE),
    ]).cache()
    new = {t: LD.new_rows(t, None, acc) for t in schemas.CATALOG_TABLES}
    assert _rows(new["master"]) == [(10, 7, "Ana's Songs", 1987, Decimal("4.25"))]
    assert _rows(new["release"]) == [(20, 0, "Anas Songs", 1988, None)]
    assert _rows(new["artist"]) == [(0, "Various"), (7, "Ana"), (8, "Bo"), (9, "Cy")]
    assert _rows(new["composition"]) == [("t1", 7, "Љубав", 185), ("t3", 0, "Its On", None)]
    assert _rows(new["master_composition"]) == [(10, "t1"), (10, "t2")]
    assert _rows(new["release_composition"]) == [(20, "t3")]
    assert _rows(new["master_genre"]) == [(10, "Rock")]
    assert _rows(new["master_style"]) == [(10, "Punk")]
    assert _rows(new["release_genre"]) == [(20, "Childrens")]
    assert _rows(new["release_style"]) == []
    assert _rows(new["master_release"]) == [(10, 20)]
    assert _rows(new["genre"]) == [("Childrens",), ("Rock",)]
    assert _rows(new["style"]) == [("Punk",)]
    assert _rows(new["role"]) == [("Guitar",)]
    assert _rows(new["credit"]) == [(8, 20, "Guitar"), (9, 20, "Guitar")]


def test_rejects_add_nothing(spark):
    rows = [
        (f"{BASE}/a/master/11", f"{BASE}/a/master/11", "master", 200, NO_ARTIST),
        (f"{BASE}/a/release/21", f"{BASE}/a/release/21", "release", 200, BAD_DURATION),
        (f"{BASE}/a/release/22", f"{BASE}/a/release/22", "release", 200, BAD_YEAR),
        (f"{BASE}/a/release/23", f"{BASE}/a/release/23", "release", 200, NO_SEPARATOR),
        (f"{BASE}/a/release/24", f"{BASE}/a/release/24?page=2", "release", 200, RELEASE),
        (f"{BASE}/a/release/25", None, "release", 500, None),
    ]
    df = responses(spark, rows)
    reasons = {r.url.rsplit("/", 1)[1]: r.reason for r in X.rejected(X.detail_pages(X.parse_pages(df))).collect()}
    assert reasons == {"11": "no_artist", "21": "bad_duration", "22": "bad_year", "23": "no_title_separator", "24": "bad_id"}
    acc = LD.accepted_pages(df)
    assert all(LD.new_rows(t, None, acc).count() == 0 for t in schemas.CATALOG_TABLES)


def test_master_artist_link_without_inner_span(spark):
    page = MASTER.replace('<span><span><a href="/artist/7-Ana">Ana</a></span></span>', '<span><a href="/artist/7-Ana">Ana</a></span>')
    acc = _acc(spark, [(f"{BASE}/a/master/10", f"{BASE}/a/master/10", "master", 200, page)])
    assert _rows(LD.new_rows("master", None, acc)) == [(10, 7, "Ana's Songs", 1987, Decimal("4.25"))]


def test_redirect_uses_final_url_and_earliest_fetch_wins(spark):
    later = MASTER.replace("4.25", "3.00")
    rows = [
        (f"{BASE}/a/master/99", f"{BASE}/a/master/10", "master", 200, MASTER),
        (f"{BASE}/a/master/10", f"{BASE}/a/master/10", "master", 200, later),
    ]
    acc = _acc(spark, rows)
    assert _rows(LD.new_rows("master", None, acc)) == [(10, 7, "Ana's Songs", 1987, Decimal("4.25"))]


# Made-up messy markup: uppercase tags, unquoted and repeated attributes, entities,
# comments and scripts that contain tags, stray end tags and an unclosed <br>.
MESSY = """<!DOCTYPE html><HTML><HEAD><TITLE>Ana &amp; Bo - &quot;Live&quot; at Home</TITLE></HEAD>
<BODY><!-- <div class="profile"><a href="/genre/comment">No</a></div> -->
<DIV CLASS=profile><H1 ID=profile_title><SPAN><A HREF=/artist/7-Ana class=x class=y>Ana</A></SPAN></H1>
<a href='/genre/rock'>Rock &amp; Roll</a></span><a href="/search/?type=master&amp;year=1999">1999</a><br>
<script>document.write('<a href="/genre/script">x</a></div>')</script></DIV>
<span class="rating_value other">3.50</span>
<TABLE><TR><TD class="tracklist_track_title x"><A href="/track/t9"><span class="tracklist_track_title">Nine</span></A></TD>
<td class=tracklist_track_duration><span>2:00</span></td></TR></TABLE></BODY></HTML>"""


def test_messy_markup():
    rec = page_fields(MESSY, "master")
    assert rec["title"] == 'Ana & Bo - "Live" at Home'
    assert rec["artist_found"] and rec["artist_href"] == "/artist/7-Ana" and rec["artist_text"] == "Ana"
    assert rec["genres"] == ["Rock & Roll"]
    assert rec["year_text"] == "1999"
    assert rec["rating_text"] == "3.50"
    assert rec["track_hrefs"] == ["/track/t9"] and rec["track_titles"] == ["Nine"] and rec["track_durations"] == ["2:00"]


def test_messy_master_row(spark):
    acc = _acc(spark, [(f"{BASE}/a/master/5", f"{BASE}/a/master/5", "master", 200, MESSY)])
    assert _rows(LD.new_rows("master", None, acc)) == [(5, 7, '"Live"', 1999, Decimal("3.50"))]
    assert _rows(LD.new_rows("master_genre", None, acc)) == [(5, "Rock & Roll")]


def test_a_page_cut_inside_a_tag_parses_in_linear_time():
    import time

    start = time.time()
    for tail in ('<a href="x" ' + "b " * 37_000, "<a '" + "c'" * 37_000, "<a " + '="' * 37_000):
        page_fields("<title>A - B</title>" + tail, "release")
    assert time.time() - start < 1


def test_items_without_end_tags_keep_their_own_credits():
    html = (
        '<div id="credits"><div class="section_content"><ul>'
        '<li><span>Guitar</span><a href="/artist/1-A">A</a><li><span>Bass</span><a href="/artist/2-B">B</a></ul></div></div>'
    )
    assert [(c["role"], [x["text"] for x in c["links"]]) for c in page_fields(html, "release")["credits"]] == [("Guitar", ["A"]), ("Bass", ["B"])]


def test_version_rows_without_end_tags_are_all_found():
    html = '<table><tr class="release"><td class="title"><a href="/release/1">x</a><td>y<tr class="release"><td class="title"><a href="/release/2">z</a></table>'
    assert page_fields(html, "master")["version_hrefs"] == ["/release/1", "/release/2"]


def test_only_the_first_next_page_element_counts():
    assert page_fields('<a class="pagination_next">x</a><a class="pagination_next" href="/2">y</a>', "listing")["next_href"] is None


def test_the_short_artist_link_counts_on_master_pages_only():
    html = '<div id="profile_title"><span><a href="/artist/1-A">A</a></span></div>'
    assert [page_fields(html, kind)["artist_found"] for kind in ("master", "release")] == [True, False]


def test_a_large_batch_is_parsed_in_parts_of_bounded_size():
    n = 3 * X.PAGES + 5
    columns = {"url": [f"{BASE}/{i}" for i in range(n)], "final_url": [BASE] * n, "kind": ["master"] * n, "fetched_at": [datetime(2026, 3, 1)] * n, "html": [MASTER] * n}
    parts = list(X._parse_batches([pa.RecordBatch.from_pydict(columns)]))
    assert [part.num_rows for part in parts] == [X.PAGES] * 3 + [5]
    assert [url for part in parts for url in part.column("url").to_pylist()] == columns["url"]


def test_a_parsed_page_leaves_nothing_to_the_garbage_collector():
    gc.collect()
    gc.disable()
    try:
        for kind, html in (("master", MASTER), ("release", RELEASE), ("listing", LISTING)):
            page_fields(html, kind)
        assert gc.collect() == 0
    finally:
        gc.enable()
