"""Crawl bookkeeping over stored responses: triage, routing, links and the frontier.

Exact duplicate fetches share url and fetched_at, so "distinct responses" is a
de-duplication on those two columns of a projection that never carries the page
body. Link extraction reuses the one parse of ``extract.parse_pages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions import expressions as E
from cratedig.operators import extract as X
from cratedig.session import Materializer
from cratedig.sources.catalog import scan_catalog, scan_responses

BASE_URL = "https://records.example.test"


def distinct_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """One row per fetch (url, fetched_at) with the requested columns, no page bodies."""
    cols = ["url", "fetched_at", *[c for c in columns if c not in ("url", "fetched_at")]]
    return responses.select(*cols).dropDuplicates(["url", "fetched_at"])


def action(status) -> F.Column:
    """process for 200, drop for 404, retry for every other status."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s == 200, "process").when(s == 404, "drop").otherwise("retry")


def triage_responses(responses: DataFrame) -> DataFrame:
    d = distinct_responses(responses, "kind", "status")
    return d.select("url", "fetched_at", "kind", "status", action("status").alias("action"))


def route_pages(responses: DataFrame) -> DataFrame:
    """Processable (status 200) distinct responses per extractor kind."""
    d = distinct_responses(responses, "kind", "status").filter(F.col("status") == 200)
    return d.groupBy("kind").agg(F.count(F.lit(1)).alias("pages"))


def listing_pages(responses: DataFrame) -> DataFrame:
    return X.parse_pages(responses.filter(F.col("kind") == "listing"))


def next_page_links(listings: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """(src_url, url, 'listing') for the first pagination link of each listing page."""
    return (
        listings.filter(F.col("next_href").isNotNull())
        .select(F.col("url").alias("src_url"), F.concat(F.lit(base_url), "next_href").alias("url"), F.lit("listing").alias("kind"))
        .distinct()
    )


def detail_links(listings: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """(src_url, url, kind) for result-card links to master and release pages."""
    hrefs = listings.select(F.col("url").alias("src_url"), F.explode("card_hrefs").alias("href"))
    links = hrefs.filter(F.col("href").isNotNull()).select("src_url", F.concat(F.lit(base_url), "href").alias("url"))
    kind = F.when(F.col("url").contains("/master/"), "master").when(F.col("url").contains("/release/"), "release")
    return links.select("src_url", "url", kind.alias("kind")).filter(F.col("kind").isNotNull()).distinct()


def seed_urls(responses: DataFrame) -> DataFrame:
    """Listing URLs whose ``page`` query parameter is exactly 1."""
    page = F.regexp_extract("url", r"^[^?#]*\?(?:[^&#]*&)*?page=([^&#]*)", 1)  # also in URLs that strict parsing refuses
    return responses.filter((F.col("kind") == "listing") & (page == "1")).select("url").distinct()


def listing_depths(seeds: DataFrame, edges: DataFrame, keep: Materializer | None = None) -> DataFrame:
    """Fewest links from any seed to every reachable URL, as (url, depth).

    Whoever reaches a page that only one other links to comes from there, so its depth follows from that page's. Such
    pages form trees and chains below the others: seeds, and pages with two or more links to them. Each finds the page it
    hangs from, and the way to it, by pointer doubling, which takes a round for each doubling of the longest chain. Links
    to the other pages become weighted links between them, and shortest paths are searched over what is left. Rings that
    nothing else links to are never resolved and can't be reached.

    ``keep`` writes each round to the shared checkpoint folder, which keeps plans short.
    """
    keep = keep or Materializer(edges.sparkSession, "frontier")
    edges = keep(edges.where("src <> dst").select("src", "dst").distinct())
    starts = seeds.select("url").distinct()
    single = edges.groupBy(F.col("dst").alias("url")).agg(F.count(F.lit(1)).alias("n"), F.min("src").alias("top")).where("n = 1")
    hanging = keep(single.join(starts, "url", "left_anti").select("url", "top", F.lit(1).cast("long").alias("way"), F.lit(True).alias("open")))
    for _ in range(hanging.count().bit_length() + 1):
        above = hanging.select(F.col("url").alias("top"), F.col("top").alias("next"), F.col("way").alias("more"))
        hanging = keep(
            hanging.join(above, "top", "left").select(
                "url", F.coalesce("next", "top").alias("top"), (F.col("way") + F.coalesce("more", F.lit(0))).alias("way"), F.col("next").isNotNull().alias("open")
            )
        )
        if hanging.where("open").isEmpty():
            break
    hanging = hanging.where("NOT open").drop("open")

    joints = edges.join(single.select(F.col("url").alias("dst")).join(starts.withColumnRenamed("url", "dst"), "dst", "left_anti"), "dst", "left_anti")
    links = joints.join(hanging.withColumnRenamed("url", "src"), "src", "left").select(
        F.coalesce("top", "src").alias("url"), "dst", (F.coalesce("way", F.lit(0)) + 1).alias("weight")
    )
    links = keep(links.groupBy("url", "dst").agg(F.min("weight").alias("weight")))
    depths = nearer = keep(starts.withColumn("depth", F.lit(0).cast("long")))
    while not nearer.isEmpty():
        reached = nearer.join(links, "url").groupBy(F.col("dst").alias("url")).agg(F.min(F.col("depth") + F.col("weight")).alias("depth"))
        before = depths.withColumnRenamed("depth", "before")
        nearer = keep(reached.join(before, "url", "left").where("before IS NULL OR depth < before").drop("before"))
        depths = keep(depths.join(nearer.select("url"), "url", "left_anti").unionByName(nearer))
    below = hanging.join(depths.withColumnRenamed("url", "top"), "top").select("url", (F.col("depth") + F.col("way")).alias("depth"))
    return depths.unionByName(below).select("url", F.col("depth").cast("int"))


def crawl_frontier(responses: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Every URL reachable from the seed listings, with its depth and whether it still needs fetching.

    Listing depths come from ``listing_depths`` over the next-page edges of
    status-200 listing fetches; detail links are joined once at the end, since
    detail pages have no outgoing edges.
    """
    keep = Materializer(responses.sparkSession, "frontier")
    listings = keep(listing_pages(responses).select("url", "next_href", "card_hrefs"))
    edges = next_page_links(listings, base_url).select(F.col("src_url").alias("src"), F.col("url").alias("dst"))
    details = keep(detail_links(listings, base_url))
    visited = keep(listing_depths(seed_urls(responses), edges, keep))

    listing_rows = visited.select("url", F.lit("listing").alias("kind"), "depth")
    reached = (
        details.join(visited.withColumnRenamed("url", "src_url"), "src_url")
        .groupBy("url")
        .agg(F.min("kind").alias("kind"), (F.min("depth") + 1).cast("int").alias("depth"))
        .join(visited.select("url"), "url", "left_anti")
    )
    fetched = (
        responses.filter(F.col("status").isin(200, 404)).select("url").distinct().withColumn("done", F.lit(True))
    )
    return (
        listing_rows.unionByName(reached)
        .join(fetched, "url", "left")
        .select("url", "kind", "depth", F.col("done").isNull().alias("needs_fetch"))
    )


def crawl_depth_summary(frontier: DataFrame) -> DataFrame:
    """Reachable URLs per crawl depth and kind, with how many still need fetching."""
    return frontier.groupBy("depth", "kind").agg(
        F.count(F.lit(1)).alias("urls"), F.count(F.when(F.col("needs_fetch"), 1)).alias("to_fetch")
    )


def version_links(acc: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """(src_url, url, 'release') for the versions that accepted master pages list."""
    hrefs = acc.filter(F.col("kind") == "master").select(F.col("url").alias("src_url"), F.explode("version_hrefs").alias("href"))
    known = hrefs.filter(E.digits_to_long(E.last_segment("href")).isNotNull())
    return known.select("src_url", F.concat(F.lit(base_url), "href").alias("url"), F.lit("release").alias("kind")).distinct()


def crawl_plan(responses: DataFrame, masters: DataFrame, releases: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Every known URL that still has no final answer (200 or 404), with what a scheduler ranks it by.

    URLs are known from responses and from the links of listing and master pages. ``attempts`` counts a URL's fetches,
    ``linked_from`` the pages that link to it; ``in_catalog`` tells whether its master or release is stored already.
    """
    pages = Materializer(responses.sparkSession, "plan")(X.parse_pages(responses.filter(F.col("kind").isin("listing", "master")), dedupe=False))
    listings = pages.filter(F.col("kind") == "listing")
    links = (
        next_page_links(listings, base_url)
        .unionByName(detail_links(listings, base_url))
        .unionByName(version_links(X.accepted(X.detail_pages(pages)), base_url))
    )
    linked = links.groupBy("url").agg(F.min("kind").alias("link_kind"), F.count_distinct("src_url").alias("linked_from"))
    fetched = (
        distinct_responses(responses, "kind", "status")
        .filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.min("kind").alias("kind"),
            F.count(F.lit(1)).alias("attempts"),
            F.coalesce(F.bool_or(F.col("status").isin(200, 404)), F.lit(False)).alias("answered"),
        )
    )
    open_urls = (
        fetched.join(linked, "url", "full_outer")
        .filter(~F.coalesce("answered", F.lit(False)))
        .select(
            "url",
            F.coalesce("kind", "link_kind").alias("kind"),
            F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
            F.coalesce("linked_from", F.lit(0)).cast("bigint").alias("linked_from"),
            E.digits_to_long(E.last_segment("url")).alias("id"),
        )
    )
    stored = (
        masters.select(F.lit("master").alias("kind"), F.col("id_master").alias("id"))
        .unionByName(releases.select(F.lit("release").alias("kind"), F.col("id_release").alias("id")))
        .distinct()
        .withColumn("in_catalog", F.lit(True))
    )
    return open_urls.join(stored, ["kind", "id"], "left").select(
        "url", "kind", "attempts", "linked_from", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")
    )


def crawl_plan_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The URLs to fetch next, from the stored responses and catalog."""
    return crawl_plan(scan_responses(spark, base_dir), scan_catalog(spark, base_dir, "masters"), scan_catalog(spark, base_dir, "releases"))


def fetch_status_summary(responses: DataFrame) -> DataFrame:
    """Distinct fetches and distinct URLs per page kind and HTTP status."""
    d = distinct_responses(responses, "kind", "status")
    return d.groupBy("kind", "status").agg(F.count(F.lit(1)).alias("fetches"), F.count_distinct("url").alias("urls"))


def retry_queue(responses: DataFrame) -> DataFrame:
    """URLs whose latest fetch (by fetch time) is neither 200 nor 404."""
    d = distinct_responses(responses, "kind", "status")
    per = d.groupBy("url").agg(
        F.max_by(F.struct("status", "kind"), "fetched_at").alias("last"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per.filter(~F.col("last.status").isin(200, 404)).select(
        "url", F.col("last.kind").alias("kind"), F.col("last.status").alias("last_status"), "attempts", "last_fetched_at"
    )


def changed_refetches(responses: DataFrame) -> DataFrame:
    """URLs with two or more distinct page bodies among their status-200 fetches.

    Bodies are compared through their SHA-256 digest, so the shuffle carries 64
    hex characters per fetch instead of the page.
    """
    ok = X.processable(responses).select("url", "kind", "fetched_at", F.sha2("html", 256).alias("h"))
    per = ok.groupBy("url").agg(
        F.min("kind").alias("kind"),
        F.count_distinct("h").alias("versions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per.filter(F.col("versions") >= 2)


def redirect_map(responses: DataFrame) -> DataFrame:
    """Detail URLs that landed elsewhere, with the ids on both sides."""
    r = responses.filter(
        (F.col("status") == 200)
        & F.col("kind").isin("master", "release")
        & F.col("final_url").isNotNull()
        & (F.col("final_url") != F.col("url"))
    )
    return (
        r.groupBy("url", "final_url")
        .agg(F.min("kind").alias("kind"))
        .select("url", "final_url", "kind", E.entity_id("url").alias("url_id"), E.entity_id("final_url").alias("final_id"))
    )


def _on_responses(fn):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(scan_responses(spark, base_dir))

    run.__name__ = fn.__name__ + "_query"
    run.__doc__ = fn.__doc__
    return run


triage_responses_query = _on_responses(triage_responses)
route_pages_query = _on_responses(route_pages)
crawl_frontier_query = _on_responses(crawl_frontier)
fetch_status_summary_query = _on_responses(fetch_status_summary)
retry_queue_query = _on_responses(retry_queue)
changed_refetches_query = _on_responses(changed_refetches)
redirect_map_query = _on_responses(redirect_map)


def crawl_depth_summary_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl_depth_summary(crawl_frontier(scan_responses(spark, base_dir)))


def next_page_links_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return next_page_links(listing_pages(scan_responses(spark, base_dir)))


def detail_links_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return detail_links(listing_pages(scan_responses(spark, base_dir)))


# Expected-result SQL (DuckDB dialect) for the jobs that need no page parsing.
_DISTINCT = "(SELECT DISTINCT url, fetched_at, kind, status FROM responses)"

TRIAGE_RESPONSES_SQL = f"""
SELECT url, fetched_at, kind, status,
       CASE WHEN status = 200 THEN 'process' WHEN status = 404 THEN 'drop' ELSE 'retry' END AS action
FROM {_DISTINCT}
"""

ROUTE_PAGES_SQL = f"SELECT kind, count(*) AS pages FROM {_DISTINCT} WHERE status = 200 GROUP BY 1"

FETCH_STATUS_SUMMARY_SQL = f"""
SELECT kind, status, count(*) AS fetches, count(DISTINCT url) AS urls FROM {_DISTINCT} GROUP BY 1, 2
"""

RETRY_QUEUE_SQL = f"""
SELECT url, arg_max(kind, fetched_at) AS kind, arg_max(status, fetched_at) AS last_status,
       count(*) AS attempts, max(fetched_at) AS last_fetched_at
FROM {_DISTINCT} GROUP BY url HAVING arg_max(status, fetched_at) NOT IN (200, 404)
"""

CHANGED_REFETCHES_SQL = """
SELECT url, min(kind) AS kind, count(DISTINCT html) AS versions, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM responses WHERE status = 200 AND html IS NOT NULL GROUP BY url HAVING count(DISTINCT html) >= 2
"""

REDIRECT_MAP_SQL = """
SELECT url, final_url, min(kind) AS kind,
       CASE WHEN regexp_full_match(split_part(url, '/', -1), '[0-9]+') THEN CAST(split_part(url, '/', -1) AS BIGINT) END AS url_id,
       CASE WHEN regexp_full_match(split_part(final_url, '/', -1), '[0-9]+') THEN CAST(split_part(final_url, '/', -1) AS BIGINT) END AS final_id
FROM responses
WHERE status = 200 AND kind IN ('master', 'release') AND final_url IS NOT NULL AND final_url <> url
GROUP BY url, final_url
"""
