"""Site discovery from stored responses: robots.txt, sitemap indexes and URL sets.

All responses of all scans are processed together.  A response counts when its status is
outside 400-599; failed or missing resources add nothing and stop nothing.  Bodies are parsed
once, map-side, and only the extracted URLs travel through shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.functions.markup import index_child_locations, url_set_locations
from sitescope.functions.text import WHITE_SPACE_CLASS, strip_ws
from sitescope.functions.urls import is_asset_url, origin, with_resolved
from sitescope.operators.ranking import add_positions
from sitescope.operators.scans import scan_options
from sitescope.session import reliable_checkpoint

DEFAULT_MAX_DEPTH = 10
LINE_BREAK = "\\r\\n|\\r|\\n"


def usable(fetched_resources: DataFrame) -> DataFrame:
    """Fetch rows whose status is not a failure (400-599)."""
    return fetched_resources.filter(~F.col("status").between(400, 599))


def response_lookup(wanted: DataFrame, fetched_resources: DataFrame) -> DataFrame:
    """Distinct usable bodies for wanted (scan_id, url) pairs; failures give no row."""
    bodies = usable(fetched_resources).select("scan_id", "url", "body")
    return bodies.join(wanted.select("scan_id", "url").distinct(), ["scan_id", "url"], "left_semi").distinct()


def site_scans(scan_requests: DataFrame) -> DataFrame:
    """Scans whose input is a site, with their base URL and robots.txt location."""
    return scan_options(scan_requests).filter(F.col("input") == "sitemap").select(
        "scan_id", "base", "max_urls", "requested_at", "base_url",
        F.concat(origin("base"), F.lit("/robots.txt")).alias("robots_url"),
    )


def robots_lines(scan_requests: DataFrame, fetched_resources: DataFrame) -> DataFrame:
    """Numbered lines of every usable robots.txt body of every site scan."""
    scans = site_scans(scan_requests).select("scan_id", "base", F.col("robots_url").alias("url"))
    bodies = usable(fetched_resources).select("scan_id", "url", "body").join(scans, ["scan_id", "url"], "inner").distinct()
    return bodies.select(
        "scan_id", "url", "base", F.posexplode(F.split("body", LINE_BREAK, -1)).alias("line_index", "line")
    ).withColumn("line_number", (F.col("line_index") + 1).cast("int"))


def _directive_value(line: F.Column) -> F.Column:
    return strip_ws(F.substring(line, 9, 1 << 30))


def robots_sitemaps(scan_requests: DataFrame, fetched_resources: DataFrame) -> DataFrame:
    """Sitemap URLs declared by each site scan's robots.txt, resolved against its base."""
    lines = robots_lines(scan_requests, fetched_resources).filter(F.lower("line").startswith("sitemap:"))
    values = lines.select("scan_id", "base", _directive_value(F.col("line")).alias("value")).distinct()
    values = with_resolved(values, "base", "value", "_resolved")
    resolved = F.when(F.col("value").startswith("http"), F.col("value")).otherwise(F.col("_resolved"))
    return values.select("scan_id", resolved.alias("sitemap_url")).distinct()


def sitemap_fallback(scan_requests: DataFrame, declared: DataFrame) -> DataFrame:
    """The two default sitemap locations for site scans whose robots.txt declares none."""
    scans = site_scans(scan_requests).join(declared.select("scan_id").distinct(), "scan_id", "left_anti")
    root = F.regexp_replace("base", "/+\\z", "")
    seeds = F.array(F.concat(root, F.lit("/sitemap.xml")), F.concat(root, F.lit("/sitemap_index.xml")))
    return scans.select("scan_id", F.explode(seeds).alias("sitemap_url"))


def sitemap_seeds(scan_requests: DataFrame, fetched_resources: DataFrame) -> DataFrame:
    declared = robots_sitemaps(scan_requests, fetched_resources)
    return declared.unionByName(sitemap_fallback(scan_requests, declared))


def sitemap_index_children(fetched_resources: DataFrame) -> DataFrame:
    """Child sitemap locations of every usable, well-formed sitemap index body."""
    bodies = usable(fetched_resources).filter(F.col("body").contains("<sitemapindex"))
    return bodies.select(
        "scan_id", F.col("url").alias("parent_url"), F.explode(index_child_locations("body")).alias("child_url")
    ).distinct()


def sitemap_page_urls(fetched_resources: DataFrame) -> DataFrame:
    """Page locations of every usable URL-set body; truncated bodies keep complete entries."""
    bodies = usable(fetched_resources).filter(~F.col("body").contains("<sitemapindex"))
    return bodies.select(
        "scan_id", F.col("url").alias("sitemap_url"), F.explode(url_set_locations("body")).alias("page_url")
    ).distinct()


def sitemap_expand(seeds: DataFrame, edges: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Every sitemap reachable from a scan's seeds through index links, at its least depth.

    Breadth-first: each level joins the frontier to the edges of the same scan and keeps only
    sitemaps not reached before, so cycles end.  Each level is materialised once, so the plan
    (and recomputation after a lost executor) stays short; the loop stops at the first empty
    level or at ``max_depth``.
    """
    frontier = reliable_checkpoint(seeds.select("scan_id", "sitemap_url").distinct().withColumn("depth", F.lit(0)))
    levels = [frontier]
    links = edges.select("scan_id", F.col("parent_url").alias("sitemap_url"), "child_url")
    for depth in range(1, max_depth + 1):
        seen = levels[0].select("scan_id", "sitemap_url")
        for level in levels[1:]:
            seen = seen.unionByName(level.select("scan_id", "sitemap_url"))
        step = (
            frontier.join(links, ["scan_id", "sitemap_url"], "inner")
            .select("scan_id", F.col("child_url").alias("sitemap_url"))
            .distinct()
            .join(seen, ["scan_id", "sitemap_url"], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        frontier = reliable_checkpoint(step)
        if frontier.isEmpty():
            break
        levels.append(frontier)
    reached = levels[0]
    for level in levels[1:]:
        reached = reached.unionByName(level)
    return reached


def html_page_filter(page_urls: DataFrame) -> DataFrame:
    """Mark each distinct discovered page URL as an HTML page or an asset file."""
    return page_urls.select("scan_id", "page_url").distinct().withColumn("is_html", ~is_asset_url("page_url"))


def reached_sitemaps(scan_requests: DataFrame, fetched_resources: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    return sitemap_expand(sitemap_seeds(scan_requests, fetched_resources), sitemap_index_children(fetched_resources), max_depth)


def url_dedup(reached: DataFrame, page_urls: DataFrame) -> DataFrame:
    """Distinct page URLs (exact text) of all sitemaps a scan reached, assets dropped."""
    pages = page_urls.join(reached.select("scan_id", "sitemap_url"), ["scan_id", "sitemap_url"], "left_semi")
    pages = pages.filter(~is_asset_url("page_url"))
    return pages.groupBy("scan_id", F.col("page_url").alias("target_url")).agg(F.count(F.lit(1)).alias("n_sitemaps"))


def site_url_discovery(scan_requests: DataFrame, fetched_resources: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Capped, ordered page targets of every site scan, with the count before the cap."""
    reached = reached_sitemaps(scan_requests, fetched_resources, max_depth)
    urls = url_dedup(reached, sitemap_page_urls(fetched_resources))
    return rank_site_urls(scan_requests, urls)


def rank_site_urls(scan_requests: DataFrame, urls: DataFrame) -> DataFrame:
    scans = site_scans(scan_requests).filter(F.col("max_urls") >= 0).select("scan_id", "max_urls")
    urls = urls.join(scans, "scan_id", "inner")
    ranked = add_positions(urls.select("scan_id", "target_url", "max_urls"), ["scan_id"], [F.col("target_url")])
    # Positions are dense from 1, so the highest one is the number of distinct URLs.
    counts = ranked.groupBy("scan_id").agg(F.max("position").alias("discovered"))
    kept = ranked.filter(F.col("position") <= F.col("max_urls"))
    return kept.join(counts, "scan_id", "inner").select("scan_id", "position", "target_url", "discovered")


def sitemap_health(scan_requests: DataFrame, fetched_resources: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Fetch and parse state of every sitemap a site scan reached."""
    reached = reached_sitemaps(scan_requests, fetched_resources, max_depth)
    fetches = fetched_resources.select(
        "scan_id", F.col("url").alias("sitemap_url"), "status", "fetched_at",
        F.when(~F.col("status").between(400, 599), F.col("body").contains("<sitemapindex")).alias("_index"),
        F.when(~F.col("status").between(400, 599), F.trim(F.col("body")).contains("</urlset>")).alias("_closed"),
    )
    state = fetches.groupBy("scan_id", "sitemap_url").agg(
        F.lit(True).alias("fetched"),
        F.max(~F.col("status").between(400, 599)).alias("usable"),
        F.max_by("status", F.struct("fetched_at", "status")).alias("last_status"),
        F.max("_index").alias("_any_index"),
        F.max(F.when(F.col("_index") == F.lit(False), F.col("_closed"))).alias("_any_closed"),
    )
    pages = sitemap_page_urls(fetched_resources).groupBy("scan_id", "sitemap_url").agg(F.count(F.lit(1)).alias("page_urls"))
    out = reached.join(state, ["scan_id", "sitemap_url"], "left").join(pages, ["scan_id", "sitemap_url"], "left")
    kind = F.when(F.col("_any_index"), F.lit("index")).when(F.col("usable"), F.lit("urlset"))
    return out.select(
        "scan_id", "sitemap_url", "depth",
        F.coalesce("fetched", F.lit(False)).alias("fetched"),
        F.coalesce("usable", F.lit(False)).alias("usable"),
        "last_status",
        kind.alias("kind"),
        F.coalesce("page_urls", F.lit(0)).cast("bigint").alias("page_urls"),
        F.when(kind == F.lit("urlset"), ~F.coalesce("_any_closed", F.lit(False))).alias("truncated"),
    )


def orphan_sitemaps(scan_requests: DataFrame, fetched_resources: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Usable sitemap files of a scan that no seed or index of the scan reaches."""
    reached = reached_sitemaps(scan_requests, fetched_resources, max_depth)
    files = usable(fetched_resources).filter(F.col("body").contains("<urlset") | F.col("body").contains("<sitemapindex"))
    files = files.select("scan_id", "url").distinct()
    return files.join(reached.select("scan_id", F.col("sitemap_url").alias("url")), ["scan_id", "url"], "left_anti")


def robots_directive_lint(scan_requests: DataFrame, fetched_resources: DataFrame) -> DataFrame:
    """Sitemap lines of robots.txt files that are ignored or suspicious."""
    lines = robots_lines(scan_requests, fetched_resources).filter(F.lower("line").contains("sitemap:"))
    lower = F.lower("line")
    counted = lower.startswith("sitemap:")
    value = _directive_value(F.col("line"))
    hash_pos = F.instr(F.col("line"), "#")
    issues = [
        ("indented", F.col("line").rlike(f"^{WHITE_SPACE_CLASS}")),
        ("commented", (hash_pos > 0) & (hash_pos < F.instr(lower, "sitemap:"))),
        ("empty_value", counted & (value == F.lit(""))),
        ("relative", counted & ~value.startswith("http")),
        ("inline_comment", counted & value.contains("#")),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in issues])
    return lines.select(
        "scan_id", "url", "line_number", F.explode(F.filter(flags, lambda i: i.isNotNull())).alias("issue"), "line"
    ).distinct()


def fetch_retry_stats(fetched_resources: DataFrame) -> DataFrame:
    """Fetch attempts per scan and URL: retries, failures and the final status."""
    fetches = fetched_resources.select("fetch_id", "scan_id", "url", "status", "fetched_at").dropDuplicates(["fetch_id"])
    failed = F.col("status").between(400, 599)
    return fetches.groupBy("scan_id", "url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(failed, 1)).alias("failed"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("last_status"),
        F.max(~failed).alias("ok"),
    )


def site_fetch_queue(scan_requests: DataFrame, fetched_resources: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """The robots.txt files and sitemaps that each site scan still has to fetch, with the attempts so far.

    A scan's sitemaps are known once its robots.txt was answered, if only by an error.  An answer settles a URL;
    a server error (500-599) doesn't, so the URL is worth another attempt.
    """
    settles = ~F.col("status").between(500, 599)
    answered = fetched_resources.groupBy("scan_id", "url").agg(F.max(settles).alias("_settled"))
    fetches = fetch_retry_stats(fetched_resources).select("scan_id", "url", "attempts", "last_status").join(answered, ["scan_id", "url"])
    robots = site_scans(scan_requests).select("scan_id", F.col("robots_url").alias("url"))
    known = robots.join(answered, ["scan_id", "url"], "left_semi").select("scan_id")
    sitemaps = reached_sitemaps(scan_requests, fetched_resources, max_depth).join(known, "scan_id", "left_semi")
    wanted = robots.union(sitemaps.select("scan_id", "sitemap_url")).distinct()
    return wanted.join(fetches, ["scan_id", "url"], "left").where("_settled IS NOT TRUE").select(
        "scan_id", "url", F.coalesce("attempts", F.lit(0).cast("bigint")).alias("attempts"), "last_status"
    )
