"""Every stored report of every run: page histories, checks to fix and broken page resources.

Reports are read whether a scan planned them or not, so earlier runs and renamed run folders count.
A page is a requested URL by exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitescope.functions.display import display_value
from sitescope.functions.urls import url_domain
from sitescope.operators.ranking import add_positions
from sitescope.operators.reports import latest_versions, parse_reports

#: Order of a page's reports: by time, then by path in code-point order.
AUDIT_ORDER = ("modified_at", "path")
#: Scores from here on pass a check.
PASS_SCORE = 0.9
#: The types that a variant reports for JSON numbers.
NUMBER_TYPES = "^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def joinable(latest: DataFrame) -> DataFrame:
    """Parsed reports with the ``reason`` why one can't join the history, also where it names no page."""
    no_page = F.when(F.coalesce("requested_url", F.lit("")) == "", F.lit("no_page"))
    return latest.withColumn("reason", F.coalesce("reason", no_page))


def stored_reports(report_files: DataFrame, extra: tuple = ()) -> DataFrame:
    """The latest version of every stored report, parsed, with the ``reason`` why one can't join the history.

    ``extra`` holds functions of the parsed report that give further columns.
    """
    return joinable(latest_versions(parse_reports(report_files, extra=extra)))


def page_audit_history(reports: DataFrame) -> DataFrame:
    """The page history of ``stored_reports``: each report numbered, with the change since the one before.

    Numbers come from a distributed sort, and the report before from a join on page, device and number, so
    a page with very many reports is spread over all tasks.
    """
    page = ["requested_url", "mode"]
    scored = reports.where("reason IS NULL").select(
        "path", *page, "modified_at", "performance_score", display_value(F.col("lcp_text")).alias("largest_contentful_paint")
    )
    numbered = add_positions(scored, page, [F.col(c) for c in AUDIT_ORDER], "audit_number")
    before = numbered.select(*page, (F.col("audit_number") + 1).alias("audit_number"), F.col("performance_score").alias("previous_performance"))
    return numbered.join(before, [*page, "audit_number"], "left").select(
        "path", *page, "modified_at", "audit_number", "performance_score", "largest_contentful_paint", "previous_performance",
        (F.col("performance_score") - F.col("previous_performance")).alias("delta_performance"),
    )


def latest_of_pages(reports: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the newest report of each page and device, with the page's lower-cased domain."""
    newest = F.max_by(F.struct(*columns), F.struct(*AUDIT_ORDER))
    pages = reports.where("reason IS NULL").groupBy("requested_url", "mode").agg(newest.alias("_newest"))
    return pages.select(F.lower(url_domain("requested_url")).alias("domain"), "requested_url", "mode", "_newest.*")


def _number(node: Column) -> Column:
    """A JSON number as double; anything else, quoted numbers too, is NULL."""
    return F.when(F.schema_of_variant(node).rlike(NUMBER_TYPES), F.try_variant_get(node, F.lit("$"), "double"))


def check_scores(parsed: Column) -> list[Column]:
    """Every check of a parsed report that has a number as its score: id and score."""
    entries = F.map_entries(F.try_variant_get(parsed, F.lit("$.audits"), "map<string, variant>"))
    scores = F.transform(entries, lambda e: F.struct(e["key"].alias("check_id"), _number(F.try_variant_get(e["value"], F.lit("$.score"), "variant")).alias("score")))
    return [F.filter(scores, lambda s: s["score"].isNotNull()).alias("checks")]


def site_fix_list(reports: DataFrame, pass_score: float = PASS_SCORE) -> DataFrame:
    """The checks of each site and device, those that fail on most pages first.

    ``reports`` are ``stored_reports`` with ``check_scores``; the newest report of each page counts.
    """
    checks = latest_of_pages(reports, "checks").select("domain", "mode", F.explode("checks").alias("check"))
    counted = checks.groupBy("domain", "mode", F.col("check.check_id").alias("check_id")).agg(
        F.count("*").alias("pages"), F.count(F.when(F.col("check.score") < pass_score, 1)).alias("failing"), F.avg("check.score").alias("mean_score")
    )
    worst_first = Window.partitionBy("domain", "mode").orderBy(F.desc("failing"))
    return counted.withColumn("rank", F.dense_rank().over(worst_first))


def failed_requests(parsed: Column) -> list[Column]:
    """The requests of a parsed report that were answered with an error: url and status code."""
    items = F.try_variant_get(parsed, F.lit("$.audits['network-requests'].details.items"), "array<variant>")

    def request(item: Column) -> Column:
        url = F.try_variant_get(item, F.lit("$.url"), "variant")
        return F.struct(
            F.when(F.schema_of_variant(url) == "STRING", F.try_variant_get(url, F.lit("$"), "string")).alias("url"),
            _number(F.try_variant_get(item, F.lit("$.statusCode"), "variant")).alias("code"),
        )

    failed = F.filter(F.transform(items, request), lambda r: (r["url"] != "") & r["code"].between(400, 599) & (r["code"] % 1 == 0))
    return [F.array_distinct(failed).alias("failed_requests")]


def broken_page_resources(reports: DataFrame) -> DataFrame:
    """Files that fail to load on each site's pages, with the pages and status codes concerned.

    ``reports`` are ``stored_reports`` with ``failed_requests``; the newest report of each page counts, so
    repaired files disappear.
    """
    failed = latest_of_pages(reports, "failed_requests").select("domain", "requested_url", F.explode("failed_requests").alias("request"))
    # Counted in two steps, so that a file which fails on all pages of a large site needs no set of these.
    by_page = failed.groupBy("domain", F.col("request.url").alias("resource_url"), "requested_url").agg(F.collect_set(F.col("request.code").cast("int")).alias("codes"))
    codes = by_page.select("domain", "resource_url", F.explode("codes").alias("code")).groupBy("domain", "resource_url").agg(F.sort_array(F.collect_set("code")).alias("status_codes"))
    pages = by_page.groupBy("domain", "resource_url").agg(F.count("*").alias("pages"))
    return pages.join(codes, ["domain", "resource_url"])
