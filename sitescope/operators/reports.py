"""Stored JSON reports: file index, one-pass parsing, matching to planned tasks, metrics.

Bodies are parsed where they are read (a narrow, map-side projection) and only the extracted
fields travel through the shuffles that pick the latest version of each path and match paths
to planned tasks.  No report body is shuffled for its fields; which bodies are worth parsing is told by a
bounded filter over the wanted paths and times.  A session needs ``spark.sql.variant.allowDuplicateKeys``,
which ``build_session`` sets, to read reports that repeat a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.functions.display import display_value
from sitescope.functions.report_json import (
    AUDIT_FIELDS,
    CATEGORY_FIELDS,
    TEXT_FIELDS,
    parse_body,
    reject_reason,
    report_field_columns,
    score_path,
)
from sitescope.operators.members import possible_members
from sitescope.operators.planning import run_number
from sitescope.session import reliable_checkpoint

_PATH_PARTS = "^(.*)/([^/]*)/([^/]*)$"
_REPORT_NAME = "_(desktop|mobile)\\.json\\z"

INDEX_KEYS = ("path", "output_dir", "run_folder", "run_iteration", "mode", "report_key")
TASK_KEY = ("scan_id", "position", "run_iteration", "mode")
RAW_TEXT_COLUMNS = tuple(text for text, _, _ in AUDIT_FIELDS)
RESULT_COLUMNS = (
    "mode", "url", "requested_url", "lighthouse_version", "fetch_time",
    "performance_score", "accessibility_score", "best_practices_score", "seo_score",
    "first_contentful_paint", "largest_contentful_paint", "interactive", "speed_index",
    "total_blocking_time", "cumulative_layout_shift", "timing_total", "run_iteration",
)
METRICS_COLUMNS = (
    "scan_id", "position", "run_iteration", "mode", "target_url", "report_path",
    "url", "requested_url", "lighthouse_version", "fetch_time",
    "performance_score", "accessibility_score", "best_practices_score", "seo_score",
    "first_contentful_paint", "largest_contentful_paint", "interactive", "speed_index",
    "total_blocking_time", "cumulative_layout_shift", "timing_total",
)


def report_file_rows(report_files: DataFrame) -> DataFrame:
    """Stored files that are reports below a 'run_<n>' folder, with path parts (body kept)."""
    parts = report_files.select(
        "*",
        F.regexp_extract("path", _PATH_PARTS, 1).alias("output_dir"),
        F.regexp_extract("path", _PATH_PARTS, 2).alias("run_folder"),
        F.regexp_extract("path", _PATH_PARTS, 3).alias("report_key"),
    )
    parts = parts.filter(F.col("report_key").rlike(_REPORT_NAME) & F.col("run_folder").startswith("run_"))
    parts = parts.withColumn("run_iteration", run_number(F.col("run_folder"))).filter(F.col("run_iteration").isNotNull())
    return parts.withColumn("mode", F.regexp_extract("report_key", _REPORT_NAME, 1))


def report_file_index(report_files: DataFrame) -> DataFrame:
    """One row per report path: its parts and the latest stored version's time and size."""
    rows = report_file_rows(report_files.select("path", "modified_at", "size_bytes"))
    return rows.groupBy(*INDEX_KEYS).agg(
        F.max("modified_at").alias("modified_at"), F.max_by("size_bytes", "modified_at").alias("size_bytes")
    ).select(*INDEX_KEYS, "modified_at", "size_bytes")


def newest_versions(report_files: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Path and latest modification time of every stored file, or of those at ``paths`` only."""
    stored = report_files.select("path", "modified_at")
    newest = stored.groupBy("path").agg(F.max("modified_at").alias("modified_at"), F.count_distinct("modified_at").alias("versions"))
    return newest if paths is None else newest.join(paths.select("path"), "path", "left_semi")


def with_bodies(wanted: DataFrame, report_files: DataFrame) -> DataFrame:
    """``wanted`` file versions (path, modified_at and more), each with its size and body.

    Bodies are shuffled once: copies of a row are grouped by the keys that the join has dealt them by.
    """
    chosen = report_files.select("path", "modified_at", "size_bytes", "body").join(wanted, ["path", "modified_at"])
    copies = chosen.groupBy(*wanted.columns).agg(F.min(F.struct("size_bytes", "body")).alias("_file"))
    return copies.select(*wanted.columns, "_file.size_bytes", "_file.body")


def report_dedup_latest(report_files: DataFrame) -> DataFrame:
    """The latest stored version of every file path, with its number of versions."""
    return with_bodies(newest_versions(report_files), report_files).select("path", "modified_at", "size_bytes", "body", "versions")


def planned_files(plan: DataFrame, report_files: DataFrame) -> DataFrame:
    """The stored file of every planned report path of each scan, unparsed, named by the last task that shares the path.

    Only bodies that may be planned are shuffled.
    """
    task = F.max_by(F.struct("run_iteration", "mode", "report_key", "target_url"), "position")
    tasks = plan.groupBy("scan_id", F.col("report_path").alias("path")).agg(task.alias("_task"))
    tasks = tasks.join(newest_versions(report_files).drop("versions"), "path").select("path", "modified_at", "scan_id", "_task.*")
    tasks = reliable_checkpoint(tasks)  # read twice: to filter the files, and to name them
    found = with_bodies(tasks, possible_members(report_files, tasks, ["path", "modified_at"]))
    return found.select("scan_id", F.col("path").alias("report_path"), "run_iteration", "mode", "report_key", "target_url", "modified_at", "body")


def drift_columns(parsed: F.Column) -> list[F.Column]:
    """Shape flags of a readable report: what needed a default or a coercion."""
    def node(path: str) -> F.Column:
        return F.try_variant_get(parsed, F.lit(path), "variant")

    def absent_or_null(path: str) -> F.Column:
        n = node(path)
        return n.isNull() | F.is_variant_null(n)

    quoted = F.lit(False)
    for _, cat in CATEGORY_FIELDS:
        quoted = quoted | F.coalesce(F.schema_of_variant(node(score_path(cat))) == F.lit("STRING"), F.lit(False))
    total = node("$.timing.total")
    return [
        quoted.alias("quoted_score"),
        absent_or_null("$.categories").alias("no_categories"),
        absent_or_null("$.audits").alias("no_audits"),
        node("$.timing").isNull().alias("no_timing"),
        F.coalesce(F.is_variant_null(total), F.lit(False)).alias("null_total"),
    ]


def parse_reports(report_files: DataFrame, with_drift: bool = False, extra: tuple = ()) -> DataFrame:
    """Every stored report version parsed once: path parts, reject reason and fixed fields.

    ``extra`` holds functions of the parsed variant returning further named columns.  Of a repeated
    key in a report the last value counts.
    """
    rows = report_file_rows(report_files)
    with_variant = rows.select(*INDEX_KEYS, "modified_at", "body", parse_body(F.col("body")).alias("_v"))
    cols = [*INDEX_KEYS, "modified_at", reject_reason(F.col("body"), F.col("_v")).alias("reason"), *report_field_columns(F.col("_v"))]
    if with_drift:
        cols += drift_columns(F.col("_v"))
    for make in extra:
        cols += make(F.col("_v"))
    return with_variant.select(*cols)


def latest_versions(parsed: DataFrame) -> DataFrame:
    """Keep the parsed latest version (by modified_at) of each path; repeats count once."""
    payload = [c for c in parsed.columns if c != "path"]
    latest = parsed.groupBy("path").agg(F.max_by(F.struct(*payload), "modified_at").alias("_r"))
    return latest.select("path", *[F.col(f"_r.{c}").alias(c) for c in payload])


def audit_results(plan: DataFrame, index: DataFrame) -> DataFrame:
    """Planned tasks matched to the indexed file at their report path."""
    files = index.select(F.col("path").alias("report_path"), "modified_at")
    return plan.join(files, "report_path", "inner").select(
        "scan_id", "position", "run_iteration", "mode", "target_url", "report_path", "modified_at"
    )


def latest_outcomes(audit_events: DataFrame) -> DataFrame:
    """Kind of the latest outcome event (by event_time, then event_id) of every task."""
    outcomes = audit_events.filter(F.col("kind").isin("saved", "timeout", "error"))
    return outcomes.groupBy("scan_id", "target_url", "run_iteration", "mode").agg(
        F.max_by("kind", F.struct("event_time", "event_id")).alias("outcome")
    )


def interrupted_scan_ids(audit_events: DataFrame) -> DataFrame:
    return audit_events.filter(F.col("kind") == "interrupted").select("scan_id").distinct().withColumn("_stopped", F.lit(True))


def audit_missing(plan: DataFrame, index: DataFrame, audit_events: DataFrame) -> DataFrame:
    """Planned tasks without a report file, with the logged reason."""
    missing = plan.join(index.select(F.col("path").alias("report_path")), "report_path", "left_anti")
    missing = missing.join(latest_outcomes(audit_events), ["scan_id", "target_url", "run_iteration", "mode"], "left")
    missing = missing.join(interrupted_scan_ids(audit_events), "scan_id", "left")
    reason = F.coalesce(F.col("outcome"), F.when(F.col("_stopped"), F.lit("interrupted")), F.lit("unknown"))
    return missing.select("scan_id", "position", "run_iteration", "mode", "target_url", "report_path", reason.alias("reason"))


def matched_reports(plan: DataFrame, report_files: DataFrame, with_drift: bool = False, extra: tuple = ()) -> DataFrame:
    """Planned tasks joined to the parsed latest version of their report file.

    The versions to read are found on paths and times alone, so few other bodies are parsed.
    """
    wanted = newest_versions(report_files, plan.select(F.col("report_path").alias("path")))
    files = possible_members(report_files, wanted, ["path", "modified_at"])
    latest = latest_versions(parse_reports(files, with_drift, extra))
    latest = latest.withColumnRenamed("path", "report_path").drop("run_iteration", "mode")
    return plan.select("scan_id", "position", "run_iteration", "mode", "target_url", "report_path").join(latest, "report_path", "inner")


def report_metrics_from(matched: DataFrame) -> DataFrame:
    cols = ["scan_id", "position", "run_iteration", "mode", "report_path"]
    cols += [name for name, _ in TEXT_FIELDS] + [name for name, _ in CATEGORY_FIELDS] + list(RAW_TEXT_COLUMNS) + ["timing_total"]
    return matched.filter(F.col("reason").isNull()).select(*cols)


def report_rejects_from(matched: DataFrame) -> DataFrame:
    return matched.filter(F.col("reason").isNotNull()).select("scan_id", "position", "run_iteration", "mode", "report_path", "reason")


def numeric_from(matched: DataFrame) -> DataFrame:
    """Result columns of readable reports typed as numbers."""
    return typed_reports(matched.filter(F.col("reason").isNull()))


def typed_reports(matched: DataFrame, *more: str) -> DataFrame:
    """Result columns typed as numbers, display texts by the digit-and-dot rule; ``more`` columns stay."""
    parsed = [display_value(F.col(text)).alias(measure) for text, measure, _ in AUDIT_FIELDS]
    scores = [F.col(name) for name, _ in CATEGORY_FIELDS]
    texts = [F.col(name) for name, _ in TEXT_FIELDS]
    return matched.select(
        "scan_id", "position", "run_iteration", "mode", "target_url", "report_path",
        *texts, *scores, *parsed, F.col("timing_total"), *more,
    )


def report_metrics(plan: DataFrame, report_files: DataFrame) -> DataFrame:
    """Fixed report fields of every matched, readable report, display values as text."""
    return report_metrics_from(matched_reports(plan, report_files))


def report_rejects(plan: DataFrame, report_files: DataFrame) -> DataFrame:
    """Matched reports whose body is not a readable JSON object, with the reason."""
    return report_rejects_from(matched_reports(plan, report_files))


def report_ingest(plan: DataFrame, report_files: DataFrame) -> DataFrame:
    """The typed metrics table: one row per planned task with a readable latest report."""
    return numeric_from(matched_reports(plan, report_files))


def display_value_parse(metrics_text: DataFrame) -> DataFrame:
    """Every distinct display text of the reports with its parsed number."""
    texts = metrics_text.select(F.explode(F.array(*[F.col(c) for c in RAW_TEXT_COLUMNS])).alias("display_text"))
    texts = texts.filter(F.col("display_text").isNotNull()).distinct()
    return texts.withColumn("value", display_value(F.col("display_text")))


def report_schema_drift(plan: DataFrame, report_files: DataFrame) -> DataFrame:
    """Per auditor version, report shapes that need defaults or coercion when read."""
    matched = matched_reports(plan, report_files, with_drift=True).filter(F.col("reason").isNull())
    bad_display = F.lit(False)
    for text, _, _ in AUDIT_FIELDS:
        bad_display = bad_display | F.coalesce((F.col(text) != F.lit("")) & display_value(F.col(text)).isNull(), F.lit(False))
    flags = ("quoted_score", "no_categories", "no_audits", "no_timing", "null_total")
    rows = matched.select(F.coalesce("lighthouse_version", F.lit("")).alias("lighthouse_version"), *flags, bad_display.alias("bad_display"))
    return rows.groupBy("lighthouse_version").agg(
        F.count(F.lit(1)).alias("reports"), *[F.count(F.when(F.col(f), 1)).alias(f) for f in (*flags, "bad_display")]
    )


def audit_coverage(plan: DataFrame, index: DataFrame, matched: DataFrame) -> DataFrame:
    """Per scan: planned tasks, those with files, parsed, rejected and missing reports."""
    with_file = audit_results(plan, index).groupBy("scan_id").agg(F.count(F.lit(1)).alias("with_file"))
    outcome = matched.groupBy("scan_id").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("parsed"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )
    planned = plan.groupBy("scan_id").agg(F.count(F.lit(1)).alias("planned"))
    out = planned.join(with_file, "scan_id", "left").join(outcome, "scan_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "scan_id", "planned",
        F.coalesce("with_file", zero).alias("with_file"),
        F.coalesce("parsed", zero).alias("parsed"),
        F.coalesce("rejected", zero).alias("rejected"),
        (F.col("planned") - F.coalesce("with_file", zero)).alias("missing"),
    )
