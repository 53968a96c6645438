"""One audit run over a data folder: the chain of intermediate tables, built once each.

Every query job creates an ``AuditRun`` and asks for the tables it needs; intermediate
results used by several later steps are built once per run.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sitescope.operators import discovery, planning, reports, summary, targets
from sitescope.session import reliable_checkpoint
from sitescope.sources.tables import AuditInputs


class AuditRun:
    def __init__(self, spark: SparkSession, data_dir: str, max_depth: int = discovery.DEFAULT_MAX_DEPTH):
        self.spark = spark
        self.inputs = AuditInputs(spark, data_dir)
        self.max_depth = max_depth

    @cached_property
    def scans(self) -> DataFrame:
        return self.inputs.scan_requests

    @cached_property
    def site_urls(self) -> DataFrame:
        """Distinct page URLs found for every site scan, before the cap."""
        responses = self.inputs.fetched_resources
        reached = discovery.reached_sitemaps(self.scans, responses, self.max_depth)
        return discovery.url_dedup(reached, discovery.sitemap_page_urls(responses))

    @cached_property
    def targets(self) -> DataFrame:
        site_pages = discovery.rank_site_urls(self.scans, self.site_urls)
        return targets.all_targets(self.scans, self.inputs.url_list_lines, site_pages)

    @cached_property
    def run_ranges(self) -> DataFrame:
        return planning.next_run_range(self.scans, self.inputs.run_folders)

    @cached_property
    def plan(self) -> DataFrame:
        return planning.audit_planning(self.scans, self.targets, self.run_ranges)

    @cached_property
    def index(self) -> DataFrame:
        return reports.report_file_index(self.inputs.report_files)

    @cached_property
    def matched(self) -> DataFrame:
        """Planned tasks with their parsed latest report, materialised once per run."""
        plan = reliable_checkpoint(self.plan)  # read twice: to choose the files, and to match them
        return reliable_checkpoint(reports.matched_reports(plan, self.inputs.report_files))

    @cached_property
    def metrics(self) -> DataFrame:
        return reports.numeric_from(self.matched)

    @cached_property
    def averages(self) -> DataFrame:
        return summary.mode_averages(self.metrics)

    @cached_property
    def average_rows(self) -> DataFrame:
        return summary.average_rows(self.averages)

    @cached_property
    def summary(self) -> DataFrame:
        return summary.scan_summary(self.average_rows, self.metrics)
