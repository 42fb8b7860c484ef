"""Contain a data leak: withdraw pages with PII from the output folder and list the accounts to notify."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpress.functions.findings import first_matching_code
from boardpress.functions.pii import DEFAULT_RULES, PiiRules
from boardpress.functions.text import drop_first_line, first_line, sha256
from boardpress.jobs.report import RunReport
from boardpress.operators.privacy.exposure import find_accounts_in_pages
from boardpress.operators.publishing.snapshots import extract_page_data, with_page_data
from boardpress.operators.skew import filter_by_keys
from boardpress.sources.folders import with_digests
from boardpress.sources.output_folder import fetch_pages, list_pages, restore_pages
from boardpress.sources.scratch import materialize
from boardpress.sources.stores import AppendLog

# A page that identifies at least this many accounts counts as a leak even if no PII rule matches it.
MIN_ACCOUNTS = 10
# Placeholder served in place of a withdrawn page until a build republishes it.
WITHDRAWAL_NOTICE = (
    "<!doctype html><title>Withdrawn</title><p>This page has been withdrawn.\n"
)


class LivePages:
    """An output folder from which pages can be withdrawn.

    A withdrawn page is replaced atomically, as in a build, by ``WITHDRAWAL_NOTICE`` and is then treated as
    absent. ``quarantine`` holds the original pages, and ``notifications`` holds a ``dataset, user_id``
    row for each account they exposed. Both are stored in ``restricted_folder``, which must not be served.
    """

    def __init__(self, spark: SparkSession, folder: str, restricted_folder: str):
        self.spark, self.folder = spark, folder
        self.quarantine = AppendLog(
            spark, f"{restricted_folder}/quarantine", "dataset string, html string"
        )
        self.notifications = AppendLog(
            spark,
            f"{restricted_folder}/notifications",
            "dataset string, user_id bigint",
        )
        self._actions = AppendLog(
            spark, f"{restricted_folder}/actions", "dataset string, action string"
        )

    def pages(self, datasets: DataFrame | None = None) -> DataFrame:
        """Return ``dataset, html`` for the pages currently in the folder, optionally limited to ``datasets``."""
        datasets = list_pages(self.spark, self.folder) if datasets is None else datasets
        return fetch_pages(datasets, self.folder).filter(
            F.col("html") != WITHDRAWAL_NOTICE
        )

    def withdraw_exposed(
        self, signups: DataFrame, scan_id: str, rules: PiiRules = DEFAULT_RULES
    ) -> RunReport:
        """Withdraw each page whose data matches a PII rule or identifies at least ``MIN_ACCOUNTS`` accounts.

        A page's ``action`` is ``withdrawn`` (which fails the run), ``kept``, or ``unchecked`` if it has no
        decodable data. A file is replaced only after all logs are written, and only if its hash still matches
        the quarantined copy. An interrupted scan can therefore be resumed with the same ``scan_id``,
        without affecting pages that were rebuilt in the meantime.
        """
        if not self._actions.has(scan_id):
            self._put_on_record(materialize(self.pages()), signups, scan_id, rules)
        backups = self.quarantine.update(scan_id).select(
            "dataset", sha256("html").alias("secured_sha256")
        )
        unchanged = with_digests(backups, self.folder, "page_sha256", "dataset").filter(
            "page_sha256 = secured_sha256"
        )
        restore_pages(
            unchanged.withColumn("html", F.lit(WITHDRAWAL_NOTICE)), self.folder
        )
        return RunReport.of(
            "withdrawal", self._actions.update(scan_id), F.col("action") == "withdrawn"
        )

    def _put_on_record(
        self, pages: DataFrame, signups: DataFrame, scan_id: str, rules: PiiRules
    ) -> None:
        text = F.col("text")
        exposed_accounts = materialize(
            find_accounts_in_pages(extract_page_data(pages), signups)
        )
        findings = F.concat(
            rules.tokens_in(first_line(text)), rules.rules_in(drop_first_line(text))
        )
        action_conditions = {
            "unchecked": F.col("n_findings").isNull(),
            "withdrawn": (F.col("n_findings") > 0) | (F.col("count") >= MIN_ACCOUNTS),
        }
        outcomes = materialize(
            with_page_data(pages)
            .select(
                "dataset",
                F.when(text.isNotNull(), F.size(findings)).alias("n_findings"),
            )
            .join(exposed_accounts.groupBy("dataset").count(), "dataset", "left")
            .select(
                "dataset",
                first_matching_code(action_conditions, "kept").alias("action"),
            )
        )
        withdrawn = outcomes.filter(F.col("action") == "withdrawn")
        self.quarantine.append(filter_by_keys(pages, withdrawn, "dataset"), scan_id)
        self.notifications.append(
            exposed_accounts.join(withdrawn, "dataset", "left_semi"), scan_id
        )
        self._actions.append(outcomes, scan_id)
