"""Ingest CSV exports of any size, loading valid records into a typed table and quarantining the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from boardpress.functions.findings import first_matching_code
from boardpress.functions.pii import DEFAULT_RULES, PiiRules
from boardpress.functions.text import LF, null_if_empty
from boardpress.jobs.report import RunReport
from boardpress.operators.extracts.records import read_numbered_records
from boardpress.operators.skew import filter_by_keys
from boardpress.sources.folders import open_files
from boardpress.sources.scratch import materialize
from boardpress.sources.stores import AppendLog

# A record's source position: file path, 1-based record number and starting line. The header is line 0.
_POSITION_SCHEMA = "path string, record_no bigint, first_line bigint"
_REASON_SCHEMA = "status string, fields array<string>"


class ExportTable:
    """A table with a declared ``schema`` that is loaded from CSV exports, plus its quarantine table.

    ``loaded`` holds the source position and typed columns of each valid record. ``quarantine`` holds the same
    for rejected records, plus their raw ``fields`` and a ``status``: ``pii`` if a string column contains contact
    details, or ``malformed`` if the fields do not match the schema. The quarantine is stored in its own
    folder so that access to it can be restricted separately.
    """

    def __init__(
        self, spark: SparkSession, schema: str, folder: str, quarantine_folder: str
    ):
        self.schema = StructType.fromDDL(schema)
        self.loaded = AppendLog(spark, folder, f"{_POSITION_SCHEMA}, {schema}")
        self.quarantine = AppendLog(
            spark, quarantine_folder, f"{_POSITION_SCHEMA}, {schema}, {_REASON_SCHEMA}"
        )
        column_names = [name.lower() for name in self.quarantine.schema.names]
        if len(set(column_names)) < len(column_names):
            raise ValueError(
                f"Column names must be distinct, and these are taken: {_POSITION_SCHEMA}, {_REASON_SCHEMA}"
            )

    def ingest(
        self,
        paths: DataFrame,
        data_folder: str,
        label: str,
        rules: PiiRules = DEFAULT_RULES,
    ) -> RunReport:
        """Ingest the file at each ``path``. Files are split across tasks even if they contain quoted line breaks.

        Reports one ``path, status, n_loaded, n_quarantined`` outcome per file. A file that is ``missing``,
        ``undecodable``, ``empty`` or ``badly_quoted``, or has a ``bad_header``, is rejected entirely and fails the
        run. Empty fields become null. Reruns with the same ``label`` are idempotent.
        """
        paths = materialize(paths.select("path").distinct())
        records = read_numbered_records(open_files(paths, data_folder))
        # Materialize before computing file outcomes so that the counts match the stored records.
        staged = materialize(self._typed(records, rules))

        status = F.col("status")
        is_data = F.col("record_no") > 0
        bad_header = F.when(
            ~is_data & (F.col("fields") != F.lit(self.schema.names)), "bad_header"
        )
        file_stats = staged.groupBy("path").agg(
            F.coalesce(F.max("fault"), F.max(bad_header), F.lit("loaded")).alias(
                "status"
            ),
            F.count_if(is_data & (status == "ok")).alias("n_loaded"),
            F.count_if(is_data & (status != "ok")).alias("n_quarantined"),
        )
        counts = {
            name: F.when(status == "loaded", F.col(name)).otherwise(0)
            for name in ("n_loaded", "n_quarantined")
        }
        outcomes = materialize(
            paths.join(file_stats, "path", "left")
            .fillna({"status": "missing"})
            .withColumns(counts)
        )

        accepted = filter_by_keys(
            staged.filter(is_data), outcomes.filter(status == "loaded"), "path"
        )
        accepted = accepted.select(
            "path", "record_no", "first_line", "status", "fields", "typed.*"
        )
        self.quarantine.append(accepted.filter(status != "ok"), label)
        self.loaded.append(accepted.filter(status == "ok"), label)
        return RunReport.of("ingestion", outcomes, status != "loaded")

    def _typed(self, records: DataFrame, rules: PiiRules) -> DataFrame:
        """Add a ``typed`` struct and a ``status``, keeping ``fields`` only for headers and rejected records."""

        def get_field(index: int) -> Column:
            return null_if_empty(F.get("fields", index))

        columns = list(enumerate(self.schema))
        typed = F.struct(
            *(
                get_field(i).try_cast(column.dataType).alias(column.name)
                for i, column in columns
            )
        )
        cast_failures = (
            get_field(i).isNotNull() & F.col("typed")[column.name].isNull()
            for i, column in columns
        )
        # No rule can match across a line feed, so each string column is scanned independently.
        texts = F.concat_ws(
            LF,
            *(
                get_field(i)
                for i, column in columns
                if isinstance(column.dataType, StringType)
            ),
        )
        conditions = {
            "pii": rules.any_in(texts),
            "malformed": (F.size("fields") != len(columns))
            | F.array_contains(F.array(*cast_failures), True),
        }
        validated = records.withColumn("typed", typed).withColumn(
            "status", first_matching_code(conditions, "ok")
        )
        return validated.withColumn(
            "fields", F.when(F.expr("record_no = 0 OR status != 'ok'"), F.col("fields"))
        )
