"""Build manifests: one JSON document per site that records a build's output.

``{"build_id": ..., "boards": [{"out": ..., "rows": ..., "bytes": ..., "src": [...]}],
"built_at": ...}``. A static board has null ``rows`` and no ``src``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpress.functions.findings import first_matching_code
from boardpress.functions.text import sha256
from boardpress.operators.columns import with_columns_evaluated_once
from boardpress.operators.publishing.audits import inspect_pages
from boardpress.operators.skew import build_lookup_table, with_lag
from boardpress.session import temporary_settings
from boardpress.sources.ordered_files import write_in_order
from boardpress.sources.output_folder import AFTER_BOARDS, BEFORE_BOARD, manifest_path
from boardpress.sources.scratch import materialize

# Use variants because a typed JSON reader would coerce the number 5 to the string "5".
_MANIFEST = "struct<build_id: variant, built_at: variant, boards: array<variant>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# JSON allows duplicate keys; the last value is used.
_ALLOW_DUPLICATE_KEYS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def _to_json_value(value: str) -> Column:
    json_array = F.to_json(F.array(value))
    return F.substr(json_array, F.lit(2), F.length(json_array) - 2)


def write_manifests(pages: DataFrame, sources: DataFrame, output_dir: str) -> None:
    """Create or overwrite the manifest of each site in ``pages``.

    ``pages`` must be materialized and have a string ``built_at`` column. Each board is written as an
    opening JSON fragment, one fragment per source file and a closing fragment, so large sites and
    long source lists are never collected in one place.
    """
    sort_key = F.struct("board_ord", "dataset")
    with_bounds = pages.join(
        build_lookup_table(
            pages, "site", first_board=F.min(sort_key), last_board=F.max(sort_key)
        ),
        "site",
    )

    def text_if(condition: Column, text: Column | str, otherwise: str = "") -> Column:
        return F.when(condition, text).otherwise(otherwise)

    has_sources = F.col("first_ord").isNotNull()
    header = F.format_string(
        '{\n  "build_id": %s,\n  "boards": [', _to_json_value("build_id")
    )
    footer = F.format_string(f"{AFTER_BOARDS}%s\n}}\n", _to_json_value("built_at"))
    fields = F.format_string(
        f'{BEFORE_BOARD}%s, "rows": %s, "bytes": %s',
        *map(_to_json_value, ("dataset", "n_rows", "n_bytes")),
    )
    opening = F.concat(
        text_if(sort_key == F.col("first_board"), header, ","),
        fields,
        text_if(has_sources, ', "src": ['),
    )
    closing = F.concat(
        text_if(has_sources, "]}", "}"),
        text_if(sort_key == F.col("last_board"), footer),
    )
    board_json = F.stack(F.lit(2), F.lit(0), opening, F.lit(2), closing).alias(
        "step", "content"
    )

    page_sources = pages.join(
        sources.select("dataset", "file_ord", F.col("path").alias("src")), "dataset"
    )
    source_json = F.concat(
        text_if(F.col("file_ord") > F.col("first_ord"), ", "), _to_json_value("src")
    ).alias("content")
    board_cols = [manifest_path(), "board_ord", "dataset"]
    fragments = with_bounds.select(*board_cols, board_json).unionByName(
        page_sources.select(
            *board_cols, F.lit(1).alias("step"), "file_ord", source_json
        ),
        allowMissingColumns=True,
    )
    chunk_id = F.expr(
        "shiftleft(4L * board_ord + step, 23) + shiftright(zeroifnull(file_ord), 10)"
    )
    write_in_order(
        fragments, output_dir, ["board_ord", "dataset", "step", "file_ord"], chunk_id
    )


def _cast_if_type(value: Column, sql_type: str) -> Column:
    return F.when(F.schema_of_variant(value) == sql_type, value.try_cast(sql_type))


def _parse_entry(entry: Column, position: Column) -> Column:
    def get_field(name: str, sql_type: str) -> Column:
        return _cast_if_type(F.try_variant_get(entry, f"$.{name}", "variant"), sql_type)

    return F.struct(
        (position + 1).alias("entry_no"),
        get_field("out", "STRING").alias("dataset"),
        get_field("rows", "BIGINT").alias("n_rows"),
        get_field("bytes", "BIGINT").alias("n_bytes"),
        F.try_variant_get(entry, "$.src", "array<string>").alias("src"),
    )


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Parse each JSON ``body``, adding ``build_id``, ``built_at``, ``entries`` and ``is_valid``.

    A valid body is exactly one object with a string ``build_id`` and a ``boards`` array.
    Spark's parser ignores content after the first value, so the body is wrapped in an array and
    must be followed directly by a sentinel holding its own hash, which the body cannot contain.
    The result is materialized and retains ``body`` only for invalid manifests.
    """
    wrapped_json = F.concat(
        F.lit("["), "body", F.lit(',{"build_id":"'), "seal", F.lit('"}]')
    )
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(manifests, seal=sha256("body")),
        pair=F.from_json(wrapped_json, f"array<{_MANIFEST}>", _STRICT_JSON),
    )
    sentinel_matches = _cast_if_type(F.get("pair", 1)["build_id"], "STRING") == F.col(
        "seal"
    )
    manifest = F.when(sentinel_matches, F.get("pair", 0))
    validated = parsed.select(
        *manifests.columns,
        _cast_if_type(manifest["build_id"], "STRING").alias("build_id"),
        _cast_if_type(manifest["built_at"], "STRING").alias("built_at"),
        F.transform(manifest["boards"], _parse_entry).alias("entries"),
    ).withColumn(
        "is_valid", F.col("build_id").isNotNull() & F.col("entries").isNotNull()
    )
    with temporary_settings(manifests.sparkSession, _ALLOW_DUPLICATE_KEYS):
        return materialize(
            validated.withColumn("body", F.when(~F.col("is_valid"), F.col("body")))
        )


def explode_manifest_entries(parsed: DataFrame) -> DataFrame:
    """Return one row per page listed in a valid parsed manifest, with a 1-based ``entry_no``.

    ``n_rows``, ``n_bytes`` and ``src`` are null if missing or of the wrong type.
    """
    entries = parsed.filter("is_valid").select("*", F.inline("entries"))
    return entries.filter(F.col("dataset").isNotNull()).drop(
        "body", "entries", "is_valid"
    )


def board_history(entries: DataFrame) -> DataFrame:
    """Return one row per site, board and build.

    ``shrank`` is true if the row count fell by more than half since the previous build.
    If a build was archived more than once, the latest copy is used.
    """
    n_sources = F.zeroifnull(F.array_size("src")).alias("n_sources")
    latest_stats = F.max_by(
        F.struct("n_rows", "n_bytes", n_sources), F.struct("manifest_id", "entry_no")
    )
    build_keys = ["site", "dataset", "build_id"]
    builds = materialize(
        entries.groupBy(*build_keys)
        .agg(latest_stats.alias("last"))
        .select(*build_keys, "last.*")
    )
    build_month = F.substring("build_id", 1, len("yyyyMM"))
    history = with_lag(
        builds, ["site", "dataset"], "build_id", build_month, "n_rows", "previous_rows"
    )
    has_large_drop = 2 * F.col("n_rows").cast("decimal(20,0)") < F.col("previous_rows")
    return history.withColumn("shrank", has_large_drop.eqNullSafe(True))


def reconcile_pages(entries: DataFrame, pages: DataFrame) -> DataFrame:
    """Reconcile each live page against its latest manifest entry.

    ``status`` is ``page_missing``, ``unlisted``, ``other_build``, ``bytes_differ``, ``rows_differ``
    or ``ok``.
    """
    sortable_entry = F.struct(
        "build_id", "manifest_id", "entry_no", "n_rows", "n_bytes"
    )
    latest_entries = entries.groupBy("dataset").agg(
        F.max(sortable_entry).alias("listed")
    )
    live_pages = inspect_pages(pages.select("dataset", "build_id", "html"))

    def differs(manifest_field: str, page_col: str) -> Column:
        return ~F.col(f"listed.{manifest_field}").eqNullSafe(F.col(page_col))

    status_conditions = {
        "page_missing": F.col("n_bytes").isNull(),
        "unlisted": F.col("listed").isNull(),
        "other_build": differs("build_id", "build_id"),
        "bytes_differ": differs("n_bytes", "n_bytes"),
        "rows_differ": differs("n_rows", "payload_rows"),
    }
    return latest_entries.join(live_pages, "dataset", "full").select(
        "dataset",
        F.col("listed.build_id").alias("manifest_build_id"),
        first_matching_code(status_conditions, "ok").alias("status"),
    )
