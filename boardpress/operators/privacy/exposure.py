"""Distinguish real PII leaks from false positives by matching extracts against account records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpress.functions.pii import DEFAULT_RULES, EMAIL, PHONE, PiiRules
from boardpress.functions.text import first_line
from boardpress.operators.columns import with_columns_evaluated_once
from boardpress.operators.extracts.decoding import decode_files, explode_lines
from boardpress.operators.extracts.records import read_columns
from boardpress.operators.skew import salted_join
from boardpress.sources.scratch import materialize

_PLAIN_INTEGER = r"\A(0|-?[1-9][0-9]{0,18})\z"
# A contact shared by many accounts fans out in the join, so keep the input rows per task low.
_MATCHES_PER_TASK = 16


def _normalize_phone(phone: Column) -> Column:
    return F.regexp_replace(phone, r"\P{Nd}+", "")


def _normalize_email(email: Column) -> Column:
    return F.lower(F.trim(email))


# Each entry is (PII rule, signups column, normalizer applied to both sides of the join).
_CONTACTS = ((PHONE, "phone", _normalize_phone), (EMAIL, "email", _normalize_email))


def find_accounts_in_files(files: DataFrame, signups: DataFrame) -> DataFrame:
    """Find account contact details, returning ``first_line`` and ``n_lines`` per file, account and rule."""
    return _match_contacts(decode_files(files), "path", signups)


def find_accounts_in_pages(page_data: DataFrame, signups: DataFrame) -> DataFrame:
    """Return ``dataset, user_id`` for each account exposed in a page's ``text`` by contact details or an ID field."""
    fields = F.array_distinct(F.split("text", "[,\n]"))
    ids = F.filter(fields, lambda field: field.rlike(_PLAIN_INTEGER)).try_cast(
        "array<bigint>"
    )
    id_matches = page_data.select("dataset", F.explode(ids).alias("user_id")).join(
        signups, "user_id", "left_semi"
    )
    return (
        _match_contacts(page_data, "dataset", signups)
        .select("dataset", "user_id")
        .unionByName(id_matches)
        .distinct()
    )


def _match_contacts(documents: DataFrame, key: str, signups: DataFrame) -> DataFrame:
    """Match the phone numbers and email addresses in each document's ``text`` against account records.

    Occurrences are aggregated per document and contact before the join, so a value repeated on
    every line joins only once. Contacts that appear in many documents are salted to avoid skew.
    """
    line_map_args, account_map_args = [], []
    for rule, column, normalize in _CONTACTS:
        matches = F.array_distinct(
            F.transform(rule.all_matches(F.col("line")), normalize)
        )
        line_map_args += [F.lit(rule.name), matches]
        account_map_args += [F.lit(rule.name), normalize(F.col(column))]

    def has_contact(text_col: str) -> Column:
        return PHONE.found_in(F.col(text_col)) | EMAIL.found_in(F.col(text_col))

    join_key = F.concat_ws(":", "rule", "contact")
    occurrences = materialize(
        explode_lines(documents.filter(has_contact("text")), key)
        .filter(has_contact("line"))
        .select(
            key,
            "line_no",
            F.explode(F.create_map(*line_map_args)).alias("rule", "contacts"),
        )
        .withColumn("contact", F.explode("contacts"))
        .groupBy(key, join_key.alias("contact"))
        .agg(F.min("line_no").alias("first_line"), F.count("*").alias("n_lines"))
    )
    account_contacts = signups.select(
        "user_id", F.explode(F.create_map(*account_map_args)).alias("rule", "contact")
    )
    account_lookup = account_contacts.filter(F.col("contact") != "").withColumn(
        "contact", join_key
    )
    matched = salted_join(
        occurrences, account_lookup, "contact", [key], _MATCHES_PER_TASK
    )
    return matched.select(key, "user_id", "rule", "first_line", "n_lines")


def detect_account_id_columns(
    files: DataFrame,
    signups: DataFrame,
    min_accounts: int = 10,
    min_match_ratio: float = 0.5,
    rules: PiiRules = DEFAULT_RULES,
) -> DataFrame:
    """Find file columns whose distinct values are largely account IDs, regardless of column name.

    ``header_flagged`` indicates whether the PII gate would already block the file based on its header.
    """
    header_flagged = F.size(rules.tokens_in(first_line(F.col("text")))) > 0
    columns = with_columns_evaluated_once(
        read_columns(files, header_flagged=header_flagged),
        values=F.array_distinct("values"),
    )
    candidates = with_columns_evaluated_once(
        columns,
        n_distinct=F.size("values").cast("long"),
        integers=F.filter("values", lambda value: value.rlike(_PLAIN_INTEGER)),
    )
    threshold = F.greatest(F.lit(min_accounts), min_match_ratio * F.col("n_distinct"))
    group_cols = ["path", "field_no", "label", "n_distinct", "header_flagged"]
    # Join only the columns with enough integer values to reach the threshold.
    return (
        candidates.filter(F.size("integers") >= threshold)
        .select(
            *group_cols,
            F.explode(F.col("integers").try_cast("array<bigint>")).alias("user_id"),
        )
        .join(signups, "user_id", "left_semi")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_accounts"))
        .filter(F.col("n_accounts") >= threshold)
        .select(
            "path", "field_no", "label", "n_distinct", "n_accounts", "header_flagged"
        )
    )
