"""The personal-data guard. All names, numbers and addresses are made up for the tests."""

import itertools
import time

import pytest
from pyspark.sql import functions as F

from boardpress.functions.pii import EMAIL, PiiRules, ValueRule
from boardpress.jobs.loads import release
from boardpress.operators.privacy.guard import (
    evaluate_pii_gate,
    scan_headers_for_pii,
    merge_passing_lines,
    scan_values_for_pii,
)
from tests.support import plain
from tests.support.tables import (
    assert_same_rows,
    create_files_df,
    create_df,
    collect_tuples,
)


def boards(spark, texts):
    """Create the sources and files DataFrames with one single-file board per name in ``texts``."""
    return create_df(
        spark, [(name, 0, name) for name in texts], "board_sources"
    ), create_files_df(spark, texts)


def test_header_scan_detects_pii_tokens(spark):
    expected = {
        "USER_ID,orders": ["user_id"],
        "first_name,last_name": ["name"],
        "email_address": ["email", "address"],
        "회원 ID,값": ["회원 id"],
        "customer_id": [],
        "a@b.co": [],
    }
    findings_df = scan_headers_for_pii(
        *boards(spark, {header: f"{header}\nname" for header in expected})
    )
    assert_same_rows(
        findings_df,
        [(header, token) for header, tokens in expected.items() for token in tokens],
    )


def test_value_scan_reports_rule_and_truncated_sample(spark):
    expected = {
        "010-0000-0000": ("phone", "010-00…"),
        "011 000 0000": ("phone", "011 00…"),
        "0.0101234567": ("phone", "010123…"),
        "홍길동@example.com": ("email", "홍길동@ex…"),
    }
    values = [
        *expected,
        "012-000-0000",
        "02-000-0000",
        "user@localhost",
        "010-0000\n0000",
    ]
    findings_df = scan_values_for_pii(
        *boards(spark, {value: f"a\n{value}" for value in values})
    )
    assert_same_rows(
        findings_df.select("dataset", "rule", "sample"),
        [(v, *match) for v, match in expected.items()],
    )


def test_value_scan_reports_first_match_late_in_file(spark):
    text = "a\n" + "1\n" * 50_000 + "first@example.test\n1\nsecond@example.test"
    assert collect_tuples(scan_values_for_pii(*boards(spark, {"deep": text}))) == [
        ("deep", "email", 50_001, 2, "first@…")
    ]


def test_optimized_email_regex_matches_reference(spark):
    texts = [
        "a@a.a" + "".join(suffix)
        for length in range(7)
        for suffix in itertools.product("a@.+ ", repeat=length)
    ]
    texts += [text[5:] for text in texts]
    df = create_df(spark, [(text,) for text in texts], "text string").select(
        "text", EMAIL.all_matches(F.col("text"))
    )
    assert all(
        (matches or []) == plain.RULES["email"].findall(text)
        for text, matches in collect_tuples(df)
    )


def test_email_rule_does_not_hang_on_long_token(spark):
    start_time = time.monotonic()
    assert collect_tuples(
        evaluate_pii_gate(*boards(spark, {"long": "a\n" + "w" * 1_000_000 + " @"}))
    ) == [("long", 0, True)]
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize(
    ("allow_pii", "handed_on"), [(False, {"clean"}), (True, {"clean", "dump"})]
)
def test_only_boards_passing_pii_gate_are_merged(spark, allow_pii, handed_on):
    sources_df, files_df = boards(
        spark, {"clean": "a\n1", "dump": "phone\n010-0000-0000"}
    )
    assert {
        row.dataset
        for row in merge_passing_lines(
            sources_df, files_df, allow_pii=allow_pii
        ).collect()
    } == handed_on
    expected = [("clean", 0, True), ("dump", 0 if allow_pii else 2, allow_pii)]
    assert_same_rows(
        evaluate_pii_gate(sources_df, files_df, allow_pii=allow_pii), expected
    )


def test_custom_rules_override_defaults(spark):
    sources_df, files_df = boards(
        spark, {"badge": "Badge\nB-123", "mail": "name\na@b.co"}
    )
    badge_rules = PiiRules(("badge",), (ValueRule("badge_no", r"B-\d{3}"),))
    assert_same_rows(
        evaluate_pii_gate(sources_df, files_df, badge_rules),
        [("badge", 2, False), ("mail", 0, True)],
    )
    assert_same_rows(
        evaluate_pii_gate(sources_df, files_df, PiiRules((), ())),
        [("badge", 0, True), ("mail", 0, True)],
    )


def test_release_records_check_results_including_rejected_datasets(spark, tmp_path):
    rows = (
        [("enough", 1)] * 10 + [("short", 1)] * 9 + [("look-alike", 90101234567)] * 10
    )
    released_df = release(
        create_df(spark, rows, "label string, figure bigint"),
        ["label"],
        str(tmp_path / "verdicts"),
    )
    assert collect_tuples(released_df) == [("enough", 1)] * 10
    assert sorted(collect_tuples(spark.read.parquet(str(tmp_path / "verdicts")))) == [
        ("enough", 10, [], True),
        ("look-alike", 10, ["phone"], False),
        ("short", 9, [], False),
    ]
