"""PII detection rules and the column expressions that apply them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from boardpress.functions.findings import all_matching_codes
from boardpress.functions.text import split_lines

# English and Korean header tokens that flag a column as PII, grouped by PII type.
TOKENS_BY_KIND = {
    "account_id": ("user_id", "userid", "회원id", "회원 id", "고객id"),
    "name": ("이름", "성명", "name"),
    "phone": ("전화", "휴대폰", "phone", "mdn"),
    "email": ("이메일", "email"),
    "address": ("주소", "address"),
    "birth": ("생년", "birth"),
    "device_id": ("advertising_id", "idfa", "appsflyer_id", "udid"),
}
HEADER_TOKENS = tuple(token for tokens in TOKENS_BY_KIND.values() for token in tokens)

# Korean mobile numbers and email addresses, allowing Unicode digits and letters.
PHONE_PATTERN = r"01[016789][- ]?\p{Nd}{3,4}[- ]?\p{Nd}{4}"
EMAIL_PATTERN = r"[\p{L}\p{N}_.+-]+@[\p{L}\p{N}_-]+\.[\p{L}\p{N}_.]+"

# An address can only start at a word boundary or the end of the previous match. Asserting this finds
# the same matches, but in linear instead of quadratic time on a very long word.
_EMAIL_START = r"(?:\G|(?<![\p{L}\p{N}_.+-]))"


@dataclass(frozen=True)
class ValueRule:
    """A Java regular expression that detects one type of PII value.

    The pattern must be unanchored and must not match a line feed, so that searching a whole file
    is equivalent to searching each line. ``hint`` is a literal substring of every match, used as
    a prefilter: text without it skips regex evaluation.
    """

    name: str
    pattern: str
    hint: str = ""

    def found_in(self, text: Column) -> Column:
        """Return whether the text contains a match."""
        return text.contains(self.hint) & text.rlike(self.pattern)

    def first_match(self, text: Column) -> Column:
        """Return the first match, or null if there is none."""
        return F.when(
            text.contains(self.hint), F.regexp_substr(text, F.lit(self.pattern))
        )

    def all_matches(self, text: Column) -> Column:
        """Return all non-overlapping matches. The result is null or empty if there are none."""
        return F.when(
            text.contains(self.hint), F.regexp_extract_all(text, F.lit(self.pattern), 0)
        )

    def matching_lines(self, text: Column) -> Column:
        """Return the one-based numbers of the matching lines, or null if there are none."""
        line_numbers = F.transform(
            split_lines(text),
            lambda line, index: F.when(self.found_in(line), index + 1),
        )
        return F.when(self.found_in(text), F.array_compact(line_numbers))


PHONE = ValueRule("phone", PHONE_PATTERN, hint="01")
EMAIL = ValueRule("email", _EMAIL_START + EMAIL_PATTERN, hint="@")


@dataclass(frozen=True)
class PiiRules:
    """Lowercase tokens to look for in headers, and rules to apply to values."""

    header_tokens: tuple[str, ...] = HEADER_TOKENS
    value_rules: tuple[ValueRule, ...] = (PHONE, EMAIL)

    def tokens_in(self, header: Column) -> Column:
        """Return an array of the tokens that are substrings of the lowercased header."""
        tokens = F.lit(list(self.header_tokens)).cast("array<string>")
        return F.filter(tokens, lambda token: F.lower(header).contains(token))

    def any_in(self, text: Column) -> Column:
        """Return whether any rule matches anywhere in the text."""
        return reduce(
            or_, (rule.found_in(text) for rule in self.value_rules), F.lit(False)
        )

    def rules_in(self, text: Column) -> Column:
        """Return an array of the names of the rules that match anywhere in the text."""
        return all_matching_codes(
            {rule.name: rule.found_in(text) for rule in self.value_rules}
        )

    def hits_in(self, text: Column) -> Column:
        """Return an array with one ``rule, first_line, n_lines, first_match`` struct per matching rule.

        Line numbers are one-based.
        """
        rule_results = F.array(
            *(
                F.struct(
                    F.lit(rule.name).alias("rule"),
                    rule.matching_lines(text).alias("lines"),
                    rule.first_match(text).alias("first_match"),
                )
                for rule in self.value_rules
            )
        ).cast("array<struct<rule: string, lines: array<bigint>, first_match: string>>")
        return F.transform(
            F.filter(rule_results, lambda hit: hit["lines"].isNotNull()),
            lambda hit: F.struct(
                hit["rule"].alias("rule"),
                hit["lines"][0].alias("first_line"),
                F.size(hit["lines"]).cast("long").alias("n_lines"),
                hit["first_match"].alias("first_match"),
            ),
        )


DEFAULT_RULES = PiiRules()
