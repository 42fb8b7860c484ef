"""The misspelt words here are made up for the tests."""

import itertools
import random
from collections import Counter

import pytest

from boardpress.llm import plans
from boardpress.llm.spelling import (
    group_spellings,
    find_one_edit_pairs,
    extract_word_occurrences,
)
from boardpress.operators import skew
from tests.llm.plain_spelling import (
    is_one_edit_apart,
    extract_words,
    expected_spelling_groups,
)
from tests.llm.support import create_documents_df, edge_case_documents, read_table_rows
from tests.support.plan_shapes import measuring, refusing_scale_hazards
from tests.support.tables import assert_same_rows, create_df, collect_tuples


def assert_all_pairs_found_once(spark, words):
    pairs_df = find_one_edit_pairs(
        create_df(spark, [(word,) for word in words], "word string")
    )
    expected = [
        pair
        for pair in itertools.combinations(sorted(words), 2)
        if is_one_edit_apart(*pair)
    ]
    assert (
        expected
        and sorted(tuple(sorted(pair)) for pair in collect_tuples(pairs_df)) == expected
    )


def test_corpus_spelling_groups_match_brute_force(spark, generated_dir):
    texts = read_table_rows(generated_dir, "documents", "text")
    counts = Counter(word for (text,) in texts for word in extract_words(text))
    with refusing_scale_hazards():
        groups = group_spellings(
            extract_word_occurrences(plans.read_documents(spark, generated_dir))
        )
    assert_same_rows(groups, expected_spelling_groups(counts))


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_finds_each_pair_once_in_dense_vocabulary(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(broadcast_bytes)
    words = {"".join(rng.choices("ab\té😀", k=rng.randint(0, 5))) for _ in range(700)}
    assert_all_pairs_found_once(spark, words)


def test_very_long_words_need_few_iterations(spark):
    stem = "".join(random.Random(0).choices("abc", k=20_000))
    words = {
        stem,
        stem + "x",
        "x" + stem,
        stem[:9000] + "x" + stem[9001:],
        stem[:500] + stem[501:],
        stem + "yy",
    }
    with measuring(spark) as metrics:
        assert_all_pairs_found_once(spark, words)
    assert len(metrics.plans) < 15


def test_handles_thresholds_ties_correction_chains_and_edge_cases(spark):
    counts = {
        "spelling": 125,
        "speling": 25,
        "spelin": 5,
        "speli": 200,
        "spellingg": 26,
        "spellings": 4,
    }
    counts |= {"Çolour": 5, "colour": 25, "dolour": 25, "çolour": 5, "isolated": 5}
    rows = [
        (None, f"{word}, 1{word.upper() if word.isascii() else word}-" * (n // 2))
        for word, n in counts.items()
    ]
    rows += [(7, word) for word, n in counts.items() if n % 2] + edge_case_documents()
    assert_same_rows(
        group_spellings(extract_word_occurrences(create_documents_df(spark, rows))),
        [
            ("spelling", None, "spelling", 125, 2, None),
            ("speling", "spelling", "spelling", 25, 2, 125),
            ("spelin", "speling", "spelling", 5, 1, 25),
            ("spellingg", None, "spellingg", 26, 1, None),
            ("Çolour", "colour", "colour", 5, 3, 25),
            ("çolour", "colour", "colour", 5, 3, 25),
            ("colour", None, "colour", 25, 3, None),
            ("dolour", None, "dolour", 25, 3, None),
            ("isolated", None, "isolated", 5, 0, None),
        ],
    )


def test_handles_empty_input(spark):
    assert (
        group_spellings(
            extract_word_occurrences(create_documents_df(spark, []))
        ).count()
        == 0
    )
