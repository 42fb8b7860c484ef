import itertools
import random
import re
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from boardpress.llm import near_dedup, plans, similar_sets
from boardpress.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from boardpress.operators import skew
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tests.support.plan_shapes import measuring
from tests.support.tables import assert_same_rows


def brute_force_near_dedup(rows, shingle_size, threshold_percent):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    groups = [{i} for i in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if min_size and 100 * min_size >= threshold_percent * max_size:
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                for member in (merged := groups[a] | groups[b]):
                    groups[member] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        min_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_id, doc_id == min_id


def apply_random_edits(text, seed, n_edits, new_word="edit"):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = new_word
    return " ".join(words)


def test_query_matches_brute_force(spark, generated_dir):
    rows = read_table_rows(generated_dir, "documents", "doc_id", "text")
    assert_same_rows(
        plans.near_duplicates(spark, generated_dir), brute_force_near_dedup(rows, 3, 85)
    )


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    rows = edge_case_documents()
    words = random_text(1, 400).split()
    rows += [
        (70, dict(rows)[50] + " more"),
        (71, "ONE"),
        (72, "one\x1c"),
        (73, ""),
        (74, "No\x0bID"),
    ]
    # Sharing 17 of 20 shingles meets the threshold exactly; 16 of 19 falls just below it.
    rows += [(80, " ".join(words[:22])), (81, " ".join(words[:19]))]
    rows += [(82, " ".join(words[30:51])), (83, " ".join(words[30:48]))]
    rows += [
        (120 - step, " ".join(words[100 + 6 * step : 200 + 6 * step]))
        for step in range(12)
    ]
    expected = list(brute_force_near_dedup(rows, 3, 85))
    assert {row[0]: row[2] for row in expected if row[0] in (81, 83, 120)} == {
        81: 80,
        83: 83,
        120: 109,
    }
    assert_same_rows(
        find_near_duplicate_groups(
            create_documents_df(spark, rows), SimilarityConfig(3, 0.85)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("bound", "size", "crowd"),
    [("BLOCK_SHINGLES", 3000, 1000), ("BLOCK_DOCUMENTS", 16, 8)],
)
def test_finds_matches_across_tiles_in_large_group_near_threshold(
    spark, monkeypatch, bound, size, crowd
):
    monkeypatch.setattr(similar_sets, bound, size)
    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    base_texts = [
        apply_random_edits(random_text(2, 120), seed, 3) for seed in range(40)
    ]
    rows = [
        (doc_id, apply_random_edits(base_texts[doc_id % 40], -doc_id, doc_id % 4))
        for doc_id in range(300)
    ]
    expected = list(brute_force_near_dedup(rows, 5, 80))
    assert 10 < sum(row[3] for row in expected) < 200
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows)), expected
    )


BASE_TEXT = random_text("base", 300)
# Approximate pairwise Jaccard similarity for each group: 0.93, 0.76 (with 1% of pairs matching) and 0.75.
GROUPS = {
    "well above the threshold": (
        lambda doc_id: apply_random_edits(BASE_TEXT, doc_id, 1, f"edit{doc_id}"),
        lambda size: 1,
    ),
    "near it": (
        lambda doc_id: apply_random_edits(BASE_TEXT, doc_id, 4, f"edit{doc_id}"),
        lambda size: size // 20,
    ),
    "on one template": (
        lambda doc_id: f"{BASE_TEXT} {random_text(doc_id, 50)}",
        lambda size: size,
    ),
}


@pytest.mark.parametrize("kind", GROUPS)
def test_cost_scales_linearly_with_group_size(spark, monkeypatch, kind):
    (make_text, get_max_kept), assign_tiles, assignments = (
        GROUPS[kind],
        similar_sets.seats_in_tiles,
        [],
    )
    monkeypatch.setattr(
        similar_sets,
        "seats_in_tiles",
        lambda *args: assignments.append(assign_tiles(*args)) or assignments[-1],
    )
    for size in (1000, 4000):
        assignments.clear()
        with measuring(spark) as metrics:
            groups = find_near_duplicate_groups(
                create_documents_df(
                    spark, [(doc_id, make_text(doc_id)) for doc_id in range(size)]
                )
            )
        assert groups.filter("kept").count() <= get_max_kept(size)
        assert sum(df.count() for df in assignments) <= 2.5 * size
        assert (
            max(metrics.join_sizes) <= (33 if get_max_kept(size) == 1 else 250) * size
        )


@given(st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=80))
def test_connected_components_within_tile_match_brute_force(sets):
    labels = list(range(len(sets)))
    for a, b in itertools.combinations(labels, 2):
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
            labels = [
                min(labels[a], labels[b]) if label in (labels[a], labels[b]) else label
                for label in labels
            ]
    assert (
        similar_sets.connect_similar(pa.array(map(list, sets)), Fraction(3, 4)).tolist()
        == labels
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_drop_near_duplicates_keeps_one_row_per_group(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    text = random_text(3, 200)
    rows = [
        (2, text),
        (2, text),
        (3, apply_random_edits(text, 0, 1)),
        (None, text),
        (3, "same id"),
        (4, None),
        (5, ""),
    ]
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in [(2, text), (3, "same id"), (4, None), (5, "")]
    ]
    assert_same_rows(drop_near_duplicates(create_documents_df(spark, rows)), expected)


def test_half_key_count_is_derived_from_threshold():
    assert [
        SimilarityConfig(threshold=threshold).n_halves for threshold in (1, 0.85, 0.8)
    ] == [2, 24, 33]
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0
