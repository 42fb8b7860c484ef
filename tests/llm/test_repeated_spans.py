import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boardpress.llm import plans, repeated_spans
from boardpress.llm.repeated_spans import remove_repeated_spans
from boardpress.llm.suffix_sort import sort_suffixes
from boardpress.llm.tables import stage
from boardpress.session import temporary_settings
from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tests.support.plan_shapes import measuring
from tests.support.tables import assert_same_rows


def brute_force_span_dedup(rows, window_size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(data) - window_size + 1):
            min_id_by_window.setdefault(data[offset : offset + window_size], doc_id)
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window_size + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[offset : offset + window_size]] < doc_id
            ):
                removal_mask[offset : offset + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, window_size, waves):
    result = remove_repeated_spans(
        create_documents_df(spark, rows), window_size, waves
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_span_dedup(rows, window_size), key=repr
    )


def build_suffix_array(text, max_length, bucket_boundary, bases=None):
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(text))
    return sort_suffixes(
        data,
        starts,
        np.minimum(len(text) - starts, max_length),
        starts >= bucket_boundary,
        bases,
    )


@given(st.text("ab\0", max_size=150), st.integers(1, 70), st.integers(0, 150))
def test_suffixes_are_sorted_stably_within_buckets(text, max_length, bucket_boundary):
    text = text.encode()
    order, lcp = build_suffix_array(text, max_length, bucket_boundary)
    expected = sorted(
        range(len(text)),
        key=lambda offset: (
            offset >= bucket_boundary,
            text[offset : offset + max_length],
        ),
    )
    assert order.tolist() == expected
    for rank, (a, b) in enumerate(zip(expected, expected[1:]), 1):
        prefix_length = len(
            os.path.commonprefix([text[a : a + max_length], text[b : b + max_length]])
        )
        assert lcp[rank] == (0 if rank == bucket_boundary else prefix_length)


def test_detects_hash_collision_and_retries_with_next_base():
    text = bytes(random.Random(0).choices(b"ab", k=200))
    # With base 1 the hash is the sum of the bytes, so all anagrams collide.
    with pytest.raises(ValueError, match="collided"):
        build_suffix_array(text, 20, 0, bases=[1])
    order, _ = build_suffix_array(text, 20, 0, bases=[1, 1_000_003])
    assert order.tolist() == sorted(
        range(200), key=lambda offset: text[offset : offset + 20]
    )


def test_query_matches_brute_force(spark, generated_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_span_dedup(
            read_table_rows(generated_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert_same_rows(plans.repeated_passages(spark, generated_dir), expected)


def test_handles_span_boundaries_and_edge_cases(spark):
    rows = edge_case_documents()
    passage = random_text(1, 40)
    long_text = dict(rows)[50]
    rows += [
        (-5, passage + passage),
        (100, f"<{passage[:49]}>"),
        (101, f"<{passage[:50]}>"),
        (102, passage[:50] + passage[100:150]),
        (None, passage),
        (103, random_text(2, 30)),
        (103, random_text(2, 30) + " under the same id"),
        *[(104, random_text(2, 30))] * 2,
        (105, "é" * 40),
        (106, "ǩ" + "é" * 90 + "è"),
        (107, long_text[262_100:262_200]),
        (108, "shifted " + long_text),
    ]
    assert_matches_brute_force(spark, rows, 50, waves=2)


def test_handles_hot_phrases_and_groups_spanning_arrow_batches(
    spark, monkeypatch, request
):
    for name, value in (
        ("HOT_CONTEXTS", 20),
        ("SHARD_SNIPPETS", 8),
        ("GATHERED_SNIPPETS", 100),
    ):
        monkeypatch.setattr(repeated_spans, name, value)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    rng = random.Random(3)
    phrases = [random_text(seed, 2) for seed in range(12)] + ["a" * 30]
    rows = [(doc_id, " ".join(rng.choices(phrases, k=9))) for doc_id in range(150)]
    assert_matches_brute_force(spark, rows, 33, waves=1)


def test_phrase_seen_once_per_slice_is_balanced_across_tasks_scaled_to_input(
    spark, monkeypatch
):
    for name, value in (
        ("HOT_CONTEXTS", 128),
        ("SHARD_SNIPPETS", 64),
        ("SHARDS_PER_TASK", 8),
    ):
        monkeypatch.setattr(repeated_spans, name, value)
    # A run of NUL bytes has the minimum hash, so it is the anchor of every window that contains it.
    rows = [
        (
            doc_id,
            random_text(doc_id, 20)[:26]
            + "\0" * 24
            + random_text(1000 + doc_id, 20)[:26],
        )
        for doc_id in range(1, 801)
    ]
    original_waves = repeated_spans._waves
    partition_sizes = []

    def record_partition_sizes(*args):
        for shards in original_waves(*args):
            sizes_df = shards.groupBy(F.spark_partition_id()).agg(
                F.sum(F.size("snippet"))
            )
            partition_sizes.extend(n_snippets for _, n_snippets in sizes_df.collect())
            yield shards

    monkeypatch.setattr(repeated_spans, "_waves", record_partition_sizes)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        assert_matches_brute_force(spark, [*rows, (900, rows[0][1][3:60])], 50, waves=1)
    assert (
        len(partition_sizes) >= 16 and max(partition_sizes) < sum(partition_sizes) / 6
    )


def mostly_unique_rows():
    rng = random.Random(5)
    rows = [(doc_id, rng.randbytes(2000).hex()) for doc_id in range(200)]
    return rows + [
        (200 + doc_id, f"<{text[doc_id : 2 * doc_id + 45]}>")
        for doc_id, text in rows[:60]
    ]


def test_unique_passages_are_not_shuffled_as_snippets(spark):
    rows = mostly_unique_rows()
    staged_df = stage(create_documents_df(spark, rows))
    with measuring(spark) as metrics:
        result = remove_repeated_spans(staged_df).select("doc_id", "kept").toArrow()
    assert_same_rows(
        result,
        [
            (doc_id, kept_bytes)
            for doc_id, _, _, kept_bytes in brute_force_span_dedup(rows, 50)
        ],
    )
    assert metrics.n_bytes_shuffled < 2 * sum(len(text) for _, text in rows)


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "_MAX_FILTER_WORDS", 1)
    rows = mostly_unique_rows()
    assert_matches_brute_force(
        spark, rows + [(-doc_id, text[7:]) for doc_id, text in rows[60:90]], 50, waves=3
    )


def test_handles_window_longer_than_stride(spark):
    text = random.Random(6).randbytes(110_000).hex()
    assert_matches_brute_force(
        spark, [(1, text), (2, f"<{text[20_001:190_000]}>")], 80_000, waves=1
    )


def test_handles_empty_input(spark):
    assert remove_repeated_spans(create_documents_df(spark, []), waves=1).count() == 0
