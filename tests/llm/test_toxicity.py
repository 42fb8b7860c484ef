import math
import random
import re
import zlib
from dataclasses import astuple

import pytest
import zstandard
from xxhash import xxh3_64_intdigest

from boardpress.llm import plans
from boardpress.llm.toxicity import (
    PADDING,
    make_compressor,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tests.support.plan_shapes import get_physical_plan
from tests.support.tables import assert_same_rows, create_df

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults used as test data.
INSULTS = ["zorkwad", "Snarfy", "grümp", "twk"]
WORDS = random_text("vocabulary", 500).split()


def text(seed, n_words, n_insults=0):
    rng = random.Random(seed)
    words = rng.choices(WORDS, k=n_words) + rng.choices(INSULTS, k=n_insults)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, text(doc_id, 30 + doc_id, 3 * (doc_id % 5 == 0)))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [(0, 1), (5, 0), (1, None), (None, 1), (999, 1)]
    return fit_toxicity(
        create_documents_df(spark, [*rows, (7, None), (None, "no id")]),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def codes(words):
    hash_inputs = (
        part
        for word in words
        for part in [(word, 0), (word[:4], 1)][: 1 + (len(word) > 4)]
    )
    return b"".join(
        xxh3_64_intdigest(part, seed).to_bytes(8, "little")
        for part, seed in hash_inputs
    )


def reference_score(document, model):
    toxic_dict, clean_dict = astuple(model.dictionaries)
    compress_clean = make_compressor(clean_dict)
    compress_combined = make_compressor(toxic_dict + clean_dict)
    encoded = codes(re.findall(r"[^\W_]+", document.lower()))
    windows = [
        encoded[offset : offset + 256] + PADDING
        for offset in range(0, len(encoded), 256)
    ]
    window_scores = [
        max(len(compress_clean(window)) - len(compress_combined(window)), 0)
        // model.threshold
        for window in windows
    ]
    max_rolling_sum = max(
        sum(window_scores[i : i + 24]) for i in range(len(window_scores) + 1)
    )
    features = (
        1,
        math.log1p(max_rolling_sum),
        4 * math.sqrt(max_rolling_sum / min(len(window_scores) or 1, 24)),
    )
    return 1 / (
        1
        + math.exp(
            -sum(feature * weight for feature, weight in zip(features, model.weights))
        )
    )


def test_scores_match_reference_computed_from_compressed_lengths(spark, model):
    rows = list(
        enumerate(
            [
                "",
                text("a", 20, 1),
                text("b", 300),
                text("c", 300, 6).upper(),
                text("d", 3000, 9),
            ]
        )
    )
    expected = [(doc_id, reference_score(document, model)) for doc_id, document in rows]
    assert expected[2][1] < 0.5 < expected[3][1]
    assert_same_rows(score_toxicity(create_documents_df(spark, rows), model), expected)


def test_trains_separate_zstd_dictionary_per_class(model):
    toxic_dict, clean_dict = astuple(model.dictionaries)
    assert all(
        zstandard.ZstdCompressionDict(content).dict_id()
        for content in (toxic_dict, clean_dict)
    )
    assert codes(["twk"]) in toxic_dict and codes(["twk"]) not in clean_dict


def test_classifies_held_out_documents(spark, large_dir):
    true_labels = dict(read_table_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = plans.toxicity_scores(spark, large_dir).collect()
    assert len(rows) == len(read_table_rows(large_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    # About 5% of the texts labelled toxic are junk containing no abusive words.
    for label, min_recall in ((1, 0.9), (0, 0.99)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_meets_recall_target_with_small_multilingual_training_set(spark, generated_dir):
    toxic_ids = {
        doc_id
        for doc_id, label in read_table_rows(generated_dir, "labels", "doc_id", "toxic")
        if label
    }
    flagged_ids = {
        row.doc_id
        for row in plans.toxicity_scores(spark, generated_dir)
        .filter("predicted = 1")
        .collect()
    }
    assert len(toxic_ids & flagged_ids) >= 0.8 * len(toxic_ids)


def test_detects_unseen_insult_variants(spark):
    variants = [f"zork{suffix}" for suffix in random_text("endings", 123).split()]
    rows = [
        (
            doc_id,
            f"{text(doc_id, 80)} {' '.join(variants[3 * doc_id : 3 * doc_id + 3])}",
        )
        for doc_id in range(200)
    ]
    labels = create_df(
        spark,
        [(doc_id, int(doc_id < 40)) for doc_id in range(200) if doc_id != 40],
        LABELS_SCHEMA,
    )
    docs = create_documents_df(spark, rows)
    filtered_df = drop_toxic(docs, fit_toxicity(docs, labels))
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(41, 200))


def test_training_excludes_held_out_labels(spark, generated_dir):
    ids = [row.doc_id for row in plans.training_labels(spark, generated_dir).collect()]
    assert ids and all(zlib.crc32(str(doc_id).encode()) % 5 for doc_id in ids)


def test_drops_only_toxic_rows_regardless_of_insult_position(spark, model):
    clean = [
        *edge_case_documents(),
        (100, text("clean", 300)),
        (101, text("long and clean", 50_000)),
    ]
    toxic = [
        (100, text("toxic", 200, 4).upper()),
        (None, "Zorkwad! " + text("short", 60, 2)),
    ]
    toxic.append((102, text("long", 50_000) + " " + text("its end", 300, 8)))
    assert_same_rows(
        drop_toxic(create_documents_df(spark, clean + toxic), model),
        [(*row, *CONFLICTING_COLUMNS) for row in clean],
    )


def test_drop_toxic_avoids_shuffle_and_preserves_columns(spark, model):
    docs = spark.range(3).selectExpr(
        "int(id) AS doc_id",
        "if(id = 0, NULL, string(X'61ff62')) AS text",
        "map('a', array(id, NULL)) AS score",
        "timestamp_micros(id) AS row",
        "cast(id / 3 AS decimal(20, 9)) AS `a.b`",
    )
    filtered_df = drop_toxic(docs, model)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert filtered_df.dtypes == docs.dtypes
    assert (
        filtered_df.selectExpr("*", "hex(text)").collect()
        == docs.selectExpr("*", "hex(text)").collect()
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_flags_nothing_without_toxic_training_examples(spark, labels):
    docs = create_documents_df(spark, [(1, "some words"), (2, None)])
    scores = score_toxicity(
        docs, fit_toxicity(docs, create_df(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert [0 <= row.score < 0.5 for row in scores] == [True, True]


def test_handles_empty_input(spark, model):
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0
