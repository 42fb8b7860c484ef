import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from boardpress.llm import language_model, plans
from boardpress.llm.language_model import (
    N_DEDICATED_SLOTS,
    fit_language_model,
    score_texts,
)
from boardpress.llm.maxent import N_SLOTS, MaxEntModel, hash_history_features
from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tests.support.plan_shapes import refusing_scale_hazards
from tests.support.tables import assert_same_rows, collect_tuples


def tokenize_text(text):
    return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), b""]


def expected_unigram_scores(rows, training_texts):
    counts = Counter(token for text in training_texts for token in tokenize_text(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize_text(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((count + 1) / total) for count in token_counts
        )


def reference_score(text, counts, slot_model):
    """Compute a text's log10 probability token by token, deriving slots and their smoothed totals from the counts."""
    dedicated_tokens = sorted(counts, key=lambda token: (-counts[token], token))[
        :N_DEDICATED_SLOTS
    ]

    def get_slot(token):
        return (
            dedicated_tokens.index(token)
            if token in dedicated_tokens
            else N_DEDICATED_SLOTS
            + xxh64_intdigest(token, 42) % (N_SLOTS - N_DEDICATED_SLOTS)
        )

    slot_totals = Counter(range(N_DEDICATED_SLOTS, N_SLOTS))
    for token, count in counts.items():
        slot_totals[get_slot(token)] += count + 1
    history, score = [], 0
    for token in tokenize_text(text):
        history.append(xxh64_intdigest(token, 42))
        features = hash_history_features(np.array(history, np.uint64), [0])[:, -1:]
        score += slot_model.log10_probabilities(features, np.array([get_slot(token)]))[
            0
        ]
        score += math.log10((counts[token] + 1) / slot_totals[get_slot(token)])
    return score


@pytest.fixture
def random_model():
    rng = np.random.default_rng(0)
    model = MaxEntModel.untrained(rng.integers(1, 50, N_SLOTS).astype(float), n_rows=37)
    model.weights[:] = rng.normal(size=model.weights.shape)
    return model


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, generated_dir
):
    rows = read_table_rows(generated_dir, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    training_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    n_training_tokens = sum(len(tokenize_text(text)) for text in training_texts)
    with refusing_scale_hazards():
        result = plans.language_model_scores(spark, generated_dir).toArrow()
    expected = [
        (row[0], row[0] in held_out_ids, *row[1:3], n_training_tokens, row[3])
        for row in expected_unigram_scores(rows, training_texts)
    ]
    assert_same_rows(result.drop_columns("score"), expected)
    held_out_rows = [row for row in result.to_pylist() if row["held_out"]]
    assert sum(row["score"] - row["base_score"] for row in held_out_rows) > 0.05 * sum(
        row["n_tokens"] for row in held_out_rows
    )
    assert all(-math.inf < score < 0 for score in result["score"].to_pylist())


def test_slot_probabilities_sum_to_one(random_model):
    features = hash_history_features(np.arange(1, 6, dtype=np.uint64), [0])[
        :, -1:
    ].repeat(N_SLOTS, axis=1)
    assert (
        10 ** random_model.log10_probabilities(features, np.arange(N_SLOTS))
    ).sum() == pytest.approx(1)


def test_gradient_from_counts_matches_finite_differences(random_model):
    rng = np.random.default_rng(1)
    features = hash_history_features(rng.integers(1, 9, 60).astype(np.uint64), [0, 25])
    slots = rng.integers(N_SLOTS, size=60)
    counts = np.zeros((2, *random_model.weights.shape), np.float32)
    random_model.add_counts(counts, features, slots)
    for weight_index in zip(range(0, 37, 3), range(16)):
        log_likelihoods = []
        for delta in (0.01, -0.02):
            random_model.weights[weight_index] += delta
            log_likelihoods.append(
                random_model.log10_probabilities(features, slots).sum() * math.log(10)
            )
        random_model.weights[weight_index] += 0.01
        assert (log_likelihoods[0] - log_likelihoods[1]) / 0.02 == pytest.approx(
            (counts[0] - counts[1])[weight_index], abs=2e-3
        )


def test_learns_word_order_and_dependencies_three_tokens_back(spark):
    rng = random.Random(0)
    fillers = random_text("fillers", 400).split()
    closers = {"open": "close", "begin": "finish"}

    def make_phrase(opener, closer):
        return f"{opener} {rng.choice(fillers)} {rng.choice(fillers)} {closer}"

    rows = [
        (
            doc_id,
            " ".join(
                make_phrase(*pair) for pair in rng.choices(list(closers.items()), k=10)
            ),
        )
        for doc_id in range(300)
    ]
    model = fit_language_model(create_documents_df(spark, rows), steps=3, epochs=2)
    eval_texts = [
        "open never seen close",
        "open never seen finish",
        "close seen never open",
    ]
    scored = sorted(
        score_texts(
            create_documents_df(spark, list(enumerate(eval_texts))), model
        ).collect()
    )
    assert scored[0].base_score == pytest.approx(scored[2].base_score)
    assert (
        scored[0].score > scored[1].score + 0.5
        and scored[0].score > scored[2].score + 2
    )


def test_edge_case_scores_match_reference_regardless_of_partitioning_or_join_strategy(
    spark, monkeypatch
):
    rows = edge_case_documents()
    training_df, rows = create_documents_df(spark, rows), [
        *rows,
        (70, "ONE unseen\x0bword twice twice"),
    ]
    model = fit_language_model(training_df, steps=2)
    scores = score_texts(create_documents_df(spark, rows), model).toArrow()
    assert_same_rows(
        scores.drop_columns("score"),
        expected_unigram_scores(rows, [text for _, text in rows[:-1]]),
    )

    counts = Counter(token for _, text in rows[:-1] for token in tokenize_text(text))
    actual = collect_tuples(scores)
    for doc_id in (0, 6, 70, None):
        (score,) = (row[-1] for row in actual if row[0] == doc_id)
        assert score == pytest.approx(
            reference_score(dict(rows)[doc_id], counts, model.seat_model)
        )

    monkeypatch.setattr(language_model, "_SLICES_PER_SUBTOTAL", 1)
    rescored_df = score_texts(
        create_documents_df(spark, rows),
        fit_language_model(training_df.coalesce(1), steps=2),
        max_frequent=0,
    )
    assert sorted(row.score for row in rescored_df.collect()) == pytest.approx(
        sorted(row[-1] for row in actual), rel=1e-5
    )


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_language_model(empty_df, steps=1)
    assert score_texts(empty_df, model).count() == 0
    (row,) = score_texts(
        create_documents_df(spark, [(1, "two words")]), model
    ).collect()
    assert row[:4] == (1, 3, 0, 0) and -math.inf < row.score < 0
