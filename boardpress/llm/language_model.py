"""Score texts with a language model trained on the corpus itself.

Texts are split on ASCII whitespace, ASCII-lowercased, and terminated with an end-of-text token.
A token's probability is the probability of its slot under ``maxent.MaxEntModel`` times its share of
that slot. The most frequent tokens get dedicated slots. All others are hashed into shared slots and
weighted by their exact counts plus one. Each shared slot reserves a count of one for unseen tokens.

The vocabulary table can be arbitrarily large. Frequent tokens would skew a join, so they are
broadcast and looked up map-side. The remaining tokens use a shuffle join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from boardpress.llm.maxent import N_SLOTS, MaxEntModel, hash_history_features
from boardpress.llm.tables import collect_most_frequent, stage, sanitize_text
from boardpress.llm.tasks import cache_per_worker, slice_batches, sum_arrays_by_key

N_DEDICATED_SLOTS = N_SLOTS // 2

# Sizing of the hashed weight table: distinct tokens per row, and the minimum number of rows.
_TOKENS_PER_ROW, _MIN_ROWS = 16, 1 << 15
# Each task reads about this many tokens per weight, keeping its gradient small relative to its input.
_TOKENS_PER_WEIGHT = 16
# Flush the subtotal into the total after this many slices, before small terms are lost to rounding.
_SLICES_PER_SUBTOTAL = 64
_MAX_BUFFERED_ROWS = 1 << 20
# Matches the seed of Spark's xxhash64, so Spark and the Python workers assign tokens to the same slots.
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class _SlotAssignment:
    """Tokens with dedicated slots, in slot order (``alone``), and each slot's total smoothed count (``masses``)."""

    alone: list[str]
    masses: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> _SlotAssignment:
        top_rows = vocabulary.orderBy(F.desc("uses"), "token").head(N_DEDICATED_SLOTS)
        dedicated_tokens = [row.token for row in top_rows]
        masses = np.zeros(N_SLOTS)
        masses[: len(dedicated_tokens)], masses[N_DEDICATED_SLOTS:] = [
            row.uses + 1 for row in top_rows
        ], 1
        slot = N_DEDICATED_SLOTS + F.pmod(
            F.xxhash64("token"), F.lit(N_SLOTS - N_DEDICATED_SLOTS)
        )
        hashed_tokens = vocabulary.filter(~F.col("token").isin(dedicated_tokens))
        for slot_id, mass in (
            hashed_tokens.groupBy(slot).agg(F.sum(F.col("uses") + 1)).collect()
        ):
            masses[slot_id] += mass
        return cls(dedicated_tokens, masses)


class _TokenBatch:
    """Flattened tokens of a text batch, dictionary-encoded as ``codes`` into ``distinct``, with slots and features."""

    def __init__(self, texts: pa.Array, slot_assignment: _SlotAssignment):
        token_lists = _tokenize(texts)
        encoded = token_lists.flatten().dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.offsets = token_lists.offsets.to_numpy()
        token_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, token_bytes, repeat(_SPARK_HASH_SEED)),
            np.uint64,
            len(token_bytes),
        )
        dedicated_slots = (
            pc.index_in(
                self.distinct, pa.array(slot_assignment.alone, self.distinct.type)
            )
            .fill_null(-1)
            .to_numpy()
        )
        shared_slots = N_DEDICATED_SLOTS + hashes.view(np.int64) % (
            N_SLOTS - N_DEDICATED_SLOTS
        )
        self.seats = np.where(dedicated_slots < 0, shared_slots, dedicated_slots).take(
            self.codes
        )
        self.features = hash_history_features(
            hashes.take(self.codes), self.offsets[:-1]
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1])


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds ``token, uses`` per training token; end-of-text is the empty string."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    seating: _SlotAssignment
    seat_model: MaxEntModel


def fit_language_model(
    docs: DataFrame, steps: int = 6, epochs: int = 1, max_rows: int = 1 << 20
) -> LanguageModel:
    """Build the vocabulary and train the model on every token of every row, without truncation.

    Texts are split by hash into ``steps`` mini-batches. For each mini-batch, all tasks compute
    gradients from the same weights, Spark sums them, and the weights are updated once. The model is
    therefore independent of partitioning and retries, up to rounding. The hashed weight table grows
    with the vocabulary up to ``max_rows`` rows of 64 bytes, which bounds the broadcast size.

    A null text is treated as empty and has only the end-of-text token. Duplicate rows are each
    counted. Empty input produces an empty vocabulary.
    """
    if min(steps, epochs, max_rows) < 1:
        raise ValueError("steps, epochs and max_rows must be positive.")
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(
        _count_token_frequencies, "token string, uses long"
    )
    vocabulary = stage(partial_counts.groupBy("token").agg(F.sum("uses").alias("uses")))
    n_tokens, n_distinct = vocabulary.agg(
        F.zeroifnull(F.sum("uses")), F.count("*")
    ).first()
    slot_assignment = _SlotAssignment.of(vocabulary)

    model = MaxEntModel.untrained(
        slot_assignment.masses,
        min(max(n_distinct // _TOKENS_PER_ROW, _MIN_ROWS), max_rows),
    )
    curvature = np.zeros_like(model.weights)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        n_tokens // (steps * _TOKENS_PER_WEIGHT * model.weights.size), n_cores
    )
    for step in range(steps * epochs):
        batch = texts.filter(F.pmod(F.xxhash64("text"), F.lit(steps)) == step % steps)
        counts = _compute_feature_counts(
            batch.coalesce(n_tasks), slot_assignment, model
        )
        curvature += counts.mean(axis=0)
        model = model.updated(counts, curvature)
    return LanguageModel(vocabulary, n_tokens, n_distinct, slot_assignment, model)


def score_texts(
    docs: DataFrame, model: LanguageModel, max_frequent: int = 500_000
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for each row, scoring the full text.

    ``score`` is the text's log10 probability under the model. ``base_score`` is a unigram baseline
    with add-one smoothing, and ``n_known`` counts the tokens seen in training. A null or empty text
    has only the end-of-text token. Null IDs and duplicate rows are preserved. Up to ``max_frequent``
    tokens are broadcast; this limit does not affect results.
    """
    frequent = collect_most_frequent(model.vocabulary, "token", max_frequent)
    get_counts = cache_per_worker(
        docs.sparkSession,
        lambda: dict(zip(*(column.to_pylist() for column in frequent))),
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    partial_scores = stage(
        _compute_partial_scores(texts, model, get_counts).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )

    rare_tokens = partial_scores.select("row_id", F.inline("rare")).join(
        model.vocabulary, "token"
    )
    rare_totals = rare_tokens.groupBy("row_id").agg(
        F.sum("repeats").alias("n_rare"),
        F.sum(F.col("repeats") * F.log10(F.col("uses") + 1)).alias("rare_logs"),
    )
    log_counts = F.col("frequent_logs") + F.zeroifnull("rare_logs")
    return partial_scores.join(stage(rare_totals), "row_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.zeroifnull("n_rare")).alias("n_known"),
        (
            log_counts
            - F.col("n_tokens") * math.log10(model.n_tokens + model.n_distinct + 1)
        ).alias("base_score"),
        (log_counts + F.col("seat_logs")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text. Appending a space makes the split emit one trailing empty token, which marks end-of-text."""
    padded = pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )
    return pc.ascii_split_whitespace(pc.ascii_lower(pc.ascii_ltrim_whitespace(padded)))


def _count_token_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_struct_array(pa.chunked_array(partial_counts)).group_by(
            "values", use_threads=False
        )
        return (
            grouped.aggregate([("counts", "sum")])
            .rename_columns(["token", "uses"])
            .to_batches()
        )

    buffer = []
    for batch in slice_batches(batches, "text"):
        buffer.append(pc.value_counts(_tokenize(batch["text"]).flatten()))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_ROWS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _compute_feature_counts(
    texts: DataFrame, slot_assignment: _SlotAssignment, model: MaxEntModel
) -> np.ndarray:
    """Return the observed and expected counts for every weight, summed over all texts."""
    broadcast_params = texts.sparkSession.sparkContext.broadcast(
        (model.weights, model.priors)
    )
    shape = (2, *model.weights.shape)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
        total = np.zeros(shape, np.float32)
        subtotal = np.zeros(shape, np.float32)
        local_model = MaxEntModel(*broadcast_params.value)
        for batch_number, batch in enumerate(slice_batches(batches, "text"), 1):
            tokens = _TokenBatch(batch["text"], slot_assignment)
            local_model.add_counts(subtotal, tokens.features, tokens.seats)
            if batch_number % _SLICES_PER_SUBTOTAL == 0:
                total += subtotal
                subtotal[:] = 0
        return {0: np.add(total, subtotal, out=subtotal)}

    sums = sum_arrays_by_key(texts, count_partition, np.float32)
    broadcast_params.destroy()
    return sums[0].reshape(shape) if sums else np.zeros(shape, np.float32)


def _compute_partial_scores(
    texts: DataFrame, model: LanguageModel, get_counts: Callable[[], dict[str, int]]
) -> DataFrame:
    """Compute all score terms except rare-token counts. ``rare`` lists each text's distinct rare tokens to join on."""
    slot_assignment = model.seating
    slot_model = model.seat_model
    get_model = cache_per_worker(texts.sparkSession, lambda: slot_model)
    log_masses = np.log10(np.maximum(slot_assignment.masses, 1))

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            tokens = _TokenBatch(batch["text"], slot_assignment)
            distinct = tokens.distinct.to_numpy(zero_copy_only=False)
            counts = np.fromiter(
                map(get_counts().get, distinct, repeat(0)), np.int64, len(distinct)
            )
            is_rare = (counts == 0).take(tokens.codes)
            slot_scores = get_model().log10_probabilities(
                tokens.features, tokens.seats
            ) - log_masses.take(tokens.seats)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(tokens.offsets).astype(np.int64),
                    "n_frequent": tokens.per_text(~is_rare),
                    "frequent_logs": tokens.per_text(
                        np.log10(counts + 1).take(tokens.codes)
                    ),
                    "seat_logs": tokens.per_text(slot_scores),
                    "rare": _count_tokens_per_text(tokens, np.flatnonzero(is_rare)),
                }
            )

    return texts.mapInArrow(
        score_partition,
        "doc_id long, n_tokens long, n_frequent long, frequent_logs double, seat_logs double,"
        " rare array<struct<token: string, repeats: long>>",
    )


def _count_tokens_per_text(tokens: _TokenBatch, positions: np.ndarray) -> pa.ListArray:
    """Count the tokens at ``positions``, returning a list of ``token, repeats`` structs for each text."""
    text_indices = np.searchsorted(tokens.offsets, positions, "right") - 1
    pair_keys, counts = np.unique(
        text_indices * len(tokens.distinct) + tokens.codes[positions],
        return_counts=True,
    )
    text_indices, codes = np.divmod(pair_keys, len(tokens.distinct))
    entries = pa.StructArray.from_arrays(
        [tokens.distinct.take(codes), pa.array(counts)], ["token", "repeats"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(tokens.offsets))).astype(np.int32),
        entries,
    )
