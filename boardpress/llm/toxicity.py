"""Toxicity classification by compression distance.

Zstandard trains one dictionary on windows of ordinary text and another on windows of toxic text.
Each window of a document is compressed twice, with the ordinary dictionary alone and with the toxic one
prepended, and is flagged if the bytes saved (the gain) reach a calibrated threshold. Toxic text is mostly
ordinary wording, and using the ordinary dictionary in both passes cancels out its cost. A document is
scored by its most flagged passage, so no amount of clean text can dilute a toxic passage.

To keep compression noise from masking a single abusive word, words are encoded as 8-byte hash codes,
which match either fully or not at all. A long word is followed by the code of its stem, so inflected
forms are learned together and unseen forms still match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpress.llm.tables import select_keyed_texts, stage, sanitize_text
from boardpress.llm.tasks import cache_per_worker, slice_batches
from boardpress.llm.words import HASH_MULTIPLIER, hash_words, shingle_set

# Number of hash codes (words and stems) per window.
WINDOW_CODES = 32
PASSAGE_WINDOWS = 24
# Stems are approximated by a fixed-length prefix, which is language-agnostic.
STEM_LETTERS = 4
# Zstandard stores a block uncompressed unless it shrinks enough, which would hide a single match.
PADDING = bytes(32)

# Size of the ordinary and first-pass toxic dictionaries, as a fraction of their training data.
_SHARE = 1 / 6
# The final toxic dictionary's size is this factor times the square root of the toxic data's size: more text adds
# few new insults, and spare capacity would fill up with harmless rare words.
_TOXIC_SIZE_FACTOR = 10
# Minimum gain for a window to enter the second training pass. Exceeds what two known words save as one phrase.
_SIGNIFICANT_GAIN = 6
_GAIN_THRESHOLDS = (1, 2, 3, 4, 6, 8, 12)
_NUM_FOLDS = 3
# Toxic training windows are smaller, so those selected for the second pass contain little besides the abuse.
_TRAINING_CODES = 6
# Number of codes in each sample passed to the dictionary trainer.
_SAMPLE_CODES = 3072
_HEADER_BYTES, _MIN_DICTIONARY_BYTES = 192, 128


@dataclass(frozen=True)
class Dictionaries:
    """The serialized toxic and ordinary Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def loaded(self) -> Callable[[Iterable[bytes]], np.ndarray]:
        """Return a function that computes the bytes saved by the toxic dictionary on each window."""
        compress_baseline = make_compressor(self.ordinary)
        compress_with_toxic = make_compressor(self.toxic + self.ordinary)

        def compute_gains(windows: Iterable[bytes]) -> np.ndarray:
            padded = (window + PADDING for window in windows)
            return np.array(
                [
                    len(compress_baseline(window)) - len(compress_with_toxic(window))
                    for window in padded
                ],
                np.int32,
            )

        return compute_gains


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, the gain threshold for flagging a window, and the logistic regression weights."""

    dictionaries: Dictionaries
    threshold: int
    weights: np.ndarray

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that predicts the probability that each text is toxic."""
        compute_gains = self.dictionaries.loaded()

        def score_texts(texts: pa.Array) -> np.ndarray:
            features = _build_features(
                (
                    compute_gains(_split_into_windows(words))
                    for words in _encode_texts(texts)
                ),
                self.threshold,
            )
            return _sigmoid(features @ self.weights)

        return score_texts


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Train a model on the documents labeled 0 or 1 in ``labels`` (``doc_id, toxic``).

    Each class is sampled by text hash, up to ``max_examples`` whole texts and ``max_bytes`` in total.
    Null labels and ids are ignored, a text with conflicting labels is toxic, and duplicate texts count
    once. The threshold and weights are calibrated on out-of-fold gains. Without toxic examples, no
    window is flagged and every score is below 0.5.

    Only recurring words are learned, so each language needs at least a handful of toxic texts.
    """
    doc_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    texts, is_toxic = _encode_and_deduplicate(
        _sample_examples(select_keyed_texts(docs), doc_labels, max_examples, max_bytes)
    )
    gains = _cross_validated_gains(texts, is_toxic)
    fits = {
        threshold: _fit_logistic_regression(_build_features(gains, threshold), is_toxic)
        for threshold in _GAIN_THRESHOLDS
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return ToxicityModel(
        _train_dictionaries(texts, is_toxic), best_threshold, fits[best_threshold][1]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for each row, scored independently on its full, untruncated text.

    A null or empty text has no windows to flag and scores like a short, clean text. Null ids and
    duplicate rows are preserved.
    """
    return _score_rows(docs, F.col("doc_id").cast("long").alias("doc_id"), model)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, score_threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring below ``score_threshold``, including duplicates. Uses one scan and no shuffle."""
    scored = _score_rows(docs, F.struct("*").alias("row"), model)
    return scored.filter(F.col("score") < score_threshold).select("row.*")


def _score_rows(
    docs: DataFrame, passthrough_col: Column, model: ToxicityModel
) -> DataFrame:
    """Return ``passthrough_col`` and the ``score`` for each row."""
    get_scorer = cache_per_worker(docs.sparkSession, model.scorer)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield batch.set_column(1, "score", pa.array(get_scorer()(batch["text"])))

    texts = docs.select(passthrough_col, sanitize_text().alias("text"))
    return texts.mapInArrow(score_batches, texts.schema[:1].add("score", "double"))


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Sample ``text, toxic`` examples, sorted by text hash. Only the sampled texts are collected."""
    sizes = texts.select("key.*", F.octet_length("text").alias("size")).join(
        labels, "doc_id"
    )
    distinct = stage(
        sizes.groupBy("text_hash", "size").agg(F.max("toxic").alias("toxic"))
    )
    sampled = []
    for label in (0, 1):
        eligible = distinct.filter(
            (F.col("toxic") == label) & (F.col("size") <= max_bytes)
        )
        candidates = eligible.orderBy("text_hash").limit(max_examples).toArrow()
        sampled.append(
            candidates.filter(np.cumsum(candidates["size"].to_numpy()) <= max_bytes)
        )
    sampled = pa.concat_tables(sampled)
    if not len(sampled):
        return sampled.append_column("text", pa.array([], pa.string()))
    sampled_keys = F.broadcast(texts.sparkSession.createDataFrame(sampled))
    examples = (
        texts.select("key.text_hash", "text")
        .join(sampled_keys, "text_hash")
        .dropDuplicates(["text_hash"])
    )
    return examples.toArrow().sort_by("text_hash")


def _encode_texts(texts: pa.Array) -> list[np.ndarray]:
    return hash_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " "),
        STEM_LETTERS,
    )


def _encode_and_deduplicate(examples: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Encode the examples and drop near-duplicates, which would make their rare words look common."""
    texts, labels, seen = [], [], set()
    for batch in slice_batches(examples.to_batches(), "text"):
        for words, label in zip(
            _encode_texts(batch["text"]), batch["toxic"].to_pylist()
        ):
            sketch = {
                (label, shingle) for shingle in shingle_set(words, 4)[:8].tolist()
            }
            if 2 * len(sketch & seen) < len(sketch):
                texts.append(words)
                labels.append(label)
            seen |= sketch
    return texts, np.array(labels, bool)


def _split_into_windows(words: np.ndarray, n_codes: int = WINDOW_CODES) -> list[bytes]:
    return [
        words[start : start + n_codes].tobytes()
        for start in range(0, len(words), n_codes)
    ]


def _cross_validated_gains(
    texts: Sequence[np.ndarray], is_toxic: np.ndarray
) -> list[np.ndarray]:
    """Compute each text's per-window gains using dictionaries trained on the other folds."""
    gains = [None] * len(texts)
    for fold in range(_NUM_FOLDS):
        train_mask = np.arange(len(texts)) % _NUM_FOLDS != fold
        dictionaries = _train_dictionaries(
            list(compress(texts, train_mask)), is_toxic[train_mask]
        )
        gains[fold::_NUM_FOLDS] = map(
            dictionaries.loaded(), map(_split_into_windows, texts[fold::_NUM_FOLDS])
        )
    return gains


def _train_dictionaries(
    texts: Sequence[np.ndarray], is_toxic: np.ndarray
) -> Dictionaries:
    """Train both dictionaries, then retrain the toxic one on windows with a significant first-pass gain."""
    clean_windows = _build_training_windows(compress(texts, ~is_toxic), WINDOW_CODES)
    ordinary_dict = _train_dictionary(
        clean_windows, clean_windows.nbytes * _SHARE, segment_codes=3
    )
    del clean_windows

    toxic_windows = _build_training_windows(compress(texts, is_toxic), _TRAINING_CODES)
    first_pass = Dictionaries(
        _train_dictionary(
            toxic_windows, toxic_windows.nbytes * _SHARE, segment_codes=2
        ),
        ordinary_dict,
    )
    high_gain_windows = toxic_windows[
        first_pass.loaded()(map(np.ndarray.tobytes, toxic_windows)) >= _SIGNIFICANT_GAIN
    ]
    return Dictionaries(
        _train_dictionary(
            high_gain_windows,
            _TOXIC_SIZE_FACTOR * math.sqrt(toxic_windows.nbytes),
            segment_codes=1,
        ),
        ordinary_dict,
    )


def _build_training_windows(texts: Iterable[np.ndarray], n_codes: int) -> np.ndarray:
    """Return one row per window, deduplicated and shuffled: the trainer stops after a run with no new content."""
    padded = (
        part
        for words in texts
        for part in (words, np.zeros(-len(words) % n_codes, np.uint64))
    )
    windows = np.concatenate([np.empty(0, np.uint64), *padded]).reshape(-1, n_codes)
    return windows[
        np.unique(
            windows @ np.cumprod(np.full(n_codes, HASH_MULTIPLIER)), return_index=True
        )[1]
    ]


def _train_dictionary(windows: np.ndarray, n_bytes: float, segment_codes: int) -> bytes:
    """Train a dictionary of about ``n_bytes`` from the most frequent segments."""
    size = max(int(n_bytes), _MIN_DICTIONARY_BYTES)
    # The trainer drops the first segments it selects to make room for its header, so prepend noise for it to drop.
    noise = np.random.default_rng(0).bytes(
        _HEADER_BYTES * max(windows.nbytes // size + 1, 10)
    )
    samples = _split_into_windows(
        np.frombuffer(noise, np.uint64)
    ) + _split_into_windows(windows.ravel(), _SAMPLE_CODES)
    params = {"k": 8 * segment_codes, "d": 8, "f": 23, "split_point": 1.0, "level": 1}
    return zstandard.train_dictionary(
        _HEADER_BYTES + size, samples, **params
    ).as_bytes()


def make_compressor(dictionary_bytes: bytes) -> Callable[[bytes], bytes]:
    """Return a compression function for one or more concatenated dictionaries, loaded as raw content."""
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=23,
        hash_log=22,
        chain_log=22,
        search_log=4,
        min_match=6,
    )
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _compressed_lengths(
    compress_fn: Callable[[bytes], bytes], windows: Iterable[bytes]
) -> np.ndarray:
    return np.array(
        [len(compress_fn(window + PADDING)) for window in windows], np.int32
    )


def _build_features(gains: Iterable[np.ndarray], threshold: int) -> np.ndarray:
    """Build each text's features: an intercept, plus the flag count and flag density of its worst passage."""
    n_flags, n_windows = (
        np.array([_score_worst_passage(text_gains, threshold) for text_gains in gains])
        .reshape(-1, 2)
        .T
    )
    return np.column_stack(
        [
            np.ones(len(n_flags)),
            np.log1p(n_flags),
            4 * np.sqrt(n_flags / np.maximum(n_windows, 1)),
        ]
    )


def _score_worst_passage(gains: np.ndarray, threshold: int) -> tuple[int, int]:
    """Return the most flagged passage's flag and window counts. A window gets one flag per ``threshold`` of gain."""
    cumulative_flags = np.concatenate(
        [[0], np.cumsum(np.maximum(gains, 0) // threshold)]
    )
    n_windows = min(PASSAGE_WINDOWS, len(gains))
    return (
        cumulative_flags[n_windows:]
        - cumulative_flags[: len(cumulative_flags) - n_windows]
    ).max(), n_windows


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression regularized towards predicting non-toxic, and return its loss and weights."""
    prior = -np.eye(features.shape[1])[0]
    weights = prior
    for _ in range(100):
        scores = _sigmoid(features @ weights)
        hessian = (features.T * scores * (1 - scores)) @ features + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (labels - scores) - l2_penalty * (weights - prior)
        )
        weights = weights + step / max(1, np.abs(step).max())
    log_odds = features @ weights
    return float(np.sum(np.logaddexp(0, log_odds) - labels * log_odds)), weights
