"""Exact substring deduplication: remove spans that occur in an earlier document, using a sharded suffix array.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* (minimizer) is the lowest-hashing
substring of about half its length, so identical windows have the same anchor at any position.
Adjacent windows usually share an anchor and are combined into one *snippet*. Snippets are shuffled
by anchor, which co-locates all potentially matching suffixes in one task without shuffling them
individually. Sorting them there makes identical windows adjacent. Anchors are partitioned into
shards that fit in memory, and a task packs its snippets for each shard into one row.

A profiling pass over the whole corpus runs first and shuffles only four bytes per anchor. Most anchors
occur only once, so their snippets cannot match and are dropped before the shuffle. Boilerplate, however,
occurs in so many distinct snippets that its anchor would skew a shard. The windows of these
*hot* anchors are shuffled by their own hashes instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpress.llm.suffix_sort import sort_suffixes
from boardpress.llm.tables import select_keyed_texts, stage
from boardpress.llm.tasks import (
    expand_counts,
    map_rows,
    find_run_starts,
    split_batches_by_key,
    slice_batches,
)
from boardpress.llm.words import HASH_MULTIPLIER

# Approximate number of distinct snippets that makes an anchor hot. Affects partitioning only, not the result.
HOT_CONTEXTS = 4096
# Approximate number of snippets per shard, and the number a task buffers before packing them.
SHARD_SNIPPETS = 1 << 15
GATHERED_SNIPPETS = 1 << 18
SHARDS_PER_TASK = 12

# Longer texts are scanned in overlapping chunks of this size.
_CHUNK_BYTES = 1 << 18
_MIN_SHARDS = 64
# Profiling samples snippets by hash, at a rate expected to yield this many for a hot anchor.
_HOT_ANCHOR_THRESHOLD = 64
# Hot anchors are broadcast as a bitmap whose size is bounded regardless of how many there are.
# A false positive only sends that anchor down the more expensive path too.
_BITS_PER_HOT_ANCHOR, _MAX_BITS = 1 << 12, 1 << 28
# Approximate number of anchors per profiling shard, and the number a task buffers before packing them.
_PROFILE_ANCHORS = 1 << 20
# Recurring anchors are broadcast as a Bloom filter of 64-bit words, with about one bit per snippet in the
# corpus. It has no false negatives, and its false positive rate rises as it fills.
_MIN_FILTER_WORDS = 1 << 14
_MAX_FILTER_WORDS = 1 << 23
# Number of positions hashed at a time, chosen to keep the working arrays in the CPU cache.
_BATCH_SIZE = 1 << 15
_WORD_MIXER = np.uint32(0x85EBCA6B)
_RANK_MIXER = np.uint32(0x9E3779B1)

# Each row represents ``n`` snippets. It contains either their anchor fingerprints (``marks``, the low 32 bits
# of the shuffle keys) or their shared shuffle key (``route``) and snippet hash (``context``).
_OCCURRENCES_SCHEMA = "shard long, n long, marks binary, route long, context long"
_SHARD_STATS_SCHEMA = (
    "shard long, n long, words binary, n_stopped long, route long, context long"
)
# A null snippet marks a span that is already known to be a duplicate. ``lead`` is the anchor's
# offset in the snippet, and ``span`` packs the start into the high 32 bits and the end into the low 32.
_PACKED_SNIPPETS_SCHEMA = (
    "shard long, route array<long>, doc_id array<long>, text_hash array<long>, span array<long>,"
    " lead array<int>, snippet array<binary>"
)
_SPANS_SCHEMA = "doc_id long, text_hash long, span long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, waves: int = 3
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id, n_bytes, removed, kept`` for each row: the maximal removed byte ranges (end
    exclusive) and the remaining bytes, which may be cut mid-character. Substrings are matched against
    the original input and never cross documents. Rows with the same id are not deduplicated against each
    other. Rows with a null id are unordered, so they are unchanged and do not affect other rows.
    Texts shorter than ``min_bytes``, including null ones, are returned intact, and very long texts
    are scanned in full.

    The snippets total about five times the text size, and at most about ``1 / waves`` of them are on
    disk at a time. If more than that have a recurring anchor, they are processed in up to ``waves``
    passes, each of which rescans the texts.
    """
    if min_bytes < 16 or waves < 1:
        raise ValueError("min_bytes must be at least 16, and waves at least 1.")
    texts = select_keyed_texts(docs).select(
        "key", F.col("text").cast("binary").alias("data")
    )
    pieces = _split_into_chunks(texts, min_bytes)
    processor = _WindowProcessor(min_bytes)
    span_dfs = (
        stage(shards.mapInArrow(processor.find_repeats, _SPANS_SCHEMA))
        for shards in _waves(pieces, processor, waves)
    )
    spans = reduce(DataFrame.union, span_dfs)
    spans_by_doc = spans.groupBy("doc_id", "text_hash").agg(
        F.collect_set("span").alias("spans")
    )
    joined_df = texts.select("key.*", "data").join(
        spans_by_doc, ["doc_id", "text_hash"], "left"
    )
    return map_rows(
        joined_df.select("doc_id", "data", "spans"), _remove_spans, _RESULT_SCHEMA
    )


def _split_into_chunks(texts: DataFrame, min_bytes: int) -> DataFrame:
    eligible_df = texts.filter(
        F.col("key.doc_id").isNotNull() & (F.length("data") >= min_bytes)
    )
    starts = F.explode(
        F.sequence(F.lit(0), F.length("data") - min_bytes, F.lit(_CHUNK_BYTES))
    )
    chunk = F.substring("data", F.col("start") + 1, F.lit(_CHUNK_BYTES + min_bytes - 1))
    exploded_df = eligible_df.select("key.*", "data", starts.alias("start"))
    return exploded_df.select("doc_id", "text_hash", "start", chunk.alias("piece"))


class _AnchorFilters(NamedTuple):
    """A bitmap of ``hot`` anchors and a Bloom filter of ``recurring`` anchors, with one row per filter shard."""

    hot: np.ndarray
    recurring: np.ndarray

    def is_hot(self, shuffle_keys: np.ndarray) -> np.ndarray:
        return (
            self.hot[(shuffle_keys >> 6) % len(self.hot)] >> (shuffle_keys & 63) & 1
            == 1
        )

    def may_recur(self, shuffle_keys: np.ndarray) -> np.ndarray:
        n_shards, n_words = self.recurring.shape
        word_idx, masks = _bloom_filter_bits(shuffle_keys.astype(np.uint32), n_words)
        return (
            self.recurring[_range_partition_hashes(shuffle_keys, n_shards), word_idx]
            & masks
            == masks
        )


def _waves(
    pieces: DataFrame, windows: _WindowProcessor, waves: int
) -> Iterator[DataFrame]:
    """Yield each pass's packed snippets, sorted by shard, with the partition count scaled to their volume."""
    anchor_filters, n_snippets, n_shuffled = _profile_anchors(pieces, windows)
    sc = pieces.sparkSession.sparkContext
    waves = min(waves, waves * n_shuffled // max(n_snippets, 1) + 1)
    broadcast_filters = sc.broadcast(anchor_filters)
    n_shards = max(n_shuffled // (waves * SHARD_SNIPPETS) + 1, _MIN_SHARDS)
    n_partitions = max(n_shards // SHARDS_PER_TASK, sc.defaultParallelism)
    for wave in range(waves):
        emit = partial(
            windows.emit,
            known=broadcast_filters,
            wave=wave,
            waves=waves,
            n_shards=n_shards,
        )
        yield pieces.mapInArrow(emit, _PACKED_SNIPPETS_SCHEMA).repartition(
            n_partitions, "shard"
        ).sortWithinPartitions("shard")


def _profile_anchors(
    pieces: DataFrame, windows: _WindowProcessor
) -> tuple[_AnchorFilters, int, int]:
    """Return the anchor filters, the snippet count, and the estimated number shuffled after splitting hot ones."""
    run_length = (windows.size - windows.anchor_size) // 2 + 1
    n_expected = (
        pieces.agg(F.zeroifnull(F.sum(F.length("piece")))).first()[0] // run_length
    )
    n_shards = max(n_expected // _PROFILE_ANCHORS, _MIN_SHARDS)
    n_partitions = max(
        n_shards // SHARDS_PER_TASK, pieces.sparkSession.sparkContext.defaultParallelism
    )
    n_words = math.ceil(
        min(max(n_expected // 64, _MIN_FILTER_WORDS), _MAX_FILTER_WORDS) / n_shards
    )
    one_in = max(HOT_CONTEXTS // _HOT_ANCHOR_THRESHOLD, 1)
    occurrences = pieces.mapInArrow(
        partial(windows.sight, one_in=one_in, n_shards=n_shards), _OCCURRENCES_SCHEMA
    )
    shards = occurrences.repartition(n_partitions, "shard").sortWithinPartitions(
        "shard"
    )
    shard_stats = stage(
        shards.mapInArrow(
            partial(_build_filter_shards, n_words=n_words), _SHARD_STATS_SCHEMA
        )
    )

    bloom_filter = np.zeros((n_shards, n_words), np.uint64)
    n_snippets = 0
    n_pruned = 0
    for row in shard_stats.dropna(subset="words").collect():
        bloom_filter[row.shard] = np.frombuffer(row.words, np.uint64)
        n_snippets = n_snippets + row.n
        n_pruned = n_pruned + row.n_stopped
    samples = shard_stats.dropna(subset="route")
    hot_bitmap, n_hot = _find_hot_anchors(samples, one_in)
    # Duplicates within a task are shuffled as spans without their bytes, so their size is negligible.
    n_duplicates = samples.agg(F.zeroifnull(F.sum(F.col("n") - 1))).first()[0] * one_in
    return (
        _AnchorFilters(hot_bitmap, bloom_filter),
        n_snippets,
        max(n_snippets - n_pruned - n_duplicates, 0) + n_hot * (run_length - 1),
    )


def _find_hot_anchors(samples: DataFrame, one_in: int) -> tuple[np.ndarray, int]:
    """Return the bitmap of hot anchors and their estimated snippet count."""
    context_counts = samples.groupBy("route", "context").agg(F.sum("n").alias("n"))
    anchor_counts = context_counts.groupBy("route").agg(
        F.count("*").alias("n_contexts"), F.sum("n").alias("n")
    )
    hot_anchors = stage(
        anchor_counts.filter(F.col("n_contexts") * one_in >= HOT_CONTEXTS)
    )
    n_hot, n_sampled = hot_anchors.agg(F.count("*"), F.zeroifnull(F.sum("n"))).first()

    n_bits = min(max(n_hot, 1) * _BITS_PER_HOT_ANCHOR, _MAX_BITS)
    bits = hot_anchors.select(F.pmod("route", F.lit(n_bits)).cast("int").alias("bit"))
    words = (
        bits.groupBy(F.expr("bit DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, bit % 64))"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[words[0].to_numpy()] = words[1].to_numpy()
    return bitmap, n_sampled * one_in


def _build_profile_rows(
    buffer: list[tuple[np.ndarray, ...]], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row of fingerprints per shard (at most two per shuffle key) and one row per sampled snippet hash."""
    shuffle_keys, sampled_keys, snippet_hashes = map(np.concatenate, zip(*buffer))
    shuffle_keys.sort()
    shards = _range_partition_hashes(shuffle_keys, n_shards)
    keep_mask = np.ones(len(shuffle_keys), bool)
    keep_mask[2:] = shuffle_keys[2:] != shuffle_keys[:-2]
    first_idx = find_run_starts(shards)
    fingerprints = [
        part.tobytes()
        for part in np.split(
            shuffle_keys[keep_mask].astype(np.uint32),
            find_run_starts(shards[keep_mask])[1:],
        )
    ]
    nulls = pa.nulls(len(first_idx), pa.int64())
    counts = np.diff(first_idx, append=len(shuffle_keys))
    yield pa.record_batch(
        {
            "shard": shards[first_idx],
            "n": counts,
            "marks": fingerprints,
            "route": nulls,
            "context": nulls,
        }
    )

    snippet_hashes, first_idx, counts = np.unique(
        snippet_hashes, return_index=True, return_counts=True
    )
    sample_columns = {
        "marks": pa.nulls(len(first_idx), pa.binary()),
        "route": sampled_keys[first_idx],
        "context": snippet_hashes,
    }
    yield pa.record_batch(
        {
            "shard": _range_partition_hashes(snippet_hashes, n_shards),
            "n": counts,
            **sample_columns,
        }
    )


def _build_filter_shards(
    batches: Iterable[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    """Build each shard's Bloom filter ``words`` and count the fingerprints it prunes. Sample rows pass through."""
    for shard, runs in groupby(split_batches_by_key(batches, "shard"), itemgetter(0)):
        buffer, n_snippets = [], 0
        for _, rows in runs:
            packed_rows = rows.filter(rows["marks"].is_valid())
            samples = rows.filter(rows["marks"].is_null())
            buffer.extend(packed_rows["marks"].to_pylist())
            n_snippets += sum(packed_rows["n"].to_pylist())
            passthrough = samples.rename_columns({"marks": "words"})
            passthrough = passthrough.add_column(
                3, "n_stopped", pa.nulls(len(passthrough), pa.int64())
            )
            yield passthrough
        fingerprints = np.sort(np.frombuffer(b"".join(buffer), np.uint32))
        word_idx, masks = _bloom_filter_bits(fingerprints, n_words)
        duplicate_idx = np.flatnonzero(fingerprints[1:] == fingerprints[:-1])
        words = np.zeros(n_words, np.uint64)
        np.bitwise_or.at(words, word_idx[duplicate_idx], masks[duplicate_idx])
        n_pruned = np.count_nonzero(words[word_idx] & masks != masks)
        stats = {
            "shard": shard,
            "n": n_snippets,
            "words": words.tobytes(),
            "n_stopped": n_pruned,
        }
        yield pa.RecordBatch.from_pylist([stats], passthrough.schema)


def _range_partition_hashes(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Partition hashes into equal ranges by their high 32 bits, so sorted hashes are also sorted by shard."""
    return ((hashes >> 32) + (1 << 31)) * n_shards >> 32


def _bloom_filter_bits(
    marks: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's word index in its Bloom filter shard and the mask of its three bits in that word."""
    hashes = marks.astype(np.uint64) * HASH_MULTIPLIER
    masks = np.zeros(len(marks), np.uint64)
    for shift in (46, 52, 58):
        masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return marks.astype(np.int64) * n_words >> 32, masks


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side processing for windows of ``size`` bytes."""

    size: int

    @property
    def anchor_size(self) -> int:
        return self.size // 16 * 8

    def sight(
        self, batches: Iterable[pa.RecordBatch], one_in: int, n_shards: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield hashes of all anchors and ``1 / one_in`` of the snippets. Identical snippets are sampled consistently."""
        buffer, n_buffered = [], 0
        for batch in slice_batches(batches, "piece"):
            data, offsets = _flatten_binary(batch["piece"])
            starts, ends, anchors = self._runs(data, offsets)
            half_length = self.size - self.anchor_size // 2
            snippet_hashes = 3 * _hash_windows(
                data, starts, half_length
            ) + _hash_windows(data, ends - half_length, half_length)
            sample_idx = np.flatnonzero(snippet_hashes % one_in == 0)
            shuffle_keys = _hash_windows(data, anchors, self.anchor_size)
            buffer.append(
                (shuffle_keys, shuffle_keys[sample_idx], snippet_hashes[sample_idx])
            )
            n_buffered += len(shuffle_keys)
            if n_buffered >= _PROFILE_ANCHORS:
                yield from _build_profile_rows(buffer, n_shards)
                buffer, n_buffered = [], 0
        if buffer:
            yield from _build_profile_rows(buffer, n_shards)

    def emit(
        self,
        batches: Iterable[pa.RecordBatch],
        known: Broadcast,
        wave: int,
        waves: int,
        n_shards: int,
    ) -> Iterator[pa.RecordBatch]:
        """Yield the snippets for pass number ``wave``, packed by shard."""
        buffer = []
        for batch in slice_batches(batches, "piece"):
            data, offsets = _flatten_binary(batch["piece"])
            runs = self._routed_runs(data, offsets, known.value)
            shuffle_keys, starts, ends, anchors = runs[
                :, (runs[0] >> 48) % waves == wave
            ]
            row_idx = np.searchsorted(offsets, starts, "right") - 1
            shift = (batch["start"].to_numpy() - offsets[:-1])[row_idx]
            snippets = {
                "route": shuffle_keys,
                "doc_id": batch["doc_id"].take(row_idx),
                "text_hash": batch["text_hash"].take(row_idx),
                "span": (starts + shift) << 32 | (ends + shift),
                "lead": (anchors - starts).astype(np.int32),
                "snippet": _gather_ranges(data, starts, ends),
            }
            buffer.append(pa.record_batch(snippets))
            if sum(map(len, buffer)) >= GATHERED_SNIPPETS:
                yield _pack_by_shard(
                    _deduplicate_snippets(pa.concat_batches(buffer)), n_shards
                )
                buffer = []
        if buffer:
            yield _pack_by_shard(
                _deduplicate_snippets(pa.concat_batches(buffer)), n_shards
            )

    def find_repeats(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the repeated spans in packed snippets. The input must be sorted by shard.

        A shard skewed by a heavily duplicated passage is deduplicated incrementally to limit memory use.
        """
        for _, runs in groupby(split_batches_by_key(batches, "shard"), itemgetter(0)):
            buffer, buffer_limit = [], 2 * SHARD_SNIPPETS
            for _, packed_rows in runs:
                rows = pa.record_batch(
                    {
                        name: packed_rows[name].flatten()
                        for name in packed_rows.schema.names[1:]
                    }
                )
                yield rows.filter(rows["snippet"].is_null()).select(
                    ["doc_id", "text_hash", "span"]
                )
                buffer.append(rows.drop_null())
                if sum(map(len, buffer)) > buffer_limit:
                    originals, duplicates = self._split_off_copies(
                        _sort_by_route(buffer)
                    )
                    yield duplicates
                    buffer = [originals]
                    buffer_limit = max(buffer_limit, 2 * len(originals))
            originals, duplicates = self._split_off_copies(
                _filter_multi_doc_routes(_sort_by_route(buffer))
            )
            yield duplicates
            yield self._repeated_windows(_filter_multi_doc_routes(originals))

    def _runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and anchor position of each run of windows that share an anchor."""
        anchors = np.full(len(data), -1, np.int32)
        for batch_start in range(0, len(data) - self.size + 1, _BATCH_SIZE):
            batch_anchors = self._anchors(
                data[batch_start : batch_start + _BATCH_SIZE + self.size - 1]
            )
            anchors[batch_start : batch_start + len(batch_anchors)] = (
                batch_anchors + batch_start
            )
        anchors[offsets[1:, None] - np.arange(1, self.size)] = -1
        starts = find_run_starts(anchors)
        valid_idx = np.flatnonzero(anchors[starts] >= 0)
        return (
            starts[valid_idx],
            starts[valid_idx + 1] + self.size - 1,
            anchors[starts[valid_idx]],
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the position of the lowest-hashing substring in each window of ``data``, leftmost on ties."""
        count = len(data) - self.anchor_size + 1
        half_words = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
        word_hashes = (half_words[:-4] * _WORD_MIXER + half_words[4:]) * _WORD_MIXER
        ranks = word_hashes[:count]
        for offset in range(8, self.anchor_size, 8):
            ranks = ranks * _RANK_MIXER + word_hashes[offset : offset + count]
        # Pack the position into the bits below the hash. Only windows longer than a batch need the wider dtype.
        rank_dtype, pos_dtype = (
            (np.uint32, np.uint16) if count <= 1 << 16 else (np.uint64, np.uint32)
        )
        ranks = (ranks >> 16).astype(rank_dtype, copy=False) << rank_dtype(
            np.iinfo(pos_dtype).bits
        ) | np.arange(count, dtype=rank_dtype)
        n_covered = 1
        n_candidates = self.size - self.anchor_size + 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            n_covered += step
        return ranks.astype(pos_dtype).astype(np.int32)

    def _routed_runs(
        self, data: np.ndarray, offsets: np.ndarray, known: _AnchorFilters
    ) -> np.ndarray:
        """Stack the shuffle keys, starts, ends and anchors of runs that may recur, splitting hot runs into windows."""
        starts, ends, anchors = self._runs(data, offsets)
        shuffle_keys = _hash_windows(data, anchors, self.anchor_size)
        keep_idx = np.flatnonzero(known.may_recur(shuffle_keys))
        shuffle_keys = shuffle_keys[keep_idx]
        starts = starts[keep_idx]
        ends = ends[keep_idx]
        anchors = anchors[keep_idx]
        is_hot = known.is_hot(shuffle_keys)
        run_idx, offset = expand_counts((ends - starts - self.size + 1)[is_hot])
        hot_starts = starts[is_hot][run_idx] + offset
        windows = np.stack(
            [
                _hash_windows(data, hot_starts, self.size),
                hot_starts,
                hot_starts + self.size,
                hot_starts,
            ]
        )
        return np.hstack(
            [np.stack([shuffle_keys, starts, ends, anchors])[:, ~is_hot], windows]
        )

    def _split_off_copies(
        self, rows: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Sort whole snippets and return those with no duplicate in an earlier document, and the spans of the rest."""
        data, offsets = _flatten_binary(rows["snippet"])
        lengths = np.diff(offsets)
        order, lcp = sort_suffixes(
            data, offsets[:-1], lengths, rows["route"].to_numpy()
        )
        is_duplicate = _has_earlier_doc(
            rows["doc_id"].to_numpy()[order], np.cumsum(lcp < lengths[order]) - 1
        )
        return rows.take(order[~is_duplicate]), rows.select(
            ["doc_id", "text_hash", "span"]
        ).take(order[is_duplicate])

    def _repeated_windows(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Sort all snippet suffixes and return the spans of windows that occur in an earlier document."""
        doc_ids = rows["doc_id"].to_numpy()
        data, offsets = _flatten_binary(rows["snippet"])
        row_idx, offset = expand_counts(np.diff(offsets) - self.size + 1)
        # Identical windows have the same anchor at the same offset from their start.
        buckets = (
            _dictionary_encode(rows["route"]) * self.size + rows["lead"].to_numpy()
        )[row_idx] - offset
        candidate_idx = np.argsort(buckets, kind="stable")
        candidate_idx = candidate_idx[
            _is_multi_doc_group(buckets[candidate_idx], doc_ids[row_idx[candidate_idx]])
        ]
        starts = offsets[row_idx[candidate_idx]] + offset[candidate_idx]
        order, lcp = sort_suffixes(
            data, starts, np.full(len(starts), self.size), buckets[candidate_idx]
        )
        candidate_idx = candidate_idx[order]
        duplicate_idx = np.sort(
            candidate_idx[
                _has_earlier_doc(
                    doc_ids[row_idx[candidate_idx]], np.cumsum(lcp < self.size) - 1
                )
            ]
        )

        starts = offsets[row_idx[duplicate_idx]] + offset[duplicate_idx]
        first_idx, lengths = _merge_overlapping_ranges(starts, starts + self.size)
        source_rows = rows.select(["doc_id", "text_hash", "span"]).take(
            row_idx[duplicate_idx[first_idx]]
        )
        span_starts = (source_rows["span"].to_numpy() >> 32) + offset[
            duplicate_idx[first_idx]
        ]
        return source_rows.set_column(
            2, "span", pa.array(span_starts << 32 | (span_starts + lengths))
        )


def _deduplicate_snippets(snippets: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the earliest document's copy of each snippet. Duplicates become span-only rows with new shuffle keys."""
    is_duplicate = _has_earlier_doc(
        snippets["doc_id"].to_numpy(), _dictionary_encode(snippets["snippet"])
    )
    duplicates = snippets.filter(is_duplicate)
    spans = duplicates["span"].to_numpy()
    starts, ends = spans >> 32, spans & 0xFFFFFFFF
    same_text = (np.diff(duplicates["doc_id"].to_numpy()) == 0) & (
        np.diff(duplicates["text_hash"].to_numpy()) == 0
    )
    is_range_start = np.ones(len(spans), bool)
    is_range_start[1:] = (
        ~same_text | (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1])
    )
    first_idx = np.flatnonzero(is_range_start)
    merged_rows = duplicates.take(first_idx)
    overrides = {
        "route": merged_rows["doc_id"].to_numpy() ^ starts[first_idx],
        "span": starts[first_idx] << 32 | np.maximum.reduceat(ends, first_idx),
        "snippet": pa.nulls(len(first_idx), pa.binary()),
    }
    duplicate_spans = pa.record_batch(
        {
            name: overrides.get(name, merged_rows[name])
            for name in merged_rows.schema.names
        }
    )
    return pa.concat_batches([snippets.filter(~is_duplicate), duplicate_spans])


def _pack_by_shard(snippets: pa.RecordBatch, n_shards: int) -> pa.RecordBatch:
    """Pack snippets into one row per shard, with an array for each column."""
    shards = snippets["route"].to_numpy() % n_shards
    order = np.argsort(shards.astype(np.min_scalar_type(n_shards)), kind="stable")
    first_idx = find_run_starts(shards[order])
    offsets = np.append(first_idx, len(order)).astype(np.int32)
    arrays = {
        name: pa.ListArray.from_arrays(offsets, snippets[name].take(order))
        for name in snippets.schema.names
    }
    return pa.record_batch({"shard": shards[order[first_idx]], **arrays})


def _sort_by_route(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.concat_batches(batches)
    return rows.take(np.argsort(rows["route"].to_numpy()))


def _filter_multi_doc_routes(rows: pa.RecordBatch) -> pa.RecordBatch:
    return rows.filter(
        _is_multi_doc_group(rows["route"].to_numpy(), rows["doc_id"].to_numpy())
    )


def _remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, data, spans in rows:
        removed = []
        if spans:
            spans = np.sort(spans)
            starts = spans >> 32
            # Extend each end offset by one byte so that adjacent spans are merged too.
            first_idx, lengths = _merge_overlapping_ranges(
                starts, (spans & 0xFFFFFFFF) + 1
            )
            removed = list(
                zip(
                    starts[first_idx].tolist(),
                    (starts[first_idx] + lengths - 1).tolist(),
                )
            )
        bounds = [0, *(bound for span in removed for bound in span), len(data)]
        yield doc_id, len(data), removed, b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )


def _merge_overlapping_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping ranges, sorted by start. Return each merged range's first input index and its length."""
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] >= np.maximum.accumulate(ends)[:-1]
    first_idx = np.flatnonzero(is_range_start)
    return first_idx, np.maximum.reduceat(ends, first_idx) - starts[first_idx]


def _is_multi_doc_group(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of rows whose run of equal ``group_ids`` contains more than one document."""
    first_idx = find_run_starts(group_ids)
    has_multiple_docs = np.minimum.reduceat(doc_ids, first_idx) < np.maximum.reduceat(
        doc_ids, first_idx
    )
    return np.repeat(has_multiple_docs, np.diff(first_idx, append=len(group_ids)))


def _has_earlier_doc(doc_ids: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of rows whose group also contains a smaller document id."""
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _flatten_binary(binary_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values."""
    binary_array = binary_array.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _gather_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy short, possibly overlapping ranges of ``data`` into a binary array."""
    lengths = ends - starts
    width = int(lengths.max(initial=1))
    padded = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    values = padded[np.tri(width + 1, width, -1, bool)[lengths]]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _words(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian 64-bit word starting at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _hash_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    words = _words(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = (hashes ^ words[starts + min(offset, length - 8)]) * HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)
