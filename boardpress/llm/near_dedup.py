"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for each hash table. Here each document gets a small
set of *half keys*, and every pair of them forms the bucket key for one table (Andoni and Indyk, 2006).
24 half keys of four minhashes give 276 tables from 96 minhashes instead of 2,208. A half key unique
to one document cannot be part of a collision, so most documents never generate a bucket key.

Members of a large near-duplicate cluster would each collide in hundreds of tables, so these clusters
are contracted first: each member is verified against the most central document with which it shares a
bucket key, which takes linear work. Bucket keys are then generated per component, using only half keys
that still span multiple components. Colliding components are verified by comparing their members pairwise.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from boardpress.llm.similar_sets import link_within_groups
from boardpress.llm.tables import (
    select_kept_documents,
    select_keyed_texts,
    stage,
    stage_lookup,
    staging,
)
from boardpress.llm.tasks import slice_batches
from boardpress.llm.words import HASH_MULTIPLIER, hash_words, shingle_set
from boardpress.operators.graph import connected_components
from boardpress.operators.skew import build_lookup_table, sparse_join

# Documents sharing a half key are contracted first when their count exceeds this. Does not affect results.
CROWD = 8

_HASHES_PER_HALF_KEY = 4
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Documents match when their word shingle sets have Jaccard similarity >= ``threshold``.

    Texts are ASCII-lowercased and split on ASCII whitespace. The number of half keys is chosen so
    that the false negative rate for a pair exactly at the threshold is at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingle_words must be positive, and threshold and miss_rate shares above zero."
            )

    @property
    def n_halves(self) -> int:
        """The minimum number of half keys that satisfies ``miss_rate``, given that a collision needs two to match."""
        p_match = self.threshold**_HASHES_PER_HALF_KEY
        return next(
            n
            for n in itertools.count(2)
            if (1 - p_match) ** (n - 1) * (1 + (n - 1) * p_match) <= self.miss_rate
        )

    def sets_of(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the set of hashed shingles for each text."""
        return [
            shingle_set(words, self.shingle_words)
            for words in hash_words(pc.ascii_lower(texts))
        ]

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so that matches are decided with integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row.

    ``component_id`` is the smallest ID in the row's connected component, and ``kept`` is true when
    that is the row's own ID. A text shorter than the shingle size forms a single shingle.
    A null text or one without words has no shingles and matches nothing. Null IDs sort last.
    Duplicate rows get the same result. Texts are compared in full, regardless of length.
    """
    return _verdicts(docs, config).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that ``find_near_duplicate_groups`` keeps from each group, with repeated rows deduplicated."""
    return select_kept_documents(docs, _verdicts(docs, config))


def _verdicts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = select_keyed_texts(docs)
    signatures = stage(_compute_signatures(texts, config))
    # Collapse all documents with identical shingle sets into a single node.
    distinct_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key")).alias("key"),
            F.count("*").alias("n_rows"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("halves").alias("halves"),
        )
    )
    nodes = stage(distinct_sets.withColumn("node", F.monotonically_increasing_id()))
    components = _find_components(nodes, texts, config)

    grouped = nodes.join(components, "node", "left").filter(
        "component IS NOT NULL OR n_rows > 1"
    )
    grouped = stage(
        grouped.select(
            "digest", "key.doc_id", F.coalesce("component", "node").alias("component")
        )
    )
    min_doc_ids = stage_lookup(
        grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    labels = stage_lookup(
        grouped.join(min_doc_ids, "component").select("digest", "component_id")
    )
    component_id = F.coalesce("component_id", "key.doc_id")
    return signatures.join(labels, "digest", "left").withColumns(
        {
            "component_id": component_id,
            "kept": F.col("key.doc_id").eqNullSafe(component_id),
        }
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    n_half_keys = config.n_halves
    rng = np.random.default_rng(config.seed)
    multipliers, increments = rng.integers(
        0, 1 << 32, (2, n_half_keys * _HASHES_PER_HALF_KEY, 1), np.uint32
    ) | np.uint32(1)
    half_key_seeds = rng.integers(0, 1 << 63, n_half_keys, np.uint64)

    def compute_minhashes(shingles: np.ndarray) -> np.ndarray:
        minhashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
        high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(high_bits), _SHINGLES_PER_BATCH):
            permuted = multipliers * high_bits[start : start + _SHINGLES_PER_BATCH]
            permuted += increments
            np.minimum(minhashes, permuted.min(axis=1), out=minhashes)
        return minhashes

    def compute_partition_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = config.sets_of(batch["text"])
            half_keys = half_key_seeds
            for column in np.hsplit(
                np.stack([compute_minhashes(shingles) for shingles in shingle_sets]),
                _HASHES_PER_HALF_KEY,
            ):
                half_keys = (half_keys + column) * HASH_MULTIPLIER
            offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * n_half_keys
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                    ],
                    "halves": pa.ListArray.from_arrays(
                        offsets, half_keys.view(np.int64).ravel()
                    ),
                }
            )

    schema = "key struct<doc_id: long, text_hash: long>, n_shingles long, digest binary, halves array<long>"
    return texts.mapInArrow(compute_partition_signatures, schema)


def _find_components(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node, component`` for nodes with at least one verified match."""

    def verify_and_merge(roots: DataFrame, candidate_groups: DataFrame) -> DataFrame:
        members = stage(
            candidate_groups.join(nodes.select("node", "key", "n_shingles"), "node")
        )
        if members.isEmpty():
            return roots
        edges = link_within_groups(
            members.drop("key"),
            _build_shingle_sets(members, texts, config),
            config.exact_threshold,
        )
        with staging(nodes.sparkSession):
            return connected_components(roots.union(edges))

    candidates = _find_shared_half_keys(nodes)
    roots = verify_and_merge(
        nodes.select("node", F.col("node").alias("root")).limit(0),
        _build_star_groups(candidates),
    )
    return _add_root_nodes(
        verify_and_merge(
            roots,
            _build_collision_groups(
                _find_cross_component_half_keys(candidates, _add_root_nodes(roots))
            ),
        )
    )


def _add_root_nodes(roots: DataFrame) -> DataFrame:
    self_loops = roots.select("root").distinct().select("root", "root")
    return roots.union(self_loops).toDF("node", "component")


def _build_shingle_sets(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node, shingles`` for the members. Each node is shingled once, even if it appears in multiple tiles."""

    def shingle_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = [
                shingles.view(np.int64) for shingles in config.sets_of(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
                }
            )

    member_texts = sparse_join(
        texts, stage(members.select("node", "key").distinct()), "key"
    ).drop("key")
    return stage(
        member_texts.dropDuplicates(["node"]).mapInArrow(
            shingle_partition, "node long, shingles array<long>"
        )
    )


def _find_shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Return nodes that could collide, with their shared half keys (``halves``) and hot half keys (``crowded``).

    A node's ``rank`` grows with the frequency of its half keys, so a cluster's original outranks its near-duplicates.
    """
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    count = F.col("count")
    shared_keys = half_keys.join(
        stage_lookup(half_keys.groupBy("half").count().filter(count > 1)), "half"
    )
    per_node = shared_keys.groupBy("node").agg(
        F.collect_list("half").alias("halves"),
        F.collect_list(F.when(count > CROWD, F.col("half"))).alias("crowded"),
        _rank_with_tiebreak(F.sum(count), "node"),
    )
    return stage(per_node.filter(F.size("halves") > 1))


def _build_star_groups(candidates: DataFrame) -> DataFrame:
    """Build one candidate group (``arena``) per leader, in which the leader is compared with each other member.

    A hot half key's leader is its highest-ranked node. Each node is assigned to the highest-ranked
    node that leads at least two of its half keys.
    """
    hot_keys = candidates.select("node", "rank", F.explode("crowded").alias("half"))
    leaders = hot_keys.groupBy("half").agg(
        F.max_by("node", "rank").alias("leader"), F.max("rank").alias("rank")
    )
    match_counts = (
        hot_keys.drop("rank")
        .join(stage_lookup(leaders), "half")
        .groupBy("node", "leader", "rank")
        .count()
    )
    assignments = (
        match_counts.filter("count > 1 AND node != leader")
        .groupBy("node")
        .agg(F.max_by("leader", "rank").alias("arena"))
    )
    members = assignments.select(
        "arena", F.explode(F.array("node", "arena")).alias("node")
    ).distinct()
    return members.withColumns(
        {"component": F.col("node"), "probes": F.col("node") == F.col("arena")}
    )


def _find_cross_component_half_keys(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``node, component, size, halves``, keeping only cross-component half keys and nodes with two or more."""
    with_sizes = components.join(
        build_lookup_table(components, "component", size=F.count("*")), "component"
    )
    half_keys = candidates.join(stage_lookup(with_sizes), "node", "left").select(
        "node",
        F.coalesce("component", "node").alias("component"),
        F.coalesce("size", F.lit(1)).alias("size"),
        F.explode("halves").alias("half"),
    )
    key_flags = half_keys.groupBy("half").agg(
        (F.min("component") < F.max("component")).alias("is_contested")
    )
    per_node = half_keys.join(
        stage_lookup(key_flags.filter("is_contested")), "half"
    ).groupBy("node", "component", "size")
    return stage(
        per_node.agg(F.sort_array(F.collect_list("half")).alias("halves")).filter(
            F.size("halves") > 1
        )
    )


def _build_lsh_bucket_keys(nodes: DataFrame) -> DataFrame:
    """Return ``bucket, component, rank`` for each pair of a node's half keys. Larger components rank higher."""
    ranked = nodes.select(
        "component", _rank_with_tiebreak(F.col("size"), "component"), "halves"
    )
    ranked = ranked.select("*", F.posexplode("halves").alias("at", "first"))
    pairs = ranked.withColumn("second", F.explode(F.slice("halves", 1, F.col("at"))))
    return pairs.select(
        F.xxhash64("first", "second").alias("bucket"), "component", "rank"
    )


def _build_collision_groups(candidates: DataFrame) -> DataFrame:
    """Build candidate groups so any two components sharing a bucket key appear together, with all their candidates.

    Each bucket is assigned to the largest component that shares any bucket with its own largest component,
    so a cluster's many overlapping buckets form one group. All nodes outside the assigned component are probes.
    """
    entries = _build_lsh_bucket_keys(candidates.filter("size = 1")).union(
        _build_lsh_bucket_keys(candidates.filter("size > 1")).distinct()
    )
    buckets = entries.groupBy("bucket").agg(
        F.max_by("component", "rank").alias("top"),
        F.max("rank").alias("top_rank"),
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("component")).alias("members"),
    )
    distinct_buckets = (
        buckets.filter("size > 1")
        .groupBy("top", "top_rank", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    collisions = entries.join(stage_lookup(distinct_buckets.drop("members")), "bucket")
    collisions = stage(collisions.select("top", "top_rank", "component").distinct())
    assignments = build_lookup_table(
        collisions, "component", arena=F.max_by("top", "top_rank")
    ).withColumnRenamed("component", "top")
    group_components = stage_lookup(
        collisions.join(assignments, "top").select("arena", "component").distinct()
    )
    members = candidates.join(group_components, "component").select(
        "arena", "node", "component"
    )
    return members.withColumn("probes", F.col("component") != F.col("arena"))


def _rank_with_tiebreak(score: Column, id_col: str) -> Column:
    """Return the integer ``score`` as ``rank``, plus a fraction hashed from ``id_col`` as a deterministic tiebreak."""
    return (score + F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / (1 << 30)).alias(
        "rank"
    )
