"""Approximate nearest neighbour search by cosine similarity, using a k-means tree with sharded leaves."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardpress.llm.kmeans_tree import KMeansTree
from boardpress.llm.tables import stage
from boardpress.llm.tasks import (
    expand_counts,
    map_rows,
    cache_per_worker,
    find_run_starts,
    split_batches_by_key,
)
from boardpress.llm.vectors import as_matrix, split_by_length, is_finite

# Approximate number of vectors per shard. A task loads one shard at a time, and larger leaves span several shards.
SHARD_ROWS = 4096

_QUERIES_PER_BATCH = 256
_PAIRS_PER_BATCH = 8192
_MIN_LEAF_SAMPLE = 8
_MATCHES_SCHEMA = "query_id long, vec_id long, leaf int, score double"


def filter_valid_vectors(embeddings: DataFrame, unique_ids: bool = False) -> DataFrame:
    """Return ``vec_id, vector, length`` for the ``vec_id, embedding`` rows with a non-null id and a valid vector.

    Vectors that are null, empty or all zeros, or contain a null or non-finite component, are dropped.
    Rows are deduplicated by id, keeping the smallest vector. Set ``unique_ids`` if the ids are known
    to be unique, to skip deduplication and avoid a shuffle.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite("vector")
        & F.exists("vector", lambda x: x != 0)
    )
    if not unique_ids:
        valid_df = valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return valid_df.withColumn("length", F.size("vector"))


class VectorIndex:
    """An index that assigns every valid vector in a table to a leaf of a k-means tree.

    Cosine similarity is only defined for vectors of equal length, so each length gets its own tree, with
    about ``2 * sqrt(row count)`` leaves. The trees are fitted on at most ``max_sample`` vectors in
    total, sampled by id hash, which also bounds the broadcast size.
    ``unique_ids`` is passed to ``filter_valid_vectors`` for both the table and the queries.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        max_sample: int = 32_768,
        branching: int = 16,
        seed: int = 0,
        unique_ids: bool = False,
    ):
        self._seed, self._unique_ids = seed, unique_ids
        vectors = stage(filter_valid_vectors(embeddings, unique_ids))
        counts = sorted(vectors.groupBy("length").count().collect())
        self.n_rows = sum(count for _, count in counts)
        self.n_leaves = 0

        samples = self._draw(vectors, max_sample, seed)
        trees = {}
        for length, count in counts:
            sample = (
                _normalize_vectors(samples[length]["vector"])
                if length in samples
                else np.empty((0, length))
            )
            leaf_size = max(
                _MIN_LEAF_SAMPLE, len(sample) // (2 * math.isqrt(count) + 1)
            )
            trees[length] = KMeansTree(
                sample, leaf_size, branching, seed, self.n_leaves
            )
            self.n_leaves += trees[length].n_leaves
        self.trees = trees
        self._get_trees = get_trees = cache_per_worker(
            embeddings.sparkSession, lambda: trees
        )

        def assign_leaves(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for length, batch in split_by_length(batches):
                yield batch.append_column(
                    "leaf",
                    pa.array(
                        get_trees()[length].leaves_of(
                            _normalize_vectors(batch["vector"])
                        )
                    ),
                )

        self.rows = stage(
            vectors.mapInArrow(
                assign_leaves, "vec_id long, vector array<double>, length int, leaf int"
            )
        )
        self._sizes = np.zeros(self.n_leaves, np.int64)
        for leaf, count in self.rows.groupBy("leaf").count().collect():
            self._sizes[leaf] = count

    def calibrate(self, k: int, recall: float = 0.95, n_probes: int = 512) -> int:
        """Estimate the number of leaves to visit to reach the target recall@k.

        Ground-truth neighbours of ``n_probes`` sampled vectors are computed by brute force over all rows. The
        leaf count grows until, for each vector length, probe recall minus two standard errors meets the target.
        """
        probes = self._draw(self.rows, n_probes, self._seed + 1)

        def search_brute_force(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for length, batch in split_by_length(batches):
                for start in range(
                    0, len(batch) if length in probes else 0, SHARD_ROWS
                ):
                    yield from _Shard(batch.slice(start, SHARD_ROWS)).nearest(
                        probes[length], k
                    )

        ground_truth = _select_top_k(
            self.rows.mapInArrow(search_brute_force, _MATCHES_SCHEMA), k
        )
        true_leaves = dict(
            ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
        )
        visits = 1
        for length, probe_batch in probes.items():
            tree, leaf_ranks = self.trees[length], []
            for vec_id, unit_vector in zip(
                probe_batch["vec_id"].to_pylist(),
                _normalize_vectors(probe_batch["vector"]),
            ):
                leaf_ranks += map(
                    list(tree.best_bins(unit_vector)).index, true_leaves.get(vec_id, [])
                )
            while leaf_ranks and visits < tree.n_leaves:
                hits = np.array(leaf_ranks) < visits
                if hits.mean() - 2 * hits.std() / math.sqrt(len(probe_batch)) >= recall:
                    break
                visits = min(math.ceil(1.05 * visits), tree.n_leaves)
        return visits

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return the top ``k`` matches for each valid ``vec_id, embedding`` as ``query_id, rank, vec_id, score``.

        Each query scans the best ``visits`` leaves for its vector length, and continues until it has ``k``
        candidates. The row with the query's own id is excluded. Scores are double-precision cosine
        similarities, with ties broken by smaller id. If there are fewer than ``k`` candidates, all are returned.
        """
        sizes = self._sizes
        starts = self._leaf_starts()
        get_trees = self._get_trees
        shard_rows = SHARD_ROWS

        def route_queries(rows: Iterator[tuple]) -> Iterator[tuple]:
            for query_id, vector, length in rows:
                leaves_by_shard, n_candidates = {}, 0
                for leaf_rank, leaf in enumerate(
                    get_trees()[length].best_bins(
                        _normalize_vectors(pa.array([vector]))[0]
                    )
                ):
                    if leaf_rank >= visits and n_candidates > k:
                        break
                    start, size = int(starts[leaf]), int(sizes[leaf])
                    n_candidates += size
                    for shard_id in range(
                        start // shard_rows, (start + size - 1) // shard_rows + 1
                    ):
                        leaves_by_shard.setdefault(shard_id, []).append(leaf)
                yield from (
                    (shard_id, query_id, vector, leaves)
                    for shard_id, leaves in leaves_by_shard.items()
                )

        def search_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loaded_shard_id = shard = None
            for sort_key, runs in itertools.groupby(
                split_batches_by_key(batches, "turn"), lambda run: run[0]
            ):
                shard_id, is_query = divmod(sort_key, 2)
                if not is_query:
                    loaded_shard_id = shard_id
                    shard = _Shard(pa.concat_batches([rows for _, rows in runs]))
                elif shard_id == loaded_shard_id:
                    for _, rows in runs:
                        yield from shard.nearest(rows, k)

        leaf = F.col("leaf")
        position = F.get(F.lit(starts), leaf) + F.pmod(
            F.xxhash64("vec_id"), F.get(F.lit(sizes), leaf)
        )
        indexed_df = self.rows.drop("length").withColumn(
            "shard", F.floor(position / shard_rows)
        )
        valid_queries = filter_valid_vectors(queries, self._unique_ids).filter(
            F.col("length").isin(list(self.trees))
        )
        routed_df = map_rows(
            valid_queries,
            route_queries,
            "shard long, vec_id long, vector array<double>, leaves array<int>",
        )
        # Sort each shard's vectors before its queries, so a task can load the shard and then stream the queries.
        combined_df = indexed_df.unionByName(
            routed_df, allowMissingColumns=True
        ).repartition("shard")
        sort_key_col = 2 * F.col("shard") + leaf.isNull().cast("int")
        shards = combined_df.withColumn("turn", sort_key_col).sortWithinPartitions(
            "turn"
        )
        return _select_top_k(
            shards.mapInArrow(search_shards, _MATCHES_SCHEMA), k
        ).select("query_id", "rank", "vec_id", "score")

    def _leaf_starts(self) -> np.ndarray:
        """Return the global row offset of each leaf, with each tree aligned to a shard boundary."""
        starts = np.cumsum(self._sizes) - self._sizes
        end = 0
        for tree in self.trees.values():
            leaf_slice = slice(tree.first_leaf, tree.first_leaf + tree.n_leaves)
            starts[leaf_slice] += (
                math.ceil(end / SHARD_ROWS) * SHARD_ROWS - starts[tree.first_leaf]
            )
            end = starts[leaf_slice][-1] + self._sizes[leaf_slice][-1]
        return starts

    def _draw(
        self, vectors: DataFrame, count: int, seed: int
    ) -> dict[int, pa.RecordBatch]:
        """Sample at most ``count`` vectors by id hash and group them by vector length."""
        sample_key = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(1 << 52)) / (
            1 << 52
        )
        candidates = vectors.filter(sample_key * self.n_rows < 1.5 * count).select(
            "vec_id", "vector", "length"
        )
        return dict(
            split_by_length(
                candidates.orderBy(sample_key, "vec_id")
                .limit(count)
                .toArrow()
                .combine_chunks()
                .to_batches()
            )
        )


class _Shard:
    """A bounded, in-memory set of indexed vectors of equal length."""

    def __init__(self, rows: pa.RecordBatch):
        rows = rows.sort_by("leaf")
        self._ids = rows["vec_id"].to_numpy()
        self._leaves = rows["leaf"].to_numpy()
        self._vectors, self._norms = _rescale_vectors(rows["vector"])

    def nearest(self, queries: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` matches for each query, restricted to its ``leaves`` if that column is present."""
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries.slice(start, _QUERIES_PER_BATCH)
            ids = batch["vec_id"].to_numpy()
            vectors, norms = _rescale_vectors(batch["vector"])
            approx_scores = (
                self._products(vectors / norms[:, None], batch) / self._norms
            )
            approx_scores[ids[:, None] == self._ids] = -np.inf
            # Rounding in a matrix product depends on position, so rescore all candidates that could reach the top k.
            kth_scores = np.sort(approx_scores, axis=1)[:, -min(k, len(self._ids))]
            query_idx, row_idx = np.nonzero(
                approx_scores >= np.maximum(kth_scores, -2)[:, None] - 1e-9
            )
            scores = np.empty(len(row_idx))
            for offset in range(0, len(row_idx), _PAIRS_PER_BATCH):
                pair_slice = slice(offset, offset + _PAIRS_PER_BATCH)
                scores[pair_slice] = (
                    vectors[query_idx[pair_slice]] * self._vectors[row_idx[pair_slice]]
                ).sum(axis=1)
            scores /= norms[query_idx] * self._norms[row_idx]
            top_k_idx = np.lexsort((self._ids[row_idx], -scores, query_idx))[
                expand_counts(np.bincount(query_idx))[1] < k
            ]
            matches = {
                "query_id": ids[query_idx],
                "vec_id": self._ids[row_idx],
                "leaf": self._leaves[row_idx],
                "score": scores,
            }
            yield pa.record_batch(matches).take(top_k_idx)

    def _products(
        self, unit_vectors: np.ndarray, queries: pa.RecordBatch
    ) -> np.ndarray:
        if "leaves" not in queries.schema.names:
            return unit_vectors @ self._vectors.T
        dot_products = np.full((len(queries), len(self._ids)), -np.inf)
        query_idx, _ = expand_counts(queries["leaves"].value_lengths().to_numpy())
        leaf_ids = queries["leaves"].flatten().to_numpy()
        starts = find_run_starts(self._leaves)
        for start, stop in zip(starts, [*starts[1:], len(self._ids)]):
            leaf_query_idx = query_idx[leaf_ids == self._leaves[start]]
            dot_products[leaf_query_idx, start:stop] = (
                unit_vectors[leaf_query_idx] @ self._vectors[start:stop].T
            )
        return dot_products


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and norms scaled by powers of two, which prevents overflow and preserves cosine similarity."""
    matrix = as_matrix(vectors)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix, norms = _rescale_vectors(vectors)
    return matrix / norms[:, None]
