"""Exact Jaccard verification of candidate groups, without materialising candidate pairs.

A candidate group, identified by the ``arena`` column, can contain any number of nodes. Some are
*probes*, which must be compared with every node in the group. Each group is split into blocks, and
each pair of blocks forms a *tile*, whose intersection sizes are computed together. A tile outputs
only its connected components.

A group with many probes, such as a million pages sharing one template, would replicate each node
across many tiles. To limit this, an exact upper bound on similarity first prunes nodes that have
too much unique content to match any other node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpress.llm.tables import stage, stage_lookup
from boardpress.llm.tasks import expand_counts, find_run_starts, split_batches_by_key
from boardpress.operators.skew import fits_broadcast, salted_join

# These limits bound memory use and runtime per tile. Within them, blocks are as large as possible
# while still giving every task a block, since larger blocks mean less replication of each set.
BLOCK_SHINGLES = 1 << 19
BLOCK_DOCUMENTS = 1024
_MIN_BLOCK_SIZE = 64
_SHINGLES_PER_TASK = 1 << 23

# Shingles in more than this many of a tile's sets are counted by matrix multiplication; rarer ones pairwise.
_RARE_SHINGLE_THRESHOLD = 24
_COLUMNS_PER_BATCH = 2048


def link_within_groups(
    arenas: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a ``node, root`` forest linking each probe to all group members that meet the Jaccard ``threshold``.

    ``arenas`` has columns ``arena, node, component, probes, n_shingles`` and ``shingle_sets`` has
    ``node, shingles``; both must be materialised. Nodes in the same component are treated as already
    connected, so edges between them may be omitted.
    """

    def verify_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(split_batches_by_key(batches, "tile"), itemgetter(0)):
            tile = pa.concat_batches([batch for _, batch in runs])
            nodes = tile["node"].to_numpy()
            roots = nodes[connect_similar(tile["shingles"], threshold)]
            if (is_linked := roots != nodes).any():
                yield pa.record_batch(
                    {"node": nodes[is_linked], "root": roots[is_linked]}
                )

    n_partitions = int(arenas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assignments = stage(
        seats_in_tiles(_prune_candidates(arenas, shingle_sets, threshold), n_partitions)
    )
    total_shingles = assignments.agg(F.zeroifnull(F.sum("n_shingles"))).first()[0]
    assignments = assignments.drop("n_shingles")
    if fits_broadcast(assignments):
        tile_sets = shingle_sets.join(F.broadcast(assignments), "node")
    else:
        tile_sets = salted_join(assignments, shingle_sets, "node", ["tile"])
    tiles = tile_sets.repartition(
        max(n_partitions, total_shingles // _SHINGLES_PER_TASK), "tile"
    ).sortWithinPartitions("tile")
    return stage(tiles.mapInArrow(verify_tiles, "node long, root long"))


def _prune_candidates(
    arenas: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop nodes that cannot meet the threshold. Groups with few probes are not worth the cost and are skipped.

    A shingle found in only one component of a group cannot be in a cross-component intersection. The
    upper bound assumes a node shares all its other shingles with a set as small as any in the group.
    """
    group_stats = arenas.groupBy("arena").agg(
        F.count_if("probes").alias("n_probes"), F.min("n_shingles").alias("smallest")
    )
    large_groups = stage_lookup(
        group_stats.filter(F.col("n_probes") > 2 * _MIN_BLOCK_SIZE).drop("n_probes")
    )
    if large_groups.isEmpty():
        return arenas
    node_shingles = shingle_sets.join(
        stage_lookup(arenas.join(large_groups, "arena")), "node"
    )
    node_shingles = node_shingles.select(
        "arena", "node", "component", "smallest", F.explode("shingles").alias("shingle")
    )
    shingle_flags = node_shingles.groupBy("arena", "shingle").agg(
        (F.min("component") < F.max("component")).alias("is_common")
    )
    unshared = node_shingles.join(
        stage_lookup(shingle_flags.filter("is_common").drop("is_common")),
        ["arena", "shingle"],
        "left_anti",
    )
    with_counts = arenas.join(
        unshared.groupBy("arena", "node", "smallest").count(), ["arena", "node"], "left"
    )

    max_intersection = F.col("n_shingles") - F.zeroifnull("count")
    min_union = F.col("n_shingles") + F.greatest(
        F.col("smallest") - max_intersection, F.lit(0)
    )
    return stage(
        with_counts.filter(
            _meets_threshold(max_intersection, min_union, threshold)
        ).select(*arenas.columns)
    )


def seats_in_tiles(arenas: DataFrame, n_partitions: int) -> DataFrame:
    """Return ``tile, node, n_shingles`` assignments that pair each probe block with every block in its group.

    Probes are assigned to a group's first blocks and other nodes to its last. The two ranges overlap
    by one block, so a small group needs only one tile.
    """
    block_size = min(
        max(math.ceil(arenas.count() / n_partitions), _MIN_BLOCK_SIZE), BLOCK_DOCUMENTS
    )

    def count_blocks(condition: Column) -> Column:
        blocks_by_size = F.ceil(
            F.sum(F.when(condition, F.col("n_shingles"))) / BLOCK_SHINGLES
        )
        n_nodes = F.count_if(condition)
        return F.greatest(
            F.least(blocks_by_size, n_nodes), F.ceil(n_nodes / block_size), F.lit(1)
        )

    is_probe = F.col("probes")
    last_probe_block = F.col("n_probing") - 1
    node_hash = F.xxhash64("node")
    group_stats = arenas.groupBy("arena").agg(
        count_blocks(is_probe).alias("n_probing"),
        count_blocks(~is_probe).alias("n_other"),
        (F.min("component") < F.max("component")).alias("is_open"),
    )
    node_blocks = arenas.join(
        stage_lookup(group_stats.filter("is_open")), "arena"
    ).withColumn(
        "block",
        F.when(is_probe, F.pmod(node_hash, "n_probing")).otherwise(
            last_probe_block + F.pmod(node_hash, "n_other")
        ),
    )
    last_partner = F.when(is_probe, last_probe_block + F.col("n_other") - 1).otherwise(
        last_probe_block
    )
    assignments = node_blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), last_partner))
    )
    tile_id = F.xxhash64(
        "arena", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return assignments.select(tile_id.alias("tile"), "node", "n_shingles")


def connect_similar(shingle_sets: pa.ListArray, threshold: Fraction) -> np.ndarray:
    """Label each set in a tile with the lowest index in its connected component."""
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    labels = np.arange(len(sizes))
    for row, intersections in enumerate(
        _count_intersections(shingle_sets.flatten().to_numpy(), sizes)
    ):
        intersections = intersections[:row].astype(np.int64)
        linked_labels = labels[:row][
            _meets_threshold(
                intersections, sizes[:row] + sizes[row] - intersections, threshold
            )
        ]
        if len(linked_labels):
            labels[row] = min_label = linked_labels.min()
            if linked_labels.max() > min_label:
                labels[np.isin(labels, linked_labels)] = min_label
    return labels


def _count_intersections(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes of the sets concatenated in ``shingles``, valid only below the diagonal."""
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    frequencies = np.diff(find_run_starts(shingles[order]), append=len(order))
    shingle_ids, ranks = expand_counts(frequencies)
    is_frequent = (frequencies > _RARE_SHINGLE_THRESHOLD)[shingle_ids]
    intersections = np.zeros((len(sizes), len(sizes)), np.int32)

    indices, lag = np.flatnonzero(~is_frequent), 1
    while len(indices := indices[ranks[indices] >= lag]):
        np.add.at(
            intersections.reshape(-1),
            set_ids[indices] * len(sizes) + set_ids[indices - lag],
            np.int32(1),
        )
        lag += 1

    set_ids = set_ids[is_frequent]
    columns = np.cumsum(ranks[is_frequent] == 0) - 1
    starts = find_run_starts(columns // _COLUMNS_PER_BATCH)
    for start, stop in zip(starts, [*starts[1:], len(columns)]):
        incidence = np.zeros(
            (len(sizes), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[set_ids[start:stop], columns[start:stop] - columns[start]] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def _meets_threshold(
    intersection: Column | np.ndarray, union: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    return intersection * threshold.denominator >= union * threshold.numerator
