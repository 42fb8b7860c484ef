"""Transitive closures over accounts in O(log n) iterations, where n is the longest chain's length.

Each iteration is materialized to a scratch table, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpress.operators.skew import build_lookup_table, salted_lookup
from boardpress.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node of its component, as ``node, root``.

    ``edges`` has two columns, the endpoints of an undirected edge. Root nodes have no row of their
    own. This alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which never increase the number of edges.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return build_lookup_table(edges, "node", smallest=F.min("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = edges.join(
        _smallest_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_smallest_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), F.count("*").alias("degree")
    )
    return degrees.filter("end = 0 AND degree > 1").isEmpty()


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Resolve ``node -> parent`` edges to ``node, root, depth`` by pointer jumping.

    ``edges`` has at most one row per node, and a root is a parent without a row of its own.
    Nodes in a cycle, or leading into one, are omitted. Each iteration doubles the distance covered
    and rewrites only the unresolved nodes.
    """
    pending = materialize(
        edges.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).alias("depth"),
            F.lit(False).alias("done"),
        )
    )
    resolved: list[DataFrame] = []
    while True:
        ancestor_lookup = reduce(DataFrame.unionByName, resolved, pending).select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "done").alias("ahead"),
        )
        updated = materialize(
            salted_lookup(pending, ancestor_lookup, "root", "node", "left").select(
                "node",
                F.coalesce("ahead.root", "root").alias("root"),
                (F.col("depth") + F.zeroifnull("ahead.depth")).alias("depth"),
                F.coalesce("ahead.done", F.lit(True)).alias("done"),
            )
        )
        resolved.append(updated.filter("done"))
        # Each iteration resolves the pending node nearest a root, so no progress means none can reach one.
        if resolved[-1].isEmpty():
            return reduce(DataFrame.unionByName, resolved).drop("done")
        pending = updated.filter("NOT done")
