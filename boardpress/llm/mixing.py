"""Mix sources to target weights by allocating a token budget over a tree of domains, languages and sources."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpress.llm.tables import (
    document_key,
    pack_rows,
    stage,
    stage_lookup,
    sanitize_text,
)

LEAF_KEY = ["domain", "lang", "source"]

# The sampling key (``draw``) has 62 bits. The cutoff is narrowed by bucketing on the bits above each
# of these positions in turn, so only about 1/16,384 of a leaf is ever sorted.
_BLOCK_SHIFTS = (55, 48)


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    ``domains`` maps sources to domains; unmapped sources fall under ``other``. Weights are
    relative to a node's siblings and default to 1. A weight of 0 excludes the node.
    The budget is ``total_tokens`` if set, otherwise ``share`` times the corpus token count.
    No document is sampled more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        amounts = [
            self.share,
            self.total_tokens or 0,
            *(w for level in self.weights for w in level.values()),
        ]
        if self.max_epochs < 1 or not all(
            math.isfinite(amount) and amount >= 0 for amount in amounts
        ):
            raise ValueError(
                "Weights and budgets must be finite and not negative, and max_epochs at least 1."
            )

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        """The weights for each tree level, in top-down order."""
        return self.domain_weights, self.language_weights, self.source_weights


def word_count() -> Column:
    """Count words separated by ASCII whitespace. This is the default measure of document size."""
    return F.regexp_count(sanitize_text(), F.lit(r"\S+"))


def build_mixture_schedule(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Return ``doc_id, domain, lang, source, n_tokens, epoch``, with one row each time a document is sampled.

    Each leaf spends its budget on full epochs first. The final partial epoch is ordered by a hash seeded
    with the seed and epoch number, and takes the prefix whose token count is closest to the remaining budget.
    A null language or source becomes the empty string. Documents without tokens are never sampled. Duplicate
    rows count separately and are included or excluded together. Documents are never split, so a leaf can
    miss its budget by up to half a document. Results are independent of partitioning.

    ``n_tokens`` defaults to ``word_count``. For scripts without spaces, join in ``count_tokens`` and pass its column.
    """
    return _explode_epochs(docs, config, n_tokens).select(
        "row.doc_id", *LEAF_KEY, "n_tokens", "epoch"
    )


def mix_sources(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Return each row of ``docs`` as many times as ``build_mixture_schedule`` samples it."""
    return _explode_epochs(docs, config, n_tokens).select("row.*")


def allocate_leaf_budgets(leaf_totals: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each leaf's token allocation to ``domain, lang, source, supply`` as a ``budget`` column.

    A node's capacity is ``max_epochs`` times the tokens in its included leaves. Excess budget is redistributed
    to its siblings by weight, and moves up a level only when they are also at capacity.
    """
    is_included = (
        F.least(
            *(
                _lookup(weights, level, 1.0)
                for level, weights in zip(LEAF_KEY, config.weights)
            )
        )
        > 0
    )
    capacity = F.when(is_included, F.col("supply") * config.max_epochs).otherwise(0)
    leaves = stage(leaf_totals.withColumns({"capacity": capacity, "root": F.lit("")}))
    total = (
        F.sum("supply") * config.share
        if config.total_tokens is None
        else F.lit(config.total_tokens)
    )
    budgets = leaves.groupBy("root").agg(total.alias("budget"))
    parent_cols = ["root"]
    for level, weights in zip(LEAF_KEY, config.weights):
        children = (
            leaves.filter("capacity > 0")
            .groupBy(*parent_cols, level)
            .agg(F.sum("capacity").alias("capacity"))
        )
        weighted = children.withColumn("weight", _lookup(weights, level, 1.0))
        budgets = _allocate_child_budgets(
            weighted.join(budgets, parent_cols), parent_cols, level
        )
        parent_cols = [*parent_cols, level]
    return leaves.join(budgets, parent_cols).select(
        *LEAF_KEY, "supply", F.round("budget").cast("long").alias("budget")
    )


def _allocate_child_budgets(
    children: DataFrame, parent_cols: list[str], child_col: str
) -> DataFrame:
    """Allocate by water-filling: raise the tokens per unit of weight until the parent's budget is spent.

    Children saturate in ascending order of capacity / weight. Assuming that all children before a given
    one are saturated gives a lower bound on the final rate, and the true rate is the largest such bound.
    """
    sibling_window = Window.partitionBy(*parent_cols)
    ascending_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), child_col
    )
    allocated = F.zeroifnull(
        F.sum("capacity").over(
            ascending_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    descending_window = sibling_window.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc(child_col)
    )
    with_rates = children.withColumn(
        "rate", (F.col("budget") - allocated) / F.sum("weight").over(descending_window)
    )
    budget = F.least("capacity", F.max("rate").over(sibling_window) * F.col("weight"))
    return with_rates.select(*parent_cols, child_col, budget.alias("budget"))


def _explode_epochs(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None
) -> DataFrame:
    rows = pack_rows(
        docs,
        sanitize_text("lang").alias("lang"),
        sanitize_text("source").alias("source"),
        F.xxhash64(document_key()).alias("identity"),
        (word_count() if n_tokens is None else n_tokens).cast("long").alias("n_tokens"),
    ).withColumn("domain", _lookup(config.domains, "source", "other"))
    doc_sizes = stage(rows.drop("row")).filter("n_tokens > 0")
    leaf_totals = doc_sizes.groupBy(*LEAF_KEY).agg(F.sum("n_tokens").alias("supply"))
    epochs = allocate_leaf_budgets(leaf_totals, config).selectExpr(
        *LEAF_KEY, "budget DIV supply AS whole", "budget % supply AS rest"
    )
    sampling_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "whole", "identity"), 2
    )
    cutoffs = _compute_partial_epoch_cutoffs(
        doc_sizes.join(stage_lookup(epochs), LEAF_KEY).withColumn("draw", sampling_key)
    )

    n_copies = F.when(
        F.col("n_tokens") > 0,
        F.col("whole") + (sampling_key < F.col("cut")).cast("long"),
    ).otherwise(0)
    copies = F.posexplode(F.array_repeat(F.lit(True), n_copies.cast("int")))
    return rows.join(stage_lookup(cutoffs), LEAF_KEY).select(
        "*", copies.alias("epoch", "used")
    )


def _compute_partial_epoch_cutoffs(candidates: DataFrame) -> DataFrame:
    """Return the exclusive upper bound on the sampling key for each leaf's final partial epoch."""

    def compute_remaining_budget(df: DataFrame, group_col: str) -> DataFrame:
        """Sum tokens per leaf and ``group_col``, and set ``rest`` to the budget remaining before each group."""
        preceding_window = (
            Window.partitionBy(*LEAF_KEY)
            .orderBy(group_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        group_totals = df.groupBy(*LEAF_KEY, "whole", "rest", group_col).agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        return group_totals.withColumn(
            "rest",
            F.col("rest") - F.zeroifnull(F.sum("n_tokens").over(preceding_window)),
        )

    for shift in _BLOCK_SHIFTS:
        candidates = candidates.withColumn("block", F.shiftright("draw", shift))
        cutoff_blocks = (
            compute_remaining_budget(candidates, "block")
            .filter("rest >= 0 AND rest < n_tokens")
            .select(*LEAF_KEY, "block", "rest")
        )
        candidates = candidates.drop("rest").join(
            stage_lookup(cutoff_blocks), [*LEAF_KEY, "block"]
        )
    flagged = compute_remaining_budget(candidates, "draw").withColumn(
        "taken", F.col("n_tokens") / 2 <= F.col("rest")
    )
    cutoff = F.coalesce(F.max(F.when(F.col("taken"), F.col("draw") + 1)), F.min("draw"))
    return flagged.groupBy(*LEAF_KEY, "whole").agg(cutoff.alias("cut"))


def _lookup(mapping: Mapping, column: str, default: float | str) -> Column:
    if not mapping:
        return F.lit(default)
    map_col = F.map_from_arrays(
        F.lit(list(mapping)),
        F.lit([type(default)(value) for value in mapping.values()]),
    )
    return F.coalesce(F.try_element_at(map_col, F.col(column)), F.lit(default))
