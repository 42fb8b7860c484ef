from collections import Counter
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from boardpress.llm import plans
from boardpress.llm.mixing import (
    MixtureConfig,
    allocate_leaf_budgets,
    mix_sources,
    build_mixture_schedule,
)
from boardpress.llm.tables import document_key
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    random_text,
    read_table_rows,
)
from tests.support.tables import assert_same_rows, create_df

SCHEMA = "doc_id long, text string, lang string, source string"


def collect_budgets(spark, supplies, config):
    supply_df = create_df(
        spark, supplies, "domain string, lang string, source string, supply long"
    )
    return {
        row.source: row.budget
        for row in allocate_leaf_budgets(supply_df, config).collect()
    }


@pytest.mark.parametrize(
    ("supply_of_b", "supply_of_c", "expected"),
    [
        (9000, 9000, {"a": 10, "b": 290, "c": 100, "d": 400}),
        (50, 9000, {"a": 10, "b": 50, "c": 340, "d": 400}),
        (50, 40, {"a": 10, "b": 50, "c": 40, "d": 700}),
    ],
)
def test_redistributes_shortfall_to_siblings_before_parent_level(
    spark, supply_of_b, supply_of_c, expected
):
    supplies = [
        ("web", "en", "a", 10),
        ("web", "en", "b", supply_of_b),
        ("web", "de", "c", supply_of_c),
    ]
    config = MixtureConfig(language_weights={"en": 3}, total_tokens=800)
    assert (
        collect_budgets(spark, [*supplies, ("books", "en", "d", 9000)], config)
        == expected
    )


def test_max_epochs_caps_budget_and_zero_weight_excludes_leaf(spark):
    supplies = [("web", "en", "a", 10), ("web", "en", "b", 70), ("books", "en", "c", 3)]
    config = MixtureConfig(
        source_weights={"b": 0, "c": 0.1}, total_tokens=10**6, max_epochs=4
    )
    assert collect_budgets(spark, supplies, config) == {"a": 40, "c": 12}


def test_schedules_full_epochs_then_prefix_closest_to_remaining_budget(spark):
    rows = [
        (doc_id, random_text(doc_id, 1 + doc_id % 17), "en", "a")
        for doc_id in range(400)
    ]
    token_counts = {doc_id: len(text.split()) for doc_id, text, *_ in rows}
    docs = create_documents_df(spark, rows, SCHEMA)
    config = MixtureConfig(
        total_tokens=2 * sum(token_counts.values()) + 1000, max_epochs=3
    )

    sample_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(0), F.lit(2).cast("long"), F.xxhash64(document_key())), 2
    )
    ordered_ids = [row.doc_id for row in docs.orderBy(sample_key).collect()]
    running_totals = list(
        accumulate((token_counts[doc_id] for doc_id in ordered_ids), initial=0)
    )
    prefix_length = min(
        range(len(running_totals)),
        key=lambda count: (abs(running_totals[count] - 1000), -count),
    )
    expected = [(doc_id, epoch) for epoch in (0, 1) for doc_id in token_counts] + [
        (doc_id, 2) for doc_id in ordered_ids[:prefix_length]
    ]

    assert_same_rows(
        build_mixture_schedule(docs.repartition(7), config).select("doc_id", "epoch"),
        expected,
    )
    reseeded = (
        build_mixture_schedule(docs, replace(config, seed=1))
        .filter("epoch = 2")
        .collect()
    )
    assert {row.doc_id for row in reseeded} != set(ordered_ids[:prefix_length])


def test_query_token_shares_match_domain_weights(spark, generated_dir):
    tokens_by_domain = Counter()
    for row in plans.source_mixture(spark, generated_dir).collect():
        tokens_by_domain[row.domain] += row.n_tokens
    budget = 0.8 * sum(
        len(text.split())
        for (text,) in read_table_rows(generated_dir, "documents", "text")
    )
    shares = {domain: count / budget for domain, count in tokens_by_domain.items()}
    assert shares == pytest.approx(
        {"web": 0.45, "books": 0.25, "news": 0.15, "science": 0.15}, abs=0.02
    )


def reference_budgets(supplies, config, budget, node_path=()):
    """Recursively split a node's budget among its children by weight, redistributing any excess over their capacity."""
    if len(node_path) == 3:
        return {node_path: round(budget)}
    capacity = Counter()
    weights = config.weights[len(node_path)]
    budgets = {}
    for leaf, supply in supplies.items():
        if leaf[: len(node_path)] == node_path:
            capacity[leaf[len(node_path)]] += supply * config.max_epochs
    while capacity:
        tokens_per_weight = budget / sum(weights.get(child, 1) for child in capacity)
        saturated = [
            child
            for child in capacity
            if capacity[child] <= tokens_per_weight * weights.get(child, 1)
        ]
        for child in saturated or list(capacity):
            allocation = min(
                capacity.pop(child), tokens_per_weight * weights.get(child, 1)
            )
            budgets |= reference_budgets(
                supplies, config, allocation, (*node_path, child)
            )
            budget -= allocation
    return budgets


def test_query_matches_brute_force(spark, generated_dir):
    config = plans.STANDARD_MIXTURE_CONFIG
    docs_by_leaf = {}
    sample_keys = (
        F.xxhash64(F.lit(0), F.lit(epoch).cast("long"), F.xxhash64(document_key()))
        for epoch in range(4)
    )
    for row in (
        plans.read_documents(spark, generated_dir)
        .withColumn("draws", F.array(*sample_keys))
        .collect()
    ):
        leaf = config.domains.get(row.source, "other"), row.lang, row.source
        docs_by_leaf.setdefault(leaf, []).append(
            (row.doc_id, len(row.text.encode().split()), row.draws)
        )
    supplies = {
        leaf: sum(n_tokens for _, n_tokens, _ in docs)
        for leaf, docs in docs_by_leaf.items()
    }
    expected = []
    for leaf, budget in reference_budgets(
        supplies, config, config.share * sum(supplies.values())
    ).items():
        full_epochs, remaining = divmod(budget, supplies[leaf])
        for doc_id, n_tokens, _ in sorted(
            docs_by_leaf[leaf], key=lambda doc: doc[2][full_epochs] % 2**64
        ):
            expected += [
                (doc_id, *leaf, n_tokens, epoch)
                for epoch in range(full_epochs + (n_tokens / 2 <= remaining))
                if n_tokens
            ]
            remaining -= n_tokens
    assert_same_rows(plans.source_mixture(spark, generated_dir), expected)


def test_handles_edge_case_rows(spark):
    included = [
        (1, "a b", None, None),
        (None, "c", "en", "a"),
        *[(2, "d", "en", "a")] * 2,
    ]
    included.append((3, random_text(0, 90_000), "de", "a"))
    excluded = [(4, None, "en", "a"), (5, " \n", "xx", "only blank")]
    mixed_df = mix_sources(
        create_documents_df(spark, included + excluded, SCHEMA),
        MixtureConfig(share=2, max_epochs=2),
    )
    assert_same_rows(mixed_df, [(*row, *CONFLICTING_COLUMNS) for row in included * 2])


def test_handles_empty_input_and_rejects_negative_weight(spark):
    assert (
        build_mixture_schedule(
            create_documents_df(spark, [], SCHEMA), MixtureConfig()
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        MixtureConfig(domain_weights={"web": -1})
