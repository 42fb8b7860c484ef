"""A conditional random field (CRF) over the DOM tree of a page.

Each node is boilerplate (``CLUTTER``), a wrapper around the article (``FRAME``) or part of the article
(``CONTENT``). Nodes have unary potentials computed from their features, and edges have pairwise potentials
over parent and child states. Ancestors therefore push a long paragraph in a comment towards boilerplate,
and a one-word paragraph in the article towards content. On a tree, one upward and one downward pass of
belief propagation give the exact marginals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import combinations, islice

import numpy as np

from boardpress.llm.html.dom import Forest
from boardpress.llm.html.features import extract_node_features

CLUTTER, FRAME, CONTENT = STATES = range(3)

_PAGES_PER_BATCH = 25
# Learning rates for the feature weights (about twenty are summed at each node) and the edge potentials.
_LEARNING_RATES = (0.25, 1.5)
# Without gradient clipping, one page with hundreds of nodes would shrink all later Adagrad steps.
_MAX_GRADIENT = 30
# Maximum number of inline node subsets to try when aligning a block with a line of the labelled main text.
_MAX_ALIGNMENT_CANDIDATES = 64


def sum_product(
    forest: Forest, node_scores: np.ndarray, edge_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginals of every node and the expected edge count for each pair of states.

    ``node_scores[node, state]`` and ``edge_scores[parent_state, child_state]`` are log-potentials.
    """
    upward = node_scores.astype(float)
    edge_potentials = np.exp(edge_scores)
    for level in forest.levels[:0:-1]:
        upward[level] = _softmax(upward[level])
        np.add.at(
            upward, forest.parent[level], np.log(upward[level] @ edge_potentials.T)
        )

    marginals = np.empty_like(upward)
    edge_counts = np.zeros_like(edge_potentials)
    marginals[forest.levels[0]] = _softmax(upward[forest.levels[0]])
    for level in forest.levels[1:]:
        # Divide this child's upward message out of the parent's belief.
        downward = marginals[forest.parent[level]] / (upward[level] @ edge_potentials.T)
        marginals[level] = (downward @ edge_potentials) * upward[level]
        edge_counts += (downward.T @ upward[level]) * edge_potentials
    return marginals, edge_counts


@dataclass(frozen=True)
class ContentModel:
    """A tree CRF with log-potentials ``weights[feature, state]`` and ``edges[parent_state, child_state]``."""

    weights: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(
        cls, labelled_pages: Sequence[tuple[str, str]], epochs: int = 10
    ) -> ContentModel:
        """Fit by maximum likelihood with Adagrad on ``(html, main text)`` pairs, with one text block per line."""
        if not labelled_pages:
            raise ValueError("There are no labelled pages to learn from.")
        batches = []
        for start in range(0, len(labelled_pages), _PAGES_PER_BATCH):
            pages, texts = zip(*labelled_pages[start : start + _PAGES_PER_BATCH])
            forest = Forest(pages)
            features, n_features = extract_node_features(forest)
            batches.append(
                (forest, features, np.eye(len(STATES))[_label_nodes(forest, texts)])
            )

        model = cls(
            np.zeros((n_features, len(STATES))), np.zeros((len(STATES), len(STATES)))
        )
        params = model.weights, model.edges
        grad_sq_sums = [np.ones_like(param) for param in params]
        for batch in batches * epochs:
            for param, grad_sq_sum, lr, grad in zip(
                params, grad_sq_sums, _LEARNING_RATES, model._gradients(*batch)
            ):
                grad = np.clip(grad, -_MAX_GRADIENT, _MAX_GRADIENT)
                grad_sq_sum += grad**2
                param += lr * grad / np.sqrt(grad_sq_sum)
        return model

    def extract(self, pages: Sequence[str]) -> list[str]:
        """Return each page's text from nodes with a content probability of at least 0.5, one block per line."""
        forest = Forest(pages)
        marginals, _ = self._infer(forest, extract_node_features(forest)[0])
        blocks_by_page = [[] for _ in pages]
        is_content = marginals[:, CONTENT] >= 0.5
        for block, page, text in zip(
            forest.blocks.tolist(), forest.page[forest.blocks].tolist(), forest.texts
        ):
            if block in forest.parts:
                text = forest.text_without(
                    block,
                    {node for node, _ in forest.parts[block] if not is_content[node]},
                )
            if text and is_content[block]:
                blocks_by_page[page].append(text)
        return ["\n".join(blocks) for blocks in blocks_by_page]

    def _infer(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return sum_product(
            forest,
            sum(self.weights.take(feature_ids, axis=0) for feature_ids in features),
            self.edges,
        )

    def _gradients(
        self, forest: Forest, features: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute log-likelihood gradients for the weights and edges as observed minus expected counts."""
        marginals, expected_edge_counts = self._infer(forest, features)
        residuals = np.tile(targets - marginals, (len(features), 1))
        weight_grads = [
            np.bincount(features.ravel(), column, len(self.weights))
            for column in residuals.T
        ]
        children = np.flatnonzero(forest.depth)
        edge_grads = (
            targets[forest.parent[children]].T @ targets[children]
            - expected_edge_counts
        )
        # Boilerplate can appear anywhere. If it penalised its parent, articles with many adverts would be dropped.
        edge_grads[:, CLUTTER] = 0
        return np.column_stack(weight_grads), edge_grads


def _label_nodes(forest: Forest, main_texts: Sequence[str]) -> np.ndarray:
    """Label each node with its state. The article is the deepest element containing all main text blocks."""
    is_content = np.zeros(len(forest.tag), bool)
    page_offsets = np.searchsorted(
        forest.page[forest.blocks], np.arange(len(main_texts) + 1)
    )
    for start, stop, text in zip(page_offsets, page_offsets[1:], main_texts):
        lines, blocks = text.split("\n"), forest.blocks[start:stop].tolist()
        alignments = [
            _align_block(forest, *block, lines)
            for block in zip(blocks, forest.texts[start:stop])
        ]
        matcher = SequenceMatcher(
            None, [line for line, _ in alignments], lines, autojunk=False
        )
        for match_start, _, size in matcher.get_matching_blocks():
            is_content[
                [
                    node
                    for _, nodes in alignments[match_start : match_start + size]
                    for node in nodes
                ]
            ] = True
    n_content = forest.sum_below(is_content)
    states = np.where(n_content > 0, CONTENT, CLUTTER)
    states[
        forest.parent[
            (n_content > 0)
            & (n_content == forest.of_page(n_content))
            & ~is_content
            & (forest.depth > 0)
        ]
    ] = FRAME
    return states


def _align_block(
    forest: Forest, block: int, text: str, lines: Sequence[str]
) -> tuple[str, set[int]]:
    """Match a block to one of ``lines`` by dropping inline nodes, and return the line and the retained nodes.

    Falls back to the block's full text and all its nodes if no match is found.
    """
    inline_nodes = {node for node, _ in forest.parts.get(block, [])} - {block}
    candidates = (
        set(subset)
        for size in range(len(inline_nodes))
        for subset in combinations(inline_nodes, size)
    )
    for subset in islice(candidates, _MAX_ALIGNMENT_CANDIDATES):
        if (
            line := forest.text_without(block, inline_nodes - subset)
        ) and line in lines:
            return line, subset | {block}
    return text, inline_nodes | {block}


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
