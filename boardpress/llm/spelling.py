"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

Neighbours are found by traversing a trie stored as an edge table. A search state ``word, position,
node, edits`` means that the first ``position`` letters of the word reach ``node`` using ``edits`` edits.
Each iteration joins all states with the edges of one trie level. A state that reaches a leaf with one
edit has found a neighbour. Cost scales with the vocabulary and alphabet size, not the number of word pairs.

The trie is path-compressed: each edge holds all letters up to the next branch, so the iteration count
depends on the number of branches along a path rather than on word length. Words only diverge at
branches, so edits only need to be tried there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpress.llm.exact_dedup import fold_ascii_case
from boardpress.llm.tables import stage, stage_lookup, sanitize_text
from boardpress.operators.graph import find_chain_roots

LATIN_LETTERS = "A-Za-zÀ-ÿ"

# Terminates every word in the trie, so no word is a prefix of another and each has its own leaf.
_END_MARKER = "\n"


def extract_word_occurrences(
    docs: DataFrame, letters: str = LATIN_LETTERS, min_length: int = 1
) -> DataFrame:
    """Return ``doc_id, word`` for each maximal run of ``letters`` in the full text, with ASCII letters lowercased.

    Words shorter than ``min_length`` are skipped. Null or empty text yields no rows, and duplicate
    input rows yield duplicate occurrences.
    """
    matches = F.regexp_extract_all(
        sanitize_text(), F.lit(f"[{letters}]{{{min_length},}}+"), 0
    )
    occurrences = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.explode(matches).alias("word")
    )
    return occurrences.withColumn("word", fold_ascii_case(F.col("word")))


def group_spellings(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5, ratio: float = 5
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each distinct ``word`` in ``occurrences``.

    Only words with at least ``min_length`` code points and a count ``n`` of at least ``min_count`` are
    included. ``n_near`` is the number of neighbours that differ by one inserted, deleted or substituted
    code point. ``form`` is the most frequent neighbour, with ties broken by code-point order, provided
    its count ``form_n`` is at least ``ratio`` times ``n``; otherwise both are null. ``root`` is the last
    word in the chain of forms, or the word itself if it has no form.

    There is no maximum word length. Null words and words containing a line feed are ignored.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above one, or forms could lead in a circle.")
    is_eligible = (F.length("word") >= min_length) & ~F.col("word").contains(
        _END_MARKER
    )
    counts = (
        occurrences.filter(is_eligible).groupBy("word").agg(F.count("*").alias("n"))
    )
    words = stage(counts.filter(F.col("n") >= min_count))

    pairs = find_one_edit_pairs(words)
    neighbours = pairs.union(pairs.select("near", "word")).join(
        words.toDF("near", "near_n"), "near"
    )
    most_frequent = F.min(
        F.struct((-F.col("near_n")).alias("rarity"), "near", "near_n")
    )
    neighbour_stats = neighbours.groupBy("word").agg(
        F.count("*").alias("n_near"), most_frequent.alias("best")
    )
    form = F.when(F.col("best.near_n") >= ratio * F.col("n"), F.col("best"))
    with_forms = stage(
        words.join(neighbour_stats, "word", "left").select(
            "word",
            form.near.alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            form.near_n.alias("form_n"),
        )
    )
    roots = find_chain_roots(
        with_forms.filter("form IS NOT NULL").selectExpr(
            "word AS node", "form AS parent"
        )
    )
    with_roots = with_forms.join(
        roots.selectExpr("node AS word", "root"), "word", "left"
    )
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return one ``word, near`` row per pair at edit distance 1. Words must be distinct and contain no line feeds."""
    terminated_words = words.select(F.concat("word", F.lit(_END_MARKER)).alias("word"))
    states = stage(
        terminated_words.withColumns(
            {"position": F.lit(0), "node": F.lit(""), "edits": F.lit(0)}
        )
    )
    matches = []
    while True:
        edges = stage_lookup(_build_next_trie_level(states.filter("edits = 0")))
        next_states = stage(
            _expand_unedited_states(states, edges).union(
                _expand_edited_states(states, edges)
            )
        )
        matches.append(next_states.filter("at_leaf"))
        states = next_states.filter("NOT at_leaf")
        if states.isEmpty():
            pairs = reduce(DataFrame.union, matches)
            return stage(
                pairs.select(
                    _strip_end_marker("word").alias("word"),
                    _strip_end_marker("node").alias("near"),
                )
            )


def _build_next_trie_level(states: DataFrame) -> DataFrame:
    """Build the next level of trie edges (``node, letter, label, child``) from the unedited states.

    Within a level, each node is identified by the first word in its subtree, so a leaf's ID is its own word.
    """
    word_ranges = states.groupBy(
        "node", "position", _next_letters(0, 1).alias("letter")
    ).agg(F.min("word").alias("child"), F.max("word").alias("last"))
    first_suffix, last_suffix = (
        F.substr(name, F.col("position") + 1) for name in ("child", "last")
    )
    char_matches = F.zip_with(
        F.split(first_suffix, ""),
        F.split(last_suffix, ""),
        lambda a, b: a.eqNullSafe(b),
    )
    common_prefix = F.left(
        first_suffix, F.array_position(char_matches, False).cast("int") - 1
    )
    label = F.when(F.col("child") == F.col("last"), first_suffix).otherwise(
        common_prefix
    )
    return word_ranges.select("node", "letter", label.alias("label"), "child")


def _expand_unedited_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance unedited states along edges that match exactly or after substituting or deleting the next letter.

    Each pair is found in one direction only: an insertion as a deletion from the other word, and a
    substitution from the word whose letter sorts later, since rare letters tend to sort late.
    """
    next_letter = _next_letters(0, 1)
    label = F.col("label")
    edge_letter = F.col("letter")
    label_length = F.length(label)
    can_edit = (edge_letter != next_letter) & (next_letter != _END_MARKER)
    is_substitution = (
        (edge_letter < next_letter)
        & (edge_letter != _END_MARKER)
        & (F.concat(edge_letter, _next_letters(1, label_length - 1)) == label)
    )
    rules = [
        (edge_letter == next_letter, 0, 0),
        (can_edit & is_substitution, 0, 1),
        (can_edit & (_next_letters(1, label_length) == label), 1, 1),
    ]
    transitions = F.array(
        *(
            F.struct(
                condition.alias("fits"),
                F.lit(n_skipped).alias("skipped"),
                F.lit(edits).alias("edits"),
            )
            for condition, n_skipped, edits in rules
        )
    )
    candidates = (
        states.filter("edits = 0")
        .join(edges, "node")
        .select("word", "position", "label", "child", F.inline(transitions))
    )
    return _advance_states(candidates.filter("fits"), F.col("skipped")).filter(
        "edits = 1 OR NOT at_leaf"
    )


def _expand_edited_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance states that already have one edit, following only edges that match exactly."""
    candidates = (
        states.filter("edits = 1")
        .withColumn("letter", _next_letters(0, 1))
        .join(edges, ["node", "letter"])
    )
    return _advance_states(
        candidates.filter(_next_letters(0, F.length("label")) == F.col("label")),
        F.lit(0),
    )


def _advance_states(transitions: DataFrame, n_skipped: Column) -> DataFrame:
    return transitions.select(
        "word",
        (F.col("position") + n_skipped + F.length("label")).alias("position"),
        F.col("child").alias("node"),
        "edits",
        F.col("label").endswith(_END_MARKER).alias("at_leaf"),
    )


def _next_letters(offset: int, length: Column | int) -> Column:
    """Return ``length`` letters of a state's word, starting ``offset`` letters after its current position."""
    return F.substr("word", F.col("position") + (offset + 1), F.lit(length))


def _strip_end_marker(column: str) -> Column:
    return F.substring_index(column, _END_MARKER, 1)
