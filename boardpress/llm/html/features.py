"""Node features for the content model, based on markup and subtree text statistics but never on the words."""

from __future__ import annotations

import numpy as np

from boardpress.llm.html.dom import TAG_IDS, TAGS, Forest
from boardpress.llm.html.names import HINT_BITS, BOILERPLATE_MASK
from boardpress.llm.tasks import find_run_starts

_BOILERPLATE_TAGS = [
    TAG_IDS[name]
    for name in ("aside", "dialog", "footer", "form", "header", "menu", "nav")
]
_ARTICLE_TAGS = [TAG_IDS["article"], TAG_IDS["main"]]
_ARTICLE_HINTS = HINT_BITS["article"] | HINT_BITS["main"]
_FORM_BLOCK_THRESHOLD = 3
_RATIO_BINS = (0, 0.1, 0.3, 0.5, 0.7, 0.9, 0.999)
_LENGTH_BINS = (1, 16, 48, 128, 512, 2048)


def extract_node_features(forest: Forest) -> tuple[np.ndarray, int]:
    """Return the active feature indices, shaped ``(n_feature_groups, n_nodes)``, and the total feature count."""
    chars, link_chars, candidate_chars = map(
        forest.sum_below, (forest.chars, forest.linked, forest.marked)
    )
    is_text = forest.tag == TAG_IDS["#text"]
    n_blocks = forest.sum_below(is_text)
    prose_chars = np.maximum(chars - link_chars - candidate_chars, 0)
    is_small = 2 * prose_chars < forest.of_page(prose_chars)
    is_boilerplate = np.isin(forest.tag, _BOILERPLATE_TAGS) | (
        forest.hints & BOILERPLATE_MASK > 0
    )
    # Some frameworks wrap a whole page in a form.
    is_boilerplate &= (
        (forest.tag != TAG_IDS["form"]) | (n_blocks <= _FORM_BLOCK_THRESHOLD) | is_small
    )
    has_article_markup = np.isin(forest.tag, _ARTICLE_TAGS) | (
        forest.hints & _ARTICLE_HINTS > 0
    )

    # Outside an article, a heading that is a link or is inside a small boilerplate element is a logo or caption.
    in_small_boilerplate = forest.sum_above(is_boilerplate & is_small) > 0
    is_title_candidate = (2 * prose_chars > chars) & ~in_small_boilerplate | (
        chars > 0
    ) & (forest.sum_above(has_article_markup & ~is_boilerplate) > 0)
    is_title = _detect_titles(
        forest, is_title_candidate, forest.sum_above(is_boilerplate)
    )
    has_title = forest.sum_below(is_title) > 0
    page_has_title = forest.of_page(has_title)
    n_titles_seen = np.cumsum(is_title)
    before_title = (
        page_has_title & ~has_title & (n_titles_seen == forest.of_page(n_titles_seen))
    )

    # Clean text is prose outside boilerplate. Ancestors of the title count as wrappers regardless of their markup.
    in_boilerplate = forest.sum_above(is_boilerplate & ~has_title) > 0
    clean_chars = forest.sum_below(prose_chars * (is_text & ~in_boilerplate))
    is_article = has_article_markup & (clean_chars > 0)
    has_article = forest.sum_below(is_article) > 0
    in_article = forest.sum_above(is_article) > 0
    in_innermost_article = (
        forest.sum_above(is_article & (forest.sum_below(is_article) == 1)) > 0
    )

    # The article body is the node with the most clean text in its direct child paragraphs.
    is_paragraph = (forest.depth > 0) & ((n_blocks == 1) | (forest.tag == TAG_IDS["p"]))
    paragraph_chars = (
        np.bincount(forest.parent, clean_chars * is_paragraph, len(clean_chars))
        * ~is_paragraph
    )
    max_paragraph_chars = np.maximum.reduceat(paragraph_chars, forest.levels[0])[
        forest.page
    ]
    is_body = (paragraph_chars == max_paragraph_chars) & (max_paragraph_chars > 0)
    has_body = forest.sum_below(is_body) > 0
    in_body = forest.sum_above(is_body) > 0

    # The title's section is the deepest element containing both the title and clean text after it.
    has_section = has_title & (
        forest.sum_below(
            clean_chars * (is_text & ~before_title & (forest.sum_above(is_title) == 0))
        )
        > 0
    )
    in_section = (
        forest.sum_above(has_section & (forest.sum_below(has_section) == 1)) > 0
    )

    def bin_ratio(
        numerator: np.ndarray, denominator: np.ndarray
    ) -> tuple[np.ndarray, int]:
        return (
            np.searchsorted(_RATIO_BINS, numerator / np.maximum(denominator, 1)),
            len(_RATIO_BINS) + 1,
        )

    tag = (forest.tag, len(TAGS))
    length_bin = (np.searchsorted(_LENGTH_BINS, chars, "right"), len(_LENGTH_BINS) + 1)
    feature_groups = [
        _cross_features(tag, in_section | in_body),
        _cross_features(tag, has_title),
        _cross_features(length_bin, is_text),
        _cross_features(bin_ratio(link_chars, chars), is_text, n_blocks > 1),
        _cross_features(
            bin_ratio(link_chars, chars),
            (2 * link_chars > chars)[forest.parent],
            is_paragraph,
        ),
        _cross_features(
            bin_ratio(chars, forest.of_page(chars)), is_paragraph, in_boilerplate
        ),
        _cross_features(bin_ratio(candidate_chars, chars), is_text),
        _cross_features(
            bin_ratio(clean_chars, forest.of_page(clean_chars)),
            is_paragraph,
            in_boilerplate,
        ),
        _cross_features(bin_ratio(paragraph_chars, max_paragraph_chars), is_paragraph),
        _cross_features(is_boilerplate, has_title, has_body, n_blocks > 3),
        _cross_features(before_title, has_title, page_has_title, has_body),
        _cross_features(in_section, in_body, has_body, has_title, page_has_title),
        _cross_features(
            in_article, has_article, forest.of_page(has_article), is_article
        ),
        _cross_features(
            in_section,
            page_has_title,
            in_innermost_article,
            has_article,
            forest.of_page(has_article),
        ),
        *(
            _cross_features(
                forest.hints & bit > 0, has_title, forest.tag == TAG_IDS["#inline"]
            )
            for bit in HINT_BITS.values()
        ),
        _cross_features(
            forest.hints & HINT_BITS["vague"] > 0, in_section, in_innermost_article
        ),
    ]
    sizes = np.array([size for _, size in feature_groups])
    return np.stack([values for values, _ in feature_groups]) + (
        np.cumsum(sizes) - sizes
    )[:, None], int(sizes.sum())


def _detect_titles(
    forest: Forest, is_eligible: np.ndarray, boilerplate_depth: np.ndarray
) -> np.ndarray:
    """Flag the most likely title of each page: its last ``h1``, since a logo comes first, or else its first ``h2``.

    Among headings of the same level, prefer those with the fewest enclosing boilerplate elements.
    """
    headings = np.flatnonzero(
        np.isin(forest.tag, [TAG_IDS["h1"], TAG_IDS["h2"]]) & is_eligible
    )
    is_h2 = forest.tag[headings] == TAG_IDS["h2"]
    headings, is_h2 = (
        values[~is_h2 | (boilerplate_depth[headings] == 0)]
        for values in (headings, is_h2)
    )
    position_key = np.where(is_h2, headings, -headings)
    ranked = headings[
        np.lexsort(
            (position_key, boilerplate_depth[headings], is_h2, forest.page[headings])
        )
    ]
    is_title = np.zeros(len(forest.tag), bool)
    is_title[ranked[find_run_starts(forest.page[ranked])]] = True
    return is_title


def _cross_features(
    *features: np.ndarray | tuple[np.ndarray, int]
) -> tuple[np.ndarray, int]:
    """Cross boolean arrays and ``(values, cardinality)`` pairs into a single ``(values, cardinality)`` feature."""
    crossed, total_cardinality = 0, 1
    for feature in features:
        values, cardinality = feature if isinstance(feature, tuple) else (feature, 2)
        crossed = crossed * cardinality + values
        total_cardinality = total_cardinality * cardinality
    return crossed, total_cardinality
