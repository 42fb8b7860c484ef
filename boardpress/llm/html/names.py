"""Layout hints derived from an element's class, id and role attributes.

Names are matched on whole words. "side-bar" describes the layout but "side-effects" is a topic, so an
ambiguous word counts only alongside other layout keywords. Otherwise it produces the ``vague`` hint,
a weak signal whose weight the model learns.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

# Keywords that almost always identify a layout component when used in a class name.
STRONG_KEYWORDS = {
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toc toolbar topbar topnav",
    "header": "hdr header logo masthead",
    "footer": "colophon contentinfo footer ftr",
    "sidebar": "aside complementary sidebar teaser teasers widget widgets",
    "notice": "gdpr modal overlay paywall popup",
    "advert": "ad adbox ads adsbygoogle adsense adslot advert advertisement adverts dfp promo sponsored",
    "form": "login newsletter signup subscribe",
    "comments": "comment commentlist comments disqus replies respond",
    "extras": "byline",
}
# Ambiguous keywords that can name either a layout component or an article topic.
WEAK_KEYWORDS = {
    "article": "article articles blog entry hentry post posts prose story text",
    "main": "body content contents main primary",
    "frame": "col column container grid inner layout outer page row site wrap wrapper",
    "menu": "crumbs links skip tabs",
    "header": "brand branding head top",
    "footer": "bottom copyright foot legal",
    "sidebar": "more popular rail recommendations recommended related secondary side trending",
    "notice": "alert consent cookie cookies dialog disclaimer notice notification",
    "advert": "adv advertising banner promotion sponsor",
    "form": "form search subscription",
    "comments": "discussion feedback reply responses thread",
    "extras": "author meta share sharing social tags",
}
HINT_KEYWORDS = {
    kind: f"{STRONG_KEYWORDS.get(kind, '')} {words}".split()
    for kind, words in WEAK_KEYWORDS.items()
}
HINTS = [*HINT_KEYWORDS, "hidden", "vague"]
HINT_BITS = {hint: 1 << index for index, hint in enumerate(HINTS)}
# Bitmask of the hints that indicate boilerplate.
BOILERPLATE_MASK = sum(
    HINT_BITS[hint]
    for hint in HINTS
    if hint not in ("article", "main", "frame", "vague")
)

# Words that describe only a component's position or shape.
_QUALIFIERS = "area bar block box buttons global info item items left list panel right section slot unit"
_HINT_MASK_BY_WORD = dict.fromkeys(_QUALIFIERS.split(), 0) | {
    w: HINT_BITS[kind] for kind, words in HINT_KEYWORDS.items() for w in words
}
_ALL_STRONG_KEYWORDS = tuple(" ".join(STRONG_KEYWORDS.values()).split())
_LONG_STRONG_KEYWORDS = tuple(word for word in _ALL_STRONG_KEYWORDS if len(word) > 3)
# On these elements, the id is usually an anchor generated from the heading text.
_ANCHOR_TARGET_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6", "section"}

_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Classes such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
_STATE_PREFIX_PATTERN = re.compile("(?:category|has|no|tag|topic|with|without)[-_]")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def get_element_hints(tag: str, attributes: str) -> int:
    """Return the bitmask of ``HINTS`` derived from an element's attributes."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        values.get(attribute, "") for attribute in ("class", "role", "itemprop")
    ).split()
    hints = [
        _get_name_hints(name) for name in names if not _STATE_PREFIX_PATTERN.match(name)
    ]
    hints.append(
        _get_name_hints(values.get("id", ""), is_prose=tag in _ANCHOR_TARGET_TAGS)
    )
    hints.append(_get_name_hints(values.get("aria-label", ""), is_prose=True))
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    ):
        hints.append(HINT_BITS["hidden"])
    return reduce(or_, hints)


def _get_name_hints(name: str, is_prose: bool = False) -> int:
    """Return the hint bitmask for a single name.

    Boilerplate hints are trusted only if the name contains a strong keyword or consists entirely of layout
    words. If ``is_prose`` is set, both conditions must hold.
    """
    words = [word.lower() for word in _NAME_PART_PATTERN.findall(name)]
    hints = reduce(or_, (_HINT_MASK_BY_WORD.get(word, 0) for word in words), 0)
    if not hints & BOILERPLATE_MASK:
        return hints | HINT_BITS["vague"] * any(
            word.startswith(_LONG_STRONG_KEYWORDS) for word in words
        )
    conditions = any(word in _ALL_STRONG_KEYWORDS for word in words), all(
        word in _HINT_MASK_BY_WORD for word in words
    )
    return hints if (all if is_prose else any)(conditions) else HINT_BITS["vague"]
