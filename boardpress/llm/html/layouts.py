"""Synthetic training pages in common web layouts, for corpora without labelled pages.

The main text of a generated page is known by construction. The model never sees words, so the text is
filler. Each page marks its components with semantic elements, class names, both or neither. As on real
sites, names can be misleading: some content is named after its topic, and some boilerplate ambiguously.
"""

from __future__ import annotations

import random

from boardpress.llm.html.names import HINT_KEYWORDS, WEAK_KEYWORDS, STRONG_KEYWORDS

# The semantic HTML element for each kind of page component.
_SEMANTIC_TAGS = {
    "article": "article",
    "main": "main",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form",
}


def generate_labelled_pages(n_pages: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``n_pages`` synthetic pages as ``(html, main text)`` pairs."""
    rng = random.Random(seed)
    return [_PageGenerator(rng).page() for _ in range(n_pages)]


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._style = rng.choice(
            ["elements", "elements", "names", "names", "both", "neither"]
        )
        self._content: list[str] = []
        self._in_article = self._has_title = False

    def page(self) -> tuple[str, str]:
        body = self._chance.choices(
            [self._nested, self._tabular, self._bare, self._note], [85, 8, 4, 3]
        )[0]()
        return (f"<body>{body}</body>" if self._often(0.9) else body), "\n".join(
            self._content
        )

    def _nested(self) -> str:
        top = self._some(0.5, self._notice, self._header, self._menu, self._advert)
        main = "" if self._often(0.03) else self._article()
        if self._style != "neither" and self._often(0.06):
            main += self._advert() + self._part(
                "article", self._body(with_clutter=False)
            )
        if self._often(0.5):
            boilerplate = self._some(0.4, self._advert, self._sidebar, self._comments)
            main = self._part(
                "main", self._some(0.2, self._menu, self._sidebar) + main + boilerplate
            )
        main = self._some(0.2, self._sidebar) + main
        main += self._some(0.3, self._comments, self._sidebar, self._advert, self._form)
        bottom = self._some(0.8, self._footer) + self._some(0.2, self._notice)
        return self._framed(top + self._framed(main) + bottom)

    def _tabular(self) -> str:
        main_builder = self._chance.choice([self._article, self._bare])
        rows = [
            [self._header],
            [self._menu, main_builder, self._sidebar],
            [self._chance.choice([self._footer, self._blurb])],
        ]
        cells = (
            "".join(
                f"<td>{builder()}"
                for builder in row
                if builder == main_builder or self._often(0.7)
            )
            for row in rows
        )
        return "<table>" + "".join(f"<tr>{row}" for row in cells if row) + "</table>"

    def _bare(self) -> str:
        return self._some(0.7, self._title) + self._body(with_clutter=False)

    def _note(self) -> str:
        return self._chance.choice(["{}", "<p>{}</p>", "<div>{}</div>"]).format(
            self._kept(100)
        )

    def _often(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._often(probability))

    def _several(self, max_count: int, builder) -> str:
        return "".join(builder() for _ in range(self._chance.randint(1, max_count)))

    def _words(self, max_words: int) -> str:
        return f"{self._chance.getrandbits(24):x}" + " words" * int(
            max_words ** self._chance.random() - 1
        )

    def _kept(self, max_words: int) -> str:
        self._content.append(self._words(max_words))
        return self._content[-1]

    def _name(self, kind: str) -> str:
        return self._chance.choice(HINT_KEYWORDS[kind])

    def _topic(self) -> str:
        """Generate a topic name that resembles a boilerplate name, as "side-effects" does."""
        return (
            self._chance.choice(
                WEAK_KEYWORDS[self._chance.choice(list(STRONG_KEYWORDS))].split()
            )
            + "-filler"
        )

    def _part(self, kind: str, inner_html: str) -> str:
        """Wrap a page component using this page's markup style."""
        is_semantic = (
            self._style in ("elements", "both")
            and kind in _SEMANTIC_TAGS
            and self._often(0.85)
        )
        tag = (
            _SEMANTIC_TAGS[kind]
            if is_semantic
            else self._chance.choice(["div", "div", "div", "section"])
        )
        is_unnamed = self._style == "neither" or (
            kind != "article" and not self._in_article and self._often(0.1)
        )
        if is_unnamed or (is_semantic and self._style == "elements"):
            ambiguous_class = (
                f' class="{self._topic()}"'
                if self._often(0.2) and not self._in_article
                else ""
            )
            return f"<{tag}{ambiguous_class}>{inner_html}</{tag}>"
        prefix = (
            self._name(self._chance.choice(["article", "main", "frame"])) + "-"
            if self._often(0.25)
            else ""
        )
        return f'<{tag} class="{prefix}{self._name(kind)}">{inner_html}</{tag}>'

    def _framed(self, inner_html: str) -> str:
        wrap_probability = 0.9 if self._often(0.03) else 0.3
        while self._often(wrap_probability):
            # A wrapper around the title may be named after any other component it contains, as in "layout-sidebar".
            suffix = (
                self._name(self._chance.choice(list(HINT_KEYWORDS)))
                if self._has_title and self._often(0.15)
                else "x"
            )
            named_wrapper = f'<div class="{self._name("frame")}-{suffix}">{{}}</div>'
            wrappers = [
                "<div>{}</div>",
                "<table><tr><td>{}</td></tr></table>",
                "<form>{}</form>",
                named_wrapper,
            ]
            inner_html = self._chance.choices(
                wrappers, [4, 1, 0.3, 0 if self._style == "neither" else 6]
            )[0].format(inner_html)
        return inner_html

    def _article(self) -> str:
        self._in_article = True
        inner_html = self._some(0.85, self._title) + self._some(0.15, self._extras)
        body = self._body(with_clutter=True)
        inner_html += self._chance.choice(
            [body, body, body, f"<div>{body}</div>", self._part("article", body)]
        )
        if self._style != "neither":
            inner_html += self._some(
                0.15, self._extras, self._sidebar, self._footer, self._comments
            )
        self._in_article = False
        return self._part(
            self._chance.choice(["article", "article", "main"]), inner_html
        )

    def _title(self) -> str:
        tag = "h1" if self._often(0.9) else "h2"
        self._has_title = tag == "h1"
        text = (
            f'<a href="/">{self._kept(20)}</a>' if self._often(0.1) else self._kept(20)
        )
        title = f"<{tag}>{text}</{tag}>"
        return (
            self._part("header", title) if tag == "h1" and self._often(0.15) else title
        )

    def _body(self, with_clutter: bool) -> str:
        paragraph_template = self._chance.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br>"], [8, 1, 1]
        )[0]
        max_words = self._chance.choice([8, 60, 300, 300])
        blocks = []
        for _ in range(int(16 ** self._chance.random())):
            block = paragraph_template.format(
                self._with_inline(self._with_links(self._kept(max_words)))
            )
            block += self._some(0.2, self._structure)
            wrapper = self._chance.choice(["div", "section"])
            blocks.append(
                f'<{wrapper} id="{self._topic()}">{block}</{wrapper}>'
                if self._often(0.06)
                else block
            )
            if with_clutter and self._often(0.08):
                hinted_builders = (
                    []
                    if self._style == "neither"
                    else [self._advert, self._advert, self._sidebar, self._notice]
                )
                blocks.append(
                    self._chance.choice(
                        [self._form, self._hidden, self._menu, *hinted_builders]
                    )()
                )
        return "".join(blocks)

    def _with_links(self, text: str) -> str:
        n_links = self._chance.randint(0, 15) if self._often(0.2) else 0
        return text.replace("words", '<a href="/">words</a>', n_links)

    def _with_inline(self, text: str) -> str:
        """Randomly give a word of the paragraph a misleading layout class, or append real inline boilerplate."""
        if self._often(0.05):
            kind = self._chance.choice(
                ["comments", "extras", "footer", "form", "header", "menu", "sidebar"]
            )
            text = text.replace(
                " words", f' <span class="{self._name(kind)}">words</span>', 1
            )
        while self._often(0.1):
            named_span = f'span class="{self._name(self._chance.choice(["advert", "advert", "notice"]))}"'
            start_tag = self._chance.choice(
                [named_span, named_span, "span hidden", "button", "label"]
            )
            text += f" <{start_tag}>{self._words(12)}</{start_tag.split()[0]}>"
        return text

    def _structure(self) -> str:
        """Generate content other than a plain paragraph, such as a heading, list or table."""
        outer_template, item_template, max_items, max_words = self._chance.choice(
            [
                ("{}", "<h2>{}</h2>", 1, 10),
                ("{}", "<h3>{}</h3>", 1, 10),
                ("{}", "<h{0}>{{}}</h{0}>".format(self._chance.choice("14456")), 1, 10),
                ("{}", "<pre>{}</pre>", 1, 80),
                ("{}", '<p><a href="/">{}</a></p>', 1, 20),
                ("<ul>{}</ul>", "<li>{}</li>", 6, 25),
                ("<ol>{}</ol>", "<li>{}", 6, 25),
                ("<dl>{}</dl>", self._chance.choice(["<dt>{}", "<dd>{}"]), 4, 25),
                (
                    "<blockquote>{}</blockquote>",
                    self._chance.choice(["<p>{}</p>", "{}<br>"]),
                    2,
                    60,
                ),
                ("<figure><img>{}</figure>", "<figcaption>{}</figcaption>", 1, 20),
                ("<table><tbody>{}</tbody></table>", "<tr><td>{}</td></tr>", 5, 8),
                ("<table><thead><tr>{}</tr></thead></table>", "<th>{}", 4, 4),
                ("<section>{}</section>", "<p>{}</p>", 4, 200),
                ("<div>{}</div>", "<p>{}</p>", 4, 200),
            ]
        )
        inner_html = outer_template.format(
            self._several(
                max_items, lambda: item_template.format(self._kept(max_words))
            )
        )
        wrappers = ["{}", "<div>{}</div>", f'<div class="{self._topic()}">{{}}</div>']
        return self._chance.choices(wrappers, [8, 1, 1])[0].format(inner_html)

    def _links(self, max_words: int) -> str:
        outer_template, item_template = self._chance.choice(
            [("<ul>{}</ul>", "<li>{}</li>"), ("{}", "{} | "), ("{}", "<p>{}</p>")]
        )
        links = (
            f'<a href="/">{self._words(max_words)}</a>'
            for _ in range(self._chance.randint(2, 6))
        )
        return outer_template.format("".join(map(item_template.format, links)))

    def _blurb(self, max_words: int = 40) -> str:
        return self._chance.choice(["{}<br>", "<p>{}</p>"]).format(
            self._with_links(self._words(max_words))
        )

    def _heading(self) -> str:
        return self._chance.choice(
            ["<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>"]
        ).format(self._words(4))

    def _button(self) -> str:
        return self._chance.choice(
            ["<button>{}</button>", '<a href="/">{}</a>']
        ).format(self._words(3))

    def _menu(self) -> str:
        return self._part("menu", self._links(3))

    def _header(self) -> str:
        logo = self._chance.choice(
            [
                '<a href="/">{}</a>',
                '<h1><a href="/">{}</a></h1>',
                "<h1>{}</h1>",
                "<p>{}</p>",
            ]
        )
        return self._part(
            "header",
            logo.format(self._words(4))
            + self._some(0.4, self._blurb, self._menu, self._form),
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._some(0.4, self._menu) + self._several(2, self._blurb)
        )

    def _sidebar(self) -> str:
        inner_html = self._some(
            0.6,
            lambda: self._links(12),
            lambda: self._several(3, lambda: self._blurb(100)),
        )
        return self._part(
            "sidebar", self._some(0.6, self._heading) + (inner_html or self._links(8))
        )

    def _notice(self) -> str:
        return self._part("notice", self._blurb(80) + self._some(0.6, self._button))

    def _advert(self) -> str:
        if self._style != "neither" and self._often(0.2):
            tag = self._chance.choice(["p", "span"])
            return f'<br><{tag} class="{self._name("advert")}">{self._words(40)}</{tag}><br>'
        return self._part("advert", self._blurb(60) + self._some(0.3, self._button))

    def _form(self) -> str:
        inner_html = (
            self._some(0.5, self._heading, self._blurb)
            + f"<label>{self._words(4)}</label><input>{self._button()}"
        )
        return (
            f"<form>{inner_html}</form>"
            if self._style == "neither"
            else self._part("form", inner_html)
        )

    def _hidden(self) -> str:
        return self._chance.choice(
            ["<div hidden>{}</div>", '<p style="display: none">{}</p>']
        ).format(self._words(100))

    def _extras(self) -> str:
        return self._part(
            "extras",
            (
                self._links(2)
                if self._style == "neither" or self._often(0.5)
                else self._blurb(8)
            ),
        )

    def _comments(self) -> str:
        author_template = self._chance.choice(
            ["", "<b>{}</b>", '<a href="/">{}</a>', "<div>{}</div>"]
        )
        div_template = (
            '<div class="comment">{}</div>'
            if self._style != "neither"
            else "<div>{}</div>"
        )
        item_template = self._chance.choice(
            [
                div_template,
                div_template,
                "<div>{}</div>",
                "<li>{}</li>",
                "<article>{}</article>",
                "{}",
            ]
        )
        max_comments = 100 if self._in_article and self._often(0.2) else 6
        thread = self._several(
            max_comments,
            lambda: item_template.format(
                f"{author_template.format(self._words(3))}<p>{self._words(200)}</p>"
            ),
        )
        return self._part(
            "comments",
            self._some(0.6, self._heading) + thread + self._some(0.2, self._form),
        )
