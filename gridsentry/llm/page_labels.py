"""Generate labelled training pages from an unannotated crawl.

Pages with an ``article`` element provide their own labels, but a model trained only on those would
overfit to that tag. Each sampled page's words are therefore also rendered into synthetic pages
with common layouts, where the main text is known by construction. These layouts use a mix of
semantic tags, descriptive class names and uninformative class names.
"""

from __future__ import annotations

import html
import random
import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.llm.batches import batched_udf
from gridsentry.llm.page_trees import CONTENT_WORDS, LABEL_ATTRIBUTE, Forest
from gridsentry.llm.training import bounded_sample
from gridsentry.sources.files import materialize_to_scratch

_MAIN, _NOT_MAIN = (f' {LABEL_ATTRIBUTE}="{label}"' for label in (1, 0))
# Each style is (probability of a semantic tag, probability of a descriptive class name).
_STYLES = [(0.9, 0.8), (0.4, 0.9), (0, 1), (0, 0.5), (0, 0)]
_PARAGRAPHS = ["<p>{}</p>"] * 4 + ["<p>{}", "<div>{}</div>", "{}<br><br>"]
_PARAGRAPH_COUNTS = [1, 1, 1, 2, 2, 3, 3, 4, 5, 6, 8, 10, 14, 25, 70]
_QUOTATIONS = [
    "<blockquote>{}</blockquote>",
    "<blockquote><p>{}</p></blockquote>",
    "<pre>{}</pre>",
    "<figure><figcaption>{}</figure>",
]
_AUTHORS = ["<b>{}</b>", "<h4>{}</h4>", "<div>{}</div>", "<a href=#>{}</a>", ""]


def self_labelled_pages(
    pages: DataFrame,
    max_pages: int = 400,
    max_bytes: int = 8 << 20,
    layouts_per_page: int = 5,
) -> DataFrame:
    """Return the ``html`` of a bounded sample of ``pages``, plus synthetic variants of each page.

    Each page gets ``layouts_per_page`` variants. If the sample has fewer than ``max_pages`` pages,
    each gets more, so the total number of variants stays about the same.
    """
    sample = materialize_to_scratch(
        bounded_sample(pages.select("html"), "html", max_pages, max_bytes)
    )
    n_variants = layouts_per_page * max_pages // max(sample.count(), 1)

    def generate_variants(originals: pa.Array, seeds: pa.Array) -> pa.Array:
        variants = []
        for page, seed in zip(originals.to_pylist(), seeds.to_pylist()):
            words = html.escape(" ".join(Forest.parse([page]).texts)).split() or ["-"]
            rng = random.Random(seed)
            variants.append(
                [
                    page,
                    *(
                        _SyntheticPageBuilder(words, rng).page()
                        for _ in range(n_variants)
                    ),
                ]
            )
        return pa.array(variants, pa.list_(pa.string()))

    variants = batched_udf(generate_variants, "array<string>")("html", "ticket")
    return materialize_to_scratch(
        sample.select(F.explode_outer(variants).alias("html"))
    )


class _SyntheticPageBuilder:
    """Builds one labelled HTML page with a random layout."""

    def __init__(self, words: list[str], rng: random.Random) -> None:
        self._words, self._chance = words, rng
        self._semantic, self._telling = rng.choice(_STYLES)
        self._paragraph = rng.choice(_PARAGRAPHS)

    def page(self) -> str:
        """Generate the HTML for the full page."""
        top = self._some(0.5, self._notice, self._header, self._menu, self._advert)
        before = self._some(0.15, self._menu, self._advert)
        after = self._some(0.35, self._links, self._comments, self._form, self._advert)
        bottom = self._some(0.85, self._footer) + self._some(
            0.2, self._notice, self._hidden
        )
        main_column = self._maybe_wrapped(before + self._article() + after)
        columns = self._chance.sample([main_column, self._some(0.5, self._sidebar)], 2)
        if self._chance.random() < 0.12:
            cells = [f"<td>{self._link_list(1, 2)}", f"<td{_MAIN}>{self._story()}"]
            cells = self._chance.choice(
                [cells, cells[::-1], [f"<td>{column}" for column in columns]]
            )
            top, bottom = (
                self._chance.choice([part, self._line()]) for part in (top, bottom)
            )
            return f"<table><tr><td>{top}<tr>{''.join(cells)}<tr><td>{bottom}</table>"
        body = self._maybe_wrapped(top + self._maybe_wrapped("".join(columns)) + bottom)
        # Some web frameworks wrap the whole page in a single form.
        return f"<form>{body}</form>" if self._chance.random() < 0.05 else body

    def _article(self) -> str:
        tag = self._chance.choice(["article", "article", "main"])
        return self._box(tag, CONTENT_WORDS, self._story(), _MAIN)

    def _story(self) -> str:
        rng = self._chance
        content_builders = [self._subheading, self._list, self._quotation, self._table]
        boilerplate_builders = [self._advert, self._links, self._form, self._hidden]
        boilerplate_builders += [self._sidebar, self._notice] * (self._telling > 0.7)
        blocks = [
            self._prose(self._paragraph)
            + self._some(0.05, *content_builders)
            + self._some(0.02, *boilerplate_builders)
            for _ in range(rng.choice(_PARAGRAPH_COUNTS))
        ]
        body = "".join(blocks)
        if rng.random() < 0.2:
            split_at = rng.randint(0, len(blocks))
            tag = rng.choice(["section", "div"])
            body = f"<{tag}>{''.join(blocks[:split_at])}</{tag}><{tag}>{''.join(blocks[split_at:])}</{tag}>"
        if rng.random() < 0.3:
            body = self._box("div", CONTENT_WORDS, body, _MAIN)
        closing = self._some(0.15 * (self._telling > 0.7), self._footer, self._comments)
        return self._some(0.85, self._headline) + body + closing

    def _headline(self) -> str:
        tag = self._chance.choice(["h1"] * 7 + ["h2"])
        headline = f"<{tag}>{self._text(2, 12)}</{tag}>"
        is_wrapped = self._chance.random() < 0.2
        return (
            self._box("header", ["entry-header"], headline, "")
            if is_wrapped
            else headline
        )

    def _subheading(self) -> str:
        tag = self._chance.choice(["h2", "h2", "h3", "h4"])
        return f"<{tag}>{self._text(1, 8)}</{tag}>"

    def _list(self) -> str:
        tag, item_tag = self._chance.choice(
            [("ul", "li"), ("ol", "li"), ("dl", "dd"), ("dl", "dt")]
        )
        items = (
            self._prose(f"<{item_tag}>{{}}</{item_tag}>")
            for _ in range(self._chance.randint(1, 5))
        )
        return f"<{tag}>{''.join(items)}</{tag}>"

    def _quotation(self) -> str:
        return self._prose(self._chance.choice(_QUOTATIONS))

    def _table(self) -> str:
        n_rows = self._chance.randint(1, 3)
        rows = "".join(
            f"<tr><th>{self._text(1, 3)}<td>{self._text(1, 12)}" for _ in range(n_rows)
        )
        return f"<table>{self._chance.choice(['', '<tbody>'])}{rows}</table>"

    def _header(self) -> str:
        tag = self._chance.choice(["div", "p", "h1", "h2"])
        title = self._chance.choice([self._link(1, 3), self._text(1, 4)])
        inner = f"<{tag}>{title}</{tag}>" + self._some(0.5, self._line, self._menu)
        return self._box(
            "header", ["header", "masthead", "site-header", "topbar"], inner
        )

    def _menu(self) -> str:
        return self._box(
            "nav", ["nav", "menu", "main-menu", "breadcrumb"], self._link_list(1, 2)
        )

    def _links(self) -> str:
        inner = self._some(0.5, self._subheading) + self._link_list(1, 10)
        return self._box(
            "aside", ["related", "related-content", "share", "post-tags"], inner
        )

    def _sidebar(self) -> str:
        inner = self._some(
            0.6, self._subheading, self._line, self._prose, self._links, self._form
        )
        return self._box("aside", ["sidebar", "side", "widget"], inner)

    def _advert(self) -> str:
        inner = (
            self._link(3, 20)
            if self._chance.random() > self._telling - 0.3
            else self._line()
        )
        if self._chance.random() < 0.15 * self._telling:
            return f'<p></p><span class="ad"{_NOT_MAIN}>{inner}</span>'
        return self._box("div", ["ad", "advert", "promo", "sponsored-content"], inner)

    def _notice(self) -> str:
        button = f"<button>{self._text(1, 2)}</button>"
        inner = self._line() + self._chance.choice(["", button, self._link(1, 3)])
        return self._box("div", ["cookie-notice", "consent", "banner", "notice"], inner)

    def _form(self) -> str:
        dropdown = (
            f"<select><option>{self._text(1, 3)}</select>" * self._chance.randint(0, 1)
        )
        inner = f"{self._some(0.5, self._line)}<label>{self._text(1, 8)}</label><input>{dropdown}"
        return f"<form{_NOT_MAIN}>{inner}<button>{self._text(1, 2)}</button></form>"

    def _comments(self) -> str:
        author_template = self._chance.choice(_AUTHORS)
        class_names = ["comment", "reply", "item"]
        tag = self._chance.choice(["div", "div", "article", "li"])
        comments = (
            self._box(
                tag,
                class_names,
                author_template.format(self._text(1, 3)) + self._prose(),
            )
            for _ in range(self._chance.randint(1, 7))
        )
        inner = (
            self._some(0.6, self._subheading)
            + "".join(comments)
            + self._some(0.3, self._form)
        )
        return self._box("section", ["comments", "discussion", "post-comments"], inner)

    def _footer(self) -> str:
        inner = self._line() + self._some(0.3, self._menu, self._line)
        return self._box(
            "footer", ["footer", "site-footer", "legal", "copyright"], inner
        )

    def _hidden(self) -> str:
        tag = self._chance.choice(["div", "p", "span"])
        return f"<{tag} hidden{_NOT_MAIN}>{self._text(1, 60)}</{tag}>"

    def _maybe_wrapped(self, inner: str) -> str:
        class_names = [
            "wrapper",
            "page",
            "container",
            "content",
            "main",
            "content has-sidebar",
        ]
        tag = self._chance.choice(["div", "div", "main", "section"])
        return (
            self._box(tag, class_names, inner, "")
            if self._chance.random() < 0.35
            else inner
        )

    def _box(
        self, tag: str, class_names: list[str], inner: str, label: str = _NOT_MAIN
    ) -> str:
        """Wrap ``inner`` in an element whose tag and class are sampled using the page's style."""
        rng = self._chance
        tag = tag if rng.random() < self._semantic else "div"
        class_name = rng.choice(["", "".join(rng.choices(string.ascii_lowercase, k=5))])
        if rng.random() < (
            self._telling if tag in ("div", "section") else self._telling / 3
        ):
            class_name = rng.choice(class_names)
        return f'<{tag} class="{class_name}"{label}>{inner}</{tag}>'

    def _link_list(self, min_words: int, max_words: int) -> str:
        links = [
            self._link(min_words, max_words) for _ in range(self._chance.randint(2, 7))
        ]
        if self._chance.random() < 0.6:
            return f"<ul><li>{'<li>'.join(links)}</ul>"
        return self._chance.choice([" ", " | "]).join(links)

    def _prose(self, template: str = "<p>{}</p>") -> str:
        text = self._text(1, self._chance.choice([6, 30, 60, 150]))
        if self._chance.random() < 0.2:
            text += f" {self._link(1, 4)} {self._text(1, 30)}"
        return template.format(text)

    def _line(self) -> str:
        return self._chance.choice(["{} ", "<p>{}</p>"]).format(self._text(2, 30))

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._text(min_words, max_words)}</a>'

    def _text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._chance.choices(
                self._words, k=self._chance.randint(min_words, max_words)
            )
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            builder() for builder in builders if self._chance.random() < probability
        )
