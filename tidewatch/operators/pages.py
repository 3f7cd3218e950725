"""Paragraph extraction from stored web pages, tolerant of malformed HTML."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The HTML elements that have no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Block-level HTML elements. Only their end tags implicitly close unclosed block elements nested inside them.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
    "html li main nav ol pre section table tbody td tfoot th thead tr ul".split()
)


class _ParagraphParser(HTMLParser):
    """Tracks the open elements of one page to find ``p`` elements that are direct children of a container."""

    def __init__(self, container: str, has_class: Callable[[str], bool]):
        HTMLParser.__init__(self)
        self._container = container
        self._has_class = has_class
        # The stack of open elements as (tag, is_container), and the depths at which each tag is open.
        self._open: list[tuple[str, bool]] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [-1]
        self._paragraph_depth: int | None = None
        self._paragraphs: list[list[str]] = []

    def read(self, html: str) -> list[str]:
        # The standard parser raises on "<![", which browsers treat as a comment, and rescans the rest of the page
        # from every unclosed "<". An unclosed comment extends to the end of the page.
        tags_end = html.rfind(">") + 1
        self.feed(html[:tags_end].replace("<![", "<! ["))
        if not self.rawdata.startswith("<!--"):
            self.feed(html[tags_end:].partition("<!--")[0].replace("<", "&lt;"))
            self.close()
        return ["".join(fragments) for fragments in self._paragraphs]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "p":
            if self._paragraph_depth is not None:
                self._close_from(self._paragraph_depth)
            if self._open[-1:] == [(self._container, True)]:
                self._paragraph_depth = len(self._open)
                self._paragraphs.append([])
        if tag not in _VOID_ELEMENTS:
            self._depths[tag].append(len(self._open))
            if tag in _BLOCK_ELEMENTS or tag in ("p", self._container):
                self._block_depths.append(len(self._open))
            self._open.append(
                (
                    tag,
                    tag == self._container
                    and self._has_class(dict(attrs[::-1]).get("class") or ""),
                )
            )

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag]:
            depth = self._depths[tag][-1]
            closes_blocks = tag in _BLOCK_ELEMENTS or tag == self._container
            if (
                closes_blocks
                or depth >= self._block_depths[-1]
                or depth == self._paragraph_depth
            ):
                self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if (
            self._paragraph_depth is not None
            and not self._depths["script"]
            and not self._depths["style"]
        ):
            self._paragraphs[-1].append(data)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, _ = self._open.pop()
            self._depths[tag].pop()
        while self._block_depths[-1] >= depth:
            self._block_depths.pop()
        if self._paragraph_depth is not None and depth <= self._paragraph_depth:
            self._paragraph_depth = None


def extract_paragraphs(
    pages: DataFrame,
    container: str = "article",
    css_class: str | None = None,
    only_class: bool = False,
) -> DataFrame:
    """Return one row per ``p`` directly under a ``container`` element, keeping all page columns except ``html``.

    If ``css_class`` is given the container must have it; with ``only_class``, its class attribute must match exactly.
    A paragraph ends at its end tag, the next ``p`` or the end of its container. Its text includes that of
    nested elements, with entities decoded; comments, scripts and styles are ignored.
    """
    container = container.lower()

    def has_class(classes: str) -> bool:
        return css_class is None or css_class in (
            [classes] if only_class else classes.split()
        )

    @F.arrow_udf("array<string>")
    def parse_paragraphs(html: pa.Array) -> pa.Array:
        parsed = [
            _ParagraphParser(container, has_class).read(page)
            for page in html.to_pylist()
        ]
        return pa.array(parsed, pa.list_(pa.string()))

    candidates = pages.filter(F.col("html").rlike(rf"(?i)<\Q{container}\E"))
    paragraphs = parse_paragraphs(F.make_valid_utf8("html"))
    other_columns = pages.drop("html").columns
    exploded = candidates.select(
        *other_columns, F.posexplode(paragraphs).alias("place", "paragraph")
    )
    return exploded.select(
        *other_columns, (F.col("place") + 1).alias("paragraph_no"), "paragraph"
    )
