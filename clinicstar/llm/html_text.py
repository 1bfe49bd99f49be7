"""Extract article text from web pages using text-to-tag ratios (Weninger et al., WWW 2010).

The standard library's parser streams a page into one line per text block, regardless of line breaks
in the source. A line's ratio is its character count divided by its tag count, excluding link text
and text that the markup identifies as boilerplate. The ratios are smoothed with a Gaussian kernel
and split into a dense and a sparse cluster.

The content region is the smallest element containing most of the dense text, which also preserves
its short paragraphs. Text in an ``article`` or ``main`` has double weight in this selection, and a
region inside one expands to the whole element. Adjacent headings and dense paragraphs are included.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clinicstar.llm.support.batches import Columns, with_text_columns

# HTML tags grouped by role.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "p pre blockquote li dt dd caption figcaption".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_BLOCK_TAGS = (_PROSE_TAGS | _BOILERPLATE_TAGS).union(
    "html body main article section div center address details summary fieldset figure hgroup "
    "hr ul ol dl table thead tbody tfoot tr th td".split()
)
_IGNORED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video button select "
    "textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements implicitly closed by each start tag. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Boilerplate keywords in a class, id or role, excluding layout modifiers such as "has-sidebar".
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
    r"(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|menubar|breadcrumbs?|"
    r"pager|pagination|masthead|footer|contentinfo|sidebar|complementary|related|share|sharing|"
    r"social|cookies?|consent|notice|popup|modal|dialog|alert|newsletter|subscribe|signup|login|"
    r"search|comments?|replies|reply|disqus)(?![a-z])"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")

_PARSER_CHUNK_CHARS = 64 * 1024
# Gaussian kernel with a standard deviation of one line.
_GAUSSIAN_KERNEL = np.exp(-0.5 * np.arange(-3, 4) ** 2)
# Minimum fraction of the dense text that the content region must contain.
_MAIN_CONTENT_FRACTION = 0.75
_ARTICLE_WEIGHT = 2


@dataclass(eq=False)
class _Element:
    tag: str
    names: str = ""
    parent: "_Element | None" = None
    block: "_Element | None" = None
    article: "_Element | None" = None
    is_unseen: bool = False
    declares_furniture: bool = False
    is_furniture: bool = False
    is_link: bool = False
    dense_chars: int = 0
    dense_tags: frozenset[str] = frozenset()


@dataclass
class _Line:
    text: str
    link_chars: int
    tags: int
    block: _Element

    @property
    def is_link(self) -> bool:
        return (
            self.link_chars > 0.7 * len(self.text)
            and self.block.tag not in _HEADING_TAGS
        )


class _LineParser(HTMLParser):
    """Parses HTML into text lines, handling unclosed and unmatched tags much as a browser does."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._open = _Element("")
        self._open.block = self._open
        self.elements = [self._open]
        self.lines: list[_Line] = []
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._tags = self._breaks = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._breaks += tag == "br"
        if tag in _BLOCK_TAGS or self._breaks > 1:
            self._end_line()
        elif tag == "br":
            self._parts.append(" ")
        if tag in _BLOCK_TAGS and self._open.is_unseen == self._open.block.is_unseen:
            while (
                open_tag := self._open.block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open = _create_child_element(self._open, tag, dict(attrs))
            self._open_tags[tag] += 1
            self.elements.append(self._open)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            if tag in _BLOCK_TAGS:
                self._end_line()
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open
        if element.is_unseen or element.is_furniture > element.block.is_furniture:
            return
        self._parts.append(data)
        if visible_chars := len(data.strip()):
            self._breaks = 0
            self._link_chars += visible_chars * element.is_link

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _close(self, tag: str) -> None:
        while True:
            element = self._open
            if element.block is element:
                self._end_line()
            self._open = element.parent
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.lines.append(
                _Line(text, self._link_chars, self._tags, self._open.block)
            )
            self._link_chars = self._tags = 0
        self._parts.clear()


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    child = _Element(tag, parent=parent, block=parent.block, article=parent.article)
    child.is_link = parent.is_link or (tag == "a" and "href" in attributes)
    child.is_unseen = parent.is_unseen or tag in _IGNORED_TAGS
    # A header inside an article contains the headline, so it is not boilerplate.
    is_boilerplate = tag in _BOILERPLATE_TAGS and not (
        tag == "header" and parent.article
    )
    is_main = tag == "main" or attributes.get("role") == "main"
    if attributes and tag not in ("html", "body"):
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        names = _CAMEL_CASE_BOUNDARY.sub("-", names).lower()
        child.names = attributes.get("class") or ""
        is_boilerplate |= tag not in _HEADING_TAGS and bool(
            _BOILERPLATE_NAME_PATTERN.search(names)
        )
        is_boilerplate |= "header" in names and not parent.article
        child.is_unseen |= (
            "hidden" in attributes or attributes.get("aria-hidden") == "true"
        )
        child.is_unseen |= bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
    child.declares_furniture = is_boilerplate and not is_main
    child.is_furniture = parent.is_furniture or child.declares_furniture
    if tag in _BLOCK_TAGS:
        child.block = child
    if is_main or tag == "article":
        child.article = child
    return child


def _unflag_content_wrappers(elements: list[_Element], lines: list[_Line]) -> None:
    """Clear the boilerplate flag on containers that wrap an ``h1`` or ``main`` and most page text.

    Some sites put the whole page in a form, or name a layout after its sidebar.
    """
    content_markers = [
        e for e in elements if e.tag in ("h1", "main") and e.is_furniture
    ]
    if not content_markers:
        return
    char_counts = Counter()
    has_marker = set(content_markers)
    for line in lines:
        char_counts[line.block] += len(line.text) - line.link_chars
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
        if element in has_marker:
            has_marker.add(element.parent)
    for element in elements[1:]:
        is_candidate = element in has_marker and element.tag in (
            "form",
            "div",
            "section",
            "article",
        )
        is_wrapper = (
            is_candidate and char_counts[element] > char_counts[elements[0]] / 2
        )
        is_boilerplate = element.declares_furniture and not is_wrapper
        element.is_furniture = element.parent.is_furniture or is_boilerplate


def smooth(ratios: np.ndarray) -> np.ndarray:
    """Return the Gaussian-weighted moving average of the line ratios."""
    middle = slice(len(_GAUSSIAN_KERNEL) // 2, len(_GAUSSIAN_KERNEL) // 2 + len(ratios))
    return (
        np.convolve(ratios, _GAUSSIAN_KERNEL)[middle]
        / np.convolve(np.ones(len(ratios)), _GAUSSIAN_KERNEL)[middle]
    )


def in_upper_cluster(values: np.ndarray) -> np.ndarray:
    """Flag the values that k-means (k=2) assigns to the upper cluster.

    The lower centroid is fixed at 0 so that a page containing only content is not split.
    """
    mask = values > 0
    while mask.any():
        next_mask = mask & (values >= values[mask].mean() / 2)
        if np.array_equal(next_mask, mask):
            break
        mask = next_mask
    return mask


def _find_content_region(elements: list[_Element]) -> set[_Element]:
    """Return the subtree of the smallest container that holds most of the dense text."""
    for element in reversed(elements[1:]):
        if element.dense_chars:
            element.parent.dense_chars += element.dense_chars
            element.parent.dense_tags |= element.dense_tags
    min_chars = _MAIN_CONTENT_FRACTION * elements[0].dense_chars
    containers = ("", "body", "main", "article", "section", "div", "td")
    root = next(
        e
        for e in reversed(elements)
        if e.dense_chars >= min_chars and e.tag in containers
    )
    # Expand to the parent if this is one of several similar siblings, such as a long chapter.
    siblings = (
        e
        for e in elements
        if (e.parent, e.tag, e.names) == (root.parent, root.tag, root.names)
    )
    if any(
        sibling is not root and sibling.dense_tags & root.dense_tags
        for sibling in siblings
    ):
        root = root.parent
    region = {root.article or root}
    for element in elements:
        if element.parent in region:
            region.add(element)
    return region


def _expand_content_region(
    lines: list[_Line], region: set[_Element], is_text: np.ndarray, is_dense: np.ndarray
) -> np.ndarray:
    """Flag the lines in the region, plus adjacent headings and dense prose."""
    in_content = np.array([line.block in region for line in lines], bool)
    region_indices = np.flatnonzero(in_content)
    if not len(region_indices):
        return in_content
    for boundary, step in ((region_indices[0], -1), (region_indices[-1], 1)):
        for i in range(boundary + step, len(lines) if step > 0 else -1, step):
            block = lines[i].block
            if not is_text[i] or block.article is not lines[boundary].block.article:
                break
            is_headline = step < 0 and block.tag in _HEADING_TAGS
            in_content[i] = is_headline or (is_dense[i] and block.tag in _PROSE_TAGS)
            if not (is_headline or is_dense[i]):
                break
    return in_content


def extract_article_text(html: str) -> str:
    """Return the article's text blocks in document order, separated by blank lines."""
    parser = _LineParser()
    for start in range(0, len(html), _PARSER_CHUNK_CHARS):
        parser.feed(html[start : start + _PARSER_CHUNK_CHARS])
    parser.close()
    lines = parser.lines
    _unflag_content_wrappers(parser.elements, lines)
    is_eligible = np.array([not line.block.is_furniture for line in lines], bool)
    is_link = np.array([line.is_link for line in lines], bool)
    char_counts = np.array([max(len(line.text) - line.link_chars, 1) for line in lines])
    char_counts = char_counts * (is_eligible & ~is_link)
    if not char_counts.any():
        return ""

    # Use a log scale so that one very long paragraph does not make all the others look sparse.
    ratios = np.log1p(char_counts / np.array([max(line.tags, 1) for line in lines]))
    is_dense = in_upper_cluster(smooth(ratios) * is_eligible)
    for i in np.flatnonzero(char_counts * is_dense).tolist():
        block = lines[i].block
        block.dense_chars += int(char_counts[i]) * (
            _ARTICLE_WEIGHT if block.article else 1
        )
        block.dense_tags = frozenset([block.tag])
    region = _find_content_region(parser.elements)
    # Smoothing lowers the ratios of lines next to a menu, so also check the unsmoothed ratios.
    in_content = _expand_content_region(
        lines, region, char_counts > 0, is_dense | in_upper_cluster(ratios)
    )
    # Keep a single link line within dense text as prose. Treat consecutive link lines, or those
    # outside dense text, as navigation.
    has_adjacent_link = np.convolve(is_link, [1, 0, 1])[1:-1] > 0
    keep_mask = in_content & is_eligible & ~(is_link & (has_adjacent_link | ~is_dense))
    return "\n\n".join(
        line.text for line, keep in zip(lines, keep_mask, strict=True) if keep
    )


def _extract_text_batch(pages: pa.Array) -> Columns:
    return {"text": [extract_article_text(html or "") for html in pages.to_pylist()]}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each row's full ``html`` into a ``text`` column, without a shuffle.

    Character references are decoded and whitespace within a block is collapsed. Null or empty HTML
    and pages without an article produce an empty string. Malformed markup is parsed on a
    best-effort basis. Each input row produces one output row, including duplicates, and an existing
    ``text`` column is replaced.
    """
    return with_text_columns(pages, _extract_text_batch, "text string", column="html")
