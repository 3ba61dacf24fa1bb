"""Extract the main text of web pages using line-block text density.

Stripping the markup leaves one line per text block, with blank lines where the layout separates blocks. Text density
is the sum of line lengths over a sliding window. The main text starts where the density rises from zero before the
first peak and ends where it drops to zero after the last peak.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from orecart.runtime import repartition_small_scan

WINDOW_LINES = 3
PEAK_DENSITY_RATIO = 0.5

# Lines above this link density are treated as navigation. Inside an article, only consecutive link-only lines are.
MAX_LINK_DENSITY = 0.5

# HTML tags grouped by how they affect text extraction.
RAW_TEXT_TAGS = "script style title textarea noscript iframe noframes noembed".split()
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button canvas dialog footer form header menu nav object select svg template video".split()
)
LAYOUT_TAGS = frozenset("article body center div main section td".split())
BLOCK_TAGS = LAYOUT_TAGS | frozenset(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hgroup hr html li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Keywords in a class, id or role that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Combined with one of these, a boilerplate keyword may describe a content wrapper, as in "content-sidebar-wrap".
WRAPPER_KEYWORDS = frozenset(
    "article body container content entry layout main page post story wrap wrapper".split()
)

# Matches a tag, comment or declaration. Unclosed markup consumes the rest of the page, keeping matching linear-time.
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
          | (?P<raw>{"|".join(RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
          | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
          | [!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")

_NO, _UNLESS_TITLED, _YES = range(3)


def extract_main_text(
    pages: DataFrame,
    window_lines: int = WINDOW_LINES,
    peak_ratio: float = PEAK_DENSITY_RATIO,
) -> DataFrame:
    """Map each row of ``page_id``, ``url`` and ``html`` to ``page_id``, ``url``, its main ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Pages are parsed in full, however long or badly nested. A null page or one with no main text yields an empty string.
    Null ids, null urls and duplicate rows are preserved. Other columns are ignored; empty input produces empty output.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(page.as_py() or "", window_lines, peak_ratio)
                for page in html_batch
            ],
            pa.string(),
        )

    pages = repartition_small_scan(
        pages.select("page_id", "url", col("html").cast("string"))
    )
    texts = pages.select("page_id", "url", extract("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def extract_page_text(
    page: str, window_lines: int = WINDOW_LINES, peak_ratio: float = PEAK_DENSITY_RATIO
) -> str:
    """Extract one page's main text. A peak is a window with at least ``peak_ratio`` times the maximum density."""
    lines = _blocks_to_lines(
        _select_content_blocks(list(_parse_text_blocks(page)), window_lines, peak_ratio)
    )
    densities = _window_sums(lines, window_lines)
    threshold = peak_ratio * max(densities)
    peaks = [i for i, density in enumerate(densities) if density >= threshold]
    start = peaks[0]
    stop = densities.index(0, peaks[-1])
    while start and densities[start - 1]:
        start -= 1
    return "\n".join(filter(None, lines[start:stop]))


class _Box(NamedTuple):
    """A layout element. ``depth`` is the total number of blank lines added by crossing it and its ancestors."""

    outer: "_Box | None"
    depth: int


class _Element(NamedTuple):
    """An open HTML element. ``box`` contains its child blocks, and ``text_box`` contains its own text."""

    tag: str
    box: _Box
    text_box: _Box
    furniture: int = _NO
    link: bool = False
    in_article: bool = False
    in_main: bool = False


_Block = tuple[str, float, _Element]


def _select_content_blocks(
    all_blocks: list[_Block], window_lines: int, peak_ratio: float
) -> list[_Block]:
    """Select the article blocks if they contain the highest peak, else the main blocks if they have any, else all."""

    def max_density(blocks: list[_Block]) -> int:
        return max(_window_sums(_blocks_to_lines(blocks), window_lines))

    for flag, min_ratio in (("in_article", 1), ("in_main", peak_ratio)):
        inside, outside = (
            [block for block in all_blocks if getattr(block[2], flag) == value]
            for value in (True, False)
        )
        if inside and (
            not outside or max_density(inside) >= min_ratio * max_density(outside)
        ):
            return inside
    return all_blocks


def _window_sums(lines: list[str], window_lines: int) -> list[int]:
    lengths = [len(line) for line in lines]
    return [
        sum(lengths[start : start + window_lines]) for start in range(len(lines) + 1)
    ]


def _blocks_to_lines(blocks: list[_Block]) -> list[str]:
    """Convert blocks to text lines, dropping navigation links and inserting blank lines at layout boundaries."""
    is_link_only = [False, *(link_density >= 1 for _, link_density, _ in blocks), False]
    lines, prev_box = [], None
    for i, (text, link_density, element) in enumerate(blocks):
        in_link_list = link_density >= 1 and (is_link_only[i] or is_link_only[i + 2])
        if not (
            in_link_list if element.in_article else link_density > MAX_LINK_DENSITY
        ):
            lines += [""] * _count_blank_lines_between(
                prev_box or element.text_box, element.text_box
            ) + [text]
            prev_box = element.text_box
    return lines


def _count_blank_lines_between(first: _Box, second: _Box) -> int:
    """Count blank lines along the tree path between two boxes. Stop early, as a gap of a few windows is enough."""
    gap = 0
    while first is not second and gap < 4 * WINDOW_LINES:
        if first.depth < second.depth:
            first, second = second, first
        gap = gap + first.depth - first.outer.depth
        first = first.outer
    return gap


def _parse_text_blocks(page: str) -> Iterator[_Block]:
    """Yield the text, link density and containing element of each non-boilerplate block."""
    page = _OVERSIZED_CHAR_REFERENCE.sub("\ufffd", page.removeprefix("\ufeff"))
    root = _Box(None, 0)
    stack = [_Element("", root, root)]
    open_tags = Counter()
    parts = []
    position = 0

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    for markup in _MARKUP.finditer(page):
        if markup.start() > position and not stack[-1].furniture:
            parts.append((html.unescape(page[position : markup.start()]), stack[-1]))
        position, tag = markup.end(), (markup["tag"] or "").lower()
        if tag in BLOCK_TAGS and parts:
            yield from _build_text_block(parts)
            parts = []
        if markup["end"]:
            close_tag(tag)
        elif (
            tag
            and tag not in VOID_TAGS
            and not (
                tag not in BLOCK_TAGS
                and markup["attributes"].endswith(('"/', "'/", " /"))
            )
        ):
            if tag in BLOCK_TAGS:
                close_tag("p")
            if tag in SIBLING_CLOSED_TAGS and stack[-1].tag == tag:
                close_tag(tag)
            if tag == "h1":
                _unmark_heading_wrappers(stack)
            stack.append(_create_element(tag, markup["attributes"], stack[-1]))
            open_tags[tag] += 1
    if not stack[-1].furniture:
        parts.append((html.unescape(page[position:]), stack[-1]))
    yield from _build_text_block(parts)


def _unmark_heading_wrappers(stack: list[_Element]) -> None:
    """Clear the boilerplate flag on forms and ambiguously named elements that wrap the page heading."""
    index = len(stack) - 1
    while stack[index].furniture == _UNLESS_TITLED:
        stack[index] = stack[index]._replace(furniture=_NO)
        index -= 1


def _build_text_block(parts: list[tuple[str, _Element]]) -> Iterator[_Block]:
    text = " ".join("".join(part for part, _ in parts).split())
    if text:
        link_chars = sum(
            sum(map(str.isalnum, part)) for part, element in parts if element.link
        )
        yield text, link_chars and link_chars / sum(map(str.isalnum, text)), parts[0][1]


def _create_element(tag: str, raw_attributes: str, parent: _Element) -> _Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    is_main = tag == "main" or attributes.get("role") == "main"
    # The html, body and main elements are never boilerplate, regardless of their attributes or ancestors.
    is_page = is_main or tag in ("html", "body")
    boilerplate = (
        _NO
        if is_page
        else max(
            parent.furniture, _classify_boilerplate(tag, attributes, parent.in_article)
        )
    )
    box = parent.box
    if tag in LAYOUT_TAGS and not parent.in_article:
        box = _Box(box, box.depth + (1 if tag == "section" else WINDOW_LINES))
    in_article = parent.in_article or is_article
    in_main = parent.in_main or is_main
    in_link = parent.link or (
        tag == "a" and "href" in attributes and parent.tag != "h1"
    )
    return _Element(
        tag,
        box,
        parent.box if tag in BLOCK_TAGS else parent.text_box,
        boilerplate,
        in_link,
        in_article,
        in_main,
    )


def _classify_boilerplate(
    tag: str, attributes: dict[str, str], in_article: bool
) -> int:
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return _YES
    # Ignore heading ids, which describe the topic of the text rather than the element's purpose.
    attr_names = (
        ("class", "role") if re.fullmatch("h[1-6]", tag) else ("class", "id", "role")
    )
    attr_text = _STATE_CLASS.sub(
        "", " ".join(attributes.get(name, "") for name in attr_names)
    )
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", attr_text)}
    # An article's header holds its title, so it is not boilerplate.
    allowed = {"header"} if in_article else set()
    if tag in BOILERPLATE_TAGS and tag not in allowed:
        return _UNLESS_TITLED if tag == "form" else _YES
    if BOILERPLATE_KEYWORDS.isdisjoint(words - allowed):
        return _NO
    return _YES if WRAPPER_KEYWORDS.isdisjoint(words) else _UNLESS_TITLED
