"""Extract the visible lines of an HTML page and label each with a zone based on the markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from html import unescape
from itertools import accumulate
from typing import NamedTuple, Self

# Page zones. FURNITURE is boilerplate; of the other three, the highest present holds the article.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)
# On unmarked pages, the headline's container becomes MAIN if it exceeds this fraction of the text.
MIN_MAIN_TEXT_FRACTION = 1 / 3

# HTML elements grouped by layout and parsing behaviour.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
EMBEDDED_TAGS = ("button", "select", "svg")

# Tags, roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# A class with one of these words describes a wrapper's layout or topic, as in has-sidebar.
QUALIFIERS = frozenset("category has no tag with without".split())

TAG_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    text: str
    zone: int


@dataclass(slots=True)
class _Element:
    name: str
    parent: Self | None
    zone: int
    # Boilerplate depth: the number of boilerplate elements among this one and its ancestors.
    furniture: int
    # Index range of the text blocks inside this element (end exclusive).
    first_block: int = 0
    end_block: int | None = None


def extract_lines(html: str | None) -> list[Line]:
    """Return each block's text in document order, with entities decoded and whitespace collapsed.

    Unclosed and unmatched tags are tolerated. A boilerplate element that wraps the page's only
    article or main section, such as a form around the whole body, does not mark it as boilerplate.
    """
    blocks = list(_iter_text_blocks(html or ""))
    content_depths = [
        element.furniture for _, element in blocks if element.zone > UNMARKED
    ]
    has_non_boilerplate = any(not element.furniture for _, element in blocks)
    wrapper_depth = 0 if has_non_boilerplate else min(content_depths, default=0)
    lines = [
        Line(text, FURNITURE if element.furniture > wrapper_depth else element.zone)
        for text, element in blocks
    ]
    if article_zone([line.zone for line in lines]) == UNMARKED:
        section = _find_headline_section(lines, [element for _, element in blocks])
        lines[section] = [Line(text, zone and MAIN) for text, zone in lines[section]]
    return lines


def _find_headline_section(lines: list[Line], containers: list[_Element]) -> slice:
    """Return the line range of the smallest element with the page's only h1 and enough of its text."""
    headlines = [
        node for node, line in zip(containers, lines) if node.name == "h1" and line.zone
    ]
    sizes = (
        len(line.text) * (line.zone and node.name != "h1")
        for line, node in zip(lines, containers)
    )
    offsets = [0, *accumulate(sizes)]
    element = headlines[0] if len(headlines) == 1 else None
    while element:
        start = element.first_block
        end = element.end_block or len(lines)
        if (
            element.name != "header"
            and offsets[end] - offsets[start] > MIN_MAIN_TEXT_FRACTION * offsets[-1]
        ):
            return slice(start, end) if end - start < len(lines) else slice(0)
        element = element.parent
    return slice(0)


def article_zone(zones: list[int]) -> int:
    return max([UNMARKED, *zones])


def _tokenize(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield (preceding text, closing slash, name, attributes) for each tag."""
    position = 0
    while tag := TAG_PATTERN.search(html, position):
        text = html[position : tag.start()]
        position = tag.end()
        slash, name, attributes = tag.groups("")
        name = name.lower()
        if name in RAW_TEXT_TAGS:
            if not slash and not attributes.endswith("/"):
                end_tag = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(
                    html, position
                )
                position = end_tag.start() if end_tag else len(html)
            name = ""
        yield text, slash, name, attributes
    yield html[position:], "/", "html", ""


def _iter_text_blocks(html: str) -> Iterator[tuple[str, _Element]]:
    current = container = _Element("", None, UNMARKED, 0)
    open_tags, fragments, is_link_only, n_blocks = Counter(), [], True, 0

    def close_element(name: str) -> None:
        nonlocal current
        while open_tags[name]:
            closed, current = current, current.parent
            closed.end_block = n_blocks
            open_tags[closed.name] -= 1
            if closed.name == name:
                break

    for text, slash, name, attributes in _tokenize(
        html.removeprefix("\N{BYTE ORDER MARK}")
    ):
        # Skip inline boilerplate, such as a share link in a paragraph, without splitting the line.
        if text and current.furniture <= container.furniture:
            fragments.append(_decode_entities(text))
            is_link_only &= open_tags["a"] > 0 and not open_tags["h1"] or text.isspace()
        if not name:
            continue
        if name not in INLINE_TAGS:
            if line := " ".join("".join(fragments).split()):
                is_menu = is_link_only and container.zone < ARTICLE
                yield line, (
                    replace(container, furniture=container.furniture + 1)
                    if is_menu
                    else container
                )
                n_blocks += 1
            fragments, is_link_only = [], True
        if slash:
            close_element(name)
        elif name not in VOID_TAGS:
            is_embedded = name in EMBEDDED_TAGS or any(
                map(open_tags.get, EMBEDDED_TAGS)
            )
            if name not in INLINE_TAGS and not is_embedded:
                close_element("p")
            if name in SIBLING_CLOSED_TAGS and current.name == name or name == "a":
                close_element(name)
            if not (is_embedded and attributes.endswith("/")):
                current = _open_element(name, attributes, current, n_blocks)
                open_tags[name] += 1
        if name not in INLINE_TAGS or current.furniture < container.furniture:
            container = current


def _decode_entities(text: str) -> str:
    # Truncate overlong character references: Python rejects integers with thousands of digits.
    return unescape(
        OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )


def _open_element(
    name: str, attributes: str, parent: _Element, first_block: int
) -> _Element:
    attr_map = {
        key: a or b or c
        for key, a, b, c in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    zone = parent.zone
    if name == "article" or attr_map.get("itemprop") == "articlebody":
        zone = ARTICLE
    elif name == "main" or attr_map.get("role") == "main":
        zone = max(zone, MAIN)
    keywords = set()
    if attr_map and name not in ("html", "body", "main"):
        for label in " ".join(
            attr_map.get(key, "") for key in ("class", "id", "role")
        ).split():
            tokens = re.findall("[a-z]+", label)
            keywords.update(tokens if QUALIFIERS.isdisjoint(tokens) else ())
    is_boilerplate = (
        name in BOILERPLATE_TAGS
        or not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        # Keep headers inside the article, where they contain the headline.
        or (zone == UNMARKED and (name == "header" or "header" in keywords))
        or "hidden" in attr_map
        or bool(HIDDEN_STYLE_PATTERN.search(attr_map.get("style", "")))
    )
    return _Element(name, parent, zone, parent.furniture + is_boilerplate, first_block)
