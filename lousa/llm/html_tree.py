"""Parse an HTML page into an element tree, inferring omitted optional tags.

Implements the subset of the HTML standard's tree construction that determines which element
contains each text node. The parser accepts any string and runs in linear time.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from itertools import pairwise
from typing import NamedTuple


def tag_set(names: str) -> frozenset[str]:
    """Build a set from whitespace-separated tag names."""
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("thead tbody tfoot")
LIST_TAGS = tag_set("ul ol menu dir")
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS) | tag_set(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr li listing main nav p plaintext pre search section summary
    table xmp"""
)
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("tr caption colgroup")
_VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_ESCAPABLE_RAW_TEXT_TAGS = tag_set("textarea title")
_RAW_TEXT_TAGS = _ESCAPABLE_RAW_TEXT_TAGS | tag_set(
    "iframe noembed noframes noscript plaintext script style xmp"
)
_FOREIGN_TAGS = tag_set("math svg")
_SCOPE_TAGS = CELL_TAGS | tag_set("applet caption marquee object table template")
_TABLE_SCOPE_TAGS = tag_set("table template")
_FORMATTING_TAGS = tag_set("a b big code em font i nobr s small strike strong tt u")
# An inline element's end tag does not close these elements.
_STRUCTURAL_TAGS = _SCOPE_TAGS | BLOCK_TAGS
# As in the standard, skip repairing a formatting element with more open descendants than this.
_MAX_MISNESTED = 8

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (tag_set("li"), _SCOPE_TAGS | LIST_TAGS),
    **dict.fromkeys(["dd", "dt"], (tag_set("dd dt"), _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rp", "rt"], (tag_set("rp rt"), _SCOPE_TAGS | {"ruby"})),
    "option": (tag_set("option"), _SCOPE_TAGS | {"select"}),
    "optgroup": (tag_set("optgroup"), _SCOPE_TAGS | {"select"}),
    "button": (tag_set("button"), _SCOPE_TAGS),
    "table": (tag_set("table"), _SCOPE_TAGS),
}

_MARKUP = re.compile(
    r"""<(?:
        (?P<is_end>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
            (?P<attributes>(?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
        | !-- (?: -?> | .*? (?:--!?>|\Z) )
        | [!?/] [^>]*+ >?
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# Python refuses to parse integers with thousands of digits. Eight already exceed the Unicode range.
_LONG_CHAR_REF = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)


class Element(NamedTuple):
    """An HTML element with its tag, attributes, and child elements and text nodes."""

    tag: str
    attributes: dict[str, str]
    children: list["Element | str"]


def parse(html: str) -> Element:
    """Parse HTML into an element tree, dropping comments and decoding character references."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder = _TreeBuilder()
    position = 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(_unescape_char_refs(html[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["is_end"]:
            builder.end(tag)
        elif tag and builder.start(tag, markup["attributes"]) and tag in _RAW_TEXT_TAGS:
            end = _RAW_TEXT_ENDS[tag].search(html, position).start()
            text, position = html[position:end], end
            builder.add_text(
                _unescape_char_refs(text) if tag in _ESCAPABLE_RAW_TEXT_TAGS else text
            )
    builder.add_text(_unescape_char_refs(html[position:]))
    return builder.root


def _unescape_char_refs(text: str) -> str:
    return unescape(_LONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    """Builds the tree using a stack of open elements, indexed by tag to avoid linear scans."""

    def __init__(self):
        self.root = Element("html", {}, [])
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        """Append text to the innermost open element."""
        if text:
            self._open[-1].children.append(text)

    def start(self, tag: str, attributes: str) -> bool:
        """Handle a start tag and return whether it left an element open.

        No ``head`` element is created, since its permitted content is invisible wherever it appears.
        """
        if (
            tag in ("html", "head", "body")
            or tag in TABLE_PART_TAGS
            and not self._enter_table(tag)
        ):
            return False
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(["p"], _SCOPE_TAGS)
        if tag == "a" or tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self.end(tag)
        attribute_matches = reversed(_ATTRIBUTE.findall(attributes))
        self._push(
            tag, {name.lower(): "".join(value) for name, *value in attribute_matches}
        )
        is_self_closing = (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and self._innermost(_FOREIGN_TAGS) > 0
        )
        if is_self_closing:
            self._close([tag], [])
        return not is_self_closing

    def end(self, tag: str) -> None:
        """Handle an end tag, ignoring it if no matching element is open in the same table cell."""
        if tag == "br":
            self.start("br", "")
        elif tag == "p":
            if not self._close(["p"], _SCOPE_TAGS):
                self._open[-1].children.append(Element("p", {}, []))
        elif tag == "template":
            self._close([tag], [])
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close([tag], _TABLE_SCOPE_TAGS)
        elif tag in HEADING_TAGS:
            self._close(HEADING_TAGS, _SCOPE_TAGS)
        elif tag in _IMPLIED_END_TAGS:
            self._close([tag], _IMPLIED_END_TAGS[tag][1])
        elif tag in _STRUCTURAL_TAGS or tag in _FOREIGN_TAGS or tag == "select":
            self._close([tag], _SCOPE_TAGS)
        elif not self._close([tag], _STRUCTURAL_TAGS) and tag in _FORMATTING_TAGS:
            self._end_around_blocks(tag)

    def _end_around_blocks(self, tag: str) -> None:
        """Close a misnested formatting element while keeping its block descendants open.

        Each block is moved out of the element, and its existing children are wrapped in a copy of it:
        ``<b>1<p>2</b>3`` becomes ``<b>1</b><p><b>2</b>3``.
        """
        depth = self._innermost([tag])
        if (
            depth <= self._innermost(_SCOPE_TAGS)
            or len(self._open) - 1 - depth > _MAX_MISNESTED
        ):
            return
        formatting_element, *_ = chain = self._open[depth:]
        blocks = [
            parent.children.pop()
            for parent, child in pairwise(chain)
            if child.tag in BLOCK_TAGS
        ]
        self._keep_open(depth)
        for block in blocks:
            self._push(block.tag, block.attributes)
            self._open[-1].children.append(
                formatting_element._replace(children=block.children)
            )

    def _enter_table(self, tag: str) -> bool:
        """Unwind to a table part's parent and add any implied row. Return False outside a table."""
        if "table" not in self._depths:
            return False
        parent_tags = _TABLE_SCOPE_TAGS
        if tag == "tr" or tag in CELL_TAGS:
            parent_tags |= ROW_GROUP_TAGS if tag == "tr" else ROW_GROUP_TAGS | {"tr"}
        self._keep_open(self._innermost(parent_tags) + 1)
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._push("tr", {})
        return True

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(tag, attributes, [])
        self._open[-1].children.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        """Close the innermost element in ``tags`` and its descendants, if it is in scope."""
        depth = self._innermost(tags)
        is_in_scope = depth > 0 and depth >= self._innermost(scope_tags)
        if is_in_scope:
            self._keep_open(depth)
        return is_in_scope

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _keep_open(self, n_elements: int) -> None:
        while len(self._open) > n_elements:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]
