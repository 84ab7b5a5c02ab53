"""A lenient HTML tree builder that infers omitted tags."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Set
from dataclasses import dataclass, field
from html import unescape

# A table containing this many levels of nested tables is a layout table, not a data table.
FRAME_LEVELS = 3


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories of the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADING_TAGS | tag_set(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr li listing main menu nav ol p pre search section summary
    table ul xmp"""
)
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("thead tbody tfoot")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("tr caption colgroup col")
_VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set("script style xmp iframe noembed noframes title textarea")
_FOREIGN_TAGS = tag_set("svg math")
_STYLING_ATTRIBUTES = {"class", "hidden", "id", "style"}
# These enclosing elements are always implied. Head content is invisible wherever it appears.
_DOCUMENT_TAGS = tag_set("html head body")

# Scope boundaries: a search for an open element stops at the innermost of these.
_TABLE_SCOPE = tag_set("table template")
_DEFAULT_SCOPE = _TABLE_SCOPE | CELL_TAGS | tag_set("caption object marquee button")
_LIST_ITEM_SCOPE = _DEFAULT_SCOPE | (BLOCK_TAGS - tag_set("address div p"))
_TABLE_CONTEXT_TAGS = ROW_GROUP_TAGS | tag_set("table tr")

# Maps a start tag to the open elements it implicitly closes and the scope to search for them.
_IMPLIED_END_TAGS = {
    "li": (tag_set("li"), _LIST_ITEM_SCOPE),
    "a": (tag_set("a"), _DEFAULT_SCOPE | BLOCK_TAGS),
    "option": (tag_set("option"), tag_set("select datalist")),
    "optgroup": (tag_set("optgroup"), tag_set("select")),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _LIST_ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), tag_set("ruby"))),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _DEFAULT_SCOPE | BLOCK_TAGS)),
}

# Each alternative matches to the end of input if unterminated, so no text is scanned twice.
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
          | !--(?:-?>|.*?(?:--!?>|\Z))
          | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    is_frame: bool = False


@dataclass(slots=True)
class Page:
    root: Element
    body: Element
    style_sheets: list[Element]


def parse_page(html: str) -> Page:
    """Parse any string into a tree in linear time, even if malformed or deeply nested."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            builder.text(decode_entities(html[position : match.start()]))
        position = match.end()
        closing_slash, tag, raw_attributes = match.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif (
            tag
            and builder.start(tag := tag.lower(), raw_attributes)
            and tag in _RAW_TEXT_TAGS
        ):
            content = html[
                position : _RAW_TEXT_ENDS[tag].search(html, position).start()
            ]
            position += len(content)
            builder.text(decode_entities(content) if tag == "textarea" else content)
    if position < len(html):
        builder.text(decode_entities(html[position:]))
    return builder.page


def decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("&#xFFFD;", text)) if "&" in text else text


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(raw_attributes)) if raw_attributes else ()
    return {
        name.lower(): double or single or unquoted
        for name, double, single, unquoted in matches
    }


class _TreeBuilder:
    def __init__(self) -> None:
        body = Element("body")
        self.page = Page(Element("html", children=[body]), body, [])
        self._open = [body]
        # Index stack depths by tag so that lookups don't have to scan the stack of open elements.
        self._depths: dict[str, list[int]] = defaultdict(list)

    def text(self, text: str) -> None:
        if not (self._open[-1].tag in _TABLE_CONTEXT_TAGS and text.isspace()):
            self._insert(text)

    def start(self, tag: str, raw_attributes: str = "") -> bool:
        """Handle a start tag and return whether the element remains open for content."""
        if tag in ("html", "body"):
            implied_element = self.page.root if tag == "html" else self.page.body
            for name, value in _parse_attributes(raw_attributes).items():
                implied_element.attributes.setdefault(name, value)
        if tag in _DOCUMENT_TAGS or (
            tag in TABLE_PART_TAGS and not self._depths["table"]
        ):
            return False
        if tag in TABLE_PART_TAGS:
            self._prepare_table_for(tag)
        elif tag in BLOCK_TAGS:
            self._close({"p"}, _DEFAULT_SCOPE)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag == "table" and self._open[-1].tag in _TABLE_CONTEXT_TAGS:
            self.end("table")
        element = Element(tag, _parse_attributes(raw_attributes))
        if tag == "style" and not self._depths["template"]:
            self.page.style_sheets.append(element)
        if tag in TABLE_PART_TAGS:
            self._open[-1].children.append(element)
        else:
            self._insert(element)
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/")
            and (tag in _FOREIGN_TAGS or self._innermost(_FOREIGN_TAGS))
        ):
            return False
        if tag == "table" and len(self._depths[tag]) >= FRAME_LEVELS:
            self._open[self._depths[tag][-FRAME_LEVELS]].is_frame = True
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        return True

    def end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._depths["p"]):
            self.start(tag)
        if tag in TABLE_PART_TAGS or tag == "table":
            self._close({tag}, _TABLE_SCOPE)
        elif tag in BLOCK_TAGS or tag in _DEFAULT_SCOPE:
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, _DEFAULT_SCOPE)
        elif (depth := self._find({tag}, _DEFAULT_SCOPE)) is not None:
            # For misnested tags like <b><p>one</b> two, keep the paragraph open unless the inline
            # element has attributes that could hide it.
            contains_block = (
                depth < len(self._open) - 1 and self._innermost(BLOCK_TAGS) > depth
            )
            if (
                not contains_block
                or _STYLING_ATTRIBUTES & self._open[depth].attributes.keys()
            ):
                self._close_from(depth)

    def _prepare_table_for(self, tag: str) -> None:
        """Close elements that cannot contain this table part, and open a row if a cell needs one."""
        parent_tags = (
            _TABLE_CONTEXT_TAGS if tag in CELL_TAGS else _TABLE_CONTEXT_TAGS - {"tr"}
        )
        depth = self._find(
            parent_tags if tag in CELL_TAGS or tag == "tr" else {"table"}, _TABLE_SCOPE
        )
        if depth is not None:
            self._close_from(depth + 1)
            if tag in CELL_TAGS and self._open[-1].tag != "tr":
                self.start("tr")

    def _insert(self, node: Element | str) -> None:
        """Append a node to the innermost open element.

        Content misplaced between cells is inserted before the table instead (foster parenting).
        """
        if self._open[-1].tag in _TABLE_CONTEXT_TAGS and (
            depth := self._find({"table"}, _TABLE_SCOPE)
        ):
            self._open[depth - 1].children.insert(-1, node)
        else:
            self._open[-1].children.append(node)

    def _innermost(self, tags: Set[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths] or [0]
        )

    def _find(self, tags: Set[str], scope: Set[str]) -> int | None:
        """Return the depth of the innermost open element matching ``tags``, if it is in scope."""
        depth = self._innermost(tags)
        if depth and (depth == len(self._open) - 1 or depth >= self._innermost(scope)):
            return depth
        return None

    def _close(self, tags: Set[str], scope: Set[str]) -> None:
        if (depth := self._find(tags, scope)) is not None:
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
