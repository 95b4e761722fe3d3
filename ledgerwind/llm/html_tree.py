"""Parse an HTML page into a tree of its visible content, inferring omitted optional tags.

Implements the common parsing rules of the HTML standard. Any input produces a tree, in linear time.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Tag categories from the HTML standard's parsing and rendering rules.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tag_set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr li listing main nav p pre search section summary table xmp"""
    )
)
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption tr")
_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_HIDDEN_TAGS = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
)
_SCOPE_TAGS = CELL_TAGS | _tag_set("caption object table template")
_TABLE_SCOPE_TAGS = _tag_set("table template")
_TABLE_CONTAINER_TAGS = ROW_GROUP_TAGS | _tag_set("table tr")

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), _SCOPE_TAGS | LIST_TAGS),
    "dd": (("dd", "dt"), _SCOPE_TAGS | {"dl"}),
    "dt": (("dd", "dt"), _SCOPE_TAGS | {"dl"}),
    "option": (("option",), ("select", "datalist")),
    "optgroup": (("optgroup",), ("select",)),
    "rp": (("rp", "rt"), ("ruby",)),
    "rt": (("rp", "rt"), ("ruby",)),
}

_MARKUP_PATTERN = re.compile(
    r"""< (?: (?P<slash>/?) (?P<name>[A-Za-z][^\s/>]*) (?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) (?P<end>>?)
            | !-- (?:-?>|.*?(?:--!?>|\Z))
            | [!?/] [^>]* >? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_STYLE_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)"
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.ASCII | re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_BYTE_ORDER_MARK = chr(0xFEFF)
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its attributes, inline ``style`` and visible ``children``.

    If ``displayed`` is false, the entire subtree is hidden. If only ``visible`` is false, the element's own text
    is hidden, but descendants can override the visibility.
    """

    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    displayed: bool = True
    visible: bool = True


@dataclass
class ParsedPage:
    """A page's visible element tree, title and declared language."""

    body: Element
    title: str | None = None
    language: str | None = None


def parse_page(source: str) -> ParsedPage:
    """Parse an HTML page, dropping comments and any truncated tag at the end of the input."""
    source = (
        source.removeprefix(_BYTE_ORDER_MARK)
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(source, position):
        builder.add_text(_unescape(source[position : match.start()]))
        slash, tag, raw_attributes, closing_bracket = match.groups()
        position = match.end()
        if not closing_bracket:
            continue
        tag = tag.lower()
        if slash:
            builder.end(tag)
            continue
        builder.start(
            tag,
            _parse_attributes(raw_attributes) if raw_attributes else {},
            raw_attributes.endswith("/"),
        )
        if tag in _RAW_TEXT_TAGS and builder.open[-1].name == tag:
            start = position
            position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).start()
            builder.add_raw_text(source[start:position])
    builder.add_text(_unescape(source[position:]))
    return builder.page


class _TreeBuilder:
    """Builds the tree using a stack of open elements. Depths are indexed by tag name to avoid scanning the stack."""

    def __init__(self) -> None:
        self.page = ParsedPage(Element("body"))
        self.open = [self.page.body]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.block_depths = [0]
        self.overdue: set[Element] = set()

    def add_text(self, text: str) -> None:
        if text and self.open[-1].displayed and self.open[-1].visible:
            self.open[-1].children.append(text)

    def add_raw_text(self, text: str) -> None:
        tag = self.open[-1].name
        if tag == "title" and self.page.title is None and not self.depths["svg"]:
            self.page.title = " ".join(_unescape(text).split())
        self.add_text(_unescape(text) if tag == "textarea" else text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if tag in ("html", "head", "body", "meta"):
            # Head content is hidden by tag name and all other content is implicitly in the body, so these
            # optional tags are only used for their language declarations.
            self._note_language(tag, attributes)
            return
        if tag in TABLE_PART_TAGS:
            if not self._enter_table_part(tag):
                return
        elif (
            tag == "table"
            and self.open[-1].name in _TABLE_CONTAINER_TAGS
            or tag in ("a", "button")
        ):
            self.end(tag)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE_TAGS)
            if tag in HEADING_TAGS and self.open[-1].name in HEADING_TAGS:
                self._close(HEADING_TAGS, ())
        self._push(Element(tag, attributes))
        if (
            tag in _VOID_TAGS
            or tag == "colgroup"
            or self_closing
            and self._depth(("svg", "math"))
        ):
            self._pop_to(len(self.open) - 1)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, {})
        elif tag in TABLE_PART_TAGS or tag == "table":
            self._close((tag,), _TABLE_SCOPE_TAGS)
        elif tag in BLOCK_TAGS:
            scope_tags = (
                _IMPLIED_END_TAGS[tag][1] if tag in _IMPLIED_END_TAGS else _SCOPE_TAGS
            )
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else (tag,), scope_tags
                )
                and tag == "p"
            ):
                self.start(tag, {})
                self.end(tag)
        elif tag in _HIDDEN_TAGS or tag in ("button", "object", "select", "svg"):
            self._close((tag,), () if tag == "template" else _SCOPE_TAGS)
        elif (depth := self._depth((tag,))) > self.block_depths[-1]:
            self._pop_to(depth)
        elif depth:
            # An inline element cannot close while it contains an open block, so defer until that block closes.
            self.overdue.add(self.open[depth])

    def _enter_table_part(self, tag: str) -> bool:
        """Close preceding table parts and open any implied parents. Outside a table, ignore the tag and return False."""
        table_depth = self._depth(_TABLE_SCOPE_TAGS)
        if self.open[table_depth].name != "table":
            return False
        required_parents = [("tbody", ROW_GROUP_TAGS), ("tr", ("tr",))][
            : 2 if tag in CELL_TAGS else 1 if tag == "tr" else 0
        ]
        for depth, (implied_tag, allowed_tags) in enumerate(
            required_parents, table_depth + 1
        ):
            if depth >= len(self.open) or self.open[depth].name not in allowed_tags:
                self._pop_to(depth)
                self._push(Element(implied_tag))
        self._pop_to(table_depth + 1 + len(required_parents))
        return True

    def _note_language(self, tag: str, attributes: dict[str, str]) -> None:
        if tag != "meta":
            self.page.language = (
                attributes.get("lang")
                or attributes.get("xml:lang")
                or self.page.language
            )
        elif attributes.get("http-equiv", "").lower() == "content-language":
            self.page.language = self.page.language or attributes.get("content")

    def _push(self, element: Element) -> None:
        parent = self.open[-1]
        attributes = element.attributes
        if "style" in attributes:
            element.style = dict(_STYLE_PATTERN.findall(attributes["style"].lower()))
        is_collapsed = (
            parent.name == "details"
            and "open" not in parent.attributes
            and element.name != "summary"
        )
        is_closed_dialog = element.name == "dialog" and "open" not in attributes
        is_hidden = (
            element.style.get(
                "display", "none" if is_closed_dialog or "hidden" in attributes else ""
            )
            == "none"
        )
        element.displayed = parent.displayed and not (
            is_collapsed or is_hidden or element.name in _HIDDEN_TAGS
        )
        visibility = element.style.get("visibility")
        element.visible = (
            visibility == "visible"
            or parent.visible
            and visibility not in ("hidden", "collapse")
        )
        if element.displayed:
            parent.children.append(element)
        if element.name in BLOCK_TAGS or element.name in TABLE_PART_TAGS:
            self.block_depths.append(len(self.open))
        self.depths[element.name].append(len(self.open))
        self.open.append(element)

    def _pop_to(self, depth: int) -> None:
        while len(self.open) > depth or self.open[-1] in self.overdue:
            self.depths[self.open.pop().name].pop()
            if self.block_depths[-1] == len(self.open):
                self.block_depths.pop()

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        """Close the innermost open element matching ``tags``, unless one of ``scope_tags`` is open inside it."""
        depth = self._depth(tags)
        if not depth or depth < self._depth(scope_tags):
            return False
        self._pop_to(depth)
        return True

    def _depth(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for depths in map(self.depths.get, tags) if depths], default=0
        )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of a duplicate name."""
    return {
        name.lower(): _unescape("".join(value_groups))
        for name, *value_groups in reversed(_ATTRIBUTE_PATTERN.findall(source))
    }


def _unescape(text: str) -> str:
    """Decode character references. Overlong numeric references are truncated to avoid Python's integer parsing limit."""
    return (
        html.unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )
