"""A lenient HTML parser that builds an element tree and infers omitted tags."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol menu dir".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("thead tbody tfoot".split())
SPACED_BLOCKS = (
    HEADINGS | LISTS | set("p blockquote pre xmp table dl figure hr".split())
)
BLOCKS = SPACED_BLOCKS | set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header"
    " hgroup legend li main nav search section summary".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption", "colgroup"}
# Scope boundaries: an explicit or implied end tag inside one cannot close elements outside it.
_SCOPES = CELLS | {"table", "caption", "template", "object"}
# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPES | LISTS),
    "dd": ({"dd", "dt"}, _SCOPES | {"dl"}),
    "dt": ({"dd", "dt"}, _SCOPES | {"dl"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup"}, {"select"}),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
    "table": ({"table"}, _SCOPES - {"table"}),
}

# Matches a comment, tag or declaration. No backtracking, so malformed markup takes linear time.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#\d{32,};?")


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


class _TreeBuilder:
    """Maintains the stack of open elements, indexed by tag to keep lookups fast at any depth."""

    def __init__(self):
        self._open = [Element("body")]
        self.root = Element("html", children=[*self._open])
        self._depths: dict[str, list[int]] = defaultdict(list)

    @property
    def current_tag(self) -> str:
        return self._open[-1].tag

    @property
    def is_inert(self) -> bool:
        return bool(self._innermost(["template"]))

    def text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if tag in ("html", "head", "body"):
            for element in (self.root, self._open[0]):
                if element.tag == tag:
                    element.attributes.update(attributes)
            return
        if tag in _TABLE_PARTS:
            if not self._depths["table"]:
                return
            self._return_to_parent(tag)
        if tag == "a":
            self._end_link()
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close(["p"], _SCOPES)
        if tag in HEADINGS and self.current_tag in HEADINGS:
            self._close_from(len(self._open) - 1)
        self._push(Element(tag, attributes))
        if tag in _VOID_TAGS or (self_closing and self._innermost(["svg", "math"])):
            self._close_from(len(self._open) - 1)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, {})
        elif tag == "a":
            self._end_link()
        elif tag == "table":
            self._close([tag], ["template"])
        elif tag in _TABLE_PARTS:
            self._close([tag], ["table"])
        elif tag in HEADINGS:
            self._close(HEADINGS, _SCOPES)
        elif tag in BLOCKS:
            if not self._close([tag], _SCOPES) and tag == "p":
                self._open[-1].children.append(Element(tag))
        elif tag in ("template", "object", "button", "select"):
            self._close([tag], [])
        else:
            self._close([tag], _SCOPES, BLOCKS)

    def _end_link(self) -> None:
        """Close an open link, hoisting its open blocks and wrapping their content in link copies."""
        depth = self._innermost(["a"])
        if not depth or self._innermost(_SCOPES) > depth:
            return
        link = self._open[depth]
        open_pairs = list(pairwise(self._open[depth:]))
        self._close_from(depth)
        blocks = [
            parent.children.pop() for parent, child in open_pairs if child.tag in BLOCKS
        ]
        for block in blocks:
            block.children = [Element(link.tag, link.attributes, block.children)]
            self._push(block)

    def _return_to_parent(self, tag: str) -> None:
        """Unwind to a valid parent for a table tag, inserting an implied tbody or tr if needed."""
        parent_tags = ["table"]
        if tag in CELLS or tag == "tr":
            parent_tags += ROW_GROUPS
        if tag in CELLS:
            parent_tags.append("tr")
        self._close_from(self._innermost(parent_tags) + 1)
        if self.current_tag == "table" and "tbody" in parent_tags:
            self._push(Element("tbody"))
        if tag in CELLS and self.current_tag != "tr":
            self._push(Element("tr"))

    def _push(self, element: Element) -> None:
        self._open[-1].children.append(element)
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close(self, tags: Iterable[str], *boundaries: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        is_current = depth == len(self._open) - 1
        if not depth or not (
            is_current or all(self._innermost(b) < depth for b in boundaries)
        ):
            return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE.findall(source))
    return {name.lower(): "".join(values) for name, *values in matches}


def parse_html(html: str) -> tuple[Element, list[Element]]:
    """Return the root element and the style elements outside templates. Accepts any markup."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder = _TreeBuilder()
    style_sheets = []
    position = 0
    while markup := _MARKUP.search(html, position):
        builder.text(_decode_entities(html[position : markup.start()]))
        position = markup.end()
        if not markup["tag"]:
            continue
        tag = markup["tag"].lower()
        raw_attributes = markup["attributes"]
        if markup["end"]:
            builder.end(tag)
            continue
        attributes = _parse_attributes(raw_attributes)
        builder.start(tag, attributes, raw_attributes.endswith("/"))
        if tag in _RAW_TEXT_END_PATTERNS and builder.current_tag == tag:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            raw_text = html[position : end_match.start() if end_match else len(html)]
            builder.text(_decode_entities(raw_text) if tag == "textarea" else raw_text)
            position += len(raw_text)
            if tag == "style" and not builder.is_inert:
                style_sheets.append(Element(tag, attributes, [raw_text]))
        elif tag == "pre" and html.startswith("\n", position):
            position += 1
    builder.text(_decode_entities(html[position:]))
    return builder.root, style_sheets
