"""Selector matching and cascade resolution for the CSS properties that affect visible text.

Supports tag, class, id and attribute selectors with descendant and child combinators. Other
selectors are ignored. Media queries are evaluated against a desktop viewport.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

from lagbook.llm.html_tree import Element

_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|list-style)(?:-type)?"
    r"\s*+:\s*+([a-z-]++)\s*+(!\s*+important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
# Commas inside parentheses, as in ":not(a, b, c)", do not separate selectors.
_SELECTOR = re.compile(r"(?:[^,(]|\([^)]*+)++")
_SIMPLE_SELECTOR = re.compile(r"""\*|[.#]?[\w-]++|\[[\w-]++(?:=["']?[\w-]*+["']?)?\]""")
# Inline styles have higher specificity than any selector.
_INLINE_SPECIFICITY = (float("inf"),)
_WIDTH_LIMIT = re.compile(
    r"\(\s*(min|max)-width\s*:\s*([0-9]{1,9}(?:\.[0-9]*)?)(px|r?em)\s*\)"
)
_SCREEN_PIXELS, _PIXELS_PER_EM = 1280, 16


class _Declaration(NamedTuple):
    """A CSS declaration, ordered by cascade precedence. The highest wins for each property."""

    is_important: bool
    specificity: tuple
    order: int
    name: str
    value: str


@dataclass(eq=False)
class _SelectorState:
    """A matched selector prefix, with the winning declarations of selectors that end here."""

    declarations: dict[str, _Declaration] = field(default_factory=dict)


class AncestorContext(NamedTuple):
    """Selector states matched by an element's ancestors and parent, kept to avoid revisiting them.

    ``None`` is the initial state of every selector and is always matched.
    """

    ancestors: frozenset[_SelectorState | None] = frozenset([None])
    parent: frozenset[_SelectorState] = frozenset()


class _CompoundSelector(NamedTuple):
    """Simple selectors an element must match, with transitions from ancestor and parent states."""

    traits: frozenset[str]
    onward: tuple[
        dict[_SelectorState | None, _SelectorState],
        dict[_SelectorState, _SelectorState],
    ]

    def steps(self, context: AncestorContext) -> Iterator[_SelectorState]:
        for transitions, matched in zip(self.onward, context):
            smaller, larger = sorted((transitions, matched), key=len)
            yield from (transitions[state] for state in smaller if state in larger)


class Styles:
    """An index of a page's style sheet rules. Selectors with a common prefix share states."""

    def __init__(self, sheets: Iterable[Element]):
        self._compounds: dict[frozenset[str], _CompoundSelector] = {}
        self._by_trait: dict[str, list[_CompoundSelector]] = defaultdict(list)
        self._order = count()
        for sheet in sheets:
            if _matches_screen_media(sheet.attributes.get("media", "")):
                self._read(*sheet.children)

    def of(
        self, element: Element, context: AncestorContext
    ) -> tuple[dict[str, str], AncestorContext]:
        """Return an element's cascaded properties and the ancestor context for its children."""
        declarations = []
        if self._compounds:
            selectors = _get_simple_selectors(element)
            candidates = (
                compound
                for selector in selectors
                for compound in self._by_trait.get(selector, ())
            )
            matched = frozenset(
                s for c in candidates if c.traits <= selectors for s in c.steps(context)
            )
            declarations = [
                decl for state in matched for decl in state.declarations.values()
            ]
            ancestors = (
                context.ancestors
                if matched <= context.ancestors
                else context.ancestors | matched
            )
            context = AncestorContext(ancestors, matched)
        if "style" in element.attributes:
            declarations += self._declarations(
                _parse_declarations(element.attributes["style"]), _INLINE_SPECIFICITY
            )
        return {decl.name: decl.value for decl in sorted(declarations)}, context

    def _read(self, css: str) -> None:
        accepts_rules, selectors = [True], ""
        for text, brace in re.findall(r"([^{}]*+)([{}]|\Z)", _COMMENT.sub("", css)):
            if brace == "{":
                selectors = text.rpartition(";")[2] if accepts_rules[-1] else ""
                _, is_media, queries = selectors.lower().partition("@media")
                accepts_rules.append(bool(is_media) and _matches_screen_media(queries))
            else:
                properties = _parse_declarations(text)
                for selector in _SELECTOR.findall(selectors) if properties else ():
                    self._add(selector, properties)
                selectors = ""
                if len(accepts_rules) > 1:
                    accepts_rules.pop()

    def _add(self, selector: str, properties: list[tuple]) -> None:
        state, is_child, prefixes = None, False, []
        for part in selector.replace(">", " > ").split():
            if part != ">":
                tokens = _SIMPLE_SELECTOR.findall(part)
                if "".join(tokens) != part:
                    return
                normalized = (
                    t.lower() if t[0].isalpha() else re.sub("[\"']", "", t)
                    for t in tokens
                )
                state = (
                    self._compound(frozenset(normalized))
                    .onward[is_child]
                    .setdefault(state, _SelectorState())
                )
                prefixes += (token[0] for token in tokens)
            is_child = part == ">"
        if not state or is_child:
            return
        ids, classes, tags = (
            prefixes.count("#"),
            sum(map(prefixes.count, ".[")),
            map(str.isalpha, prefixes),
        )
        for decl in self._declarations(properties, (ids, classes, sum(tags))):
            state.declarations[decl.name] = max(
                decl, state.declarations.get(decl.name, decl)
            )

    def _compound(self, selectors: frozenset[str]) -> _CompoundSelector:
        """Get or create a compound selector, indexed under its least-used simple selector."""
        if selectors not in self._compounds:
            self._compounds[selectors] = _CompoundSelector(selectors, ({}, {}))
            buckets = (self._by_trait[selector] for selector in sorted(selectors))
            min(buckets, key=len).append(self._compounds[selectors])
        return self._compounds[selectors]

    def _declarations(
        self, properties: list[tuple], specificity: tuple
    ) -> list[_Declaration]:
        return [
            _Declaration(bool(important), specificity, next(self._order), name, value)
            for name, value, important in properties
        ]


def _matches_screen_media(queries: str) -> bool:
    """Whether one of some media queries holds. Of the features, only limits on width are known."""

    def matches_term(term: str) -> bool:
        if limit := _WIDTH_LIMIT.fullmatch(term):
            pixels = float(limit[2]) * (1 if limit[3] == "px" else _PIXELS_PER_EM)
            return (
                pixels <= _SCREEN_PIXELS
                if limit[1] == "min"
                else pixels >= _SCREEN_PIXELS
            )
        return term in ("", "all", "screen")

    def matches_query(query: str) -> bool:
        terms = query.removeprefix("only ").removeprefix("not ").split(" and ")
        return all(map(matches_term, terms)) != query.startswith("not ")

    return any(
        matches_query(" ".join(query.split())) for query in queries.lower().split(",")
    )


def _parse_declarations(text: str) -> list[tuple]:
    return _DECLARATION.findall(text.lower())


def _get_simple_selectors(element: Element) -> set[str]:
    """Return the simple selectors that match an element."""
    attributes = element.attributes
    selectors = {"*", element.tag, f"#{attributes.get('id', '')}"}
    selectors.update(f".{name}" for name in attributes.get("class", "").split())
    for name, value in attributes.items():
        selectors.update((f"[{name}]", f"[{name}={value}]"))
    return selectors
