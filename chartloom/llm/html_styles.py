"""The subset of the CSS cascade that determines text visibility and flow on a wide screen.

Supports type, class, id and attribute selectors with descendant and child combinators. Rules with
any other selector, such as ``a:hover``, are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from chartloom.llm.html_tree import Element

# Root of the selector trie. All selectors start here, and no element matches it.
_ROOT_NODE = 0

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)[^;!]*+(!\s*+important)?"
)
_WIDE_SCREEN_QUERY = re.compile(r"(?:\s|only|screen|all|and|\(\s*+min-width[^)]*+\))*+")
_SIMPLE_SELECTOR = r"""[.#]?[\w-]++|\*|\[[\w-]++(?:=(?:[\w-]++|"[^"]*+"|'[^']*+'))?\]"""
_SELECTOR_STEP = re.compile(rf"(>?)\s*+((?:{_SIMPLE_SELECTOR})++)\s*+")
_SELECTOR = re.compile(rf"(?!>)(?:{_SELECTOR_STEP.pattern})++")


class _SelectorStep(NamedTuple):
    """A compound selector. ``marks`` holds its simple selectors; ``is_child`` means it follows ``>``."""

    is_child: bool
    marks: frozenset[str]


class _Declaration(NamedTuple):
    """A CSS declaration. For a given property, the one that sorts last takes precedence."""

    is_important: bool
    is_inline: bool
    specificity: tuple[int, ...]
    place: tuple[int, int]
    name: str
    value: str


class StyleResolver:
    """Applies the rules in a page's ``style`` elements during a depth-first traversal.

    Selectors are stored in a trie so they share common prefixes. Each step is indexed by one of its
    simple selectors, so an element is only tested against pending steps that could match it.
    """

    def __init__(self, stylesheets: Iterable[Element]):
        self._nodes: dict[tuple[int, _SelectorStep], int] = {}
        self._declared: dict[int, dict[str, _Declaration]] = defaultdict(dict)
        # Trie transitions: (simple selector, is_child) -> source node -> [(required selectors, target)].
        self._steps: dict[
            tuple[str, bool], dict[int, list[tuple[frozenset[str], int]]]
        ] = {}
        self._indexed: Counter[str] = Counter()
        # Stack of the nodes matched by each open element, and a reference count per node.
        self._reached: list[dict[int, None]] = [{}]
        self._pending = Counter([_ROOT_NODE])
        screen_sheets = (
            sheet
            for sheet in stylesheets
            if _matches_screen_media(sheet.attributes.get("media", ""))
        )
        rules = (
            rule
            for sheet in screen_sheets
            for rule in _iter_css_rules("".join(sheet.children))
        )
        for rule_idx, (selectors, body) in enumerate(rules):
            declarations = _resolve_cascade(
                _parse_declarations(body, rule_idx)
            ).values()
            for selector in selectors.split(",") if declarations else ():
                self._add(_steps(selector.strip()), declarations)

    def __bool__(self) -> bool:
        return bool(self._nodes)

    def enter(self, element: Element) -> dict[str, str]:
        """Enter a child of the innermost open element and return its declared properties."""
        selectors, matched = _element_selectors(element), {}
        for is_child, sources in ((False, self._pending), (True, self._reached[-1])):
            for transitions in filter(
                None, (self._steps.get((selector, is_child)) for selector in selectors)
            ):
                for source in transitions.keys() & sources.keys():
                    matched |= {
                        node: None
                        for required, node in transitions[source]
                        if required <= selectors
                    }
        self._reached.append(matched)
        self._pending.update(matched.keys())

        declarations = _parse_declarations(element.attributes.get("style", ""))
        declarations += (
            decl for node in matched for decl in self._declared[node].values()
        )
        style = {"display": "none"} if "hidden" in element.attributes else {}
        return style | {
            name: decl.value for name, decl in _resolve_cascade(declarations).items()
        }

    def leave(self) -> None:
        for node in self._reached.pop():
            self._pending[node] -= 1
            if not self._pending[node]:
                del self._pending[node]

    def _add(
        self, steps: list[_SelectorStep], declarations: Iterable[_Declaration]
    ) -> None:
        node = _ROOT_NODE
        specificity = _specificity(steps)
        for step in steps:
            if (node, step) not in self._nodes:
                self._nodes[node, step] = len(self._nodes) + 1
                index_key = min(sorted(step.marks), key=self._indexed.__getitem__)
                self._indexed[index_key] += 1
                transitions = self._steps.setdefault(
                    (index_key, step.is_child), defaultdict(list)
                )
                transitions[node].append((step.marks, self._nodes[node, step]))
            node = self._nodes[node, step]
        with_specificity = (
            decl._replace(specificity=specificity) for decl in declarations
        )
        self._declared[node] = _resolve_cascade(
            [*self._declared[node].values(), *with_specificity]
        )


def _resolve_cascade(declarations: Iterable[_Declaration]) -> dict[str, _Declaration]:
    return {decl.name: decl for decl in sorted(declarations)}


def _iter_css_rules(css: str) -> Iterator[tuple[str, str]]:
    """Yield (selectors, body) for rules at the top level or nested only in matching ``@media``."""
    applies_stack = [True]
    for chunk in _COMMENT.sub("", css).split("}"):
        *raw_preludes, body = chunk.split("{")
        preludes = [prelude.rpartition(";")[2].strip() for prelude in raw_preludes]
        for prelude in preludes[:-1]:
            _, is_media, queries = prelude.lower().partition("@media")
            applies_stack.append(
                applies_stack[-1] and bool(is_media) and _matches_screen_media(queries)
            )
        if preludes and applies_stack[-1]:
            yield preludes[-1], body
        elif not preludes and len(applies_stack) > 1:
            applies_stack.pop()


def _matches_screen_media(queries: str) -> bool:
    return any(map(_WIDE_SCREEN_QUERY.fullmatch, queries.lower().split(",")))


def _parse_declarations(source: str, rule_idx: int | None = None) -> list[_Declaration]:
    """Parse the declarations of a stylesheet rule, or of an inline style if ``rule_idx`` is None."""
    return [
        _Declaration(
            bool(important),
            rule_idx is None,
            (),
            (rule_idx or 0, position),
            name,
            value,
        )
        for position, (name, value, important) in enumerate(
            _DECLARATION.findall(source.lower())
        )
    ]


def _steps(selector: str) -> list[_SelectorStep]:
    """Parse a selector into steps, outermost first. Return an empty list if it is unsupported."""
    if not _SELECTOR.fullmatch(selector):
        return []
    return [
        _SelectorStep(
            bool(combinator),
            frozenset(
                map(_normalize_simple_selector, re.findall(_SIMPLE_SELECTOR, compound))
            ),
        )
        for combinator, compound in _SELECTOR_STEP.findall(selector)
    ]


def _normalize_simple_selector(written: str) -> str:
    """Normalize to the ``_element_selectors`` format. Tag and attribute names are case-insensitive."""
    if written[0] in ".#":
        return written
    name, has_value, value = written.partition("=")
    unquoted = value[:-1].strip("\"'")
    return f"{name.lower()}={unquoted}]" if has_value else name.lower()


def _element_selectors(element: Element) -> set[str]:
    """Return all simple selectors that match the element."""
    attributes = element.attributes
    selectors = {"*", element.tag, f"#{attributes.get('id', '')}"}
    selectors.update(f".{name}" for name in attributes.get("class", "").split())
    for name, value in attributes.items():
        selectors.update((f"[{name}]", f"[{name}={value}]"))
    return selectors


def _specificity(steps: list[_SelectorStep]) -> tuple[int, ...]:
    """Return the CSS specificity as counts of (ids, classes and attributes, tags)."""
    prefixes = [selector[0] for step in steps for selector in step.marks - {"*"}]
    n_ids, n_classes = prefixes.count("#"), prefixes.count(".") + prefixes.count("[")
    return n_ids, n_classes, len(prefixes) - n_ids - n_classes
