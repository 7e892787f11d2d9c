"""Resolve the CSS properties that control whether and how an element's text is displayed.

Values come from the ``style`` attribute and the page's ``<style>`` elements, following the CSS
cascade: importance, then specificity, then source order. Only unconditional rules that select by
a single tag, class or ID are applied. If any other rule might make an element visible, stylesheet
rules that hide it are ignored, because dropping visible text is worse than keeping hidden text.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from lousa.llm.html_tree import Element

_HIDDEN_STYLES = {
    ("display", "none"),
    ("visibility", "hidden"),
    ("visibility", "collapse"),
}
_SPECIFICITY = {".": 1, "#": 2}
_INLINE_SPECIFICITY = 3

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)(\s*+!\s*+important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_NAME = re.compile(r"[.#]?[\w-]++")
_CONDITION = re.compile(r"\[[^\]]*+\]?|\([^)]*+\)?|:++[\w-]*+")
_COMBINATOR = re.compile(r"[\s>+~]")


class _Declaration(NamedTuple):
    """A CSS declaration. For a given property, the one that compares greater takes precedence."""

    is_important: bool
    specificity: int
    order: tuple[int, int]
    name: str
    value: str


class Styles:
    """A page's CSS rules, indexed by selector so lookup cost is independent of the rule count."""

    def __init__(self, root: Element):
        self._winners: dict[str, dict[str, _Declaration]] = defaultdict(dict)
        self._maybe_shown: set[str] = set()
        rules = (
            rule
            for stylesheet in _find_stylesheets(root)
            for rule in _parse_rules(stylesheet)
        )
        for rule_index, (selectors, block, is_conditional) in enumerate(rules):
            if declarations := _parse_declarations(block, 0, rule_index):
                for selector in selectors.split(","):
                    self._add(selector.strip(), declarations, is_conditional)

    def of(self, element: Element) -> dict[str, str]:
        """Return the ``display``, ``visibility`` and ``white-space`` values declared for an element."""
        tag, attributes, _ = element
        declarations = []
        if self._winners:
            class_selectors = (
                f".{name}" for name in attributes.get("class", "").split()
            )
            selectors = ["*", tag, f"#{attributes.get('id', '')}", *class_selectors]
            declarations = [
                decl
                for selector in selectors
                for decl in self._winners.get(selector, {}).values()
            ]
            if not self._maybe_shown.isdisjoint(selectors):
                declarations = [
                    decl
                    for decl in declarations
                    if (decl.name, decl.value) not in _HIDDEN_STYLES
                ]
        if "style" in attributes:
            declarations += _parse_declarations(
                attributes["style"], _INLINE_SPECIFICITY, 0
            )
        return {decl.name: decl.value for decl in sorted(declarations)}

    def _add(
        self, selector: str, declarations: list[_Declaration], is_conditional: bool
    ) -> None:
        if is_conditional or not _NAME.fullmatch(selector):
            if any(
                (decl.name, decl.value) not in _HIDDEN_STYLES
                for decl in declarations
                if decl.name != "white-space"
            ):
                self._maybe_shown.add(_key_selector(selector))
            return
        cascaded = self._winners[_key_selector(selector)]
        for decl in declarations:
            candidate = decl._replace(specificity=_SPECIFICITY.get(selector[0], 0))
            cascaded[decl.name] = max(candidate, cascaded.get(decl.name, candidate))


def _find_stylesheets(root: Element) -> Iterator[Element]:
    """Yield ``style`` elements in document order, skipping those inside templates."""
    stack = [root]
    while stack:
        element = stack.pop()
        if element.tag == "style":
            yield element
        elif element.tag != "template":
            stack += [
                child
                for child in reversed(element.children)
                if not isinstance(child, str)
            ]


def _parse_rules(stylesheet: Element) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its declaration block and whether it is conditional."""
    is_for_other_media = stylesheet.attributes.get("media", "").lower() not in (
        "",
        "all",
        "screen",
    )
    selector_stack = []
    for text, brace in _UP_TO_BRACE.findall(
        _COMMENT.sub(" ", "".join(stylesheet.children))
    ):
        if brace == "{":
            selector_stack.append(text.rpartition(";")[2])
        elif selector_stack:
            yield selector_stack.pop(), text, is_for_other_media or bool(selector_stack)


def _parse_declarations(
    block: str, specificity: int, rule_index: int
) -> list[_Declaration]:
    """Return the highest-precedence declaration for each property in a block."""
    declarations = (
        _Declaration(bool(important), specificity, (rule_index, position), name, value)
        for position, (name, value, important) in enumerate(
            _DECLARATION.findall(block.lower())
        )
    )
    return list({decl.name: decl for decl in sorted(declarations)}.values())


def _key_selector(selector: str) -> str:
    """Return a tag, class or ID shared by all elements matching ``selector``, or ``*`` if none."""
    names = _NAME.findall(_COMBINATOR.split(_CONDITION.sub("", selector))[-1])
    if not names:
        return "*"
    return names[-1] if names[-1][0] in _SPECIFICITY else names[-1].lower()
