"""Resolve element styles from inline ``style`` attributes and a page's embedded style sheets.

A rule applies if its selector uses only a tag, classes and an id. Other rules are conditional on media queries,
pointer state or DOM context. A conditional rule never hides content, but anything it might show stays visible.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from operator import attrgetter
from typing import NamedTuple

from tillstar.llm.html_tree import Element

Style = dict[str, str]

# CSS values that hide an element, by property.
HIDDEN_STYLE_VALUES = {"display": ("none",), "visibility": ("hidden", "collapse")}
_AFFECTS_TEXT = re.compile("display|visibility|white-space|text-align", re.IGNORECASE)
_DECLARATION = re.compile(r"(?:^|;)\s*([\w-]+)\s*:\s*([\w-]+)\s*(!\s*important)?")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*)([{}]|\Z)")
_ARGUMENTS = re.compile(r"\([^()]*\)|\[[^\[\]]*\]")
_COMPOUND_SELECTOR = re.compile(r"(\*|[\w-]*)((?:[.#][\w-]+)*)")
_PSEUDO_ELEMENT = re.compile("::|:before|:after", re.IGNORECASE)
_UNCONDITIONAL_MEDIA_QUERY = re.compile(r"\s*@media\s+(?:all|screen)\s*", re.IGNORECASE)


class _Rule(NamedTuple):
    """A CSS rule. ``marks`` are the simple selectors an element must match: tag or ``*``, ``.class`` and ``#id``."""

    marks: tuple[str, ...]
    precedence: tuple[int, ...]
    is_certain: bool
    block: str


def parse_declarations(block: str) -> Style:
    """Map each property to the first word of its value. ``!important`` takes precedence, then the last declaration."""
    declarations = sorted(
        _DECLARATION.findall(block.lower()),
        key=lambda declaration: bool(declaration[2]),
    )
    return {name: value for name, value, _ in declarations}


def apply_style_sheets(root: Element) -> None:
    """Prepend the matching style sheet declarations to each element's ``style`` attribute.

    Style sheets cannot hide ``html`` or ``body``, since pages only do that until a script has run.
    """
    elements = list(_iter_elements(root))
    rules_by_selector = defaultdict(list)
    for rule in _parse_rules(element for element in elements if element.tag == "style"):
        rules_by_selector[rule.marks[-1]].append(rule)
    if not rules_by_selector:
        return

    @cache
    def resolve_style(tag: str, classes: str, element_id: str) -> str:
        selectors = {
            "*",
            tag,
            f"#{element_id}",
            *(f".{class_name}" for class_name in classes.split()),
        }
        matching_rules = [
            rule
            for selector in selectors
            for rule in rules_by_selector.get(selector, ())
            if selectors.issuperset(rule.marks)
        ]
        return _cascade(
            sorted(matching_rules, key=attrgetter("precedence")),
            may_hide=tag not in ("body", "html"),
        )

    for tag, attributes, _ in elements:
        if block := resolve_style(
            tag, attributes.get("class", ""), attributes.get("id", "")
        ):
            attributes["style"] = f"{block};{attributes.get('style', '')}"


def _iter_elements(parent: Element) -> Iterator[Element]:
    for child in parent.children:
        if not isinstance(child, str) and child.tag != "template":
            yield child
            yield from _iter_elements(child)


def _parse_blocks(sheet: Element) -> Iterator[tuple[str, str, bool]]:
    """Yield (selectors, declarations, is_unconditional) for each block that affects text rendering."""
    preludes = [f"@media {sheet.attributes.get('media') or 'all'}"]
    source = "".join(child for child in sheet.children if isinstance(child, str))
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", source)):
        if brace == "{":
            preludes.append(text.rpartition(";")[2].strip())
        elif (
            len(preludes) > 1
            and not (selectors := preludes.pop()).startswith("@")
            and _AFFECTS_TEXT.search(text)
        ):
            yield selectors, text, all(
                map(_UNCONDITIONAL_MEDIA_QUERY.fullmatch, preludes)
            )


def _parse_rules(sheets: Iterable[Element]) -> Iterator[_Rule]:
    for order, (selectors, block, is_unconditional) in enumerate(
        block for sheet in sheets for block in _parse_blocks(sheet)
    ):
        for selector in map(str.strip, _ARGUMENTS.sub("[]", selectors).split(",")):
            subject = _COMPOUND_SELECTOR.match(re.split(r"[\s>+~]", selector)[-1])
            if selector and not _PSEUDO_ELEMENT.search(selector):
                tag = subject[1].lower() or "*"
                qualifiers = subject[2]
                simple_selectors = (tag, *re.findall(r"[.#][\w-]+", qualifiers))
                precedence = (
                    qualifiers.count("#"),
                    qualifiers.count("."),
                    tag != "*",
                    order,
                )
                yield _Rule(
                    simple_selectors,
                    precedence,
                    is_unconditional and subject[0] == selector,
                    block,
                )


def _cascade(rules: list[_Rule], may_hide: bool) -> str:
    """Merge the unconditional declarations, dropping those that hide content a conditional rule might show."""
    conditional = [
        pair
        for rule in rules
        if not rule.is_certain
        for pair in parse_declarations(rule.block).items()
    ]
    forced_visible = (
        {
            name
            for name, value in conditional
            if value not in HIDDEN_STYLE_VALUES.get(name, ())
        }
        if may_hide
        else HIDDEN_STYLE_VALUES
    )
    unconditional = _DECLARATION.findall(
        ";".join(rule.block for rule in rules if rule.is_certain).lower()
    )
    return ";".join(
        f"{name}:{value}{importance}"
        for name, value, importance in unconditional
        if not (name in forced_visible and value in HIDDEN_STYLE_VALUES.get(name, ()))
    )
