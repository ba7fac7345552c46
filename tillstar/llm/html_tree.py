"""Parse real-world HTML into a tree, inferring omitted start and end tags as browsers do."""

import re
from collections.abc import Collection, Iterator
from html import unescape
from typing import NamedTuple

# As in browsers, elements nested deeper than this become siblings, which prevents stack overflows.
MAX_DEPTH = 150

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
BLOCKS = (HEADINGS | LISTS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main nav p pre search section summary table xmp".split()
)
PREFORMATTED = frozenset("listing pre textarea xmp".split())
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_FORMATTING = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_FOREIGN = frozenset("math svg".split())
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "table", "tr"}
_TABLE_SCOPE = frozenset("table template".split())
_SCOPE = _TABLE_SCOPE | CELLS | {"button", "caption", "object"}
_INLINE_SCOPE = _SCOPE | BLOCKS

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _INLINE_SCOPE),
    "li": ({"li"}, _SCOPE | LISTS),
    "option": ({"option"}, _SCOPE | {"select"}),
    "optgroup": ({"optgroup", "option"}, _SCOPE | {"select"}),
    "tr": (CELLS | {"caption", "colgroup", "tr"}, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS, (_TABLE_PARTS - {"table"}, _TABLE_SCOPE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _INLINE_SCOPE)),
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_DECIMAL_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


class Element(NamedTuple):
    """An HTML element. ``children`` holds child elements and text nodes."""

    tag: str
    attributes: dict[str, str]
    children: list


def build_tree(html: str) -> Element:
    """Parse any string into an element tree, ignoring comments, declarations and unmatched end tags."""
    stack = [Element("", {}, [])]
    for text, tag, is_end_tag, raw_attributes in _tokenize(
        html.replace("\r\n", "\n").replace("\0", "").removeprefix("\ufeff")
    ):
        if text:
            stack[-1].children.append(text)
        # Head content is already non-rendered, and anything after the body is treated as part of it.
        if not tag or tag == "head" or (is_end_tag and tag in ("body", "html")):
            continue
        if is_end_tag and tag != "br":
            _handle_end_tag(stack, tag)
        else:
            _handle_start_tag(stack, tag, raw_attributes)
    return stack[0]


def _tokenize(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(text, tag, is_end_tag, raw_attributes)`` tuples, where ``text`` precedes the tag."""
    position = 0
    while match := _MARKUP.search(html, position):
        end_slash, tag, raw_attributes = match.groups("")
        tag = tag.lower()
        yield _decode_char_refs(html[position : match.start()]), tag, bool(
            end_slash
        ), raw_attributes
        position = match.end()
        if tag in PREFORMATTED and not end_slash and html.startswith("\n", position):
            position += 1
        if tag in _RAW_TEXT and not end_slash and not raw_attributes.endswith("/"):
            end = _RAW_TEXT_END[tag].search(html, position).start()
            yield (
                _decode_char_refs(html[position:end])
                if tag == "textarea"
                else html[position:end]
            ), "", False, ""
            position = end
    yield _decode_char_refs(html[position:]), "", False, ""


def _decode_char_refs(text: str) -> str:
    """Decode HTML character references, truncating decimal references to eight digits.

    Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
    """
    return unescape(_DECIMAL_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _handle_start_tag(stack: list[Element], tag: str, raw_attributes: str = "") -> None:
    if tag in _IMPLIED_END_TAGS:
        while _close_element(stack, *_IMPLIED_END_TAGS[tag]):
            pass
    if tag in BLOCKS:
        _close_element(stack, ("p",), _SCOPE)
    if tag in CELLS and (stack[-1].tag == "table" or stack[-1].tag in ROW_GROUPS):
        _handle_start_tag(stack, "tr")
    attributes = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
    }
    element = Element(tag, attributes, [])
    del stack[MAX_DEPTH:]
    stack[-1].children.append(element)
    stack.append(element)
    is_self_closing = raw_attributes.endswith("/") and (
        tag in _RAW_TEXT or any(node.tag in _FOREIGN for node in stack)
    )
    if tag in _VOID or is_self_closing:
        stack.pop()


def _handle_end_tag(stack: list[Element], tag: str) -> None:
    scope_tags = (
        _TABLE_SCOPE
        if tag in _TABLE_PARTS
        else _SCOPE | LISTS if tag == "li" else _SCOPE
    )
    tags_to_close = HEADINGS if tag in HEADINGS else (tag,)
    keep_open = BLOCKS if tag in _FORMATTING else ()
    if (
        not _close_element(
            stack, tags_to_close, () if tag == "template" else scope_tags, keep_open
        )
        and tag == "p"
    ):
        stack[-1].children.append(Element("p", {}, []))


def _close_element(
    stack: list[Element],
    tags: Collection[str],
    scope_tags: Collection[str],
    keep_open: Collection[str] = (),
) -> bool:
    """Close the innermost open element in ``tags`` and its descendants, except those in ``keep_open``.

    The search stops at the first element in ``scope_tags``. Return whether an element was closed.
    """
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            stack[depth:] = [
                descendant
                for descendant in stack[depth + 1 :]
                if descendant.tag in keep_open
            ]
            return True
        if stack[depth].tag in scope_tags:
            break
    return False
