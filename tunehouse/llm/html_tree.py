"""Parse HTML into a tree of visible elements, inferring any omitted optional tags."""

import re
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise

from tunehouse.llm.html_style import HIDDEN_VALUES, Matches, parse_stylesheets

# Elements nested beyond this depth become siblings, as in browsers. Their text is preserved.
MAX_DEPTH = 120

# Element categories from the HTML standard.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp""".split()
)
CELLS = frozenset(("td", "th"))
ROW_GROUPS = frozenset(("thead", "tbody", "tfoot"))
TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption", "colgroup"}
_RAW_TEXT = "iframe noembed noframes noscript script style textarea title xmp".split()
_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
_INPUTS_SHOWING_VALUE = frozenset(
    "button email number reset search submit tel text url".split()
)
_SCOPE = CELLS | {"caption", "table", "template", "button", "object"}
_TABLE_SCOPE = frozenset(("table", "template"))
_STRUCTURE = BLOCKS | TABLE_PARTS | _SCOPE

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE | {"ul", "ol", "menu", "dir"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rt", "rp"), ({"rt", "rp"}, _STRUCTURE | {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _STRUCTURE)),
    "a": ({"a"}, _STRUCTURE),
    "option": ({"option"}, _STRUCTURE | {"select"}),
    "optgroup": ({"optgroup", "option"}, _STRUCTURE | {"select"}),
}
# Table tag -> (allowed ancestors, implied parent to insert if it is missing).
_TABLE_PARENTS = {
    **dict.fromkeys(CELLS, (ROW_GROUPS | {"tr", "table"}, "tr")),
    "tr": (ROW_GROUPS | {"table"}, None),
    **dict.fromkeys(ROW_GROUPS | {"caption", "colgroup"}, ({"table"}, None)),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_AFFECTS_LAYOUT = re.compile(
    "hidden|style|open|span|start|value|align|type|reversed", re.IGNORECASE
)
_END_OF_RAW_TEXT = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _RAW_TEXT
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

_Token = tuple[str, bool, str, str]


@dataclass(slots=True)
class Element:
    """An HTML element with the attributes and style properties that affect layout."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    matches: Matches = Matches()
    shows_text: bool = True
    children: list["Element | str"] = field(default_factory=list)


def build_tree(html: str) -> Element:
    """Build the tree of visible elements in a page's body. Accepts any string, including malformed HTML."""
    tokens = list(_tokenize(html))
    stack = [_build_root(tokens)]
    for text, is_end, tag, raw_attrs in tokens:
        if text and stack[-1].shows_text:
            stack[-1].children.append(text)
        # <head> contains only non-rendered elements, so its end tag, which may be omitted, has no effect.
        if tag in ("", "html", "head", "body"):
            continue
        if not is_end or tag == "br":
            _open(stack, tag, raw_attrs)
        elif stack[-1].tag == tag:
            stack.pop()
        else:
            _close_element(stack, tag)
    return stack[0]


def _build_root(tokens: list[_Token]) -> Element:
    """Build the root element. It is always visible, since pages only hide it until their scripts have run."""
    matches = parse_stylesheets(_extract_stylesheets(tokens))
    for name in ("html", "body") if matches.inherited else ():
        raw_attrs = next(
            (attrs for _, is_end, tag, attrs in tokens if tag == name and not is_end),
            "",
        )
        matches = matches.of_child(name, _parse_attributes(raw_attrs))
    return Element("body", matches=matches)


def _extract_stylesheets(tokens: Iterable[_Token]) -> Iterator[tuple[str, str]]:
    """Yield (media, CSS text) for each stylesheet outside a template. Stylesheets also apply to earlier elements."""
    template_depth = 0
    for (_, is_end, tag, raw_attrs), next_token in pairwise(tokens):
        if tag == "template":
            template_depth = (
                max(template_depth - 1, 0) if is_end else template_depth + 1
            )
        elif tag == "style" and not is_end and not template_depth:
            yield _parse_attributes(raw_attrs).get("media", ""), next_token[0]


def _tokenize(html: str) -> Iterator[_Token]:
    """Yield (preceding text, is end tag, tag name, raw attributes) for each tag. Comments have an empty tag name."""
    pos, raw_text = 0, ""
    while match := _MARKUP.search(html, pos):
        slash, tag, raw_attrs = match.groups("")
        tag = tag.lower()
        yield raw_text or _decode_entities(html[pos : match.start()]), bool(
            slash
        ), tag, raw_attrs
        pos, raw_text = match.end(), ""
        if not slash and tag in _END_OF_RAW_TEXT:
            end_match = _END_OF_RAW_TEXT[tag].search(html, pos)
            raw_text = html[pos : end_match.start() if end_match else None]
            pos = pos + len(raw_text)
            raw_text = _decode_entities(raw_text) if tag == "textarea" else raw_text
    yield raw_text or _decode_entities(html[pos:]), False, "", ""


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def _open(stack: list[Element], tag: str, raw_attrs: str) -> None:
    if tag in BLOCKS:
        del stack[_find_open_element(stack, {"p"}, _SCOPE) :]
    if tag in _IMPLIED_END_TAGS:
        del stack[_find_open_element(stack, *_IMPLIED_END_TAGS[tag]) :]
    elif tag in _TABLE_PARENTS:
        parent_tags, implied_parent = _TABLE_PARENTS[tag]
        if (
            parent_index := _find_open_element(stack, parent_tags, _TABLE_SCOPE)
        ) == len(stack):
            stack[-1].children.append(" ")
            return
        del stack[parent_index + 1 :]
        if implied_parent and stack[-1].tag != implied_parent:
            _open(stack, implied_parent, "")
    del stack[MAX_DEPTH:]

    element = _create_element(tag, raw_attrs, stack[-1])
    if _is_displayed(element):
        stack[-1].children.append(element)
    if tag not in VOID and not (
        raw_attrs.endswith("/") and _is_foreign([*stack, element])
    ):
        stack.append(element)


def _create_element(tag: str, raw_attrs: str, parent: Element) -> Element:
    if not parent.matches.inherited and not (
        raw_attrs and _AFFECTS_LAYOUT.search(raw_attrs)
    ):
        return Element(tag, shows_text=parent.shows_text)
    attributes = _parse_attributes(raw_attrs)
    matches = parent.matches.of_child(tag, attributes)
    style = matches.style(attributes.get("style", ""))
    visibility = style.get("visibility")
    shows_text = (
        visibility == "visible" or parent.shows_text and visibility not in HIDDEN_VALUES
    )
    element = Element(tag, attributes, style, matches, shows_text)
    if (
        tag == "input"
        and shows_text
        and attributes.get("type", "text").lower() in _INPUTS_SHOWING_VALUE
    ):
        element.children.append(f" {_decode_entities(attributes.get('value', ''))} ")
    return element


def _close_element(stack: list[Element], tag: str) -> None:
    if tag in TABLE_PARTS or tag == "table":
        boundary_tags = _TABLE_SCOPE
    else:
        boundary_tags = (
            frozenset()
            if tag in _NON_RENDERED_TAGS
            else _SCOPE if tag in _STRUCTURE else _STRUCTURE
        )
    index = _find_open_element(
        stack, HEADINGS if tag in HEADINGS else {tag}, boundary_tags
    )
    if tag == "p" and index == len(stack):
        stack[-1].children.append(Element("p"))
    del stack[index:]


def _find_open_element(
    stack: list[Element], tags: Set[str], boundary_tags: Set[str]
) -> int:
    """Return the index of the innermost open element in ``tags``, or ``len(stack)`` if none is in scope."""
    for index in range(len(stack) - 1, 0, -1):
        if stack[index].tag in tags:
            return index
        if stack[index].tag in boundary_tags:
            break
    return len(stack)


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name, keeping the first occurrence of any duplicate."""
    return {
        name.lower(): "".join(values).strip()
        for name, *values in reversed(_ATTRIBUTE.findall(raw_attrs))
    }


def _is_displayed(element: Element) -> bool:
    if element.tag in _NON_RENDERED_TAGS:
        return False
    if "display" in element.style:
        return element.style["display"] != "none"
    return "hidden" not in element.attributes and (
        element.tag != "dialog" or "open" in element.attributes
    )


def _is_foreign(elements: list[Element]) -> bool:
    return any(element.tag in ("svg", "math") for element in elements)
