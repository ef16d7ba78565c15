"""Resolve text visibility and layout properties from a page's embedded style sheets and inline styles.

Tag, class, ID and attribute selectors are matched exactly, including on ancestors. A rule that depends
on anything else, such as siblings or viewport width, is uncertain (``doubtful``). It can reveal content
hidden by another rule but never hides any, so approximate matching cannot drop visible text.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

HIDDEN_VALUES = ("none", "hidden", "collapse")

_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align|list-style)(?:-type)?\s*+:([^;!}]*+)(!\s*important)?",
    re.IGNORECASE,
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE = re.compile(r"""((?:[^{}"']++|"[^"\n]*+"?|'[^'\n]*+'?)*+)([{}]|\Z)""")
_SELECTOR_PART = re.compile(
    r"""\s*+(?P<combinator>[>+~,])\s*+ | (?P<space>\s++) | (?P<name>[.\#]?(?:[\w-]|\\.)++|\*)
      | \[\s*+(?P<attribute>[\w-]++)\s*+(?:=\s*+["']?(?P<value>[^\]"']*+)["']?\s*+)?\]
      | \[[^\]]*+\]? | :++[\w-]*+(?:\((?:[^()]++|\([^()]*+\)?)*+\)?)? | .""",
    re.VERBOSE,
)
# Pseudo-elements, and pseudo-classes that require user interaction.
_DYNAMIC_OR_PSEUDO_ELEMENT = re.compile(
    r"::|:(?:before|after|first-l|hover|focus|active|target|visited)", re.IGNORECASE
)
_ALL_SCREENS_MEDIA = re.compile(
    r"@media\s*+(?:only\s++)?(?:all|screen|)", re.IGNORECASE
)
_NON_SCREEN_AT_RULE = re.compile(
    r"@media\s++(?:only\s++)?(?:print|speech)[^,]*+|@[\w-]*keyframes.*", re.IGNORECASE
)
_INLINE_SPECIFICITY = (1, 0, 0, 0)


class _Declaration(NamedTuple):
    """A CSS declaration. Sorts in cascade order, with the highest precedence last."""

    important: bool
    specificity: tuple[int, ...]
    place: int
    name: str
    value: str
    doubtful: bool


class _SelectorTrieNode:
    """A selector prefix, with its child nodes and the declarations of the selectors that end here."""

    def __init__(self):
        self.steps: dict[tuple[str, str], dict[frozenset[str], _SelectorTrieNode]] = (
            defaultdict(dict)
        )
        self.declarations: dict[tuple, _Declaration] = {}


class Matches(NamedTuple):
    """Selector prefixes matched by an element (``own``), and by the element or any ancestor (``inherited``)."""

    own: frozenset[_SelectorTrieNode] = frozenset()
    inherited: frozenset[_SelectorTrieNode] = frozenset()

    def of_child(self, tag: str, attributes: Mapping[str, str]) -> "Matches":
        """Return the matches for a child element, checking only selectors whose prefix has already matched."""
        simple_selectors = {"*", tag, f"#{attributes.get('id', '')}"}
        simple_selectors.update(
            f".{name}" for name in attributes.get("class", "").split()
        )
        simple_selectors.update(
            selector
            for name, value in attributes.items()
            for selector in (f"[{name}]", f"[{name}={value}]")
        )
        matched_nodes = frozenset(
            next_node
            for combinator, nodes in ((">", self.own), (" ", self.inherited))
            for node in nodes
            for selector in simple_selectors
            for required, next_node in node.steps.get(
                (combinator, selector), {}
            ).items()
            if required <= simple_selectors
        )
        return Matches(
            matched_nodes,
            self.inherited.union(node for node in matched_nodes if node.steps),
        )

    def style(self, inline_style: str) -> dict[str, str]:
        """Resolve the element's layout properties from its matched rules and ``style`` attribute."""
        declarations = [
            declaration
            for node in self.own
            for declaration in node.declarations.values()
        ]
        style: dict[str, str] = {}
        for *_, name, value, is_uncertain in sorted(
            [
                *declarations,
                *_parse_declarations(inline_style, _INLINE_SPECIFICITY, 0, False),
            ]
        ):
            if not is_uncertain or style.get(name) in HIDDEN_VALUES:
                style[name] = value
        return style


def parse_stylesheets(sheets: Iterable[tuple[str, str]]) -> Matches:
    """Parse (media, CSS text) pairs into the initial match state, which acts as the root element's parent."""
    root, source_offset = _SelectorTrieNode(), 0
    for selectors, block, is_conditional in (
        rule for sheet in sheets for rule in _parse_rules(*sheet)
    ):
        for steps, specificity, is_uncertain in _parse_selector_list(selectors):
            node = root
            for combinator, simple_selectors in steps:
                node = node.steps[
                    combinator, min(simple_selectors, default="*")
                ].setdefault(frozenset(simple_selectors), _SelectorTrieNode())
            for declaration in _parse_declarations(
                block, specificity, source_offset, is_conditional or is_uncertain
            ):
                if not (declaration.doubtful and declaration.value in HIDDEN_VALUES):
                    node.declarations[
                        declaration.name,
                        declaration.important,
                        specificity,
                        declaration.doubtful,
                    ] = declaration
        source_offset += len(block)
    return Matches(inherited=frozenset([root] if root.steps else []))


def _parse_declarations(
    block: str, specificity: tuple[int, ...], source_offset: int, is_uncertain: bool
) -> Iterator[_Declaration]:
    for match in _DECLARATION.finditer(block):
        name, value, important = (part.strip().lower() for part in match.groups(""))
        yield _Declaration(
            bool(important),
            specificity,
            source_offset + match.start(),
            name,
            value,
            is_uncertain,
        )


def _parse_rules(media: str, sheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each layout rule's selectors, its declaration block, and whether it is conditional (e.g. on a media query)."""
    if not _DECLARATION.search(sheet):
        return
    preludes = [f"@media {media}".strip()]
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", sheet)):
        if brace == "{":
            preludes.append(text.rpartition(";")[2].strip())
        elif len(preludes) > 1:
            selectors = preludes.pop()
            if _DECLARATION.search(text) and not any(
                map(_NON_SCREEN_AT_RULE.fullmatch, preludes[:2])
            ):
                yield selectors, text, len(preludes) > 2 or not all(
                    map(_ALL_SCREENS_MEDIA.fullmatch, preludes)
                )


def _parse_selector_list(
    selector_list: str,
) -> Iterator[tuple[list[tuple[str, set[str]]], tuple[int, ...], bool]]:
    """Yield (steps, specificity, is_uncertain) for each selector without pseudo-elements or dynamic pseudo-classes."""
    selectors: list[list[re.Match]] = [[]]
    for token in _SELECTOR_PART.finditer(selector_list):
        if token["combinator"] == ",":
            selectors.append([])
        else:
            selectors[-1].append(token)
    return (
        _parse_selector(tokens)
        for tokens in selectors
        if tokens
        and not any(_DYNAMIC_OR_PSEUDO_ELEMENT.match(token[0]) for token in tokens)
    )


def _parse_selector(
    tokens: Iterable[re.Match],
) -> tuple[list[tuple[str, set[str]]], tuple[int, ...], bool]:
    steps = [(" ", set())]
    token_kinds = ""
    is_uncertain = False
    for token in tokens:
        if token["combinator"] in ("+", "~"):
            steps[-1][1].clear()
            is_uncertain = True
        elif token["combinator"] or token["space"]:
            steps.append((token["combinator"] or " ", set()))
        elif token[0] != "*":
            token_kinds += token[0][0]
            if token["name"]:
                steps[-1][1].add(
                    token[0].replace("\\", "")
                    if token_kinds[-1] in ".#"
                    else token[0].lower()
                )
            elif token["attribute"]:
                value = "" if token["value"] is None else f"={token['value']}"
                steps[-1][1].add(f"[{token['attribute'].lower()}{value}]")
            else:
                is_uncertain = True
    id_count, class_count = token_kinds.count("#"), sum(map(token_kinds.count, ".[:"))
    return (
        steps,
        (0, id_count, class_count, len(token_kinds) - id_count - class_count),
        is_uncertain,
    )
