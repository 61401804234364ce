"""Resolve the CSS properties that affect visibility and text layout from a page's embedded stylesheets.

Selectors may combine a tag, classes and an id. Rules with combinators, pseudo-classes or media queries are
ignored, so a conditional rule never hides text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|text-align|visibility|white-space)\s*:\s*([a-z-]+)([^;]*)"
)
_SELECTOR = re.compile(r"(?:\*|([a-zA-Z][\w-]*))?((?:[.#][\w-]+)*)")
_INLINE_SPECIFICITY = (1, 0, 0, 0)

RankedValue = tuple[tuple, str]
"""A ``(priority, value)`` pair, where the cascade priority is importance, specificity and source order."""


def _parse_declarations(
    block: str, specificity: tuple[int, ...], rule_index: int
) -> Iterator[tuple[str, RankedValue]]:
    for position, (name, value, suffix) in enumerate(
        _DECLARATION.findall(block.lower())
    ):
        yield name, (("important" in suffix, specificity, rule_index, position), value)


def _parse_rules(css: str) -> Iterator[tuple[str, str]]:
    """Yield the selector list and declaration block of each top-level rule, skipping at-rules."""
    parts = re.split("([{}])", _COMMENT.sub(" ", css))
    depth = 0
    for before, brace, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if (
            brace == "{"
            and not depth
            and "@" not in (selectors := before.rpartition(";")[2])
        ):
            yield selectors, after
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)


def _resolve_cascade(
    declarations: Iterable[tuple[str, RankedValue]],
) -> dict[str, RankedValue]:
    return dict(sorted(declarations))


class StyleSheet:
    """CSS rules indexed by each selector's least-used component, which keeps the candidate rules per element few."""

    def __init__(self, stylesheets: Iterable[str]) -> None:
        self._filed: dict[str, dict[frozenset[str], dict[str, RankedValue]]] = (
            defaultdict(dict)
        )
        for rule_index, (selectors, block) in enumerate(
            rule for css in stylesheets for rule in _parse_rules(css)
        ):
            if declarations := _resolve_cascade(
                _parse_declarations(block, (), rule_index)
            ):
                for selector in filter(None, map(str.strip, selectors.split(","))):
                    self._file(selector, declarations)

    def _file(self, selector: str, declarations: Mapping[str, RankedValue]) -> None:
        if not (match := _SELECTOR.fullmatch(selector)):
            return
        tag, qualifiers = match.groups()
        parts = frozenset(
            [*re.findall("[.#][^.#]+", qualifiers), *([tag.lower()] if tag else [])]
            or ["*"]
        )
        specificity = (0, qualifiers.count("#"), qualifiers.count("."), bool(tag))
        ranked = [
            (name, ((rank[0], specificity, *rank[2:]), value))
            for name, (rank, value) in declarations.items()
        ]
        bucket = min(
            (self._filed[part] for part in sorted(parts)),
            key=lambda rules: (parts not in rules, len(rules)),
        )
        bucket[parts] = _resolve_cascade([*bucket.get(parts, {}).items(), *ranked])

    def style_of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Return an element's cascaded property values from the stylesheets and its inline ``style``."""
        matched = (
            list(_parse_declarations(attributes["style"], _INLINE_SPECIFICITY, 0))
            if "style" in attributes
            else []
        )
        if self._filed:
            keys = {"*", tag, "#" + attributes.get("id", "")}
            keys.update("." + name for name in attributes.get("class", "").split())
            for bucket in filter(None, map(self._filed.get, keys)):
                matched += (
                    item
                    for parts, declarations in bucket.items()
                    if parts <= keys
                    for item in declarations.items()
                )
        return (
            {name: value for name, (_, value) in _resolve_cascade(matched).items()}
            if matched
            else {}
        )
