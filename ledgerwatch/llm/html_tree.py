"""Parse HTML into a tree of visible elements, inferring omitted tags and dropping hidden content."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from ledgerwatch.llm.html_styles import StyleSheet


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard's parsing and rendering rules.
HEADINGS = tag_set("h1 h2 h3 h4 h5 h6")
LISTS = tag_set("dir menu ol ul")
PREFORMATTED = tag_set("listing plaintext pre textarea xmp")
CELLS = tag_set("td th")
ROW_GROUPS = tag_set("tbody tfoot thead")
PARAGRAPHS = (
    HEADINGS
    | LISTS
    | tag_set("blockquote dl figure hr listing p plaintext pre table xmp")
)
BLOCKS = PARAGRAPHS | tag_set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li"
    " main nav search section summary"
)
_VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_UNRENDERED_TAGS = tag_set(
    "audio canvas colgroup datalist iframe noembed noframes noscript rp script style svg template title video"
)
_TABLE_CONTAINER_TAGS = ROW_GROUPS | tag_set("table tr")
_TABLE_PARTS = CELLS | ROW_GROUPS | tag_set("caption colgroup tr")
_SCOPE_TAGS = CELLS | tag_set("button caption object table template")
_TABLE_SCOPE_TAGS = tag_set("table template")
_STRUCTURAL_TAGS = (
    BLOCKS | _SCOPE_TAGS | _RAW_TEXT_TAGS | _UNRENDERED_TAGS | tag_set("select")
)
_FORMATTING_TAGS = tag_set("a b big code em font i nobr s small strike strong tt u")

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "a": (tag_set("a"), _SCOPE_TAGS | BLOCKS),
    "li": (tag_set("li"), _SCOPE_TAGS | LISTS),
    "option": (tag_set("option"), tag_set("select")),
    "optgroup": (tag_set("optgroup option"), tag_set("select")),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(tag_set("dd dt"), (tag_set("dd dt"), _SCOPE_TAGS | tag_set("dl"))),
    **dict.fromkeys(tag_set("rp rt"), (tag_set("rp rt"), tag_set("ruby"))),
    **dict.fromkeys(CELLS, (CELLS | tag_set("caption colgroup"), _TABLE_SCOPE_TAGS)),
    **dict.fromkeys(ROW_GROUPS | tag_set("caption"), (_TABLE_PARTS, _TABLE_SCOPE_TAGS)),
}

# Every alternative can also terminate at the end of input, so a truncated page causes no backtracking.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    shows_text: bool = True

    @property
    def is_folded(self) -> bool:
        return self.tag in ("details", "dialog") and "open" not in self.attributes

    def passes_on_visibility(self, child: Element) -> bool:
        visibility = child.style.get("visibility")
        return (
            visibility == "visible"
            or self.shows_text
            and visibility not in ("hidden", "collapse")
        )

    def displays(self, child: Element) -> bool:
        """Return whether a child is included in the layout. A collapsed ``<details>`` shows only its summary."""
        if (
            child.tag in _UNRENDERED_TAGS
            or self.is_folded
            and (self.tag, child.tag) != ("details", "summary")
        ):
            return False
        return (
            child.style.get("display", "none" if "hidden" in child.attributes else "")
            != "none"
        )


class _TreeBuilder:
    def __init__(self, max_depth: int) -> None:
        self.root = Element("body")
        self._max_depth = max_depth
        self._stack = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def is_open(self, tag: str) -> bool:
        return tag in self._depths

    def text(self, text: str) -> None:
        parent = self._stack[-1]
        if parent.shows_text and not parent.is_folded:
            parent.children.append(text)

    def start(self, element: Element) -> None:
        tag = element.tag
        if tag in ("html", "body"):
            body = self._stack[0]
            body.shows_text = body.passes_on_visibility(element)
            if not body.displays(element):
                self.root = Element("body")
        if (
            tag in ("html", "head", "body")
            or tag in _TABLE_PARTS
            and not self.is_open("table")
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in HEADINGS and self._stack[-1].tag in HEADINGS:
            self._pop()
        if tag == "table" and self._stack[-1].tag in _TABLE_CONTAINER_TAGS:
            self.end("table")
        if tag in CELLS and self._stack[-1].tag != "tr":
            self._push(Element("tr"))
        self._push(element)
        if tag in _VOID_TAGS:
            self._pop()

    def end(self, tag: str) -> None:
        if tag == "br" or tag == "p" and not self.is_open("p"):
            self.start(Element(tag))
        if tag in _TABLE_PARTS or tag in _TABLE_SCOPE_TAGS:
            self._close({tag}, frozenset() if tag == "template" else _TABLE_SCOPE_TAGS)
        elif tag in _STRUCTURAL_TAGS:
            self._close(HEADINGS if tag in HEADINGS else {tag}, _SCOPE_TAGS)
        elif (
            tag in _FORMATTING_TAGS
            and self.is_open(tag)
            and self._conceals(depth := self._depths[tag][-1])
        ):
            # Reopen unclosed blocks outside the hidden formatting element so their remaining content is visible.
            open_blocks = [
                node
                for node in self._stack[depth : depth + self._max_depth]
                if node.tag in BLOCKS
            ]
            self._close({tag}, _SCOPE_TAGS)
            for block in open_blocks if len(self._stack) == depth else ():
                self._push(Element(block.tag, block.attributes, block.style))
        else:
            self._close({tag}, _STRUCTURAL_TAGS)

    def _conceals(self, depth: int) -> bool:
        parent, element = self._stack[depth - 1 : depth + 1]
        return not parent.displays(element) or parent.shows_text != element.shows_text

    def _close(self, target_tags: set[str], scope_tags: frozenset[str]) -> None:
        """Close open ``target_tags`` and their descendants, without crossing the innermost open scope boundary."""
        if depths := [
            self._depths[tag][-1] for tag in target_tags if tag in self._depths
        ]:
            scope_depth = max(
                (self._depths[tag][-1] for tag in scope_tags if tag in self._depths),
                default=0,
            )
            target_depth = min(
                (depth for depth in depths if depth >= scope_depth),
                default=len(self._stack),
            )
            while len(self._stack) > target_depth:
                self._pop()

    def _push(self, element: Element) -> None:
        parent = self._stack[-1]
        element.shows_text = parent.passes_on_visibility(element)
        if parent.displays(element):
            if len(self._stack) < self._max_depth:
                parent.children.append(element)
            else:
                # Cap the depth as browsers do: add an empty element and append its content as siblings.
                parent.children.append(Element(element.tag))
                element.children = parent.children
        self._depths[element.tag].append(len(self._stack))
        self._stack.append(element)

    def _pop(self) -> None:
        tag = self._stack.pop().tag
        self._depths[tag].pop()
        if not self._depths[tag]:
            del self._depths[tag]


class _Tag(NamedTuple):
    """A start or end tag token. For raw text elements such as script and style, ``raw`` holds the content."""

    name: str
    is_end: bool
    source: str
    raw: str

    @property
    def attributes(self) -> dict[str, str]:
        return {
            name.lower(): "".join(values)
            for name, *values in reversed(_ATTRIBUTE.findall(self.source))
        }


def _tokenize(html: str) -> Iterator[str | _Tag]:
    """Yield a page's text and tag tokens. Self-closing syntax is honoured only in SVG and MathML."""
    position = foreign_depth = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield html[position : match.start()]
        position = match.end()
        is_end, name, source = match.groups()
        if name is None:
            continue
        name, raw = name.lower(), ""
        is_self_closing = (
            not is_end
            and source.endswith("/")
            and (foreign_depth or name in ("math", "svg"))
        )
        if name in ("math", "svg") and not is_self_closing:
            foreign_depth = max(foreign_depth + (-1 if is_end else 1), 0)
        if name in _RAW_TEXT_TAGS and not (is_end or is_self_closing):
            raw = html[
                position : (
                    position := _RAW_TEXT_END_PATTERNS[name]
                    .search(html, position)
                    .start()
                )
            ]
        yield _Tag(name, bool(is_end), source, raw)
        if is_self_closing:
            yield _Tag(name, True, "", "")
    yield html[position:]


def _extract_screen_stylesheets(html: str) -> Iterator[str]:
    """Yield the CSS of each ``<style>`` element that applies to screen media, stopping after the last one.

    This runs as a separate first pass because a stylesheet also applies to the elements that precede it.
    """
    remaining = len(re.findall("<style", html, re.IGNORECASE))
    for token in _tokenize(html) if remaining else ():
        if isinstance(token, _Tag) and token.name == "style" and not token.is_end:
            if token.attributes.get("media", "").strip().lower() in (
                "",
                "all",
                "screen",
            ):
                yield token.raw
            if not (remaining := remaining - 1):
                return


def parse(html: str, max_depth: int) -> tuple[str | None, Element]:
    """Return a page's title and its tree of visible elements. Accepts any string, including malformed HTML."""
    html = (
        html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        .replace("\r\n", "\n")
        .replace("\0", "")
    )
    builder = _TreeBuilder(max_depth)
    styles = StyleSheet(_extract_screen_stylesheets(html))
    title = None
    if not re.search("<body", html, re.IGNORECASE):
        builder.start(Element("body", style=styles.style_of("body", {})))
    for token in _tokenize(html):
        if isinstance(token, str):
            builder.text(_decode_entities(token))
        elif token.is_end:
            builder.end(token.name)
        else:
            attributes = token.attributes
            builder.start(
                Element(token.name, attributes, styles.style_of(token.name, attributes))
            )
            if token.name == "title" and title is None and not builder.is_open("svg"):
                title = " ".join(_decode_entities(token.raw).split())
            if token.raw:
                builder.text(
                    _decode_entities(token.raw)
                    if token.name == "textarea"
                    else token.raw
                )
    return title, builder.root


def _decode_entities(text: str) -> str:
    """Decode character references. Overlong decimal references become U+FFFD without being parsed as integers."""
    return (
        unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
