"""A lenient HTML parser that splits a page into elements and text runs and hashes every subtree.

Any input is accepted. Optional end tags are inferred, unmatched end tags are ignored, and elements
still open at the end of input are closed. Parsing is iterative, so nesting depth is unlimited.
"""

import hashlib
import html
import re
from dataclasses import dataclass, field

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Element categories from the HTML standard: block elements, void elements, raw text elements,
# elements allowed in the head, and inline formatting elements, whose end tags cannot close a
# block.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HEAD_TAGS = frozenset("base link meta noscript script style template title".split())
_FORMATTING_TAGS = frozenset(
    "b big code em font i nobr s small span strike strong tt u".split()
)

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_CELL_TAGS = ("td", "th")
_IMPLIED_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (_CELL_TAGS, ("table",)),
    "th": (_CELL_TAGS, ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with preorder index ``number``. Its descendants follow, up to index ``last``.

    ``digest`` hashes the subtree's tags and words. It ignores attributes because a menu marks a
    different entry as active on every page. ``container`` is the index of the nearest enclosing
    block element, which may be the element itself.
    """

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    number: int
    last: int = 0
    digest: int | None = None
    content: list[bytes] = field(default_factory=list)
    container: int = field(init=False)

    def __post_init__(self):
        self.container = (
            self.number if self.tag in BLOCK_TAGS else self.parent.container
        )

    def holds(self, other: "Element") -> bool:
        return self.number <= other.number <= self.last


@dataclass(slots=True)
class TextRun:
    """Decoded text between two tags. Runs with the same ``block`` number form one text block."""

    text: str
    parent: Element
    block: int


def compute_digest(content: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), signed=True)


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # Truncate to eight digits, already an invalid code point: Python rejects very long integers.
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return html.unescape(text)


def _parse_attributes(text: str) -> dict[str, str]:
    return {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(text)}


class Page:
    """A parsed page, with ``elements`` and ``runs`` in document order. Element 0 is the root."""

    def __init__(self, source: str):
        self.elements = [Element("html", {}, None, 0)]
        self.runs: list[TextRun] = []
        self._current, self._block = self.elements[0], 0
        self._open: dict[str, list[Element]] = {}

        pos = int(source.startswith("\N{ZERO WIDTH NO-BREAK SPACE}"))
        while markup := _MARKUP.search(source, pos):
            self._add_text(source[pos : markup.start()])
            pos = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
                pos = _RAW_TEXT_ENDS[tag].search(source, pos).end()
            elif tag:
                self._start(tag, attributes)
        self._add_text(source[pos:])
        self._close_through(self.elements[0])

    def _innermost(self, tags) -> Element | None:
        open_elements = [self._open[tag][-1] for tag in tags if self._open.get(tag)]
        return max(open_elements, key=lambda element: element.number, default=None)

    def _add_text(self, text: str) -> None:
        if not text:
            return
        text = _decode_entities(text)
        if words := text.split():
            if self._current.tag == "head":
                self._close_through(self._current)
            self._current.content.append(" ".join(words).encode(errors="replace"))
        self.runs.append(TextRun(text, self._current, self._block))

    def _start(self, tag: str, attributes: str) -> None:
        if self._current.tag == "head" and tag not in _HEAD_TAGS:
            self._close_through(self._current)
        if tag in BLOCK_TAGS and tag != "br":
            if self._open.get("p"):
                self._close_through(self._open["p"][-1])
            if self._current.tag in HEADING_TAGS and (
                tag == "p" or tag in HEADING_TAGS
            ):
                self._close_through(self._current)
        if tag in _IMPLIED_ENDS:
            tags_to_close, scope_tags = _IMPLIED_ENDS[tag]
            if (
                nearest := self._innermost(tags_to_close + scope_tags)
            ) and nearest.tag in tags_to_close:
                self._close_through(nearest)

        self._block += tag in BLOCK_TAGS
        self._current = Element(
            tag, _parse_attributes(attributes), self._current, len(self.elements)
        )
        self.elements.append(self._current)
        self._open.setdefault(tag, []).append(self._current)
        if tag in _VOID_TAGS or attributes.endswith("/") and tag != "a":
            self._close_through(self._current)

    def _end(self, tag: str) -> None:
        element = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if element is None:
            self._block += tag in ("p", "br")
        elif (
            tag not in _FORMATTING_TAGS or element.container == self._current.container
        ):
            self._close_through(element)

    def _close_through(self, outermost: Element) -> None:
        while True:
            element = self._current
            element.last = len(self.elements) - 1
            self._block += element.tag in BLOCK_TAGS
            if element.content:
                element.digest = compute_digest(
                    b"\0".join([element.tag.encode(), *element.content])
                )
                element.content.clear()
            if element.parent:
                self._open[element.tag].pop()
                self._current = element.parent
                if element.digest is not None:
                    self._current.content.append(
                        element.digest.to_bytes(8, signed=True)
                    )
            if element is outermost:
                return
