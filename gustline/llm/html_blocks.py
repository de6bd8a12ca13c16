"""Parse HTML into text blocks, each attached to its enclosing element in the document tree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that structure prose rather than page layout.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody tfoot th thead tr ul".split()
)
# Class, id or role tokens that identify an ad or consent notice, even on inline elements.
AD_AND_CONSENT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement adverts consent cookie cookies promo sponsor sponsored".split()
)

# HTML tag categories: block-level tags, void tags (no end tag), and tags whose content is never rendered as prose.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS = re.compile(r"(?<!\S)(has|with|without|no|is|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python refuses to parse integers with thousands of digits, and eight digits already exceed the maximum code point.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_TRUNCATED_MARKUP = re.compile(r"<!--(?!-?>)|<[A-Za-z/!?][^>]*\Z")


@dataclass(eq=False)
class Element:
    """A block-level element. `labels` holds the tokens of each class, id and role; `classes` is the raw attribute."""

    tag: str
    labels: frozenset[frozenset[str]]
    parent: "Element | None" = field(repr=False)
    classes: str = ""

    @property
    def names(self) -> frozenset[str]:
        """The union of all label tokens."""
        return frozenset().union(*self.labels)


@dataclass
class Block:
    """A run of text directly in one element, with its inline markup gone and its white space made single."""

    element: Element
    text: str
    link_share: float

    @property
    def plain_length(self) -> float:
        """The length of the text outside links."""
        return len(self.text) * (1 - self.link_share)


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the page's elements (root first, parents before children) and its text blocks in document order."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but some HTMLParser versions reject unknown ones.
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html).replace("<![", "<! ["))
    # Browsers drop an unterminated tag or comment. Closing the parser would emit it as text, in quadratic time.
    if not _TRUNCATED_MARKUP.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


@dataclass
class _OpenTag:
    """An open tag and the parser state that applies to the text inside it."""

    tag: str
    element: Element
    unseen: bool
    linked: bool


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", frozenset(), None)]
        self.blocks: list[Block] = []
        self._open = [_OpenTag("body", self.elements[0], unseen=False, linked=False)]
        self._open_count: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Treat a custom element as block-level unless it appears within prose.
        is_block = tag in _BLOCK_TAGS or ("-" in tag and not self._is_in_prose())
        if is_block:
            self.end_block()
            while (
                current := self._open[-1].element.tag
            ) == "p" or current in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(current)
        if tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        attributes, parent = dict(attrs), self._open[-1]
        element = parent.element
        labels = _extract_name_tokens(tag, attributes)
        if is_block:
            element = Element(tag, labels, element, attributes.get("class") or "")
            self.elements.append(element)
        is_inline_ad = (
            not is_block
            and element.tag not in HEADING_TAGS
            and any(map(AD_AND_CONSENT_NAMES.intersection, labels))
        )
        is_ignored = (
            parent.unseen
            or tag in _IGNORED_TAGS
            or is_inline_ad
            or _is_hidden(attributes)
        )
        self._open.append(
            _OpenTag(
                tag,
                element,
                is_ignored,
                parent.linked or (tag == "a" and "href" in attributes),
            )
        )
        self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_count[tag]:
            current = self._open[-1].tag
            if current == self._open[-1].element.tag:
                if (
                    tag not in _BLOCK_TAGS
                    and "-" not in tag
                    and tag != "a"
                    and not self._open[-1].unseen
                ):
                    return
                self.end_block()
            self._open.pop()
            self._open_count[current] -= 1
            if current == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            if self._open[-1].linked:
                self._linked.append(data)

    def end_block(self) -> None:
        if not self._pieces:
            return
        if words := "".join(self._pieces).split():
            link_length = sum(map(len, "".join(self._linked).split()))
            self.blocks.append(
                Block(
                    self._open[-1].element,
                    " ".join(words),
                    link_length / sum(map(len, words)),
                )
            )
        self._pieces, self._linked = [], []

    def _is_in_prose(self) -> bool:
        return self._open[-1].element.tag in PROSE_TAGS or any(
            map(str.strip, self._pieces)
        )


def _extract_name_tokens(
    tag: str, attributes: dict[str, str | None]
) -> frozenset[frozenset[str]]:
    """Tokenize each class, id and role of an element, plus its tag name if it is a custom element.

    Skips state classes like `has-sidebar`, which don't identify the element, and heading ids, which repeat the text.
    """
    if not attributes and "-" not in tag:
        return frozenset()
    attr_names = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    raw_names = " ".join(
        [
            tag if "-" in tag else "",
            *(attributes.get(name) or "" for name in attr_names),
        ]
    )
    names = _STATE_CLASS.sub("", raw_names).split()
    return frozenset(
        frozenset(map(str.lower, _NAME_PART.findall(name))) for name in names
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    hidden_by_style = "style" in attributes and _HIDDEN_STYLE.search(
        attributes["style"] or ""
    )
    return bool(
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or hidden_by_style
    )
