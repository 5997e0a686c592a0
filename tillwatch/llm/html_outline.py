"""Single-pass HTML parser that extracts text blocks and hashes element subtrees."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from typing import NamedTuple

from xxhash import xxh3_64_intdigest


def _parse_names(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags, grouped by their role in text extraction.
_HEADING_TAGS = _parse_names("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _parse_names(
    "blockquote caption dd dt figcaption li p pre td th"
)
_BLOCK_TAGS = _PROSE_TAGS | _parse_names(
    "address article aside body br center details dialog div dl fieldset figure footer form header "
    "hgroup hr legend main menu nav ol section summary table tbody tfoot thead tr ul"
)
_VOID_TAGS = _parse_names(
    "area base br col embed hr img input link meta param source track wbr"
)
_BOILERPLATE_TAGS = _parse_names("aside dialog footer form menu nav")
_NON_TEXT_TAGS = _parse_names(
    "audio button canvas datalist label object select svg template video"
)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th", "tr"}),
}

# Keywords that mark a class, id or role as boilerplate, and qualifiers that cancel the match.
_BOILERPLATE_KEYWORDS = _parse_names(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe"
)
_QUALIFIERS = _parse_names("and category has no tag with without")

# Matches a comment, declaration, raw text element or tag, up to the end of input if unterminated.
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"|<(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)"
    r"""(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# Used to truncate numeric character references. Eight digits already exceed the largest code
# point, and Python raises when parsing an integer with thousands of digits.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Zone(IntEnum):
    """The page region a block belongs to. Higher values are more likely to be main content."""

    FURNITURE = 0
    BODY = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """Text between two block boundaries, with HTML entities decoded and whitespace collapsed."""

    text: str
    zone: Zone


class Subtree(NamedTuple):
    """A block element spanning ``blocks[first:end]``. ``prose`` flags likely main content."""

    digest: int
    prose: bool
    first: int
    end: int


@dataclass(slots=True)
class _Element:
    tag: str
    zone: Zone
    is_text: bool = True
    in_header: bool = False
    first_block: int = 0
    # Block elements only: the element's own text and the digests of its direct child blocks.
    content: list[str] = field(default_factory=list)


class Outline:
    """A parsed page: its ``blocks`` in document order and its ``subtrees``. Accepts any string.

    A subtree's digest covers its block structure and text. Attributes are excluded because they
    contain links and markers that vary between pages.
    """

    def __init__(self, markup: str):
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("", Zone.BODY)]
        self._open_blocks = self._open.copy()
        self._open_tags = Counter()
        self._text: list[str] = []
        self._only_links = True

        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            self._add_text(markup[position : match.start()])
            position = match.end()
            if match["end"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["rest"])
        self._add_text(markup[position:])
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _add_text(self, text: str) -> None:
        if text and self._open[-1].is_text:
            self._text.append(
                text := html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text))
            )
            if self._only_links and not self._open_tags["a"]:
                self._only_links = not any(map(str.isalnum, text))

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open_blocks[-1].tag, ()):
                self._close()
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and raw_attrs[-2:] in ("/", " /", '"/', "'/")
        ):
            return
        parent = self._open[-1]
        element = _Element(
            tag, parent.zone, parent.is_text, parent.in_header, len(self.blocks)
        )
        _apply_role(element, _infer_role(tag, raw_attrs))
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag] and self._close() != tag:
            pass

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            parent = self._open_blocks[-1]
            is_menu = self._only_links and parent.zone < Zone.ARTICLE
            is_boilerplate = (
                is_menu or parent.in_header
            ) and parent.tag not in _HEADING_TAGS
            self.blocks.append(
                Block(text, Zone.FURNITURE if is_boilerplate else parent.zone)
            )
            parent.content.append(text)
        self._text, self._only_links = [], True

    def _close(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag in _BLOCK_TAGS and self._open_blocks.pop().content:
            is_prose = (
                element.zone > Zone.BODY
                or element.zone == Zone.BODY
                and element.tag in _PROSE_TAGS
            )
            digest = xxh3_64_intdigest(
                "\n".join([element.tag, *element.content]).encode(), is_prose
            )
            self.subtrees.append(
                Subtree(digest >> 1, is_prose, element.first_block, len(self.blocks))
            )
            self._open_blocks[-1].content.append(f"<{digest}>")
        return element.tag


def _infer_role(tag: str, raw_attrs: str) -> str:
    """Infer an element's role from its tag and attributes, falling back to the tag name.

    The roles are ``hidden``, ``furniture`` (boilerplate), ``header``, ``main`` and ``article``.
    """
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
    }
    style = attrs.get("style", "").replace(" ", "")
    if tag in _NON_TEXT_TAGS or "hidden" in attrs or "display:none" in style:
        return "hidden"
    if tag in _BOILERPLATE_TAGS:
        return "furniture"
    if not attrs or tag in ("html", "body", "main") or tag in _HEADING_TAGS:
        return tag
    if attrs.get("role") in ("main", "article"):
        return attrs["role"]
    for name in " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split():
        words = re.findall("[a-z]+", name)
        if _QUALIFIERS.isdisjoint(words):
            if not _BOILERPLATE_KEYWORDS.isdisjoint(words[:1] + words[-1:]):
                return "furniture"
            if "header" in words:
                return "header"
    return tag


def _apply_role(element: _Element, role: str) -> None:
    """Update an element's zone and flags according to its role.

    Headings in an article's own header are kept as content. An article nested in boilerplate,
    such as a teaser, remains boilerplate.
    """
    if role == "hidden" or role == "furniture" and element.tag not in _BLOCK_TAGS:
        element.is_text = False
    elif role == "header" and element.zone > Zone.BODY:
        element.in_header = True
    elif role in ("furniture", "header"):
        element.zone = Zone.FURNITURE
    elif role == "main":
        element.zone = max(element.zone, Zone.MAIN)
    elif role == "article" and element.zone != Zone.FURNITURE:
        element.zone = Zone.ARTICLE
