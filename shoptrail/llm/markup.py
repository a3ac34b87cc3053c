"""Strip HTML markup and extract text lines annotated with their structural context.

The parser makes a single linear-time pass and tolerates unclosed and unmatched tags.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML tags grouped by their role in text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
CONTAINER_TAGS = frozenset("article body center div form main td".split())
BOILERPLATE_TAGS = frozenset("""
    aside audio button canvas datalist dialog footer form header menu nav object search select svg
    template video
    """.split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset("""
    address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer
    h1 h2 h3 h4 h5 h6 header hgroup hr html legend li menu nav ol p pre search section summary
    table tbody tfoot th thead tr ul
    """.split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# Words in a class, id or ARIA role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset("""
    ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    discussion disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply respond share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
# Names such as "has-sidebar" describe a layout, not the element itself.
LAYOUT_WORDS = frozenset("has no with without tag category".split())

IN_MAIN, IN_ARTICLE = 1, 2

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element. Elements in matching containers or the same article share a ``region``."""

    tag: str
    parent: "Element | None" = None
    names: tuple[str | None, ...] = ()
    emphasis: int = 0
    in_link: bool = False
    in_title: bool = False
    in_heading: bool = False
    is_furniture: bool = False
    wraps_article: bool = False
    n_lines: int = 0
    region: int = 0


@dataclass
class Line:
    """A block of text. ``emphasis`` is ``IN_ARTICLE``, ``IN_MAIN`` or 0, based on the markup."""

    text: str
    is_link: bool
    is_title: bool
    is_heading: bool
    region: int
    emphasis: int


def extract_text_lines(html: str) -> list[Line]:
    """Return text blocks in document order, excluding scripts, styles and boilerplate."""
    parser, position = _PageParser(), 0
    while match := _MARKUP.search(html, position):
        parser.add_text(html[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups("")
        tag = tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
            end_pattern = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
            position = end_pattern.search(html, position).end()
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    return parser.lines()


class _PageParser:
    """Track open elements and accumulate text blocks while parsing a page."""

    def __init__(self):
        self.current = Element("")
        self.elements: list[Element] = []
        self.open_tags: Counter[str] = Counter()
        self.blocks: list[list[tuple[str, Element]]] = [[]]

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        if text:
            self.blocks[-1].append((text, self.current))

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.close("br" if tag == "br" else "p")
        if tag == self.current.tag and tag in SIBLING_CLOSED_TAGS:
            self.close(tag)
        if tag in VOID_TAGS or (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        self.current = element = _create_child_element(self.current, tag, attributes)
        self.elements.append(element)
        self.open_tags[tag] += 1
        if tag == "main" or (tag == "h1" and element.emphasis == IN_ARTICLE):
            while element and not element.wraps_article and element.tag != "aside":
                element.wraps_article, element = True, element.parent

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS and self.blocks[-1]:
            self.blocks.append([])
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > remaining >= 0:
            self.open_tags[self.current.tag] -= 1
            self.current = self.current.parent

    def lines(self) -> list[Line]:
        for element in self.elements:
            is_boilerplate = element.is_furniture and not element.wraps_article
            element.is_furniture = is_boilerplate or element.parent.is_furniture
        raw_lines = []
        for block in self.blocks:
            chunks = [
                (text, element) for text, element in block if not element.is_furniture
            ]
            if text := " ".join("".join(text for text, _ in chunks).split()):
                link_chars = sum(
                    len(chunk.strip()) for chunk, element in chunks if element.in_link
                )
                owner = chunks[0][1]
                owner.n_lines += 1
                raw_lines.append(
                    (text, 2 * link_chars > len(text) and not owner.in_title, owner)
                )
        self._assign_regions()
        return [
            Line(
                *fields, owner.in_title, owner.in_heading, owner.region, owner.emphasis
            )
            for *fields, owner in raw_lines
        ]

    def _assign_regions(self) -> None:
        """Assign region ids, treating a single-line container as a paragraph of its parent."""
        for element in reversed(self.elements):
            element.parent.n_lines += element.n_lines
        for index, element in enumerate(self.elements, start=1):
            parent = element.parent
            if element.emphasis > parent.emphasis:
                element.region = index
            elif (
                element.tag in CONTAINER_TAGS
                and element.n_lines > 1
                and parent.emphasis < IN_ARTICLE
            ):
                element.region = hash((parent.region, element.tag, element.names))
            else:
                element.region = parent.region


def _create_child_element(parent: Element, tag: str, attributes: str) -> Element:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    roles = (tag, attrs.get("role"), attrs.get("itemprop"))
    is_article = "article" in roles or "articleBody" in roles
    return Element(
        tag,
        parent,
        names=(attrs.get("class"), attrs.get("id")),
        emphasis=max(
            parent.emphasis, IN_ARTICLE * is_article, IN_MAIN * ("main" in roles)
        ),
        in_link=parent.in_link or "href" in attrs,
        in_title=parent.in_title or tag == "h1",
        in_heading=parent.in_heading or tag in HEADING_TAGS,
        is_furniture=tag in BOILERPLATE_TAGS
        or (tag not in ("html", "body") and _is_hidden_or_boilerplate(attrs)),
    )


def _is_hidden_or_boilerplate(attrs: dict[str, str]) -> bool:
    """Check whether the attributes hide an element or mark it as boilerplate."""
    if not attrs:
        return False
    if "hidden" in attrs or _INVISIBLE.search(attrs.get("style", "")):
        return True
    names = " ".join(
        attrs.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    word_sets = ({word.lower() for word in _NAME_WORD.findall(name)} for name in names)
    return any(
        words & BOILERPLATE_WORDS and not words & LAYOUT_WORDS for words in word_sets
    )
