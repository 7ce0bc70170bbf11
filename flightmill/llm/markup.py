"""A lenient HTML parser that extracts a page's text blocks, even from malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Inline elements. Every other element starts and ends a block.
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark math "
    "meter nobr output picture progress q rp rt ruby s samp select small span strike strong sub "
    "sup svg time tt u var".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is neither parsed as markup nor rendered as text.
RAW_TEXT_TAGS = {
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
}

# Tags, and words in a class, id or role, that identify the boilerplate around an article.
BOILERPLATE_TAGS = set(
    "aside audio button canvas datalist dialog fieldset footer form header label menu nav object "
    "select svg template video".split()
)
BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog discussion disqus foot footer gdpr header login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond responses search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)

# Leading headings that mark their container as boilerplate, in English, French, German and Spanish.
BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*(?:(?:readers?'? |recent )?comments?|commentaires?|kommentare?|comentarios?|replies"
    r"|leave a (?:comment|reply)|(?:related|recommended) (?:articles|posts|stories)"
    r"|advertisement|publicité|anzeige|publicidad|newsletter|subscribe|share(?: this)?)[\W\d]*",
    re.IGNORECASE,
)

# Words indicating that a class (e.g. "has-sidebar") describes an element's context, not its role.
MODIFIER_WORDS = set(
    "and category closed enabled free has no open tag with without".split()
)

ARTICLE_MARKERS = {"article", "articlebody", "main"}

# Inside these tags, a class such as "comment" or "header" describes code or a table, not the page.
LITERAL_TAGS = {"code", "pre", "th", "thead"}

# Maps a start tag to the open elements it implicitly closes when one is the nearest block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADINGS,
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"\d[a-zA-Z]")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with statistics aggregated over its subtree.

    ``furniture`` holds the tags and words that mark it as boilerplate, and is empty for content.
    """

    tag: str
    parent: "Element | None" = None
    name: str = ""
    furniture: frozenset[str] = frozenset()
    slug: str = ""
    is_article: bool = False
    muted: bool = False
    literal: bool = False
    in_link: bool = False
    block: "Element | None" = None
    blocks_before: int = 0
    opens_with: str = ""
    holds_title: bool = False
    holds_heading: bool = False
    length: int = 0
    link_length: int = 0
    block_count: int = 0

    @property
    def is_inline(self) -> bool:
        return self.block is not self


@dataclass(slots=True)
class TextBlock:
    """The text between two block boundaries, and its containing element."""

    element: Element
    text: str
    link_length: int


class Page:
    """A parsed page: its elements, parents first, and non-empty text blocks in document order.

    Character references are decoded and whitespace is collapsed. Comments, scripts, styles, hidden
    elements and inline boilerplate produce no text. Missing end tags are inferred, and unmatched
    ones are ignored.
    """

    def __init__(self, source: str):
        root = Element("body")
        root.block = root
        self.elements, self.blocks = [root], []
        self._top, self._open = root, Counter()
        self._parts, self._link_length = [], 0
        pos = 0
        while match := _MARKUP.search(source, pos):
            if match.start() > pos:
                self._text(source[pos : match.start()])
            pos = match.end()
            slash, tag, attributes = match.groups()
            if not tag or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if tag in VOID_TAGS:
                if tag in ("br", "hr"):
                    self._end_block()
            elif slash:
                self._close(tag)
            elif attributes.endswith("/") and (
                tag in RAW_TEXT_TAGS or tag in BOILERPLATE_TAGS
            ):
                continue
            elif tag in RAW_TEXT_TAGS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(source, pos).end()
            else:
                self._start(tag, attributes)
        self._text(source[pos:])
        self._end_block()
        for element in self.elements[:0:-1]:
            element.parent.length += element.length
            element.parent.link_length += element.link_length
            element.parent.block_count += element.block_count
            element.parent.holds_title |= element.holds_title
            element.parent.holds_heading |= element.holds_heading

    def _start(self, tag: str, attributes: str) -> None:
        is_inline = self._is_inline(tag)
        if tag == "a":
            self._close("a")
        elif not is_inline and not self._top.muted:
            self._end_block()
            while (
                enclosing_tag := self._top.block.tag
            ) == "p" or enclosing_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(enclosing_tag)
        parent = self._top
        tag_info = _parse_tag_info(tag, attributes)
        element = self._top = Element(
            tag, parent, tag_info.name, tag_info.furniture, tag_info.slug
        )
        element.is_article, element.literal = (
            tag_info.is_article,
            parent.literal or tag in LITERAL_TAGS,
        )
        if element.literal and tag not in BOILERPLATE_TAGS:
            element.furniture = frozenset()
        element.muted = (
            parent.muted or tag_info.hidden or (is_inline and bool(element.furniture))
        )
        # A heading may contain a permalink to itself, which does not count as link text.
        is_permalink = tag_info.target.startswith("#") and parent.block.tag in HEADINGS
        element.in_link = parent.in_link or (tag_info.is_link and not is_permalink)
        element.block = parent.block if is_inline else element
        self._open[tag] += 1
        self.elements.append(element)
        if not is_inline:
            element.holds_title, element.holds_heading = (
                tag in ("h1", "main"),
                tag in HEADINGS,
            )
            element.blocks_before = len(self.blocks)
            parent.block.opens_with = parent.block.opens_with or tag

    def _is_inline(self, tag: str) -> bool:
        """Check whether a tag is inline, including MathML and custom elements in a paragraph."""
        if tag in INLINE_TAGS or ("-" in tag and self._top.block.tag == "p"):
            return True
        return self._open["math"] > 0 and tag.startswith(
            ("m", "semantics", "annotation")
        )

    def _close(self, tag: str) -> None:
        if tag in HEADINGS and self._top.block.tag in HEADINGS:
            tag = self._top.block.tag
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            element = self._top
            if element.block is element and not element.muted:
                if tag in INLINE_TAGS:
                    return
                self._end_block()
            closed_tag, self._top = element.tag, element.parent
            self._open[closed_tag] -= 1

    def _text(self, raw: str) -> None:
        if not self._top.muted:
            text = (
                html.unescape(_OVERSIZED_CHAR_REFERENCE.sub("�", raw))
                if "&" in raw
                else raw
            )
            self._parts.append(text)
            self._link_length += len(text.strip()) if self._top.in_link else 0

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                element = self._top.block
                link_length = min(self._link_length, len(text))
                element.length += len(text)
                element.link_length += link_length
                element.block_count += 1
                element.opens_with = element.opens_with or "text"
                if element.tag in HEADINGS and not element.holds_title:
                    self._name_by_heading(element.parent.block, text)
                self.blocks.append(TextBlock(element, text, link_length))
            self._parts, self._link_length = [], 0

    def _name_by_heading(self, container: Element, heading: str) -> None:
        """Classify a container by its leading heading.

        A heading such as "3 comments" marks it as boilerplate. Within an article, a section whose
        id merely repeats its heading has its boilerplate markers cleared.
        """
        if (
            container.blocks_before < len(self.blocks)
            or container.is_article
            or not container.parent
        ):
            return
        if BOILERPLATE_HEADING.fullmatch(heading):
            container.furniture |= {heading}
        elif container.slug == _slugify(heading) != "" and (
            self._open["article"] or self._open["main"]
        ):
            container.furniture = frozenset()


class _TagInfo(NamedTuple):
    """A parsed start tag. ``name`` is its class without numeric suffixes; ``target`` is its href.

    ``slug`` is the normalised id of a section that has no other boilerplate markers.
    """

    name: str
    furniture: frozenset[str]
    slug: str
    is_article: bool
    hidden: bool
    is_link: bool
    target: str


@lru_cache(maxsize=1024)
def _parse_tag_info(tag: str, attributes: str) -> _TagInfo:
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    classes = attrs.get("class", "")
    role = attrs.get("role", "")
    element_id = attrs.get("id", "")
    boilerplate_markers = _find_boilerplate_words(f"{classes} {role}") | (
        BOILERPLATE_TAGS & {tag}
    )
    # Icons and duplicated text are hidden from screen readers, but so is a page behind a dialog.
    if attrs.get("aria-hidden", "").lower() == "true":
        boilerplate_markers.add("aria-hidden")
    slug = _slugify(element_id) if tag == "section" and not boilerplate_markers else ""
    # A heading's id usually repeats its text, and subheadings often have a "header" class.
    if tag not in HEADINGS:
        boilerplate_markers |= _find_boilerplate_words(element_id)
    elif tag != "h1":
        boilerplate_markers -= {"header"}
    semantic_markers = {tag, role.lower(), attrs.get("itemprop", "").lower()}
    invisible = tag == "annotation" or _INVISIBLE.search(attrs.get("style", ""))
    return _TagInfo(
        name=re.sub(r"[-_]\d+\b", "", classes),
        furniture=frozenset(boilerplate_markers),
        slug=slug,
        is_article=not semantic_markers.isdisjoint(ARTICLE_MARKERS),
        hidden="hidden" in attrs or bool(invisible),
        is_link=tag == "a" and "href" in attrs,
        target=attrs.get("href", ""),
    )


def _find_boilerplate_words(attribute_value: str) -> set[str]:
    """Return the boilerplate words in a class, id or role, ignoring generated parts like "x7ad"."""
    matches = set()
    for name in attribute_value.split():
        parts = (
            part
            for part in re.split(r"[\W_]", name)
            if not _GENERATED_NAME.search(part)
        )
        words = {word.lower() for part in parts for word in _NAME_WORD.findall(part)}
        if words.isdisjoint(MODIFIER_WORDS):
            matches |= words & BOILERPLATE_WORDS
    return matches


def _slugify(text: str) -> str:
    return re.sub(r"[\W_]+", "", text.lower())
