"""Parse a web page into text blocks within scored containers. Tolerates malformed HTML and runs in linear time."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from html import unescape

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches comments, elements whose content is never rendered as text, tags, and declarations.
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d+|\d{3,}")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | frozenset(
        "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr "
        "legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tokens in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Boilerplate hints that can also appear on a page-wide wrapper, including the <form> tag.
_LAYOUT_NAMES = frozenset("footer form header menu nav sidebar widget".split())
# Prefixes of class names that describe a state or topic rather than the element itself.
_MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

# Fraction of a multi-block container's score that propagates to its parent.
_DECAY = 0.5
_LANDMARK_BONUS = 1.5
_MENU_LINK_SHARE = 0.7
_MENU_LINKS = 3
# Minimum body text size (in characters and as a fraction of the best container), and maximum label length.
_BODY_CHARS = 200
_BODY_SHARE = 0.25
_LABEL_CHARS = 40


@dataclass(eq=False)
class Element:
    """An HTML element spanning ``blocks[first:stop]``. ``path`` hashes tags and normalised classes from the root."""

    tag: str
    parent: Element | None = None
    container: Element | None = None
    path: int = 0
    classes: str = ""
    hints: frozenset[str] = frozenset()
    hidden: bool = False
    doubted: bool = False
    has_landmark: bool = False
    has_boilerplate: bool = False
    first: int = 0
    stop: int = 0
    prose: int = 0
    score: float = 0.0


@dataclass
class Block:
    element: Element
    text: str
    links: int
    link_chars: int

    @property
    def is_menu(self) -> bool:
        """Whether the block has high link density. Paragraphs and headings need several links to qualify."""
        is_running_text = self.element.tag == "p" or self.element.tag in _HEADING_TAGS
        if self.links < (_MENU_LINKS if is_running_text else 1):
            return False
        return self.link_chars > _MENU_LINK_SHARE * sum(map(str.isalnum, self.text))

    @property
    def box(self) -> Element:
        """The enclosing element used as the unit of template detection."""
        is_named = self.element.classes and self.element.tag not in _HEADING_TAGS
        return self.element if is_named else self.element.container


def _build_element(
    tag: str, attributes: str, parent: Element, in_code: bool
) -> Element:
    element = Element(
        tag,
        parent,
        hidden=parent.hidden or tag in _NON_CONTENT_TAGS,
        has_landmark=tag in ("h1", "main"),
    )
    path_segment = tag
    hints = {tag} & {"header", "form"}
    if attributes:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(attributes))
        }
        classes = sorted(
            name
            for name in attrs.get("class", "").split()
            if not name.startswith(_MODIFIER_PREFIXES)
        )
        # The id of a heading or a section usually repeats its title.
        element_id = "" if tag in _HEADING_TAGS else attrs.get("id", "")
        element.classes = " ".join(classes)
        path_segment = f"{tag}.{_SERIAL_NUMBER_PATTERN.sub('#', element.classes or element_id * (tag != 'section'))}"
        if tag != "main" and not in_code:
            tokens = _NAME_PART_PATTERN.findall(
                f"{element.classes} {element_id} {attrs.get('role', '')}"
            )
            hints |= _BOILERPLATE_NAMES.intersection(map(str.lower, tokens))
        element.has_landmark |= attrs.get("role") == "main"
        element.hidden |= "hidden" in attrs or attrs.get("aria-hidden") == "true"
        element.hidden |= bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    element.container = element if tag in _CONTAINER_TAGS else parent.container
    element.hints = frozenset(hints)
    element.hidden |= bool(hints) and tag not in _BLOCK_TAGS
    element.doubted = parent.doubted or bool(hints)
    element.path = (
        zlib.crc32(f">{path_segment}".encode(), parent.path)
        if tag in _BLOCK_TAGS
        else parent.path
    )
    return element


class _BlockParser:
    """Split a page's visible text into blocks, tracking open elements on a stack."""

    def __init__(self, html: str):
        root = Element("body")
        root.container = root
        self.elements, self.blocks = [root], []
        self._open, self._open_blocks = [root], [root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._links = self._link_chars = 0

        parts = _MARKUP_PATTERN.split(
            _OVERLONG_CHARREF_PATTERN.sub(
                "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BOM}")
            )
        )
        self._text(parts[0])
        for closing, name, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if name and (tag := name.lower()) not in _DOCUMENT_TAGS:
                if tag in _BLOCK_TAGS:
                    self._end_block()
                if closing:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._text(text)
        self._end_block()
        self._unwind(1)
        root.stop = len(self.blocks)

    def _text(self, raw_text: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append(unescape(raw_text))
            if self._depths["a"]:
                self._links += 1
                self._link_chars += sum(map(str.isalnum, self._pieces[-1]))

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._open_blocks[-1], text, self._links, self._link_chars)
                )
            self._pieces, self._links, self._link_chars = [], 0, 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS
            and attributes.endswith("/")
            and "=" not in attributes
        ):
            return
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        elif tag == "a":
            self._close("a")
        element = _build_element(
            tag,
            attributes,
            self._open[-1],
            bool(self._depths["pre"] or self._depths["code"]),
        )
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        if tag in _BLOCK_TAGS:
            element.parent, element.first = self._open_blocks[-1], len(self.blocks)
            self._open_blocks.append(element)
            self.elements.append(element)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any. An inline end tag never closes a visible block."""
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        block = self._open_blocks[-1]
        wraps_blocks = block.parent is not None and self._depths[block.tag][-1] > depth
        if (
            tag in _BLOCK_TAGS
            or not wraps_blocks
            or (self._open[depth].hidden and not self._open[depth - 1].hidden)
        ):
            self._unwind(depth)

    def _unwind(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element is self._open_blocks[-1]:
                self._open_blocks.pop().stop = len(self.blocks)


def _fingerprints(blocks: Sequence[Block]) -> dict[Element, int]:
    """Hash the path and text of each element that has no boilerplate hints but may belong to the site template."""
    blocks_by_element: dict[Element, list[Block]] = defaultdict(list)
    for block in blocks:
        if not block.element.doubted and block.box.tag not in ("article", "main"):
            blocks_by_element[block.box].append(block)
    fingerprints = {}
    for element, element_blocks in blocks_by_element.items():
        text = "\n".join(block.text for block in element_blocks)
        is_article = len(text) >= _BODY_CHARS and any(
            block.element.tag == "h1" for block in element_blocks
        )
        if not is_article and (element.tag != "td" or len(text) > _LABEL_CHARS):
            fingerprints[element] = zlib.crc32(text.encode()) << 31 ^ element.path
    return fingerprints


class Page:
    """A page's text blocks and block-level elements. Elements matching ``template_fingerprints`` are boilerplate."""

    def __init__(self, html: str, template_fingerprints: Collection[int] = ()):
        parser = _BlockParser(html)
        self.elements = parser.elements
        self.blocks = parser.blocks
        self.fingerprints = _fingerprints(self.blocks)
        self._is_prose = [
            not block.is_menu
            and self.fingerprints.get(block.box) not in template_fingerprints
            for block in self.blocks
        ]
        self._score()
        self.containers = [
            e
            for e in self.elements
            if e.tag in _CONTAINER_TAGS and e.score and not e.hints
        ]

    def _score(self) -> None:
        """Score elements by prose length, decayed by nesting depth, and propagate boilerplate hints to descendants."""
        for block, is_prose in zip(self.blocks, self._is_prose):
            if is_prose:
                block.element.prose += max(len(block.text) - block.link_chars, 1)
                block.element.score = block.element.prose
        unflagged_chars = sum(
            element.prose for element in self.elements if not element.doubted
        )
        for element in self.elements[:0:-1]:
            # Boilerplate hints on a page-wide form, or a wrapper named after its sidebar, are false positives.
            wraps_article = element.has_landmark and element.prose >= max(
                unflagged_chars, _BODY_CHARS
            )
            is_layout_wrapper = (
                not unflagged_chars
                and element.has_boilerplate
                and element.hints <= _LAYOUT_NAMES
            )
            if wraps_article or (
                is_layout_wrapper and element.stop - element.first == len(self.blocks)
            ):
                element.hints = frozenset()
            element.parent.has_boilerplate |= (
                element.has_boilerplate or element.hidden or bool(element.hints)
            )
            if element.hints:
                continue
            is_paragraph = (
                element.tag not in _CONTAINER_TAGS or element.stop - element.first == 1
            )
            element.parent.score += element.score * (1 if is_paragraph else _DECAY)
            element.parent.prose += element.prose
            element.parent.has_landmark |= element.has_landmark
            if element.tag in ("article", "main"):
                element.score = _LANDMARK_BONUS * (
                    element.prose if element.tag == "article" else element.score
                )
        for element in self.elements[1:]:
            element.hints |= element.parent.hints

    def best_container(self, preferred_paths: Sequence[int] = ()) -> Element | None:
        """Return the highest-scoring container at the first matching preferred path, or overall if none match.

        Ties go to the container that appears later in the document.
        """
        for path in (*preferred_paths, None):
            if candidates := [
                element
                for element in reversed(self.containers)
                if path in (element.path, None)
            ]:
                return max(candidates, key=lambda element: element.score)
        return None

    def _continues(self, container: Element, other: Element) -> bool:
        """Return whether a sibling continues the article: it has the same classes, or similar classes and body text."""
        if other.parent is not container.parent or other.tag != container.tag:
            return False
        if other.classes == container.classes and (
            other.classes or other.tag == "section"
        ):
            return True
        blocks = self.blocks[other.first : other.stop]
        text_lengths = [
            len(block.text) for block in blocks if block.element.container is other
        ]
        is_body = len(text_lengths) > 1 and sum(text_lengths) >= max(
            _BODY_CHARS, _BODY_SHARE * container.prose
        )
        is_similar = other.classes == container.classes or set(
            other.classes.split()
        ) & set(container.classes.split())
        return (
            bool(is_similar) and is_body and not any(block.is_menu for block in blocks)
        )

    def _lead_in(self, section: Element) -> list[int]:
        """Return block indices for a preceding headline and, if it heads the parent, the parent's paragraphs."""
        parent, blocks = section.parent, self.blocks
        preceding = [
            i
            for i in range(parent.first, section.first)
            if self._is_prose[i] and not blocks[i].element.hints
        ]
        headline = next(
            (i for i in reversed(preceding) if blocks[i].element.tag == "h1"), None
        )
        if headline is None:
            return []
        if parent.parent and blocks[headline].element.container is parent:
            return [
                i
                for i in range(headline, parent.stop)
                if i < section.first or blocks[i].element.container is parent
            ]
        return [headline] if headline == preceding[-1] else []

    def article(self, container: Element) -> str:
        """Extract the article text from a container and the siblings that continue it, preceded by the headline."""

        def is_content(index: int) -> bool:
            element = self.blocks[index].element
            is_title = (
                element.hints == {"header"}
                and element.tag in _HEADING_TAGS
                and container.parent is not None
            )
            return self._is_prose[index] and (is_title or not element.hints)

        sections = [
            other
            for other in self.containers
            if other is container or self._continues(container, other)
        ]
        block_indices = {
            index
            for section in sections
            for index in range(section.first, section.stop)
        }
        if container.parent and not sections[0].has_landmark:
            block_indices.update(self._lead_in(sections[0]))
        return "\n".join(
            self.blocks[index].text
            for index in sorted(block_indices)
            if is_content(index)
        )
