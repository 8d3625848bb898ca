"""Convert HTML to lines of text, recording the gaps that the markup leaves between them."""

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

# Standard HTML elements, grouped by how they are handled.
_UNRENDERED_TAGS = (
    "script style title textarea template noscript iframe noembed noframes".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog".split())
_WIDGET_TAGS = frozenset("button select datalist svg canvas audio video object".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "body main article section div form center td".split()
)
_INLINE_TAGS = frozenset(
    "a b big code em font i nobr s small span strike strong tt u".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_STRUCTURE_TAGS = _HEADING_TAGS | frozenset("li dl table blockquote pre figure".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _HEADING_TAGS,
    "html p hgroup hr ul ol li dl dt dd table caption thead tbody tfoot tr th "
    "blockquote pre address figure figcaption fieldset legend details summary".split(),
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id, role or label that indicate boilerplate: unambiguous keywords, keywords
# also used for layout wrappers around an article, and common words that are only a weak signal.
_STRONG_BOILERPLATE_WORDS = frozenset(
    "advert adverts advertisement advertising sponsor sponsored promo "
    "adbox adslot adunit adsense adsbygoogle "
    "breadcrumb breadcrumbs pagination pager contentinfo complementary "
    "cookie cookies consent gdpr popup newsletter subscribe signup "
    "comment comments commentlist commentbox commentform disqus".split()
)
_LAYOUT_WORDS = frozenset(
    "ad ads nav navbar navigation menu menubar toolbar mainmenu submenu topnav subnav sidenav "
    "header masthead topbar footer sidebar aside modal dialog".split()
)
_WEAK_BOILERPLATE_WORDS = frozenset(
    "banner foot copyright side widget related recommended teaser notice alert "
    "login search share sharing social reply replies".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | _LAYOUT_WORDS | _WEAK_BOILERPLATE_WORDS

# Words that only describe an element's position or structure, and are ignored when classifying it.
_MODIFIER_WORDS = frozenset(
    "left right top bottom inner outer site global primary secondary mobile sticky "
    "area bar block box column container panel section slot wrap wrapper "
    "form list item items link links button buttons icon icons tools this "
    "posts stories articles".split()
)

# Boilerplate levels derived from an element's attributes: no signal, ambiguous (boilerplate or a
# layout wrapper), named as boilerplate, and hidden from assistive technology (aria-hidden).
_PLAIN, _DOUBTFUL, _NAMED, _MUTED = range(4)

# Names that only describe an element's state, or a post's tags and categories.
_STATE_NAME = re.compile(
    r"(?:has|no|with|without)(?:[-_]|(?=[A-Z]))|.*-(?:enabled|disabled)\Z"
)
_POST_NAMES = frozenset("post entry hentry article story".split())
_POST_METADATA_PREFIXES = ("tag-", "category-", "comments-open", "comments-closed")

# Comment section headings in English, German, French and Spanish.
_COMMENTS_PATTERN = (
    "comments?|responses?|repl(?:y|ies)|kommentare?|commentaires?|comentarios?"
)
_COMMENTS_HEADING = re.compile(
    rf"""(?:
        (?P<certain>
            \d+\ (?:{_COMMENTS_PATTERN}) | (?:{_COMMENTS_PATTERN})\ ?\(\d+\)
          | (?:readers?'?|user|recent)\ comments | (?:leave|add|post)\ a\ (?:comment|reply)
        )
      | comments | kommentare | commentaires | comentarios
    ):?""",
    re.IGNORECASE | re.VERBOSE,
)

_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<unrendered>{"|".join(_UNRENDERED_TAGS)})(?=[\s/>])
        (?![^<>]*+(?<=/)>\s*+<)  # Unless it closes itself, as in XHTML.
        .*?(?:</(?P=unrendered)\b[^>]*>?|\Z)
      | (?P<end>/?)(?P<name>[a-z][^\s/>]*)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_NUMBER = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_SENTENCE_END = re.compile(r"[.!?…。！？؟।]\W{0,3}\Z")

PAGE, MAIN, ARTICLE = range(3)
_ZONES = {"main": MAIN, "article": ARTICLE}

# A gap larger than any sliding window.
WIDE_GAP = 1 << 20

# Density weight applied to a line's length for each enclosing ambiguous element.
_AMBIGUOUS_WEIGHT = 0.25

# Minimum length for a paragraph to count as article text rather than a byline or date.
MIN_PROSE_CHARS = 80


@dataclass(slots=True)
class Line:
    """The text of one block. ``gap`` is the number of blank lines the markup left before it.

    ``mark`` identifies its semantic container: the source offset of its outermost article, else of
    its main element, else 0. A *label* is short text that is not a sentence and is not inside a
    heading, list, table, quotation, code listing or figure.
    """

    number: int
    text: str
    n_linked: int
    n_links: int
    gap: int
    zone: int
    mark: int
    is_title: bool
    is_heading: bool
    is_label: bool


@dataclass(slots=True)
class _OpenElement:
    """An open element: the state that applies inside it, and the parser's counters at its start tag.

    ``place`` is its source offset. ``doubter`` is the offset of the innermost ambiguous element, or
    0, and ``weight`` is the cumulative weight applied to line lengths. ``aside`` flags suspected
    inline boilerplate, whose text does not produce a line on its own.
    """

    name: str
    block_depth: int
    zone: int
    mark: int
    in_structure: bool
    dropped: bool
    suspect: bool
    place: int
    n_lines: int
    n_titles: int
    n_landmarks: int
    doubter: int = 0
    weight: float = 1.0
    aside: bool = False
    in_article_header: bool = False
    last_paragraph: int | None = None
    has_prose: bool = False
    has_end_tag: bool = False


def _values(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


def _words(names: str) -> set[str]:
    return set(map(str.lower, _WORD.findall(names)))


def _is_link(attributes: str) -> bool:
    """Return whether an anchor is a hyperlink rather than just a named target within the page."""
    return "href" in attributes.lower() or _values(attributes).keys().isdisjoint(
        ("name", "id")
    )


def _boilerplate_level(name: str) -> int:
    words = _words(name) - _MODIFIER_WORDS
    if words & _STRONG_BOILERPLATE_WORDS or words and words <= _BOILERPLATE_WORDS:
        return _NAMED
    return _DOUBTFUL if words & _LAYOUT_WORDS else _PLAIN


@lru_cache(1 << 12)
def _classify_attributes(attributes: str) -> tuple[bool, int, int]:
    """Return whether the attributes hide an element, along with its boilerplate level and zone."""
    values = _values(attributes)
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    skip_prefixes = _POST_METADATA_PREFIXES if _POST_NAMES.intersection(names) else ()
    hints = [
        name
        for name in names
        if not (_STATE_NAME.match(name) or name.startswith(skip_prefixes))
    ]
    # An aria-label is free text and may be a headline, so use it only if every word is a keyword.
    if _words(label := values.get("aria-label", "")) <= _BOILERPLATE_WORDS:
        hints.append(label)
    is_aria_hidden = values.get("aria-hidden") == "true"
    return (
        "hidden" in values or bool(_INVISIBLE_STYLE.search(values.get("style", ""))),
        (
            _MUTED
            if is_aria_hidden
            else max(map(_boilerplate_level, hints), default=_PLAIN)
        ),
        _ZONES.get(values.get("role"), PAGE),
    )


class _MarkupStripper:
    """A single parsing pass over a page, which collects its lines and drops suspected boilerplate.

    Suspect elements are forms, elements with boilerplate names, and nested articles that follow
    text in the outer article, which is how the HTML standard marks up a comment.

    A suspect element may just be a wrapper around the article, so the pass also records the evidence
    needed to exempt it. A *landmark* is a main element or the title of an article.

    Attributes:
        wrappers: Offsets of suspect elements that contain a landmark.
        left_open: Offsets of headers and menus that contain a landmark or title and have no end tag.
        weighted: Weighted line lengths per ambiguous element. Key 0 holds the lines outside them all.
        doubted_by: Maps each ambiguous element to its nearest ambiguous ancestor, or 0.
    """

    def __init__(self, page: str, exempt_offsets: frozenset[int] = frozenset()) -> None:
        self.lines: list[Line] = []
        self.wrappers: set[int] = set()
        self.left_open: set[int] = set()
        self.weighted: dict[int, list[float]] = defaultdict(list)
        self.doubted_by: dict[int, int] = {}
        self.unmarked: set[int] = set()
        self.has_free_landmark = self._has_own_text = False
        self._n_titles = self._n_plain_chars = 0
        self._pardoned = exempt_offsets
        self._stack = [_OpenElement("", 0, PAGE, 0, False, False, False, 0, 0, 0, 0)]
        self._open: dict[str, list[int]] = defaultdict(
            list
        )  # Stack depths by tag name.
        self._parts: list[str] = []
        self._unbridged: list[int] = []
        self._n_linked = self._n_links = self._n_landmarks = self._gap = 0
        self._after_break = self._article_has_prose = self._anchor_is_link = False

        offset = 0
        for tag in _MARKUP.finditer(page):
            if tag.start() > offset:
                self._add_text(page[offset : tag.start()])
            offset = tag.end()
            if tag["end"]:
                self._close(tag["name"].lower())
            elif tag["name"]:
                self._start(tag["name"].lower(), tag["attributes"], offset)
        self._add_text(page[offset:])
        while len(self._stack) > 1:
            self._pop()
        self._end_line()

    def _add_text(self, text: str) -> None:
        n_chars = len(text.strip())
        current = self._stack[-1]
        if current.weight and not (self._open["a"] or self._open["label"]):
            self._n_plain_chars += n_chars
        if current.dropped:
            return
        self._has_own_text |= n_chars > 0 and not current.aside
        if "&" in text:
            text = html.unescape(_OVERLONG_NUMBER.sub(r"&#\1", text))
        self._parts.append(text)
        self._after_break &= not n_chars
        if self._open["a"] and self._anchor_is_link and not self._open["h1"]:
            self._n_linked += len(text.strip())

    def _end_line(self) -> None:
        current = self._stack[-1]
        if self._n_plain_chars:
            self.weighted[current.doubter].append(current.weight * self._n_plain_chars)
        if self._has_own_text and (text := " ".join("".join(self._parts).split())):
            is_content = (
                current.in_structure
                or len(text) >= MIN_PROSE_CHARS
                or _SENTENCE_END.search(text)
            )
            self._unbridged.append(len(self.lines))
            self.lines.append(
                Line(
                    len(self.lines),
                    text,
                    self._n_linked,
                    self._n_links,
                    self._gap,
                    current.zone,
                    current.mark,
                    is_title=bool(self._open["h1"]),
                    is_heading=self._stack[current.block_depth].name in _HEADING_TAGS,
                    is_label=not is_content,
                )
            )
            self._gap = 0
        self._parts.clear()
        self._n_linked = self._n_links = self._n_plain_chars = 0
        self._has_own_text = False

    def _start(self, name: str, attributes: str, offset: int) -> None:
        if name in _BLOCK_TAGS:
            self._close("p")
            while self._stack[
                self._stack[-1].block_depth
            ].name in _IMPLIED_END_TAGS.get(name, ()):
                self._pop()
            self._end_line()
        elif name == "a":
            self._close("a")
            self._anchor_is_link = _is_link(attributes)
            self._n_links += self._anchor_is_link
        elif name == "br" and not self._stack[-1].dropped:
            if self._after_break:
                self._end_line()
            self._parts.append(" ")
            self._after_break = True
        if (
            name not in _VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            self._push(name, attributes, offset)

    def _push(self, name: str, attributes: str, offset: int) -> None:
        parent = self._stack[-1]
        hidden, level, role_zone = _classify_attributes(attributes)
        # Ignore names here: they describe the whole page, a heading's own text, or syntax highlighting.
        if (
            name in ("html", "body", "main")
            or name in _HEADING_TAGS
            or self._open["pre"]
        ):
            level = _PLAIN
        elif name == "article" and self._article_has_prose:
            level = _NAMED
        elif name == "form":
            level = max(level, _DOUBTFUL)
        if is_exempt := offset in self._pardoned:
            level = _PLAIN
        excluded = (
            hidden
            or name in _WIDGET_TAGS
            or name in _BOILERPLATE_TAGS
            and not is_exempt
        )
        in_suspect = level != _PLAIN or parent.aside
        dropped = (
            parent.dropped
            or excluded
            or level == _MUTED
            or in_suspect
            and name in _BLOCK_TAGS
        )
        own_zone = _ZONES.get(name, role_zone)
        element = _OpenElement(
            name,
            len(self._stack) if name in _BLOCK_TAGS else parent.block_depth,
            max(parent.zone, own_zone),
            offset if own_zone > parent.zone else parent.mark,
            name in _STRUCTURE_TAGS or parent.in_structure and own_zone == PAGE,
            dropped,
            level != _PLAIN,
            offset,
            len(self.lines),
            self._n_titles,
            self._n_landmarks,
            parent.doubter,
            0.0 if excluded or level > _DOUBTFUL else parent.weight,
            in_suspect,
        )
        if level == _DOUBTFUL:
            self._doubt(element)
        if dropped and not hidden:
            self._spare_title(element, parent)
        self._open[name].append(len(self._stack))
        self._stack.append(element)
        self._n_titles += name == "h1"
        if own_zone == MAIN or name == "h1" and element.zone == ARTICLE:
            self._n_landmarks += 1
            self.has_free_landmark |= not element.dropped
        self._gap += name in _CONTAINER_TAGS and not dropped

    def _doubt(self, element: _OpenElement) -> None:
        self.doubted_by[element.place], element.doubter = element.doubter, element.place
        element.weight *= _AMBIGUOUS_WEIGHT
        if element.zone == PAGE:
            self.unmarked.add(element.place)

    def _spare_title(self, element: _OpenElement, parent: _OpenElement) -> None:
        """Keep a title nested anywhere in an article's header, while dropping the rest of the header."""
        if parent.in_article_header:
            element.in_article_header = (
                element.name != "h1" and element.name not in _BOILERPLATE_TAGS
            )
            element.dropped, element.aside = element.name != "h1", False
        elif parent.zone != PAGE and not parent.dropped:
            is_reply = element.name == "article" and self._article_has_prose
            element.in_article_header = (
                element.name == "header" or element.suspect and not is_reply
            )

    def _close(self, name: str) -> None:
        """Close an element and its open descendants. As in browsers, a block stays open when an
        enclosing inline element closes, unless that element is what hides it."""
        if not self._open[name]:
            return
        depth = self._open[name][-1]
        element = self._stack[depth]
        element.has_end_tag = True
        hides_content = (element.dropped or element.suspect) and not self._stack[
            depth - 1
        ].dropped
        if (
            name in _INLINE_TAGS
            and self._stack[-1].block_depth > depth
            and not hides_content
        ):
            self._open[name].pop()
            return
        while len(self._stack) > depth:
            self._pop()

    def _bridge(self, parent: _OpenElement) -> None:
        """Zero all gaps since the parent's last paragraph, as content between paragraphs is embedded."""
        if parent.last_paragraph is not None:
            while self._unbridged and self._unbridged[-1] > parent.last_paragraph:
                self.lines[self._unbridged.pop()].gap = 0
        parent.last_paragraph = len(self.lines) - 1

    def _opens_comments(self, heading: _OpenElement, parent: _OpenElement) -> bool:
        """Return whether the heading starts a comment section that spans the rest of the parent.

        A bare "Comments" heading counts only as the first line of a container.
        """
        if heading.name == "h1" or len(self.lines) != heading.n_lines + 1:
            return False
        if not (match := _COMMENTS_HEADING.fullmatch(self.lines[-1].text)):
            return False
        if parent.n_lines == heading.n_lines:
            return parent.name in ("div", "section", "td")
        return bool(match["certain"]) and parent.has_prose

    def _note_wrapper(self, element: _OpenElement) -> None:
        has_landmark = self._n_landmarks > element.n_landmarks
        if element.name not in _BOILERPLATE_TAGS:
            if has_landmark:
                self.wrappers.add(element.place)
        elif not element.has_end_tag and (
            has_landmark or self._n_titles > element.n_titles
        ):
            self.left_open.add(element.place)

    def _pop(self) -> None:
        if self._stack[-1].name in _BLOCK_TAGS:
            self._end_line()
        element = self._stack.pop()
        parent = self._stack[-1]
        if (depths := self._open[element.name]) and depths[-1] == len(self._stack):
            depths.pop()
        if element.name in _HEADING_TAGS and self._opens_comments(element, parent):
            self._unbridged.pop()
            self._gap, parent.dropped = self.lines.pop().gap, True
        elif element.name == "p" and len(self.lines) > element.n_lines:
            is_prose = len(self.lines[-1].text) >= MIN_PROSE_CHARS
            parent.has_prose |= is_prose
            self._article_has_prose |= is_prose and len(self._open["article"]) == 1
        elif element.name == "article" and not self._open["article"]:
            self._article_has_prose = False
        is_paragraph = element.name == "p" or element.name in _HEADING_TAGS
        if (
            is_paragraph
            and len(self.lines) > element.n_lines
            and parent.name not in ("", "body")
        ):
            self._bridge(parent)
        if element.suspect or element.name in _BOILERPLATE_TAGS:
            self._note_wrapper(element)
        is_visible = not element.dropped or len(self.lines) > element.n_lines
        if element.name in _CONTAINER_TAGS and is_visible:
            self._gap += 1
            # A multi-line container is a layout region rather than a paragraph, so isolate it.
            if len(self.lines) > element.n_lines + 1 and element.name != "section":
                self.lines[element.n_lines].gap = self._gap = WIDE_GAP


def strip_markup(
    page: str,
    find_dense_regions: Callable[[Mapping[int, Sequence[float]]], Iterable[int]],
) -> list[Line]:
    """Return a page's text blocks, excluding scripts, styles and elements marked as boilerplate.

    A boilerplate name never removes words from within a line, or an element that wraps the page's
    only landmarks (main elements and article titles). Forms, and elements whose names may also
    denote layout, only have their line lengths down-weighted. Such an element is kept if
    ``find_dense_regions`` still selects it or a descendant, unless it lies outside the article and
    main elements of a page that already has a retained landmark.

    Character references are decoded and whitespace is collapsed. One line break becomes a space,
    and two end a block. Malformed markup is parsed on a best-effort basis, in linear time.
    """
    first_pass = _MarkupStripper(page)
    excluded = first_pass.unmarked if first_pass.has_free_landmark else ()
    dense = set()
    for offset in (
        find_dense_regions(first_pass.weighted) if first_pass.doubted_by else ()
    ):
        while offset and offset not in excluded and offset not in dense:
            dense.add(offset)
            offset = first_pass.doubted_by[offset]
    exempt = dense.union(
        first_pass.left_open,
        () if first_pass.has_free_landmark else first_pass.wrappers,
    )
    return (_MarkupStripper(page, frozenset(exempt)) if exempt else first_pass).lines
