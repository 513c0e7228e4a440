"""Parse an HTML page into lines of plain text, split at block boundaries.

Pages are often minified, so lines come from block tags and not from line breaks in the source.
The parser tolerates unclosed and unmatched tags and runs in time linear in the page length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|noframes|noembed|iframe)(?=[\s>])
        (?![^>]*+(?<=/)>).*?(?:</(?P=raw)(?=[\s>])[^>]*+>?|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "comments-open" do not identify an element's role.
_MODIFIER = re.compile(r"(?<![^\s_-])(?:has|with|without|no|tag|category)[_-]\S*")
_STATE_SUFFIXES = ("-closed", "-disabled", "-enabled", "-free", "-open")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LETTER_OR_DIGIT = re.compile(r"\w")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup html li ol p "
        "pre summary table tbody tfoot th thead tr ul".split()
    )
)

# Minimum paragraph length. Shorter text next to a title may be the site's tagline.
_PARAGRAPH_CHARS = 80

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookiebanner cookiebar cookies copyright dialog discussion disqus foot footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup "
    "promo recommended related replies reply respond responses search share sharebar sharing side "
    "sidebar sidenav signup social sponsor sponsored subnav subscribe toolbar topbar topnav "
    "widget".split()
)
_SIDEBAR_WORDS = frozenset("aside complementary side sidebar".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = frozenset("body content main text".split())

# These indicate boilerplate only alone or with layout words: "side-panel", but not "side-effects".
_AMBIGUOUS_WORDS = frozenset("foot search side social".split())
_LAYOUT_WORDS = (
    _BOILERPLATE_WORDS
    | _CONTENT_WORDS
    | frozenset(
        "area bar block box buttons col column container form icons inner left links media page panel "
        "rail right site wrap wrapper".split()
    )
)

# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"""(?:\d+[ ]|readers?'?[ ]|user[ ])?(?:comments|kommentare|commentaires|comentarios)[ (\d):]*
    | \d+[ ](?:comment|reply|replies|responses?)
    | leave[ ]a[ ](?:comment|reply)""",
    re.IGNORECASE | re.VERBOSE,
)
# The text of a comment's reply link, in the same languages.
_REPLY_LINKS = frozenset("reply antworten répondre responder".split())


@dataclass(slots=True, eq=False)
class Block:
    """A block-level HTML element.

    Attributes:
        marks: The boilerplate indicators found in its tag and attribute values.
        is_furniture: Whether it or an ancestor is boilerplate, such as a menu, advert or comment.
        article: The enclosing ``article`` element, falling back to the ``main`` element.
        in_story: Whether it or an ancestor has an article-like name, such as "post-body", or is
            the page's content container and holds the title outside any nested container.
        under_title: Whether its layout container directly holds both the title and a paragraph.
        home: The key of its layout container. Siblings with the same tag and class share a key.
    """

    tag: str
    parent: Block | None
    name: str = ""
    marks: frozenset[str] = frozenset()
    is_furniture: bool = False
    is_content: bool = False
    article: Block | None = None
    in_story: bool = False
    under_title: bool = False
    home: object = None
    chars: int = 0
    lines: int = 0
    last_line: int = -1
    has_end_tag: bool = False
    owns_title: bool = False
    owns_paragraph: bool = False
    has_title: bool = False
    has_heading: bool = False
    has_sidebar: bool = False
    has_article: bool = False
    has_story: bool = False
    has_main: bool = False

    @property
    def is_box(self) -> bool:
        return self.tag in _CONTAINER_TAGS and self.lines > 1

    @property
    def is_heading(self) -> bool:
        return self.tag in _HEADING_TAGS


class Line(NamedTuple):
    """A line of text, its count of non-link characters and the block it belongs to."""

    text: str
    prose_chars: int
    block: Block


def parse_page_lines(html: str) -> list[Line]:
    """Return the visible lines in page order, with entities decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(html[position:])
    parser.end_line()
    _classify_blocks(parser.blocks)
    comments = [
        *_find_comments_by_heading(parser.lines),
        *_find_comments_by_reply_link(parser.lines),
    ]
    return _mark_as_boilerplate(parser.lines, comments)


class _ElementAttributes(NamedTuple):
    """An element's parsed attributes. ``each`` holds one word set per class, id or other name."""

    css_class: str
    each: tuple[frozenset[str], ...]
    marks: frozenset[str]
    is_main: bool
    is_hidden: bool


class _OpenElement(NamedTuple):
    tag: str
    block: Block
    is_hidden: bool
    is_link: bool


class _PageParser:
    def __init__(self) -> None:
        self.blocks = [Block("body", None)]
        self.lines: list[Line] = []
        self._stack = [_OpenElement("", self.blocks[0], False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._prose: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._stack[-1].is_hidden:
            self._pieces.append(_decode_entities(text))
            if not self._stack[-1].is_link:
                self._prose.append(self._pieces[-1])

    def end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block, prose = self._stack[-1].block, text
            if len(self._prose) < len(self._pieces) and block.tag != "h1":
                prose = " ".join("".join(self._prose).split())
                prose = prose if _LETTER_OR_DIGIT.search(prose) else ""
            self.lines.append(Line(text, len(prose), block))
            block.chars += len(text)
            block.lines += 1
            block.last_line = len(self.lines) - 1
        self._pieces, self._prose = [], []

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_line()
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        tags_to_close = (
            ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ())) if tag in _BLOCK_TAGS else ()
        )
        while (current_tag := self._stack[-1].block.tag) in tags_to_close:
            self.close(current_tag)
        if tag == self._stack[-1].tag == "a":
            self.close(tag)

        parent = self._stack[-1]
        attrs = _parse_attributes(attributes, tag in _HEADING_TAGS)
        block, is_hidden = parent.block, attrs.is_hidden
        if tag in _BLOCK_TAGS:
            block = _new_block(tag, attrs, block)
            self.blocks.append(block)
        elif not self._open_tags["pre"] and not self._open_tags["code"]:
            is_hidden = is_hidden or tag in _NON_TEXT_TAGS or bool(attrs.marks)
        is_link = parent.is_link or (tag == "a" and "href" in attributes.lower())
        self._stack.append(
            _OpenElement(tag, block, parent.is_hidden or is_hidden, is_link)
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_line()
        while self._open_tags[tag]:
            top_tag = self._stack[-1].tag
            if (
                top_tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _NON_TEXT_TAGS
                and tag != "a"
            ):
                break
            self._open_tags[top_tag] -= 1
            block = self._stack.pop().block
            if top_tag == tag:
                block.has_end_tag |= tag in _BLOCK_TAGS
                break


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # ``int`` rejects numeric character references with thousands of digits.
        return unescape(re.sub(r"&#\d{100,};?", "�", text))


@lru_cache(maxsize=1024)
def _parse_attributes(attributes: str, of_heading: bool) -> _ElementAttributes:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if of_heading:
        # A heading's id is a link anchor that repeats its text, such as "discussion", so ignore it.
        values.pop("id", None)
    raw_names = [values.get(name, "") for name in ("class", "id", "role", "itemprop")]
    if (label := values.get("aria-label", "")).isalpha():
        raw_names.append(label)
    word_sets = tuple(
        frozenset(map(str.lower, _NAME_PART.findall(name)))
        for name in _MODIFIER.sub("", " ".join(raw_names)).split()
        if not name.endswith(_STATE_SUFFIXES)
    )
    keywords = (
        words if words <= _LAYOUT_WORDS else words - _AMBIGUOUS_WORDS
        for words in word_sets
    )
    markers = frozenset().union(*keywords) & _BOILERPLATE_WORDS
    is_hidden = "hidden" in values or bool(
        _HIDING_STYLE.search(values.get("style", ""))
    )
    return _ElementAttributes(
        values.get("class", ""),
        word_sets,
        markers,
        values.get("role") == "main",
        is_hidden,
    )


def _new_block(tag: str, attrs: _ElementAttributes, parent: Block) -> Block:
    in_article = parent.article is not None and parent.article.tag == "article"
    markers = attrs.marks | {tag} & (_BOILERPLATE_TAGS | {"form"})
    if (
        parent.article
        or parent.in_story
        or any(words & _ARTICLE_WORDS for words in attrs.each)
    ):
        markers -= {"header"}
    if parent.tag == "blockquote":
        markers -= {"footer"}
    block = Block(tag, parent, attrs.css_class, markers)
    if tag not in ("html", "body"):
        # Treat a nested article as a comment on the outer one.
        block.is_furniture = bool(markers) or (tag == "article" and in_article)
        content_names = [
            words for words in attrs.each if words <= _ARTICLE_WORDS | _CONTENT_WORDS
        ]
        is_story = tag in _CONTAINER_TAGS and any(
            words & _ARTICLE_WORDS for words in content_names
        )
        block.in_story, block.has_story = parent.in_story or is_story, is_story
        block.has_main = tag == "main" or attrs.is_main
        block.is_content = block.has_main or any(content_names)
    block.has_title = block.owns_title = tag == "h1"
    block.has_heading, block.has_article = block.is_heading, tag == "article"
    is_article_root = (block.has_article or block.has_main) and not in_article
    block.article = block if is_article_root else parent.article
    return block


def _classify_blocks(blocks: list[Block]) -> None:
    """Resolve ``is_furniture`` and ``home``, which depend on each block's descendants."""
    for block in reversed(blocks[1:]):
        parent = block.parent
        parent.chars += block.chars
        parent.lines += block.lines
        parent.last_line = max(parent.last_line, block.last_line)
        parent.owns_title |= (
            block.owns_title and not block.is_box and not block.is_furniture
        )
        parent.owns_paragraph |= block.tag == "p" and block.chars >= _PARAGRAPH_CHARS
        parent.has_title |= block.has_title
        parent.has_heading |= block.has_heading
        parent.has_sidebar |= block.has_sidebar or bool(block.marks & _SIDEBAR_WORDS)
        parent.has_article |= block.has_article
        parent.has_story |= block.has_story
        parent.has_main |= block.has_main
    for block in blocks[1:]:
        parent = block.parent
        is_boilerplate = block.is_furniture and not _wraps_article(
            block, blocks[0].chars
        )
        block.is_furniture = is_boilerplate or parent.is_furniture
        block.in_story |= parent.in_story or (block.is_content and block.owns_title)
        inherits_title = parent.under_title and (
            block.tag in ("section", "td") or not block.is_box
        )
        is_titled_container = block.is_box and block.owns_title and block.owns_paragraph
        block.under_title = inherits_title or (
            is_titled_container and block.tag != "body"
        )
        if block.article is not None and block.article.tag == "article":
            block.home = block.article
        elif inherits_title:
            block.home = parent.home
        elif (
            block.is_box or (block.in_story and not block.has_title)
        ) and not parent.in_story:
            is_repeatable = block.name or block.tag == "section"
            block.home = (parent, block.tag, block.name) if is_repeatable else block
        else:
            block.home = parent.home


def _wraps_article(block: Block, page_chars: int) -> bool:
    """Check whether apparent boilerplate, such as a form or "sidebar-layout", wraps the article."""
    if block.has_main or block.tag in _BOILERPLATE_TAGS:
        return block.has_main or (
            block.has_article and block.has_title and not block.has_end_tag
        )
    has_most_text = 2 * block.chars > page_chars
    if block.has_title:
        return block.has_article or block.has_story or has_most_text
    if block.marks == {"form"}:
        return block.has_heading and block.chars >= 0.9 * page_chars
    is_layout = block.has_article or "content" in block.name or "layout" in block.name
    return (
        has_most_text and is_layout and block.has_sidebar and block.marks == {"sidebar"}
    )


def _find_comments_by_heading(lines: list[Line]) -> Iterator[range]:
    """Yield line ranges from a heading such as "12 comments" to the end of its enclosing element.

    A heading followed by one of the same or higher rank in its container is treated as an article
    section and skipped.
    """
    top_later_headings = {}
    for index in reversed(range(len(lines))):
        text, _, block = lines[index]
        if not block.is_heading or block.is_furniture:
            continue
        top_later_heading = top_later_headings.get(block.home, "h7")
        if block.tag == "h1" or not _COMMENTS_HEADING.fullmatch(text):
            top_later_headings[block.home] = min(top_later_heading, block.tag)
        elif top_later_heading > block.tag:
            yield range(index, _nearest_multiline_block(block).last_line + 1)


def _find_comments_by_reply_link(lines: list[Line]) -> Iterator[range]:
    """Yield the line range of each element with a "Reply" link that follows a content paragraph."""
    first_paragraph = len(lines)
    for index, (text, prose_chars, block) in enumerate(lines):
        if prose_chars >= _PARAGRAPH_CHARS and not block.is_furniture:
            first_paragraph = min(first_paragraph, index)
        elif not prose_chars and text.lower() in _REPLY_LINKS:
            comment = _nearest_multiline_block(block)
            start = comment.last_line + 1 - comment.lines
            if start > first_paragraph and not comment.has_title:
                yield range(start, comment.last_line + 1)


def _nearest_multiline_block(block: Block) -> Block:
    """Return ``block`` or its nearest ancestor that contains more than one line."""
    while block.lines == 1 and block.parent:
        block = block.parent
    return block


def _mark_as_boilerplate(lines: list[Line], spans: list[range]) -> list[Line]:
    stop_by_start = {span.start: span.stop for span in sorted(spans, key=len)}
    marked = []
    stop = 0
    boilerplate_block = Block("div", None, is_furniture=True)
    for index, line in enumerate(lines):
        stop = max(stop, stop_by_start.get(index, 0))
        marked.append(line._replace(block=boilerplate_block) if index < stop else line)
    return marked
