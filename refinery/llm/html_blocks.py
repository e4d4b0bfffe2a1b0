"""Flatten a web page into text blocks, each with features describing its HTML context."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Block-level elements, void elements (no end tag), and elements with no visible prose.
_BLOCK_TAGS = _name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HIDDEN_TAGS = _name_set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video"
)
# Elements implicitly closed by the next tag of the same name, headings, and boilerplate elements.
_AUTO_CLOSING_TAGS = _name_set("a dd dt li td th tr")
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_BOILERPLATE_TAGS = _name_set("aside dialog footer form menu nav")

# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply share sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
_ARTICLE_KEYWORDS = _name_set("article content entry main post story")
# Classes with these prefixes describe a state or topic, as in "has-sidebar" or "tag-social".
_QUALIFIER = re.compile(r"\b(?:has|with|no|tag|category)-\S+")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Eight digits already exceed the Unicode range, and Python's int() rejects thousands of digits.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Closes any unterminated quote, tag or comment. Otherwise the parser rescans from each "<".
_EOF_SENTINEL = """<!-- '" -->"""


class Block(NamedTuple):
    """A text block. `furniture` and `article` flag an enclosing boilerplate or article element."""

    text: str
    words: int
    link_density: float
    heading: bool
    furniture: bool
    article: bool


BLOCK_TYPE = (
    "struct<text: string, words: int, link_density: double, heading: boolean, "
    "furniture: boolean, article: boolean>"
)


class _ElementContext(NamedTuple):
    tag: str = ""
    unseen: bool = False
    link: bool = False
    heading: bool = False
    furniture: bool = False
    article: bool = False


def split_blocks(html: str) -> list[Block]:
    """Return visible blocks in page order, with character references decoded and whitespace collapsed.

    A single <br> is whitespace, and two in a row end a block. Unclosed and unmatched tags are
    tolerated. As in a browser, "<![" opens a comment, and a truncated tag or comment yields no text.
    """
    parser = _BlockParser()
    parser.feed(
        _LONG_CHAR_REFERENCE.sub(r"&#\1", html).replace("<![", "<! [") + _EOF_SENTINEL
    )
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_ElementContext()]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._chars = self._link_chars = self._furniture_chars = 0
        self._began_in = self._stack[0]
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._stack[-1].unseen:
            if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
                self.end_block()
            elif tag == "br":
                self._parts.append(" ")
                self._after_break = True
            if tag in _BLOCK_TAGS:
                self._close("p")
        if tag in _VOID_TAGS:
            return
        if tag in _AUTO_CLOSING_TAGS and self._stack[-1].tag == tag:
            self._close(tag)
        self._stack.append(self._entered(tag, dict(attrs)))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)
        if tag in _BLOCK_TAGS and not self._stack[-1].unseen:
            self.end_block()

    def handle_data(self, data: str) -> None:
        context = self._stack[-1]
        if context.unseen:
            return
        self._parts.append(data)
        if n_chars := len(data.strip()):
            if not self._chars:
                self._began_in = context
            self._chars += n_chars
            self._link_chars += n_chars * context.link
            self._furniture_chars += n_chars * context.furniture
            self._after_break = False

    def end_block(self) -> None:
        if self._chars:
            words = "".join(self._parts).split()
            start_context = self._began_in
            block = Block(
                text=" ".join(words),
                words=len(words),
                link_density=self._link_chars / self._chars,
                heading=start_context.heading,
                furniture=2 * self._furniture_chars > self._chars,
                article=start_context.article,
            )
            self.blocks.append(block)
            self._chars = self._link_chars = self._furniture_chars = 0
        self._parts.clear()

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` element and any unclosed elements nested inside it."""
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def _entered(self, tag: str, attrs: dict[str, str | None]) -> _ElementContext:
        _, is_hidden, is_link, is_heading, is_boilerplate, is_article = self._stack[-1]
        keywords: set[str] = set()
        if attrs and tag not in ("html", "body"):
            attr_text = " ".join(
                attrs.get(name) or "" for name in ("class", "id", "role")
            )
            keywords = {
                word.lower() for word in _WORD.findall(_QUALIFIER.sub("", attr_text))
            }
            is_hidden |= "hidden" in attrs or bool(
                _HIDDEN_STYLE.search(attrs.get("style") or "")
            )
        # Some sites wrap the whole page in a form, or name a wrapper after its sidebar.
        if tag == "main" or attrs.get("role") == "main":
            is_boilerplate = False
        else:
            is_page_header = (
                tag == "header" or "header" in keywords
            ) and not is_article
            is_boilerplate |= (
                is_page_header
                or tag in _BOILERPLATE_TAGS
                or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
            )
        is_article |= tag in ("article", "main") or not _ARTICLE_KEYWORDS.isdisjoint(
            keywords
        )
        is_link |= tag == "a" and "href" in attrs
        is_hidden |= tag in _HIDDEN_TAGS
        is_heading |= tag in _HEADING_TAGS
        return _ElementContext(
            tag, is_hidden, is_link, is_heading, is_boilerplate, is_article
        )
