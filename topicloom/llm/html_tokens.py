"""HTML tokenizer that converts a web page into a sequence of tag and text tokens."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Elements that begin a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never part of an article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related "
    "share sidebar social sponsor sponsored subscribe".split()
)
# Semantic elements that mark a page's main content.
ARTICLE_TAGS = frozenset(["article", "main"])
# Some sites wrap their article in a form, or in a container named after the adjacent sidebar.
WRAPPERS = frozenset(["form", "sidebar"])

WORD = "word"
LINKED_WORD = "linked word"
FURNITURE = "furniture"

# As in a browser, an unterminated comment, tag or raw text element consumes the rest of the page.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Truncate to eight digits: that already exceeds the Unicode range, and ``unescape`` fails on thousands of digits.
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*+", re.ASCII)
# Modifier classes such as "has-sidebar" or "tag-cookies" describe the article or its layout, not boilerplate.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S++")


class Token(NamedTuple):
    """A tag, a text run, or an entire boilerplate element collapsed into a single token.

    ``kind`` is the feature for which a weight is learned. ``count`` is the word count for text, or 1 for a tag.
    ``article`` is the 1-based index of the innermost enclosing ``ARTICLE_TAGS`` element, or 0 if there is none.
    """

    kind: str
    count: int
    text: str
    ends_block: bool
    article: int


class _OpenElement(NamedTuple):
    tag: str
    is_furniture: bool
    article: int


def tokenize_html(html: str | None) -> list[Token]:
    """Tokenize a page, tolerating malformed markup and decoding character references. Null is treated as empty.

    If the page has only links and boilerplate, fall back to any article elements nested inside ``WRAPPERS``.
    """
    tokens = _tokenize(html or "", excused=frozenset())
    if not html or _has_words(tokens):
        return tokens
    fallback_tokens = [
        token for token in _tokenize(html, WRAPPERS) if token.article or not token.text
    ]
    return fallback_tokens if _has_words(fallback_tokens) else tokens


def _has_words(tokens: list[Token]) -> bool:
    return any(token.kind == WORD and token.count for token in tokens)


def _tokenize(html: str, excused: frozenset[str]) -> list[Token]:
    parser, position = _PageParser(excused), 0
    for markup in _MARKUP.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["slash"]:
            parser.end_element(markup["tag"].lower())
        elif markup["tag"]:
            parser.start_element(markup["tag"].lower(), markup["attributes"].lower())
    parser.add_text(html[position:])
    return parser.tokens


class _PageParser:
    """A parser that accumulates tokens and tracks the stack of open elements.

    Outside an article, the tags and names in ``excused`` are exempt from boilerplate detection.
    """

    def __init__(self, excused: frozenset[str]):
        self.tokens: list[Token] = []
        self._excused = excused
        self._stack = [_OpenElement("", False, 0)]
        self._n_open = Counter()
        self._n_articles = 0

    def start_element(self, tag: str, attributes: str) -> None:
        """Handle a start tag, first closing any elements whose end tag it implies."""
        if tag in BLOCK_TAGS and tag != "br" and self._n_open["p"]:
            self._close("p")
        if tag in ("a", "li") and self._stack[-1].tag == tag:
            self._close(tag)
        parent = self._stack[-1]
        if tag == "main":
            # Don't inherit the boilerplate flag: some sites wrap the whole page in a form or leave a menu unclosed.
            parent = parent._replace(is_furniture=False)
        is_boilerplate = parent.is_furniture or _is_boilerplate(
            tag, attributes, parent.article > 0, self._excused
        )
        if not parent.is_furniture:
            kind = FURNITURE if is_boilerplate else _tag_kind(tag, "")
            self.tokens.append(Token(kind, 1, "", tag in BLOCK_TAGS, parent.article))
        if (
            tag not in VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._n_articles += tag in ARTICLE_TAGS
            self._stack.append(
                _OpenElement(
                    tag,
                    is_boilerplate,
                    self._n_articles if tag in ARTICLE_TAGS else parent.article,
                )
            )
            self._n_open[tag] += 1

    def end_element(self, tag: str) -> None:
        """Handle an end tag. An unmatched end tag still counts as a tag token."""
        element = self._close(tag) if self._n_open[tag] else self._stack[-1]
        if not element.is_furniture:
            self.tokens.append(
                Token(
                    _tag_kind(tag, "/"),
                    1,
                    "",
                    tag in BLOCK_TAGS,
                    self._stack[-1].article,
                )
            )

    def add_text(self, raw_text: str) -> None:
        """Emit a token for the text between markup, unless it is empty or inside boilerplate."""
        if raw_text and not self._stack[-1].is_furniture:
            text, kind = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw_text)), (
                LINKED_WORD if self._n_open["a"] else WORD
            )
            self.tokens.append(
                Token(kind, len(text.split()), text, False, self._stack[-1].article)
            )

    def _close(self, tag: str) -> _OpenElement:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._stack.pop()
            self._n_open[element.tag] -= 1
            if element.tag == tag:
                return element


def _tag_kind(tag: str, slash: str) -> str:
    return f"<{slash}{tag if tag in BLOCK_TAGS or tag in ('a', 'img') else 'inline'}>"


def _is_boilerplate(
    tag: str, attributes: str, in_article: bool, excused: frozenset[str]
) -> bool:
    if tag in ("html", "body", "main"):
        return False
    if tag in BOILERPLATE_TAGS and (in_article or tag not in excused):
        return True
    attrs = dict(_ATTRIBUTE.findall(attributes))
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return True
    names = " ".join(attrs[name] for name in ("class", "id", "role") if name in attrs)
    keywords = (
        {tag, *re.findall("[a-z]+", _MODIFIER_CLASS.sub("", names))} if names else {tag}
    )
    if in_article:
        return not BOILERPLATE_NAMES.isdisjoint(keywords)
    return "header" in keywords or not BOILERPLATE_NAMES.isdisjoint(keywords - excused)
