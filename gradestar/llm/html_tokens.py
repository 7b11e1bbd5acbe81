"""Linear-time tokenisation of a web page into a flat sequence of tags and text runs.

Elements whose markup identifies them as boilerplate, such as menus, adverts and comments, collapse to a single tag.
Each token has a feature, which gives its type, and a zone, which indicates whether the page marks it as content.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

# Token zones: inside the page's article element, inside its main element if it has no article, outside that
# element, or on a page with neither.
ARTICLE = "article"
MAIN = "main"
OUTSIDE = "outside"
UNMARKED = "unmarked"

# HTML tags grouped by their role in text extraction.
TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd figcaption caption address summary".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    """html head body main article section div center header footer nav aside menu form fieldset dialog details
    figure hgroup ul ol dl table thead tbody tfoot tr td th hr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select template svg canvas object audio video".split()
)
_NON_BOILERPLATE_TAGS = frozenset("html body main h1 h2 h3 h4 h5 h6 tr th".split())
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in class, id or role attributes that identify boilerplate, headers and articles.
_BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar search
    footer contentinfo copyright sidebar aside complementary widget related recommended share sharing social
    notice cookie cookies consent gdpr alert dialog modal popup newsletter subscribe signup login
    ad ads advert adverts advertisement advertising adsbygoogle banner sponsor sponsored promo
    comment comments reply replies respond discussion""".split()
)
_HEADER_NAMES = frozenset("header masthead".split())
_ARTICLE_NAMES = frozenset("article post entry story".split())

# Every alternative can match up to the end of input, so a long scan never fails and gets retried at a later offset.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(r"(?<![\w-])(?:has|with|no|is|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+\d{8,}+;?")
_LEADING_ZEROS_PATTERN = re.compile(r"&#0+(?=\d)")


@dataclass(slots=True)
class Token:
    """A tag or text run. ``feature`` is ``<name>`` for a tag, and the enclosing block or link's tag name for text."""

    feature: str
    text: str
    words: int = 0
    ends_block: bool = False
    zone: str = UNMARKED


@dataclass(slots=True)
class _Element:
    """An HTML element spanning the events from ``start`` to ``end``. A main element counts as a headline."""

    name: str
    kind: str
    block: str
    start: int
    end: int = 0
    words: int = 0
    has_headline: bool = False


def tokenize_page(html: str) -> list[Token]:
    """Split a page into tokens, skipping scripts, styles and comments. Malformed markup never raises an error."""
    outline = _PageOutline(html)
    tokens = []
    open_zone_starts = []
    zone_spans = []
    position = 0
    while position < len(outline.events):
        event = outline.events[position]
        if isinstance(event, Token):
            tokens.append(event)
        elif position == event.start and _is_boilerplate(
            event, outline.words, in_article=bool(open_zone_starts)
        ):
            tokens.append(
                Token("<furniture>", " ", ends_block=event.name in BLOCK_TAGS)
            )
            position = event.end
        elif event.name == "br":
            # A single <br> is whitespace; two in a row are a paragraph break.
            previous = next(
                (
                    token
                    for token in reversed(tokens[-2:])
                    if token.words or token.feature == "<br>"
                ),
                None,
            )
            tokens.append(
                Token(
                    "<br>",
                    " ",
                    ends_block=previous is not None and previous.feature == "<br>",
                )
            )
        else:
            if event.kind in (ARTICLE, MAIN) and position == event.start:
                open_zone_starts.append(len(tokens))
            tokens.append(
                Token(f"<{event.name}>", "", ends_block=event.name in BLOCK_TAGS)
            )
            if event.kind in (ARTICLE, MAIN) and position == event.end:
                zone_spans.append((event, range(open_zone_starts.pop(), len(tokens))))
        position += 1
    _assign_zones(tokens, zone_spans)
    return tokens


def _is_boilerplate(element: _Element, page_word_count: int, in_article: bool) -> bool:
    if element.kind == "furniture":
        return True
    # Some pages wrap all content in a form, name a wrapper after its sidebar, or put the headline in a header.
    wraps_page = element.has_headline and 2 * element.words > page_word_count
    if element.kind == "header":
        return not (wraps_page or in_article and element.has_headline)
    return element.kind == "likely furniture" and not wraps_page


def _assign_zones(
    tokens: list[Token], zone_spans: list[tuple[_Element, range]]
) -> None:
    """Set each token's zone based on the best article or main element.

    Candidates need a headline or at least a third of the words. Articles rank above main elements, with ties broken
    by the presence of a headline and then by word count.
    """
    word_offsets = list(accumulate((token.words for token in tokens), initial=0))
    candidates = {}
    for element, span in zone_spans:
        word_count = word_offsets[span.stop] - word_offsets[span.start]
        if word_count and (element.has_headline or 3 * word_count >= word_offsets[-1]):
            candidates.setdefault(
                (element.kind == ARTICLE, element.has_headline, word_count),
                (element.kind, span),
            )
    if candidates:
        zone, span = candidates[max(candidates)]
        for index, token in enumerate(tokens):
            token.zone = zone if index in span else OUTSIDE


class _PageOutline:
    """A page parsed into ``events``: its text tokens, plus each element once at its start and once at its end."""

    def __init__(self, html: str):
        self.events: list[_Element | Token] = []
        self._open = [_Element("", "plain", "body", -1)]
        self._depths = Counter()
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if tag and is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        while len(self._open) > 1:
            self._end(self._open[-1].name)
        self.words = self._open[0].words

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            text = _decode_char_refs(raw_text) if "&" in raw_text else raw_text
            word_count = len(text.split())
            self._open[-1].words += word_count
            self.events.append(
                Token(
                    "a" if self._depths["a"] else self._open[-1].block, text, word_count
                )
            )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while (block := self._open[-1].block) in (
                "p",
                "head",
            ) or block in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(block)
        in_code = self._depths["pre"] or self._depths["code"]
        block = tag if tag in BLOCK_TAGS else self._open[-1].block
        element = _Element(
            tag,
            "plain" if in_code else _classify_element(tag, attributes),
            block,
            len(self.events),
        )
        element.end, element.has_headline = (
            element.start,
            tag == "h1" or element.kind == MAIN,
        )
        self.events.append(element)
        if tag not in _VOID_TAGS and (
            tag in BLOCK_TAGS or not attributes.endswith("/")
        ):
            self._open.append(element)
            self._depths[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        depth = self._depths[tag]
        if not depth and tag in ("p", "br"):
            self._start("hr" if tag == "p" else tag, "")
        while depth and self._depths[tag] == depth:
            element = self._open.pop()
            element.end = len(self.events)
            self.events.append(element)
            self._depths[element.name] -= 1
            self._open[-1].words += element.words
            self._open[-1].has_headline |= element.has_headline


def _classify_element(tag: str, attribute_text: str) -> str:
    """Classify an element by its tag name and attributes."""
    if tag in _BOILERPLATE_TAGS:
        return "furniture"
    keywords = set()
    if attribute_text:
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        if tag not in ("html", "body") and (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        ):
            return "furniture"
        if (
            attributes.get("role") == "main"
            or attributes.get("itemprop") == "articleBody"
        ):
            return MAIN
        identifiers = " ".join(
            attributes[key] for key in ("class", "id", "role") if key in attributes
        )
        if identifiers and tag not in _NON_BOILERPLATE_TAGS:
            keywords = {
                part.lower()
                for part in _NAME_PART_PATTERN.findall(
                    _STATE_CLASS_PATTERN.sub("", identifiers)
                )
            }
    if tag == "form" or keywords & _BOILERPLATE_NAMES:
        return "likely furniture"
    if (tag == "header" or keywords & _HEADER_NAMES) and not keywords & _ARTICLE_NAMES:
        return "header"
    return tag if tag in (ARTICLE, MAIN) else "plain"


def _decode_char_refs(text: str) -> str:
    """Decode character references, first normalising long numeric ones that could exceed Python's int digit limit."""
    if "&#" in text:
        text = _LEADING_ZEROS_PATTERN.sub(
            "&#", _OVERLONG_CHAR_REF_PATTERN.sub("�", text)
        )
    return unescape(text)
