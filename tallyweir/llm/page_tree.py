"""Parse HTML, including malformed markup, into a tree of containers and text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements whose start and end tags terminate a text block.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul
    """.split())
# Void elements, and elements whose tags do not help locate the article.
_UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Elements and ARIA roles that contain boilerplate.
_BOILERPLATE_TAGS = frozenset("""
    aside audio button canvas dialog footer form menu nav object select svg template video
    alert alertdialog banner complementary contentinfo menubar navigation search
    """.split())
# Keywords in a class or id that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset("""
    advert advertisement breadcrumb breadcrumbs comment comments consent cookie cookies newsletter
    notice pagination popup promo related replies reply share social sponsor sponsored subscribe
    """.split())
# Keywords that usually indicate boilerplate but also appear on wrappers, as in "has-sidebar".
_LAYOUT_KEYWORDS = frozenset(
    "ad ads banner footer header masthead menu modal nav navbar navigation sidebar widget".split()
)
# Keywords that indicate article content.
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Every alternative can match up to the end of the page, so no input causes backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | <(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?
      | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

ARTICLE_TAGS = ("article", "main")
CONTENT, SUSPECT, FURNITURE = range(3)


@dataclass(eq=False)
class Element:
    """An HTML element. It inherits `doubt`, its boilerplate level; article tags clear SUSPECT."""

    tag: str
    parent: "Element | None" = None
    doubt: int = CONTENT
    emphasis: int = 1
    is_link: bool = False
    depth: int = 0


@dataclass
class TextBlock:
    """Text between block tags or line breaks, with its containing element and link text length."""

    owner: Element
    text: str
    linked: int


def parse_text_blocks(page: str) -> list[TextBlock]:
    """Return the visible text blocks in document order, excluding definite boilerplate.

    An element's parent is its nearest enclosing block element.
    """
    stack, open_tags = [Element("body")], Counter()
    blocks, text_parts, link_lengths = [], [], []

    def get_container() -> Element:
        top = stack[-1]
        return top if top.tag in _BLOCK_TAGS or top.parent is None else top.parent

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            popped_tag = stack.pop().tag
            open_tags[popped_tag] -= 1
            if popped_tag == tag:
                break

    def add_text(raw: str) -> None:
        if raw and stack[-1].doubt == get_container().doubt < FURNITURE:
            text_parts.append(_decode_entities(raw))
            if stack[-1].is_link:
                link_lengths.append(len(text_parts[-1].strip()))

    def flush_block() -> None:
        if text := " ".join("".join(text_parts).split()):
            blocks.append(
                TextBlock(get_container(), text, min(sum(link_lengths), len(text)))
            )
        text_parts.clear()
        link_lengths.clear()

    position = 0
    for match in _MARKUP_PATTERN.finditer(page):
        add_text(page[position : match.start()])
        position = match.end()
        tag = (match[3] or "").lower()
        if tag in _BLOCK_TAGS or tag == "br":
            flush_block()
        if match[2]:
            if tag in _BLOCK_TAGS or stack[-1].tag not in _BLOCK_TAGS:
                close_tag(tag)
            continue
        while tag in _IMPLICITLY_CLOSED_BY.get(get_container().tag, ()):
            close_tag(get_container().tag)
        is_self_closing = tag not in _BLOCK_TAGS and match[0].endswith(
            ('"/>', " />", f"{tag}/>")
        )
        if tag and tag not in _UNTRACKED_TAGS and not is_self_closing:
            top, parent = stack[-1], get_container()
            boilerplate_level, score_multiplier = _classify_element(
                tag, match[4], any(map(open_tags.get, ARTICLE_TAGS))
            )
            boilerplate_level = max(boilerplate_level, top.doubt)
            if boilerplate_level == SUSPECT and tag in ARTICLE_TAGS:
                boilerplate_level = CONTENT
            is_link = top.is_link or tag == "a"
            stack.append(
                Element(
                    tag,
                    parent,
                    boilerplate_level,
                    score_multiplier,
                    is_link,
                    parent.depth + 1,
                )
            )
            open_tags[tag] += 1
    add_text(page[position:])
    flush_block()
    return blocks


def _decode_entities(raw: str) -> str:
    if "&#" in raw:
        # Python rejects integers with thousands of digits; they are invalid code points anyway.
        raw = re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw)
    return html.unescape(raw)


def _classify_element(
    tag: str, raw_attributes: str, in_article: bool
) -> tuple[int, int]:
    """Return an element's boilerplate level and content score multiplier."""
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return SUSPECT if tag == "form" else FURNITURE, 1
    attrs = {
        name: "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
    }
    words = re.findall("[a-z]+", f"{attrs.get('class', '')} {attrs.get('id', '')}")
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    # Check only the first word on article tags, since later classes list topics and features.
    has_boilerplate_keyword = not _BOILERPLATE_KEYWORDS.isdisjoint(
        words[:1] if tag in ARTICLE_TAGS else words
    )
    if is_hidden or has_boilerplate_keyword or attrs.get("role") in _BOILERPLATE_TAGS:
        return FURNITURE, 1
    score_multiplier = (
        4 if tag in ARTICLE_TAGS else 1 if _ARTICLE_KEYWORDS.isdisjoint(words) else 2
    )
    return CONTENT if _LAYOUT_KEYWORDS.isdisjoint(words) else SUSPECT, score_multiplier
