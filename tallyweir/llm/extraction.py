"""Main-content extraction from web pages by scoring DOM elements.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors
with decreasing weight. A container's score is discounted by its link density. The top-scoring
container is selected, along with any siblings that also score well or are plain prose.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, make_valid_utf8

from tallyweir.llm.page_tree import (
    ARTICLE_TAGS,
    CONTENT,
    TextBlock,
    Element,
    parse_text_blocks,
)

# Elements that can contain a whole article. Lists, blockquotes, etc. only contain part of one.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_GROUP_TAGS = _CONTAINER_TAGS | {"dl", "ol", "table", "ul"}
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 3, 1 / 6)
_SIBLING_SCORE_RATIO = 0.2
_MAX_LABEL_LENGTH = 80
_MAX_PROSE_LINK_DENSITY = 0.25
_MIN_MENU_LINK_DENSITY = 0.8


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the main `text` extracted from `html`, and its length `n_chars`, without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are
    removed. HTML entities are decoded, whitespace within a block is collapsed, and blocks are
    joined with newlines. Null, empty and textless pages yield an empty string. All rows are kept,
    including duplicates, and existing `text` and `n_chars` columns are overwritten.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(html.as_py() or "") for html in html_batch), pa.string()
        )

    extracted = pages.withColumn("text", extract_text_udf(make_valid_utf8("html")))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def extract_main_text(html: str) -> str:
    """Extract the article text from one page. Ties go to the container that was scored first."""
    blocks = _select_candidate_blocks(parse_text_blocks(html))
    if not blocks:
        return ""

    elements = _list_elements_top_down(blocks)
    raw_scores, text_lengths, link_lengths = _score_elements(blocks, elements)
    sentences_and_headings = {
        block.owner
        for block in blocks
        if block.owner.tag in _HEADING_TAGS or block.text.endswith(tuple(".!?。"))
    }

    def link_density(element: Element) -> float:
        return link_lengths[element] / text_lengths[element]

    def score(element: Element) -> float:
        return element.emphasis * raw_scores[element] * (1 - link_density(element))

    def is_main_content(element: Element) -> bool:
        density = link_density(element)
        is_menu = element.tag in _GROUP_TAGS and density >= _MIN_MENU_LINK_DENSITY
        if is_menu or element.doubt > best.doubt:
            return False
        if element.parent is best.parent and best.tag not in ARTICLE_TAGS:
            is_prose = (
                element.tag not in _CONTAINER_TAGS
                and density <= _MAX_PROSE_LINK_DENSITY
            )
            is_complete = (
                element in sentences_and_headings
                or text_lengths[element] > _MAX_LABEL_LENGTH
            )
            return (is_prose and is_complete) or score(
                element
            ) > _SIBLING_SCORE_RATIO * score(best)
        return element.parent in selected

    best = max(raw_scores, key=score)
    selected = {best}
    for element in filter(is_main_content, elements):
        selected.add(element)
    return (
        "\n".join(block.text for block in blocks if block.owner in selected)
        if score(best)
        else ""
    )


def _score_elements(
    blocks: list[TextBlock], elements: list[Element]
) -> tuple[Counter, Counter, Counter]:
    """Return each element's raw score, total text length and total link text length."""
    containers: dict[Element | None, tuple[Element, ...]] = {None: ()}
    for element in elements:
        own_container = (element,) if element.tag in _CONTAINER_TAGS else ()
        containers[element] = (
            own_container + containers[element.parent][: len(_ANCESTOR_SCORE_WEIGHTS)]
        )

    raw_scores = Counter()
    text_lengths = Counter()
    link_lengths = Counter()
    for block in blocks:
        text_lengths[block.owner] += len(block.text)
        link_lengths[block.owner] += block.linked
        block_score = sum(map(block.text.count, ",，、،")) + len(block.text) / 50
        for ancestor, weight in zip(containers[block.owner], _ANCESTOR_SCORE_WEIGHTS):
            raw_scores[ancestor] += weight * block_score
    for element in reversed(elements):
        text_lengths[element.parent] += text_lengths[element]
        link_lengths[element.parent] += link_lengths[element]
    return raw_scores, text_lengths, link_lengths


def _select_candidate_blocks(blocks: list[TextBlock]) -> list[TextBlock]:
    """Return the blocks not flagged as possible boilerplate.

    If all are flagged (e.g. the page is one big form), fall back to the paragraph blocks, provided
    there are at least two.
    """
    paragraphs = [block for block in blocks if block.owner.tag == "p"]
    content_blocks = [block for block in blocks if block.owner.doubt == CONTENT]
    return content_blocks or (paragraphs if len(paragraphs) > 1 else [])


def _list_elements_top_down(blocks: list[TextBlock]) -> list[Element]:
    """Return the elements that contain the blocks, and their ancestors, ordered by depth."""
    elements = set()
    for block in blocks:
        element = block.owner
        while element is not None and element not in elements:
            elements.add(element)
            element = element.parent
    return sorted(elements, key=lambda element: element.depth)
