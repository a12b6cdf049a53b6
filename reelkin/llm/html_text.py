"""Extract the main content of web pages by scoring the DOM tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with decreasing
weights. An element's score is discounted by its link density. The best-scoring container is kept, along with any
siblings that appear to continue the same article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from reelkin.llm.corpus import limit_batch_size, sanitize_text
from reelkin.llm.html_tree import HEADINGS, Element, Page, parse_page
from reelkin.llm.words import rebatch_by_text_bytes

# Tags, ARIA roles and class/id keywords used to classify elements as non-text, boilerplate or article content.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe math noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
SECONDARY_CONTENT_KEYWORDS = frozenset(
    "comment comments recommended related replies".split()
)
ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)-\S*")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

PARAGRAPH_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre summary td th".split()
)
PROSE_TAGS = PARAGRAPH_TAGS - {"td", "th"} | frozenset("dl figure ol table ul".split())
COMMAS = ",،、，"

MIN_PARAGRAPH_CHARS = 25
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_BONUS = 25
SIBLING_SHARE, SIBLING_SCORE = 0.2, 10
ALTERNATIVE_SCORE_RATIO = 0.75
PROSE_LINK_DENSITY = 1 / 3
MENU_LINK_DENSITY = 2 / 3
WRAPPER_CHARS = 200


class Paragraph(NamedTuple):
    element: Element
    text: str
    link_chars: int


def extract_articles(pages: DataFrame) -> DataFrame:
    """Apply :func:`main_text` to each ``(page_id, url, html)`` row and return ``(page_id, url, text, n_chars)``.

    Null or empty HTML and pages without an article produce empty text. IDs and URLs are passed through, including
    nulls and duplicates. Each page is parsed in full, in linear time, without a shuffle.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            texts = pa.array(
                map(main_text, batch["text"].to_pylist()), batch["text"].type
            )
            yield batch.drop_columns("text").append_column("text", texts)

    html_df = limit_batch_size(pages).select(
        "page_id", "url", sanitize_text("html").alias("text")
    )
    return html_df.mapInArrow(extract_batches, html_df.schema).withColumn(
        "n_chars", length("text").cast("long")
    )


def main_text(html: str) -> str:
    """Return the article's blocks in document order, one per line, with entities decoded and whitespace collapsed."""
    page = parse_page(html)
    _mark_boilerplate(page)
    paragraphs = list(_iter_paragraphs(page))
    _score_elements(page.elements, paragraphs)
    best = _find_best_container(page.elements)
    if best is None:
        return ""
    for element in page.elements:
        if element.parent is best.parent:
            element.kept = element is best or _is_article_continuation(element, best)
        elif element.parent:
            element.kept = element.parent.kept and not _is_menu(element)
    return "\n".join(
        paragraph.text for paragraph in paragraphs if paragraph.element.kept
    )


def _name_tokens(element: Element) -> set[str]:
    names = " ".join(
        element.attributes.get(attr, "") for attr in ("class", "id", "itemprop")
    )
    return {
        token.lower()
        for token in NAME_TOKEN_PATTERN.findall(MODIFIER_CLASS_PATTERN.sub("", names))
    }


def _mark_boilerplate(page: Page) -> None:
    """Mark hidden and boilerplate elements as dropped. Headings in an article's own header are kept.

    Forms and elements with boilerplate keywords are exempt if they wrap the page's main content.
    """
    for block in page.blocks:
        for element, text in block:
            element.plain_chars += (
                0
                if element.in_link or element.tag in NON_TEXT_TAGS
                else len(text.strip())
            )
    for element in reversed(page.elements[1:]):
        element.parent.plain_chars += element.plain_chars
        element.parent.has_landmark |= element.has_landmark
        element.parent.has_article |= element.has_article

    wrapper_threshold = max(page.elements[0].plain_chars / 2, WRAPPER_CHARS)
    for element in page.elements[1:]:
        tokens = _name_tokens(element) if element.attributes else set()
        has_primary_article = element.has_article and tokens.isdisjoint(
            SECONDARY_CONTENT_KEYWORDS
        )
        wraps_content = (
            element.has_landmark or has_primary_article
        ) and element.plain_chars > wrapper_threshold
        is_header = (
            element.tag == "header" or "header" in tokens
        ) and not wraps_content
        element.in_header = is_header or element.parent.in_header
        element.named_article = element.tag in ARTICLE_TAGS or not tokens.isdisjoint(
            ARTICLE_KEYWORDS
        )
        element.dropped = (
            element.parent.dropped
            or element.tag in NON_TEXT_TAGS
            or element.tag in BOILERPLATE_TAGS
            or (
                bool(element.attributes)
                and _is_hidden_or_boilerplate(element.attributes)
            )
            or (is_header and not element.article)
            or (
                (element.tag == "form" or not tokens.isdisjoint(BOILERPLATE_KEYWORDS))
                and not wraps_content
            )
        )


def _is_hidden_or_boilerplate(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
    return (
        is_hidden
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in BOILERPLATE_ROLES
    )


def _iter_paragraphs(page: Page) -> Iterator[Paragraph]:
    for block in page.blocks:
        fragments = [(element, text) for element, text in block if not element.dropped]
        if text := " ".join("".join(text for _, text in fragments).split()):
            block_element = fragments[0][0].block
            if not block_element.in_header or block_element.tag in HEADINGS:
                link_chars = sum(
                    len(" ".join(text.split()))
                    for element, text in fragments
                    if element.in_link
                )
                yield Paragraph(block_element, text, link_chars)


def _score_elements(elements: list[Element], paragraphs: list[Paragraph]) -> None:
    for element, text, link_chars in paragraphs:
        element.chars += len(text)
        element.link_chars += link_chars
        score = (
            min(len(text) / MIN_PARAGRAPH_CHARS, 1)
            + min(len(text) // 100, 3)
            + sum(map(text.count, COMMAS))
        )
        ancestor = element.parent.block if element.tag in PARAGRAPH_TAGS else element
        for weight in ANCESTOR_WEIGHTS:
            ancestor.points += score * weight
            if not ancestor.parent:
                break
            ancestor = ancestor.parent.block
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _link_density(element: Element) -> float:
    return element.link_chars / max(element.chars, 1)


def _content_score(element: Element) -> float:
    return element.points * (1 - _link_density(element))


def _candidate_score(element: Element) -> float:
    return (element.points + ARTICLE_BONUS * element.named_article) * (
        1 - _link_density(element)
    )


def _is_menu(element: Element) -> bool:
    is_container = (
        element.block is element
        and element.tag not in PARAGRAPH_TAGS
        and element.tag != "tr"
    )
    return is_container and _link_density(element) > MENU_LINK_DENSITY


def _find_best_container(elements: list[Element]) -> Element | None:
    """Return the main content container, or ``None`` if there are no candidates.

    The top candidate is promoted to its enclosing ``article`` or, if it has none and at least two alternatives
    score nearly as high, to their common ancestor. A wrapper with no other text replaces its child and inherits
    its score, which is updated in place.
    """
    candidates = [
        element for element in elements if element.points and not _is_menu(element)
    ]
    if not candidates:
        return None
    best = max(candidates, key=_candidate_score)
    if best.article:
        best = best.article
    else:
        alternatives = [
            element
            for element in candidates
            if _candidate_score(element)
            >= ALTERNATIVE_SCORE_RATIO * _candidate_score(best)
            and not (element.holds(best) or best.holds(element))
        ]
        while len(alternatives) > 1 and not (
            best.holds(alternatives[0]) and best.holds(alternatives[-1])
        ):
            best = best.parent
    for element in reversed(elements[1:]):
        if element.parent.chars == element.chars:
            element.parent.points = max(element.parent.points, element.points)
            best = (
                element.parent
                if element is best and best.tag not in ARTICLE_TAGS
                else best
            )
    return best


def _is_article_continuation(sibling: Element, best: Element) -> bool:
    """Return whether a sibling of the best container is part of the article.

    ``article`` and ``main`` containers are self-contained, so only siblings with the same tag can continue them.
    """
    if best.tag in ARTICLE_TAGS and sibling.tag != best.tag:
        return False
    if sibling.tag in PROSE_TAGS:
        return _link_density(sibling) <= PROSE_LINK_DENSITY
    tag_and_class = sibling.tag, sibling.attributes.get("class")
    if tag_and_class == (best.tag, best.attributes.get("class")) and (
        tag_and_class[1] or sibling.tag == "section"
    ):
        return not _is_menu(sibling)
    return _content_score(sibling) >= max(
        SIBLING_SCORE, SIBLING_SHARE * _content_score(best)
    )
