"""Extract the main text of web pages from the highest-scoring slot of their host's template.

The template identifies static text and slots that contain only links or recurring text, and records each slot's
average prose length across the host. This finds short articles even next to a long sidebar or many comments. If
a host has too few pages for a template, or a page does not match it, extraction falls back to per-page statistics.
"""

from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
    xxhash64,
)

from martwright.llm.html_blocks import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    Page,
    read_page,
)
from martwright.llm.html_templates import (
    BOILERPLATE_RATIO,
    TEMPLATE_ENTRY_DTYPE,
    SupportThresholds,
    infer_templates,
)
from martwright.llm.runtime import make_text_udf
from martwright.llm.texts import decode_utf8, encode_utf8, lengths_to_offsets
from martwright.operators.joins import lookup

# Score multipliers for prose inside <article> or <main>, directly after the headline, and in repeated records.
MARKED_WEIGHT = 4
HEADLINE_WEIGHT = 3
RECORD_WEIGHT = 0.25


def extract_main_text(
    pages: DataFrame, support: SupportThresholds = SupportThresholds()
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its length ``n_chars`` for each input row.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, markup and user comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Pages are parsed in full, regardless of length or malformed markup.

    A null or empty page yields an empty string. Pages whose URL is null or has no host are processed without a
    template. Duplicate pages count once in template inference, but each produces an output row, regardless of id.
    Ties between slots go to the first. Other columns are ignored, and empty input yields an empty result.
    """
    host = nullif(lower(regexp_extract("url", "://([^/?#]*)", 1)), lit(""))
    pages_with_host = pages.select(
        "page_id", "url", "html", when(host.isNotNull(), xxhash64(host)).alias("host")
    )
    templates = infer_templates(pages_with_host.filter("host IS NOT NULL"), support)
    extract_udf = make_text_udf(pages.sparkSession, _extract_article_texts, "string")
    pages_with_template = lookup(
        pages_with_host, templates, "host", spread_by=["page_id", "url"]
    )
    extracted = pages_with_template.select(
        "page_id", "url", extract_udf("html", "template").alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


class _Slot(NamedTuple):
    chrome: bool
    repeats: bool
    prose: float


class _ElementContext(NamedTuple):
    """Context inherited from an element's ancestors. The element's text counts toward the score of ``container``."""

    container: Element
    article: Element | None = None
    marked: bool = False
    in_record: bool = False


def _extract_article_texts(htmls: pa.Array, templates: pa.Array) -> pa.Array:
    pages = zip(
        map(read_page, decode_utf8(htmls)),
        map(_unpack_template, encode_utf8(templates)),
    )
    articles = (_extract_article(page, template) for page, template in pages)
    return pa.array(
        ["\n".join(block.text for block in blocks) for blocks in articles], pa.string()
    )


def _extract_article(page: Page, template: dict[int, _Slot]) -> list[Block]:
    """Select the article blocks, falling back to per-page slots if the template marks the body as boilerplate."""
    # If all of a host's articles are duplicates, they look like template text and would be removed entirely.
    blocks = _select_main_blocks(page, template) or _select_main_blocks(
        page, _usable_template(page, template)
    )
    if _count_body_chars(blocks):
        return blocks
    static_texts = {
        block.token: template[block.token]
        for block in page.blocks
        if block.token in template
    }
    fallback_blocks = _select_main_blocks(page, static_texts)
    recovered_blocks = [
        block
        for block in fallback_blocks
        if (slot := template.get(block.element.token)) and slot.chrome
    ]
    # Avoid using a sidebar as the body of a headline-only page.
    return (
        fallback_blocks
        if 2 * _count_body_chars(recovered_blocks) > _count_body_chars(fallback_blocks)
        else blocks
    )


def _count_body_chars(blocks: list[Block]) -> int:
    return sum(
        len(block.text) for block in blocks if block.element.tag not in HEADING_TAGS
    )


@lru_cache(maxsize=64)
def _unpack_template(template: bytes) -> dict[int, _Slot]:
    return {
        token: _Slot(*slot)
        for token, *slot in np.frombuffer(template, TEMPLATE_ENTRY_DTYPE).tolist()
    }


def _usable_template(page: Page, template: dict[int, _Slot]) -> dict[int, _Slot]:
    """Return the template if it has prose outside the page's declared boilerplate, otherwise an empty one."""
    boilerplate = _find_declared_boilerplate(page)
    slots = (
        template.get(element.token)
        for element in page.elements
        if element not in boilerplate
    )
    return template if any(slot and slot.prose for slot in slots) else {}


def _select_main_blocks(page: Page, template: dict[int, _Slot]) -> list[Block]:
    slots = {
        token: template.get(token, page_slot)
        for token, page_slot in _infer_page_slots(page).items()
    }
    boilerplate = _find_declared_boilerplate(page)

    def is_content(block: Block) -> bool:
        in_boilerplate_slot = (
            slots[block.element.token].chrome and block.element.tag not in HEADING_TAGS
        )
        return not (
            block.token in template
            or block.element in boilerplate
            or in_boilerplate_slot
        )

    content = [
        (index, block) for index, block in enumerate(page.blocks) if is_content(block)
    ]
    contexts = _build_element_contexts(page, slots)
    container = _find_best_container(
        page, slots, contexts, boilerplate, [block for _, block in content]
    )
    region = contexts[container].article or container
    region_blocks = [
        block for index, block in content if region.start <= index < region.end
    ]
    if any(block.element.tag == "h1" for block in region_blocks):
        return region_blocks
    return (
        _find_lead_in(
            region, [block for index, block in content if index < region.start]
        )
        + region_blocks
    )


def _infer_page_slots(page: Page) -> dict[int, _Slot]:
    """Infer slot statistics for each element token from this page alone."""
    total_chars, prose_chars = Counter(), Counter()
    for block in page.blocks:
        total_chars[block.element.token] += len(block.text)
        prose_chars[block.element.token] += len(block.text) - block.link_chars
    return {
        token: _Slot(
            prose_chars[token] < (1 - BOILERPLATE_RATIO) * total_chars[token],
            count > 1,
            prose_chars[token],
        )
        for token, count in Counter(element.token for element in page.elements).items()
    }


def _find_declared_boilerplate(page: Page) -> set[Element]:
    """Return the elements whose markup identifies them as boilerplate, along with their descendants.

    There are two exceptions: wrappers around the main content, such as ``<div class="sidebar-left">``, and the
    headings in an article's header. The rest of that header is still boilerplate.
    """
    prose_offsets = lengths_to_offsets(
        [len(block.text) - block.link_chars for block in page.blocks]
    ).tolist()
    landmarks = {
        element: {element.tag} & {"h1", "article", "main"} for element in page.elements
    }
    for element in reversed(page.elements[1:]):
        landmarks[element.parent] |= landmarks[element]

    def wraps_content(element: Element) -> bool:
        has_most_prose = (
            2 * (prose_offsets[element.end] - prose_offsets[element.start])
            > prose_offsets[-1]
            and element.tag != "header"
        )
        landmark_tags = landmarks[element]
        return (
            "main" in landmark_tags
            or "h1" in landmark_tags
            and (has_most_prose or "article" in landmark_tags)
        )

    boilerplate = set()
    article_elements = set()
    article_headers = set()
    for element in page.elements[1:]:
        if element.parent in boilerplate:
            if element.parent not in article_headers or element.tag not in HEADING_TAGS:
                boilerplate.add(element)
        elif element.says_chrome and not wraps_content(element):
            boilerplate.add(element)
            if element.parent in article_elements and (
                element.tag == "header" or "h1" in landmarks[element]
            ):
                article_headers.add(element)
        elif element.tag in ("article", "main") or element.parent in article_elements:
            article_elements.add(element)
    return boilerplate


def _build_element_contexts(
    page: Page, slots: dict[int, _Slot]
) -> dict[Element, _ElementContext]:
    """Build each element's context. Only non-repeating elements above paragraph level are containers."""
    root, *elements = page.elements
    contexts = {root: _ElementContext(root)}
    for element in elements:
        parent_context = contexts[element.parent]
        repeats = slots[element.token].repeats
        contexts[element] = _ElementContext(
            container=(
                parent_context.container
                if repeats or element.tag in PARAGRAPH_TAGS
                else element
            ),
            article=(
                element
                if element.tag == "article" and not repeats
                else parent_context.article
            ),
            marked=parent_context.marked
            or element.tag in ("article", "main")
            and not repeats,
            in_record=parent_context.in_record
            or slots[element.parent.token].repeats
            and element.parent.tag != "section",
        )
    return contexts


def _find_best_container(
    page: Page,
    slots: dict[int, _Slot],
    contexts: dict[Element, _ElementContext],
    boilerplate: set[Element],
    content: list[Block],
) -> Element:
    scores = Counter({page.elements[0]: 0})
    for token, element in {
        element.token: element
        for element in page.elements
        if element not in boilerplate
    }.items():
        context = contexts[element]
        weight = (MARKED_WEIGHT if context.marked else 1) * (
            RECORD_WEIGHT if context.in_record else 1
        )
        scores[context.container] += (
            0 if slots[token].chrome else weight * slots[token].prose
        )
    blocks_after_headlines = (
        block
        for previous, block in zip(content, content[1:])
        if previous.element.tag == "h1"
    )
    for container in {
        contexts[block.element].container for block in blocks_after_headlines
    }:
        scores[container] *= HEADLINE_WEIGHT
    return max(scores, key=scores.get)


def _find_lead_in(region: Element, preceding_blocks: list[Block]) -> list[Block]:
    """Return the last headline before a region, plus the blocks after it if the region's non-root parent contains it."""
    for index in reversed(range(len(preceding_blocks))):
        block = preceding_blocks[index]
        if block.element.tag == "h1":
            wrapper = region.parent
            if wrapper.parent is not None and wrapper.holds(block.element):
                return preceding_blocks[index:]
            return [] if block.link_chars else [block]
    return []
