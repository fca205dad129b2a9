"""Infer each host's page template from equivalence classes (Arasu and Garcia-Molina 2003).

A page is a sequence of tokens: its elements and text blocks, each identified by its DOM path. Tokens generated
by the same template fragment occur equally often on every page, so they share an occurrence vector and form an
equivalence class. A class is valid if it is frequent, includes markup, and has the same token order on all
pages. The nested valid classes make up the template. Its text is static, and the variable content of its
elements fills its slots.

Copies of an article count as distinct pages when their menus or ads differ. Unlike template text, their text
recurs under only one headline, so it is classified as prose regardless of the number of copies.

Vectors are compared by a hash that is partially aggregated per task, so a host's pages are never collected in one
task. Only its frequent tokens are, and they number at most 1 / ``min_share`` times its average tokens per page.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import reduce
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type

from martwright.functions.expressions import aliased_columns
from martwright.llm.html_blocks import PAGE_TOKEN, Page, read_page
from martwright.llm.runtime import make_array_udf, materialize, make_text_udf, workspace
from martwright.llm.texts import decode_utf8
from martwright.operators.joins import lookup

# A template is serialized as an array of these entries, one per static text block and one per element.
#   chrome:  true for boilerplate: static text, or an element whose direct text is mostly links or recurs across pages
#   repeats: true if the element occurs more than once on any page
#   prose:   the element's average number of non-link article characters per page
TEMPLATE_ENTRY_DTYPE = np.dtype(
    [("token", "<i8"), ("chrome", "?"), ("repeats", "?"), ("prose", "<f4")]
)

BOILERPLATE_RATIO = 0.8
# A slot averaging more prose characters per page than this is not boilerplate, even if a long article recurs in it.
MAX_BOILERPLATE_PROSE = 50
# Longer text that recurs under multiple headlines may be a retitled article, so it counts as prose once.
MAX_LABEL_CHARS = 50

# One entry per distinct token on a page. Character counts are recorded on text tokens, not element tokens.
_OCCURRENCES_TYPE = pa.list_(
    pa.struct(
        {
            "token": pa.int64(),
            "parent": pa.int64(),
            "is_text": pa.bool_(),
            "times": pa.int32(),
            "chars": pa.int64(),
            "link_chars": pa.int64(),
        }
    )
)
_PARSED_PAGE_TYPE = pa.struct({"headline": pa.int64(), "tokens": _OCCURRENCES_TYPE})


@dataclass(frozen=True)
class SupportThresholds:
    """Minimum support among a host's distinct pages: a page count, and separate fractions for elements and text."""

    min_pages: int = 4
    min_share: float = 0.1
    min_text_share: float = 0.5


def infer_templates(
    pages: DataFrame, support: SupportThresholds = SupportThresholds()
) -> DataFrame:
    """Infer a serialized ``template`` for each ``host`` with enough pages, given ``host`` and ``html`` columns."""
    spark = pages.sparkSession
    with workspace(spark, "templates") as store:
        parse_udf = make_text_udf(
            spark, _parse_pages, from_arrow_type(_PARSED_PAGE_TYPE).simpleString()
        )
        distinct_pages = (
            pages.select("host", parse_udf("html").alias("reading"))
            .select("host", "reading.*")
            .distinct()
        )
        pages_with_id = store(
            distinct_pages.selectExpr(
                "host", "xxhash64(tokens) AS page", "headline", "tokens"
            )
        ).rows
        occurrences = pages_with_id.selectExpr(
            "host", "page", "headline", "posexplode(tokens) AS (place, occurrence)"
        )
        occurrences = occurrences.select(
            "host", "page", "headline", "place", "occurrence.*"
        )

        token_stats = store(_summarize_tokens(occurrences)).rows
        host_stats = pages_with_id.groupBy("host").agg(
            *aliased_columns(
                host_pages="count(*)", headlines_vary="min(headline) < max(headline)"
            )
        )
        recurring_tokens = token_stats.where(f"pages >= {support.min_pages}")
        frequent_tokens = lookup(
            recurring_tokens, host_stats, "host", spread_by=["token"]
        ).where(
            f"pages >= host_pages * if(is_text, {support.min_text_share}, {support.min_share})"
        )
        frequent_tokens = store(
            frequent_tokens.where("NOT (is_text AND one_headline AND headlines_vary)")
        ).rows

        # DOM paths guarantee that elements nest even when their order varies, so only text needs a valid class.
        classes = _validate_classes(occurrences, frequent_tokens)
        members = frequent_tokens.join(classes, ["host", "vector"]).where(
            "valid OR NOT is_text"
        )
        low_prose_expr = f"prose_chars <= least({1 - BOILERPLATE_RATIO} * slot_chars, {MAX_BOILERPLATE_PROSE} * pages)"
        members_with_stats = members.join(
            _compute_slot_stats(token_stats, frequent_tokens), ["host", "token"], "left"
        )
        # A headline shared by all pages may be the site name, so it cannot identify duplicate articles.
        entries = members_with_stats.selectExpr(
            "*", "if(headlines_vary, article_chars, once_chars) AS prose_chars"
        ).selectExpr(
            "host",
            f"""struct(
                vector, parent, token,
                is_text OR coalesce({low_prose_expr}, false) AS chrome,
                most_times > 1 AS repeats,
                coalesce(prose_chars / pages, 0) AS prose
            ) AS member""",
        )
        members_by_host = entries.groupBy("host").agg(
            *aliased_columns(members="collect_list(member)")
        )
        pack_udf = make_array_udf(spark, _pack_templates, "binary")
        return materialize(
            members_by_host.select("host", pack_udf("members").alias("template")),
            "templates",
        ).rows


def _summarize_tokens(occurrences: DataFrame) -> DataFrame:
    """Aggregate occurrences by host and token into totals and a hash of the occurrence ``vector``."""
    return occurrences.groupBy("host", "token", "parent", "is_text").agg(
        *aliased_columns(
            vector="bit_xor(xxhash64(page, times))",
            pages="count(*)",
            one_headline="min(headline) = max(headline)",
            most_times="max(times)",
            chars="sum(chars)",
            link_chars="sum(link_chars)",
        )
    )


def _validate_classes(occurrences: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Flag each equivalence class as ``valid`` if it includes an element and has the same token order on all pages."""
    vectors = frequent_tokens.select("host", "token", "vector")
    class_occurrences = lookup(
        occurrences, vectors, ["host", "token"], "inner", spread_by=["page"]
    )
    page_orderings = class_occurrences.groupBy("host", "vector", "page").agg(
        *aliased_columns(
            ordering="xxhash64(sort_array(collect_list(struct(place, token))).token)",
            text_only="bool_and(is_text)",
        )
    )
    return page_orderings.groupBy("host", "vector").agg(
        *aliased_columns(
            valid="min(ordering) = max(ordering) AND NOT bool_or(text_only)"
        )
    )


def _compute_slot_stats(
    token_stats: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Compute each element's direct text length across all pages, along with two prose character counts.

    ``once_chars`` counts each unique or long text once, unless it is frequent. ``article_chars`` does the same,
    but counts text with a single headline on every page where it appears, so duplicates do not lower the average.
    """
    frequent_texts = frequent_tokens.where("is_text").selectExpr(
        "host", "token", "true AS common"
    )
    text_stats = token_stats.where("is_text").join(
        frequent_texts, ["host", "token"], "left"
    )
    non_link_expr = "(chars - link_chars)"
    once_expr = f"if(common IS NULL AND (pages = 1 OR {non_link_expr} > {MAX_LABEL_CHARS} * pages), {non_link_expr} DIV pages, 0)"
    article_expr = f"if(one_headline, {non_link_expr}, {once_expr})"
    by_element = text_stats.groupBy("host", col("parent").alias("token"))
    return by_element.agg(
        *aliased_columns(
            slot_chars="sum(chars)",
            once_chars=f"sum({once_expr})",
            article_chars=f"sum({article_expr})",
        )
    )


def _parse_pages(column: pa.Array) -> pa.Array:
    return pa.array(
        [
            (_hash_headline(page), _collect_occurrences(page))
            for page in map(read_page, decode_utf8(column))
        ],
        _PARSED_PAGE_TYPE,
    )


def _hash_headline(page: Page) -> int:
    """Hash the page's top-level headings, falling back to the block with the most non-link text."""
    blocks = [block for block in page.blocks if not block.element.says_chrome]
    heading_tokens = {
        block.token
        for block in blocks
        if block.element.tag == "h1"
        or block.element.tag == "h2"
        and not block.element.parent.says_chrome
    }
    if blocks and not heading_tokens:
        return max(blocks, key=lambda block: len(block.text) - block.link_chars).token
    return reduce(xor, heading_tokens, 0)


def _collect_occurrences(page: Page) -> list[tuple]:
    """Return the page's distinct tokens and their counts, in order of first occurrence."""
    elements = [
        (element.start, False, element.token, element.parent.token)
        for element in page.elements[1:]
    ]
    texts = [
        (index, True, block.token, block.element.token)
        for index, block in enumerate(page.blocks)
    ]
    sequence = sorted(elements + texts, key=lambda entry: entry[:2])
    token_counts = Counter(
        (token, parent, is_text) for _, is_text, token, parent in sequence
    )
    chars, link_chars = Counter(), Counter()
    for block in page.blocks:
        chars[block.token] += len(block.text)
        link_chars[block.token] += block.link_chars
    return [
        (token, *rest, count, chars[token], link_chars[token])
        for (token, *rest), count in token_counts.items()
    ]


def _pack_templates(hosts: pa.Array) -> pa.Array:
    templates = (
        [
            tuple(member[name] for name in TEMPLATE_ENTRY_DTYPE.names)
            for member in _filter_nested_tokens(members)
        ]
        for members in hosts.to_pylist()
    )
    return pa.array(
        [
            np.array(sorted(template), TEMPLATE_ENTRY_DTYPE).tobytes()
            for template in templates
        ],
        pa.binary(),
    )


def _filter_nested_tokens(members: list[dict]) -> list[dict]:
    """Keep the tokens of equivalence classes reachable from the page root through parent-child nesting."""
    classes = defaultdict(list)
    vectors_by_parent = defaultdict(set)
    for member in members:
        classes[member["vector"]].append(member)
        vectors_by_parent[member["parent"]].add(member["vector"])

    reachable, stack = {}, [PAGE_TOKEN]
    while stack:
        for vector in vectors_by_parent[stack.pop()]:
            tokens = {member["token"]: member for member in classes.pop(vector, ())}
            reachable |= tokens
            stack += tokens
    return [
        member
        for member in reachable.values()
        if member["parent"] == PAGE_TOKEN or member["parent"] in reachable
    ]
