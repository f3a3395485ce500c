"""Main-text extraction with site style trees (Yi, Liu and Li, 2003).

The DOMs of a host are merged by grouping their elements on a hash of the path from the root, so no
task ever holds a whole site. Each merged element gets two entropies: presentation entropy measures
how its layout varies across pages, and content entropy how its text varies. Elements that repeat
on many pages get low importance, and subtrees with no important element are pruned.

Entropy is unreliable for hosts with few pages, and for adverts and reader comments that differ on
every page. Importance is therefore also discounted where the markup identifies an element as
boilerplate (page furniture).
"""

from dataclasses import dataclass
from functools import partial
from statistics import fmean

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    ln,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from pricestrata.llm.dom import Page
from pricestrata.llm.joins import lookup
from pricestrata.llm.texts import chunked_text_udf, encode_utf8
from pricestrata.sources.scratch import stage

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"

_ELEMENT_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "parent": pa.int32(),
        "prior": pa.float32(),
        "has_text": pa.bool_(),
        "is_body": pa.bool_(),
    }
)
_OBSERVATIONS_TYPE = pa.struct(
    {
        "node": pa.list_(pa.int64()),
        "value": pa.list_(pa.int64()),
        "chars": pa.list_(pa.int32()),
    }
)
_OUTLINE_TYPE = pa.struct(
    {
        "content": pa.int64(),
        "layout": pa.int64(),
        "elements": pa.list_(_ELEMENT_TYPE),
        "seen": _OBSERVATIONS_TYPE,
    }
)
_BLOCKS_TYPE = pa.struct(
    {
        "layout": pa.int64(),
        "places": pa.list_(pa.int32()),
        "texts": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class StyleTreeConfig:
    """Settings for scoring element importance, from 0 to 1, and thresholding it.

    ``attenuation`` is the weight that an element with one layout gives its children; with more
    layouts, the layout entropy gets more weight. ``unseen_pages`` is a pseudocount added to the
    page count, so that text must recur on several pages before it counts as a template.

    Importance is multiplied by ``margin_weight`` outside the subtree that holds most of a page's
    text, so that rotating notices are also removed. For elements marked up as boilerplate,
    ``furniture_weight`` applies if it is lower; a value of 1 disables this penalty.
    """

    threshold: float = 0.5
    attenuation: float = 0.9
    unseen_pages: int = 8
    margin_weight: float = 0.55
    furniture_weight: float = 0.25


def extract_main_text(
    pages: DataFrame, settings: StyleTreeConfig = StyleTreeConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined in page order by a blank line. The body of a marked-up article is always kept.

    Null html, or a page containing only boilerplate, produces an empty string. Pages without a url
    are treated as one site. Duplicate rows and null ids each get an output row, but pages are
    deduplicated before merging, so copies do not turn their text into a template. Other columns are
    ignored; empty input produces empty output.
    """
    host = regexp_extract(lower("url"), _HOST_PATTERN, 1)

    def parse_html(describe, result: pa.DataType) -> Column:
        parse_batch = partial(
            _parse_pages, describe=describe, result=result, settings=settings
        )
        return chunked_text_udf(parse_batch, from_arrow_type(result))(
            "html", host
        ).alias("page")

    outlines = stage(
        pages.select(parse_html(_extract_outline, _OUTLINE_TYPE)).select("page.*")
    )
    layout_flags = _classify_layouts(
        outlines, stage(_build_site_trees(outlines, settings)), settings
    )
    blocks = pages.select("page_id", "url", parse_html(_extract_blocks, _BLOCKS_TYPE))
    blocks = blocks.select("page_id", "url", "page.*")
    flagged_blocks = lookup(
        blocks, stage(layout_flags), ["layout"], "page_id", weight="uses"
    )
    main_texts = F.filter("texts", lambda _, i: get("kept", get("places", i)))
    return flagged_blocks.select(
        "page_id", "url", array_join(main_texts, "\n\n").alias("text")
    )


def flag_important_texts(elements: list[dict], settings: StyleTreeConfig) -> list[bool]:
    """Return whether to keep each element's own text, given its site-level statistics.

    An element's importance is a weighted average of its layout entropy and the mean importance of
    its children, with its own text counted as a child. That text is kept if either it or the
    element is important.
    """
    child_scores: list[list[float]] = [[] for _ in elements]
    keep_flags = [False] * len(elements)
    for index, element in reversed(list(enumerate(elements))):
        prior = element["prior"]
        scores = child_scores[index]
        content_score = prior * element["content"]
        if element["has_text"]:
            scores.append(content_score)
        if scores:
            child_weight = settings.attenuation ** element["styles"]
            importance = prior * (
                (1 - child_weight) * element["presentation"]
                + child_weight * fmean(scores)
            )
            child_scores[element["parent"]].append(importance)
            keep_flags[index] = (
                element["is_body"]
                or max(content_score, importance) >= settings.threshold
            )
    return keep_flags


def _build_site_trees(outlines: DataFrame, settings: StyleTreeConfig) -> DataFrame:
    """Compute entropies for elements shared by multiple pages; all others default to 1."""
    distinct_pages = (
        outlines.groupBy("content").agg(F.max("seen").alias("seen")).select("seen.*")
    )
    observations = distinct_pages.select(inline(arrays_zip("node", "value", "chars")))
    value_counts = observations.groupBy("node", "value").agg(
        count("*").alias("n"), F.sum("chars").alias("chars")
    )
    node_stats = value_counts.groupBy("node").agg(
        expr("sum(n) FILTER (WHERE chars = 0) AS pages"),
        expr("count_if(chars = 0) AS styles"),
        expr("sum(n * ln(n)) FILTER (WHERE chars = 0) AS sameness"),
        expr("try_divide(sum(chars * ln(n)), sum(chars)) AS spread"),
    )
    return node_stats.where("pages > 1").select(
        "node",
        "styles",
        expr("1 - sameness / (pages * ln(pages)) AS presentation"),
        (1 - col("spread") / ln(col("pages") + settings.unseen_pages)).alias("content"),
    )


def _classify_layouts(
    outlines: DataFrame, site_trees: DataFrame, settings: StyleTreeConfig
) -> DataFrame:
    """Flag the elements to keep, once per distinct layout rather than once per page."""

    @arrow_udf("array<boolean>")
    def flag_elements(layouts: pa.Array) -> pa.Array:
        keep_flags = [
            flag_important_texts(layout.as_py(), settings) for layout in layouts
        ]
        return pa.array(keep_flags, pa.list_(pa.bool_()))

    layouts = outlines.groupBy("layout", "elements").agg(count("*").alias("uses"))
    elements = layouts.select(
        "layout", "uses", posexplode("elements").alias("place", "element")
    )
    elements = elements.select("layout", "uses", "place", "element.*")
    stat_columns = ["styles", "presentation", "content"]
    with_stats = lookup(elements, site_trees, ["node"], "layout").fillna(
        1, stat_columns
    )
    sorted_elements = sort_array(
        collect_list(struct("place", *_ELEMENT_TYPE.names, *stat_columns))
    )
    regrouped = with_stats.groupBy("layout", "uses").agg(
        sorted_elements.alias("elements")
    )
    return regrouped.select("layout", "uses", flag_elements("elements").alias("kept"))


def _parse_pages(
    sources: pa.Array,
    sites: pa.Array,
    describe,
    result: pa.DataType,
    settings: StyleTreeConfig,
) -> pa.Array:
    rows = []
    for source, site in zip(encode_utf8(sources), encode_utf8(sites), strict=True):
        page = Page(source.decode(errors="replace"), site.decode(errors="replace"))
        boilerplate_flags, body_index = page.furniture()
        priors = map(
            partial(_importance_prior, settings, body_index is not None),
            boilerplate_flags,
            page.core(),
        )
        elements = [
            (node.key >> 1, node.parent, prior, node.chars > 0, index == body_index)
            for index, (node, prior) in enumerate(zip(page.nodes, priors, strict=True))
        ]
        rows.append({"layout": _hash_value(repr(elements)), **describe(page, elements)})
    return pa.array(rows, result)


def _importance_prior(
    settings: StyleTreeConfig, has_article: bool, is_furniture: bool, in_core: bool
) -> float:
    position_weight = (
        1.0 if in_core or has_article and not is_furniture else settings.margin_weight
    )
    return (
        min(position_weight, settings.furniture_weight)
        if is_furniture
        else position_weight
    )


def _extract_outline(page: Page, elements: list[tuple]) -> dict:
    """Collect hashes of each element's style (recorded with ``chars`` = 0) and text blocks."""
    style_hashes = {node.key >> 1: _hash_value(f"<{node.style}") for node in page.nodes}
    char_counts = dict.fromkeys(style_hashes.items(), 0)
    content_hash = xxhash.xxh64(seed=page.nodes[0].key)
    for index, text in page.blocks:
        node, _, prior, *_ = elements[index]
        encoded = text.encode()
        if prior == 1:
            content_hash.update(encoded)
        # Strip digits so sentences match across dates and counts; keep bare numbers distinct.
        normalised = (
            encoded.translate(None, b"0123456789") if text.count(" ") > 2 else encoded
        )
        char_counts[node, _hash_value(normalised)] = len(text)
    nodes, values = zip(*char_counts, strict=True)
    observations = {"node": nodes, "value": values, "chars": list(char_counts.values())}
    return {
        "content": content_hash.intdigest() >> 1,
        "elements": elements,
        "seen": observations,
    }


def _extract_blocks(page: Page, _elements: list[tuple]) -> dict:
    return {
        "places": [index for index, _ in page.blocks],
        "texts": [text for _, text in page.blocks],
    }


def _hash_value(value: str | bytes) -> int:
    return xxhash.xxh64_intdigest(value) >> 1
