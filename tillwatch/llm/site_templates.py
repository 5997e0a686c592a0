"""Main text extraction for web pages, based on detecting and removing site templates.

Every block element is hashed together with its subtree, and Spark counts how many of a host's
pages contain each hash. Recurring subtrees form the host's template and are removed. Boilerplate
that does not repeat, such as a reader's comment, is then filtered out based on its markup.
Pages are parsed twice rather than stored in parsed form, so counting shuffles only hashes.
"""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    size,
    when,
)
from xxhash import xxh3_64_intdigest

from tillwatch.llm.arrays import apply_text_udf
from tillwatch.llm.html_outline import Outline, Zone
from tillwatch.llm.steps import stored_steps
from tillwatch.operators.joins import broadcast_if_small, lookup
from tillwatch.sources.scratch import materialize


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count (``pages``) and fraction (``share``) of host pages for a template subtree."""

    pages: int
    share: float

    def reached(self) -> Column:
        """Return whether a row's ``pages`` meets both minimums, given its ``host_pages``."""
        return col("pages") >= greatest(lit(self.pages), col("host_pages") * self.share)


@dataclass(frozen=True)
class TemplateRule:
    """Recurrence thresholds by subtree type.

    Articles quote and copy each other, so ``prose`` has a much higher threshold than ``frame``.
    """

    frame: RecurrenceThreshold = RecurrenceThreshold(pages=3, share=0.02)
    prose: RecurrenceThreshold = RecurrenceThreshold(pages=5, share=0.7)


def find_templates(pages: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """Return the ``template`` (recurring subtree hashes) of each ``host`` that has one.

    Pages with the same main text count once, so a duplicated article is not treated as template.
    Regardless of host size, a template has at most 1 / share times as many subtrees as a page.
    """
    hashes = apply_text_udf(
        _hash_pages, "article long, frames array<long>, prose array<long>", "html"
    )
    pages_with_host = pages.select(_host(), "html").filter("host != ''")
    hashed = pages_with_host.select("host", hashes.alias("page")).select(
        "host", "page.*"
    )
    # Append a null sentinel digest per page, so the same aggregation also counts pages per host.
    digests = posexplode(
        array_append(concat("prose", "frames"), lit(None).cast("long"))
    )
    prose_count = size("prose").alias("in_prose")
    exploded = hashed.select(
        "host", "article", prose_count, digests.alias("at", "digest")
    )
    occurrences = exploded.selectExpr(
        "host", "article", "digest", "at < in_prose AS prose"
    ).distinct()
    counts = occurrences.groupBy("host", "digest", "prose").agg(
        count("*").alias("pages")
    )

    with stored_steps(pages.sparkSession) as checkpoint:
        repeated = checkpoint(
            counts.filter(col("pages") >= min(rule.frame.pages, rule.prose.pages))
        )
        host_sizes = repeated.filter("digest IS NULL").select(
            "host", col("pages").alias("host_pages")
        )
        is_template = when(col("prose"), rule.prose.reached()).otherwise(
            rule.frame.reached()
        )
        subtrees = lookup(
            repeated.filter("digest IS NOT NULL"), host_sizes, ["host"]
        ).filter(is_template)
        return materialize(
            subtrees.groupBy("host").agg(collect_list("digest").alias("template"))
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text``, ``n_chars`` and ``template_blocks`` per row.

    ``templates`` defaults to those detected in ``pages``; ``template_blocks`` is the number of
    blocks they removed. The text is the article's remaining blocks in page order, one per line.
    A page with no article markup falls back to its main section, then to its body.

    Null or empty ``html`` yields empty text, and malformed or very long markup is parsed in full.
    A page whose ``url`` is null or has no host has no template. Duplicate rows and null ids pass
    through, other columns are ignored, and empty input yields empty output.
    """

    @arrow_udf("text string, template_blocks long")
    def strip_template(markups: pa.Array, digests: pa.Array) -> pa.Array:
        results = [
            _extract_page_text(
                Outline(markup.as_py() or ""), set(template.values.to_numpy().tolist())
            )
            for markup, template in zip(markups, digests)
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "template_blocks": pa.int64()})
        )

    templates = broadcast_if_small(
        find_templates(pages) if templates is None else templates
    )
    joined = lookup(
        pages.select("page_id", "url", "html", _host()), templates, ["host"]
    )
    main_content = strip_template(
        "html", coalesce("template", array().cast("array<long>"))
    )
    n_chars = length("main.text").cast("long").alias("n_chars")
    stripped = joined.select("page_id", "url", main_content.alias("main"))
    return stripped.select(
        "page_id", "url", "main.text", n_chars, "main.template_blocks"
    )


def _host() -> Column:
    host = regexp_extract(
        "url", r"^\s*(?:[^:/?#]+:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)", 1
    )
    return lower(host).alias("host")


def _hash_pages(markups: pa.Array) -> pa.Array:
    """Hash the main text and the subtrees of each page."""
    page_hashes = []
    for markup in markups.to_pylist():
        outline = Outline(markup or "")
        text, _ = _extract_page_text(outline, template=())
        frames = {subtree.digest for subtree in outline.subtrees if not subtree.prose}
        prose = {subtree.digest for subtree in outline.subtrees if subtree.prose}
        page_hashes.append(
            (xxh3_64_intdigest(text.encode()) >> 1, list(frames), list(prose))
        )
    list_type = pa.list_(pa.int64())
    return pa.array(
        page_hashes,
        pa.struct({"article": pa.int64(), "frames": list_type, "prose": list_type}),
    )


def _extract_page_text(outline: Outline, template: Collection[int]) -> tuple[str, int]:
    """Remove template blocks; return the highest remaining zone's text and the number removed."""
    depth_deltas = [0] * (len(outline.blocks) + 1)
    for subtree in outline.subtrees:
        if subtree.digest in template:
            depth_deltas[subtree.first] += 1
            depth_deltas[subtree.end] -= 1
    remaining = [
        block
        for block, depth in zip(outline.blocks, accumulate(depth_deltas))
        if not depth
    ]
    zone = max([Zone.BODY, *(block.zone for block in remaining)])
    text = "\n".join(block.text for block in remaining if block.zone == zone)
    return text, len(outline.blocks) - len(remaining)
