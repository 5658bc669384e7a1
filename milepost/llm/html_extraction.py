"""Extract the main text of web pages by removing each site's template.

The first pass hashes the subtree of every block on every page. Spark counts how many pages of each
host contain each hash, and a second pass removes the recurring subtrees. Only hashes are shuffled,
and they are grouped by both host and hash, which avoids skew when one host has most of the pages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.html_tree import compute_digest
from milepost.llm.main_text import PageText
from milepost.llm.tables import with_derived_columns
from milepost.operators.bloom import bloom_join
from milepost.operators.skew import lookup_join
from milepost.workspace import materialize, scratch_scope

_HOST_PATTERN = (
    r"(?i)\A\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count (``least_pages``) and fraction (``least_share``) of a host's pages that must
    contain a subtree for it to be part of the template.

    Body text uses ``least_text_pages`` and ``least_text_share``.
    """

    least_pages: int = 3
    least_share: float = 0.2
    least_text_pages: int = 5
    least_text_share: float = 0.8

    def __post_init__(self):
        if self.least_pages < 2 or self.least_share <= 0:
            raise ValueError(
                "A template is on at least two pages, and on a share above 0."
            )


def _extract_host() -> Column:
    return F.nullif(
        F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit("")
    ).alias("host")


def _source(html_column: str) -> Column:
    return F.make_valid_utf8(F.coalesce(html_column, F.lit(""))).alias("html")


def _hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches with the host, text hash and subtree hashes of each page."""
    for batch in batches:
        text_hashes, subtree_hashes = [], []
        for source in batch["html"]:
            page = PageText(source.as_py())
            subtree_hashes.append(sorted(page.subtrees()))
            text_hashes.append(compute_digest(page.text().encode()))
        hashes = pa.array(text_hashes, pa.int64()), pa.array(
            subtree_hashes, pa.list_(pa.int64())
        )
        yield pa.record_batch([batch["host"], *hashes], ["host", "print", "subtrees"])


def find_site_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return ``host, subtree, pages, share`` for every subtree in its host's template.

    Each host's pages are deduplicated by text, so an article served at many URLs is not mistaken
    for a template. A host has at most ``1 / least_share`` times its mean blocks per page in rows.
    """
    with scratch_scope(pages.sparkSession) as keep:
        pages_with_host = pages.select(_extract_host(), _source("html")).where(
            "host IS NOT NULL"
        )
        page_hashes = pages_with_host.mapInArrow(
            _hash_pages, "host string, print long, subtrees array<long>"
        )
        distinct_pages = page_hashes.groupBy("host", "print").agg(
            F.min("subtrees").alias("subtrees")
        )
        distinct_pages = materialize(distinct_pages)
        host_totals = materialize(
            distinct_pages.groupBy("host").agg(F.count("*").alias("total"))
        )
        recurring_subtrees = materialize(
            distinct_pages.select("host", F.explode("subtrees").alias("subtree"))
            .groupBy("host", "subtree")
            .agg(F.count("*").alias("pages"))
            .where(F.col("pages") >= thresholds.least_pages)
        )
        subtree_shares = lookup_join(
            recurring_subtrees, host_totals, ["host"]
        ).selectExpr("host", "subtree", "pages", "pages / total AS share")
        return keep(subtree_shares.where(F.col("share") >= thresholds.least_share))


def _strip_template(
    sources: pa.Array, frequent: pa.Array, constant: pa.Array
) -> pa.Array:
    texts, parsed_hashes = [], {None: frozenset()}
    for source, *hash_lists in zip(sources, frequent.to_pylist(), constant.to_pylist()):
        for hashes in set(hash_lists) - parsed_hashes.keys():
            parsed_hashes[hashes] = frozenset(map(int, hashes.split()))
        page = PageText(source.as_py())
        page.delete_template(*[parsed_hashes[hashes] for hashes in hash_lists])
        texts.append(page.text())
    return pa.array(texts, pa.string())


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    templates: DataFrame | None = None,
) -> DataFrame:
    """Add ``text`` to ``url, html`` rows: the article's blocks in document order, one per line.

    Character references are decoded, and whitespace within a block is collapsed to one space. Pass
    the :func:`find_site_templates` result of an earlier crawl as ``templates`` to reuse it.

    Pages with null or empty ``html``, or with no article, get empty text. Pages are parsed in full
    regardless of length or depth, and malformed markup is parsed on a best-effort basis. No
    template applies when the ``url`` has no host. Duplicate rows each get their text but count once
    in template detection. An existing ``text`` column is overwritten and all others pass through.
    Empty input produces empty output.
    """
    templates = (
        find_site_templates(pages, thresholds) if templates is None else templates
    )
    meets_text_thresholds = F.col("pages") >= thresholds.least_text_pages
    meets_text_thresholds &= F.col("share") >= thresholds.least_text_share

    def serialize_hashes(subtree: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(subtree.cast("string"))), " ")

    host_templates = materialize(
        templates.groupBy("host").agg(
            serialize_hashes(F.col("subtree")).alias("frequent"),
            serialize_hashes(F.when(meets_text_thresholds, F.col("subtree"))).alias(
                "constant"
            ),
        )
    )

    def add_text_column(df: DataFrame) -> DataFrame:
        strip_template_udf = F.arrow_udf(_strip_template, "string")
        text = strip_template_udf(_source("_row.html"), "frequent", "constant")
        return bloom_join(df, host_templates, "host", "left").withColumn("text", text)

    return with_derived_columns(pages, [_extract_host()], add_text_column, ["text"])
