"""Main text extraction from web pages by detecting and removing site templates.

Every block-level subtree is hashed and counted per host. A subtree that appears on many of a host's pages is
classified as template, regardless of markup. Ads and comments vary between pages, so frequency cannot detect them;
they are removed based on their markup. Pages are parsed twice, which is cheaper than storing and shuffling parse
trees. Text is shuffled at most once and is zlib-compressed first, since the shuffle codec compresses prose poorly.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lower,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from bandfunnel.llm import arrays
from bandfunnel.llm.corpus import KEY_TYPE, merge_spans, spans_or_empty, text_or_empty
from bandfunnel.llm.html_blocks import Page
from bandfunnel.operators.skew import build_hot_key_predicate, lookup_join
from bandfunnel.sources.scratch import materialize, temporary_folder

_BATCH_BYTES = 1 << 22
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_POSITION_FIELDS = {
    "begin": pa.int32(),
    "end": pa.int32(),
    "in_article": pa.bool_(),
    "in_article_tag": pa.bool_(),
}
_SUBTREES_TYPE = pa.list_(pa.struct({"subtree": pa.int64(), **_POSITION_FIELDS}))


class TemplateThreshold(NamedTuple):
    """Minimum count and fraction of a host's pages that must contain a subtree to classify it as template."""

    pages: int
    share: float

    def is_reached(self) -> Column:
        """Return a predicate that checks whether ``pages`` out of ``host_pages`` meets both minimums."""
        return (col("pages") >= self.pages) & (
            col("pages") >= self.share * col("host_pages")
        )


def extract_main_text(
    pages: DataFrame,
    anywhere: TemplateThreshold = TemplateThreshold(3, 0.4),
    in_article: TemplateThreshold = TemplateThreshold(8, 0.8),
    section_pages: int = 100,
) -> DataFrame:
    """Extract each page's main content as plain text, with one line per block and character references decoded.

    Pages with identical main text are counted once, so a duplicated article is not mistaken for a template. Null
    or empty HTML yields empty text, and there is no limit on page length or depth. Pages whose URL has no host are
    cleaned using markup only. Duplicate rows are preserved, and empty input returns no rows.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html``.
        anywhere: Default threshold for classifying a subtree as template.
        in_article: Stricter threshold used inside an ``article`` or ``main`` element.
        section_pages: Page count at which a subtree is template regardless of fraction, which catches section menus
            on large hosts. Not applied inside an ``article`` element, since many articles may quote the same passage.

    Returns:
        One row per input row: ``page_id``, ``url``, ``text`` and ``n_template_blocks`` (template blocks removed).
    """
    key = struct("page_id", xxhash64("url", "html")).cast(KEY_TYPE)
    keyed_pages = pages.select(
        key.alias("key"), col("url").cast("string"), text_or_empty("html").alias("text")
    )
    template_spans = _find_template_spans(
        keyed_pages, anywhere, in_article, section_pages
    )
    parsed = keyed_pages.mapInArrow(
        _extract_compressed_blocks, f"key {KEY_TYPE}, url string, text binary"
    )
    with_spans = parsed.join(template_spans, "key", "left").select(
        col("key.id").alias("page_id"), "url", "text", spans_or_empty().alias("spans")
    )
    return with_spans.mapInArrow(
        _remove_template_blocks,
        "page_id bigint, url string, text string, n_template_blocks int",
    )


def _find_template_spans(
    keyed_pages: DataFrame,
    anywhere: TemplateThreshold,
    in_article: TemplateThreshold,
    section_pages: int,
) -> DataFrame:
    """Return the materialized template block ``spans`` per page ``key``, omitting pages that have none."""
    with_host = keyed_pages.withColumn(
        "host", regexp_extract(lower("url"), _HOST_PATTERN, 1)
    ).where(col("host") != "")
    schema = f"key {KEY_TYPE}, host string, content bigint, subtrees {from_arrow_type(_SUBTREES_TYPE).simpleString()}"
    with temporary_folder(keyed_pages.sparkSession, "subtrees") as tmp_dir:
        hashed = materialize(
            with_host.drop("url").mapInArrow(_hash_subtrees, schema), tmp_dir / "pages"
        )
        if build_hot_key_predicate(hashed, ["key"]) is not None:
            # Deduplicate to avoid skew: all spans for a key go to one task, and duplicates only count once anyway.
            hashed = materialize(
                hashed.dropDuplicates(["key"]), tmp_dir / "distinct_pages"
            )
        subtrees = hashed.select("key", "host", "content", inline("subtrees"))
        host_counts = materialize(
            hashed.groupBy("host").agg(count_distinct("content").alias("host_pages")),
            tmp_dir / "hosts",
        )
        keys = ["host", "subtree", "in_article"]
        outside_article = ~col("in_article_tag")
        per_page = subtrees.groupBy(*keys, "content").agg(
            bool_or(outside_article).alias("outside")
        )
        subtree_counts = per_page.groupBy(*keys).agg(
            count("*").alias("pages"), count_if("outside").alias("pages_outside")
        )
        min_pages = min(anywhere.pages, in_article.pages, section_pages)
        candidates = materialize(
            subtree_counts.where(col("pages") >= min_pages), tmp_dir / "recurring"
        )

        meets_threshold = when(col("in_article"), in_article.is_reached()).otherwise(
            anywhere.is_reached()
        )
        templates = lookup_join(candidates, host_counts, ["host"]).where(
            meets_threshold | (col("pages_outside") >= section_pages)
        )
        templates = materialize(
            templates.select(*keys, meets_threshold.alias("by_share")),
            tmp_dir / "templates",
        )
        return materialize(
            merge_spans(
                lookup_join(subtrees, templates, keys).where(
                    col("by_share") | outside_article
                )
            )
        )


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        content_hashes, subtrees = [], []
        for page in map(Page, batch["text"].to_pylist()):
            content_hashes.append(
                xxhash.xxh3_64_intdigest(
                    "\n".join(filter(None, page.main_blocks())).encode()
                )
                >> 1
            )
            subtrees.append(page.subtrees)
        columns = [
            batch["key"],
            batch["host"],
            pa.array(content_hashes, pa.int64()),
            pa.array(subtrees, _SUBTREES_TYPE),
        ]
        yield pa.record_batch(columns, ["key", "host", "content", "subtrees"])


def _extract_compressed_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace HTML with compressed text, one line per block. Boilerplate blocks are left empty to preserve indices."""
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        texts = (
            "\n".join(block or "" for block in Page(html).main_blocks())
            for html in batch["text"].to_pylist()
        )
        compressed = pa.array(
            [zlib.compress(text.encode()) for text in texts], pa.binary()
        )
        yield batch.drop_columns("text").append_column("text", compressed)


def _remove_template_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        texts, removed_counts = [], []
        for compressed, spans in zip(
            batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True
        ):
            template_indices = {
                i for span in spans for i in range(span["begin"], span["end"])
            }
            blocks = enumerate(zlib.decompress(compressed).decode().split("\n"))
            texts.append(
                "\n".join(
                    block for i, block in blocks if block and i not in template_indices
                )
            )
            removed_counts.append(len(template_indices))
        columns = [
            batch["page_id"],
            batch["url"],
            pa.array(texts, pa.string()),
            pa.array(removed_counts, pa.int32()),
        ]
        yield pa.record_batch(columns, ["page_id", "url", "text", "n_template_blocks"])
