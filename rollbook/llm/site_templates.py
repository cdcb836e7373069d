"""Extract the main text of web pages by removing site templates.

A subtree that recurs across many pages of a host is treated as template, regardless of its markup (Gibson,
Punera and Tomkins, "The volume and evolution of web page templates", 2005). Pages are parsed twice, first
to hash their subtrees and then to extract their text, so that only hashes are counted and shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rollbook.llm.arrays import slice_text_batches
from rollbook.llm.frames import ROW_KEY, join_annotations, map_texts, row_key
from rollbook.llm.html_outline import Outline
from rollbook.llm.urls import extract_host
from rollbook.operators.keys import skew_aware_join
from rollbook.scratch import materialize


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 4,
    layout_threshold: float = 0.01,
    prose_threshold: float = 0.8,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return the id, URL, main ``text`` and ``n_template_subtrees`` for each row of ``pages``.

    A subtree is part of the template if it appears on at least ``min_pages`` of a host's pages and on at least
    the fraction ``layout_threshold`` of them. Paragraphs, headings and anything marked up as an article use
    ``prose_threshold`` instead, because articles quote each other. They are kept if they make up most of the
    text, since that indicates a near-duplicate page. Frequency cannot detect boilerplate that varies per page,
    such as ads and comments, so elements marked up as boilerplate are also removed, along with scripts and
    styles. Character references are decoded, whitespace is collapsed, and blocks are joined with one space.

    Pages are parsed in full, regardless of length or nesting depth. Null or empty HTML yields empty text. A
    page whose URL is null or has no host has no template. Pages with the same host and text are counted once,
    so duplicate rows and recrawls do not turn an article into a template; each still gets an output row, even
    with a null id. Thresholds are inclusive. Other columns are ignored, and empty input returns no rows.
    """
    host = nullif(extract_host(col(url_col)), lit(""))
    keyed_pages = pages.select(
        *row_key(id_col, url_col, html_col),
        struct(id_col, url_col).alias("page"),
        when(host.isNotNull(), xxhash64(host)).alias("host"),
        coalesce(html_col, lit("")).alias("text"),
    )
    outlines = materialize(
        _subtree_hashes(keyed_pages.drop("page").where(col("host").isNotNull())),
        "subtrees",
    )
    templates = materialize(
        _find_template_subtrees(outlines, min_pages, layout_threshold, prose_threshold),
        "templates",
    )
    page_subtrees = outlines.select(*ROW_KEY, inline("subtrees"))
    page_subtrees = skew_aware_join(
        page_subtrees,
        templates.drop("count"),
        ["digest", "is_prose"],
        "left_semi",
        counts=templates,
    )
    page_templates = page_subtrees.groupBy(*ROW_KEY).agg(
        collect_set("digest").alias("templates")
    )
    return _extract_page_texts(
        join_annotations(keyed_pages, page_templates, ROW_KEY)
    ).select("page.*", "text", "n_template_subtrees")


def _subtree_hashes(pages: DataFrame) -> DataFrame:
    """Return each page's distinct subtree hashes and ``version``, a hash of its text before template removal."""
    subtrees_type = pa.list_(pa.struct({"digest": pa.int64(), "is_prose": pa.bool_()}))

    def hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            versions, subtrees = [], []
            for outline in _parse_outlines(batch):
                versions.append(
                    xxhash.xxh3_64_intdigest(outline.main_text().encode()) >> 1
                )
                subtrees.append(
                    sorted(
                        {
                            (element.digest, element.is_prose)
                            for element in outline.elements
                            if element.digest
                        }
                    )
                )
            keys = {name: batch[name] for name in (*ROW_KEY, "host")}
            yield pa.record_batch(
                keys
                | {"version": versions, "subtrees": pa.array(subtrees, subtrees_type)}
            )

    schema = "id long, tag int, host long, version long, subtrees array<struct<digest: long, is_prose: boolean>>"
    return map_texts(pages, hash_subtrees, schema)


def _find_template_subtrees(
    outlines: DataFrame, min_pages: int, layout_threshold: float, prose_threshold: float
) -> DataFrame:
    """Find template subtrees by frequency. Partial aggregation avoids collecting a large host in a single task."""
    versions = outlines.groupBy("host", "version").agg(
        F.min("subtrees").alias("subtrees")
    )
    host_counts = materialize(versions.groupBy("host").count(), "hosts")
    subtree_counts = (
        versions.select("host", inline("subtrees"))
        .groupBy("host", "digest", "is_prose")
        .count()
    )
    subtree_counts = subtree_counts.where(col("count") >= min_pages)
    subtree_counts = skew_aware_join(
        subtree_counts,
        host_counts.withColumnRenamed("count", "pages"),
        ["host"],
        "inner",
        counts=host_counts,
    )
    threshold = when(col("is_prose"), prose_threshold).otherwise(layout_threshold)
    return subtree_counts.where(col("count") / col("pages") >= threshold).select(
        "digest", "is_prose", "count"
    )


def _extract_page_texts(annotated_pages: DataFrame) -> DataFrame:
    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            templates = [
                set(digests or ()) for digests in batch["templates"].to_pylist()
            ]
            texts = list(map(_strip_templates, _parse_outlines(batch), templates))
            yield pa.record_batch(
                {
                    "page": batch["page"],
                    "text": texts,
                    "n_template_subtrees": list(map(len, templates)),
                }
            )

    schema = (
        StructType([annotated_pages.schema["page"]])
        .add("text", "string")
        .add("n_template_subtrees", "long")
    )
    return map_texts(
        annotated_pages.select("page", "host", "text", "templates"),
        extract_texts,
        schema,
    )


def _strip_templates(outline: Outline, templates: set[int]) -> str:
    text = outline.main_text(templates)
    if prose_templates := templates.intersection(
        element.digest for element in outline.elements if element.is_prose
    ):
        text_with_prose = outline.main_text(templates - prose_templates)
        return text_with_prose if 2 * len(text) < len(text_with_prose) else text
    return text


def _parse_outlines(batch: pa.RecordBatch) -> Iterator[Outline]:
    return map(
        Outline, batch["text"].to_pylist(), batch["host"].fill_null(0).to_pylist()
    )
