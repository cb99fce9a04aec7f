"""Main-text extraction from web pages using per-host wrapper induction.

Pages are parsed into outlines map-side, and only the outlines are shuffled, once. Each host's pages
are hash-partitioned into *cohorts* of bounded size. A wrapper is induced from all pages in a cohort
and then applied to them, so even the largest host is spread over as many tasks as it needs.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from stintwise.llm.columns import quoted_col, text_or_empty, sanitize_text
from stintwise.llm.html_outline import Element, parse_outline
from stintwise.llm.url_rules import url_host
from stintwise.llm.wrappers import extract_article_texts
from stintwise.session import max_broadcast_rows
from stintwise.sources.shipping import ship_package

COHORT_PAGES = 48
COHORT_CHARS = 16 << 20


def _serialize_outlines(pages: pa.Array) -> pa.Array:
    trees = (parse_outline(html.as_py()) for html in pages)
    encoded = [json.dumps(tree, ensure_ascii=False, separators=",:") for tree in trees]
    return pa.array(encoded, pa.string())


def _split_cohorts(pages: Iterable[tuple], cohort_size: int) -> Iterator[list[tuple]]:
    """Split (outline, ...) rows into cohorts, avoiding an undersized final cohort."""
    buffer, buffered_chars = [], 0
    for page in pages:
        buffer.append(page)
        buffered_chars += len(page[0])
        if len(buffer) >= 2 * cohort_size or (
            buffered_chars > COHORT_CHARS and len(buffer) > 1
        ):
            midpoint = len(buffer) // 2
            yield buffer[:midpoint]
            buffer = buffer[midpoint:]
            buffered_chars = sum(len(page[0]) for page in buffer)
    yield buffer


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    url_column: str = "url",
    id_column: str = "page_id",
    cohort_pages: int = COHORT_PAGES,
) -> DataFrame:
    """Return each row's id, URL and ``text``: the article's blocks joined by newlines.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null
    or empty HTML gives empty text, and no page is rejected as too long or malformed. A page with no
    host, or the only page of its host, is extracted using its markup and text lengths alone.
    Duplicate rows are preserved, and duplicates of a page do not cause its article to be treated
    as template content. Other columns are not read.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host = url_host(sanitize_text(url_column)).alias("host")
    # Salt only the top N hosts. The rest cannot be hot keys and are split within their task.
    large_hosts = (
        pages.groupBy(xxhash64(host).alias("site"))
        .agg(ceil(count("*") / cohort_pages).alias("cohorts"))
        .filter(col("cohorts") > 1)
        .orderBy(desc("cohorts"), "site")
        .limit(max_broadcast_rows(spark))
    )
    outlines = pages.select(
        arrow_udf(_serialize_outlines, "string")(sanitize_text(html_column)).alias(
            "outline"
        ),
        struct(quoted_col(id_column), quoted_col(url_column)).alias("page"),
        xxhash64(quoted_col(id_column), text_or_empty(url_column)).alias("turn"),
        host,
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            (tree.as_py(), page, (hostname.as_py(), cohort.as_py()))
            for batch in batches
            for tree, page, hostname, cohort in zip(*batch.columns, strict=True)
        )
        for (hostname, _), group in groupby(rows, key=lambda row: row[2]):
            for cohort in _split_cohorts(group, cohort_pages):
                trees = [Element.from_lists(json.loads(row[0])) for row in cohort]
                texts = (
                    extract_article_texts(trees)
                    if hostname
                    else [extract_article_texts([tree])[0] for tree in trees]
                )
                yield pa.record_batch(
                    {"page": pa.array(row[1] for row in cohort), "text": texts}
                )

    return (
        outlines.join(broadcast(large_hosts), xxhash64("host") == col("site"), "left")
        .withColumn("cohort", zeroifnull(pmod("turn", "cohorts")))
        .repartition("host", "cohort")
        .sortWithinPartitions("host", "cohort", "turn")
        .select("outline", "page", "host", "cohort")
        .mapInArrow(
            extract_partition,
            outlines.select("page", col("outline").alias("text")).schema,
        )
        .select("page.*", "text")
    )
