"""Extract the main text of web pages using wrapper induction over pages from the same host."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lower,
    pmod,
    regexp_extract,
    spark_partition_id,
    when,
    xxhash64,
)

from axlehouse.llm.corpus import clean_text
from axlehouse.llm.dom import Page
from axlehouse.llm.tasks import Columns, map_partitions
from axlehouse.llm.wrappers import extract_articles
from axlehouse.operators.joins import lookup_join

COHORT_PAGES = 48
COHORT_BYTES = 16 * 1024**2

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    Each host's pages are hashed into cohorts of about ``cohort_pages``, and one wrapper is induced
    per cohort. This aligns pages with one another while distributing large hosts across tasks.
    Text blocks are joined with a space, with HTML entities decoded and whitespace collapsed.

    HTML that is null, empty or has no article yields empty text. Long HTML is not truncated. A
    page with no others to compare against is extracted using only its structure, and pages without
    a host are grouped together. All rows are returned, including those with null or duplicate ids;
    duplicate pages count once during induction. Empty input yields empty output, and other columns
    are ignored.
    """
    keyed = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        clean_text("html").alias("html"),
        xxhash64(lower(regexp_extract(clean_text("url"), _HOST, 1))).alias("host"),
        xxhash64("page_id", "url").alias("address"),
    )
    hosts = keyed.groupBy("host").agg(ceil(count("*") / cohort_pages).alias("cohorts"))
    # Salt hot keys with the input partition id so their duplicates don't all land in one cohort.
    hot_keys = keyed.groupBy("address").count().filter(col("count") > cohort_pages)
    salted_key = xxhash64(
        "address", when(col("count").isNotNull(), spark_partition_id())
    )
    keyed = lookup_join(keyed, hot_keys, ["address"], "left").withColumn(
        "draw", salted_key
    )
    cohorts = (
        lookup_join(keyed, hosts.filter("cohorts > 1"), ["host"], "left")
        .withColumn("cohort", xxhash64("host", pmod("draw", "cohorts")))
        .repartition("cohort")
        .sortWithinPartitions("cohort", "address", xxhash64("html"))
        .select("cohort", "page_id", "url", "html")
    )

    def process_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for _, cohort_rows in groupby(rows, itemgetter("cohort")):
            for cohort in _split_cohort(cohort_rows, 2 * cohort_pages):
                deduped = list(dict.fromkeys(row["html"] for row in cohort))
                texts = dict(
                    zip(deduped, extract_articles([Page(html) for html in deduped]))
                )
                results = [
                    (row["page_id"], row["url"], texts[row["html"]]) for row in cohort
                ]
                yield list(zip(*results))

    return map_partitions(
        cohorts, process_partition, "page_id long, url string, text string"
    )


def _split_cohort(rows: Iterator[dict], max_pages: int) -> Iterator[list[dict]]:
    """Split a cohort by page count and total HTML size to limit memory use."""
    cohort, size = [], 0
    for row in rows:
        if len(cohort) == max_pages or size > COHORT_BYTES:
            yield cohort
            cohort, size = [], 0
        cohort.append(row)
        size += len(row["html"])
    yield cohort
