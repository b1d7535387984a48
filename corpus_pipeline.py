"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing
``labels`` and ``benchmark``. All but the last preserve the input schema. Every stage processes
untruncated text, returns no rows for empty input, and accepts extra columns with any name.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from axlehouse.llm.corpus import read_corpus_table, exclude_documents
from axlehouse.llm.decontamination import find_leaks
from axlehouse.llm.queries import (
    DOCUMENT_OWNERSHIP,
    build_related_sequences,
    toxicity_model,
)
from axlehouse.llm.secret_scan import redact_secrets
from axlehouse.llm.simhash import drop_near_duplicates
from axlehouse.llm.toxicity import without_toxic
from axlehouse.storage import new_work_folder, materialize_once


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents predicted to be toxic.

    Predictions depend only on the text, so duplicate rows get the same result and null ids have
    no effect. Null and empty texts get the lowest score.
    """
    return without_toxic(docs, toxicity_model(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the lowest id in each group (nulls last).

    Duplicate rows collapse to one row. All texts that are null or have no words form one group.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Null and empty texts are kept. Rows with a null or duplicate id are evaluated on their own text.
    """
    return exclude_documents(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except for widely copied example values.

    All rows are kept, including duplicates, and null text is preserved. Null sources count as a
    single owner.
    """
    return redact_secrets(docs, DOCUMENT_OWNERSHIP)


def pack_related(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into sequences and return one row per document piece.

    Every row is packed, even if its id is null or duplicated. Null or empty text is encoded as
    just the end-of-sequence token.
    """
    return build_related_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_credentials),
    ("packing", pack_related),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run ``STAGES`` in order on the ``documents`` table, materializing each result as Parquet.

    Results are written under ``output``. Rerunning with the same directory resumes after the last
    completed stage, so new input needs a new directory. If ``output`` is omitted, the run starts
    from scratch.
    """
    output_dir = output or new_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_once(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
