"""Queries that run each operator on the tables in a data directory and return one flat table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from axlehouse.llm.corpus import read_corpus_table
from axlehouse.llm.decontamination import find_leaks, flag_contaminated
from axlehouse.llm.html_extraction import extract_main_text
from axlehouse.llm.quality import score_quality
from axlehouse.llm.retrieval_packing import pack_by_retrieval
from axlehouse.llm.secret_scan import BASE_KINDS, Ownership, scan_secrets
from axlehouse.llm.simhash import near_duplicate_groups
from axlehouse.llm.substrings import remove_repeated_passages
from axlehouse.llm.token_ids import DocumentTokenizer, tokenizer_path
from axlehouse.llm.token_matrices import read_pieces, write_token_matrices
from axlehouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from axlehouse.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from axlehouse.storage import new_work_folder

# ``documents`` has no repository column, so treat each document as one, owned by its source.
DOCUMENT_OWNERSHIP = Ownership(owner="source", repository="doc_id")

# Hold out a quarter of the labels from training to measure accuracy.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 <=> 2"


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credentials as ``kind:start:end``, with counts by kind and status."""

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    def count_spans(field: str, value: str) -> Column:
        return size(filter_spans(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    base_kinds = [kind.name for kind in BASE_KINDS]
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_secrets(docs, DOCUMENT_OWNERSHIP).select(
        "doc_id",
        *(count_spans("kind", name) for name in base_kinds),
        sha2(format_spans(filter_spans("kind", *base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        *(count_spans("status", status) for status in ("live", "shared", "example")),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of each web page, with site boilerplate removed."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the web pages in ZIP packages, then read back and list the records."""
    pages = read_corpus_table(spark, data_dir, "pages")
    packages = write_packages(pages, output or new_work_folder(spark, "web-archives"))
    return resolve_revisits(read_records(read_index(packages))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_token_matrices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as packed token matrices, then read back and checksum the pieces."""
    path = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    tokenizer = DocumentTokenizer.load(spark, path, end_id=50256)
    output_dir = output or new_work_folder(spark, "token-matrices")
    write_token_matrices(
        read_corpus_table(spark, data_dir, "documents"), output_dir, tokenizer
    )
    return _piece_checksums(read_pieces(spark, output_dir))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return flag_contaminated(docs, leaks).withColumn(
        "item_ids", concat_ws(",", "item_ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and remaining text hash."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select("doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256"))


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers by language and source."""
    return score_quality(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of toxic passages."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(docs, data_dir)).select(
        "doc_id",
        expr(HELD_OUT).alias("held_out"),
        "score",
        "predicted",
        size("passages").cast("long").alias("n_passages"),
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` and the labels in ``data_dir``, excluding ``HELD_OUT``."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        ~expr(HELD_OUT)
    )
    return fit_toxicity(docs, labels)


def related_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack related documents into sequences and return the pieces with token id checksums."""
    return build_related_sequences(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_related_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run the :func:`related_sequences` query on any DataFrame of documents."""
    path = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    tokenizer = DocumentTokenizer.load(
        docs.sparkSession, path, end_id=2, literal_specials=False
    )
    return _piece_checksums(pack_by_retrieval(docs, tokenizer))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def _piece_checksums(pieces: DataFrame) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    columns = [
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return pieces.select(columns)
