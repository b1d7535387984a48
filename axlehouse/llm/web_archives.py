"""Write WACZ web archive packages (ZIP files) and read them without extraction.

A package stores its WARC files uncompressed under ``archive/``, with CDXJ indexes under
``indexes/``. A record's byte offset can therefore be computed from the ZIP central directory and
the index, which lets tasks read byte ranges of the same package in parallel.
"""

import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, pairwise
from urllib.parse import quote
from zipfile import ZIP_DEFLATED, ZIP_STORED, BadZipFile, ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    from_json,
    inline,
    lit,
    octet_length,
    raise_error,
    substring_index,
    when,
)

from axlehouse.llm.corpus import clean_text
from axlehouse.llm.files import unique_attempt_name, create_file, open_file
from axlehouse.llm.tasks import Columns, map_chunks, map_partitions
from axlehouse.llm.warc_records import (
    RECORD_COLUMNS,
    Record,
    base32,
    build_record,
    parse_record,
    record_id,
)
from axlehouse.llm.zip_directory import Member, list_members, read_member_blocks
from axlehouse.operators.joins import lookup_join
from axlehouse.storage import Folders, checkpoint_dataframe, materialize

# Start a new package at either limit. The record limit bounds the index, which is sorted in memory.
PACKAGE_BYTES = 1024**3
PACKAGE_RECORDS = 200_000

# Records that start in the same span are coalesced into one read, unless a gap exceeds the maximum.
_MAX_SPAN_BYTES = 2 * 1024**2
_MAX_GAP_BYTES = 64 * 1024
_TASK_BYTES = 64 * 1024**2

_WARC_NAME = r"\.warc(\.gz)?$"
_INDEX_NAME = r"\.cdxj?(\.gz)?$"
_URL_PARTS = re.compile(r"(?:[a-z][a-z0-9+.-]*://)?([^/?#]*)([^#]*)")


def write_packages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Archive each row's ``html`` under its ``page_id`` and ``url``; return the ``package`` paths.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest id gets the response
    record and the others get revisit records. ``output_dir`` must be a new directory.
    ``captured_at`` defaults to now.

    Null html is stored as an empty payload, and payloads are never truncated. A null or empty url
    becomes ``about:blank``, and invalid URI characters are percent-encoded. Every row produces a
    record: rows sharing the lowest id are all responses, and null ids sort last. Empty input
    produces no packages, and other columns are ignored.
    """
    spark = pages.sparkSession
    root = Folders(spark, output_dir).root
    captured_at_utc = (captured_at or datetime.now()).astimezone(UTC)
    hashed_pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        clean_text("url").alias("url"),
        clean_text("html").alias("html"),
    ).withColumn("sha1", F.sha1("html"))
    duplicate_payloads = (
        hashed_pages.filter(octet_length("html") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("copies"))
        .filter("copies > 1 AND first_id IS NOT NULL")
    )
    pages_to_write = lookup_join(
        hashed_pages, duplicate_payloads, ["sha1"], "left"
    ).selectExpr(
        "page_id",
        "url",
        "sha1",
        "first_id",
        "if(first_id IS NULL OR first_id = page_id, html, NULL) AS html",
    )

    def write_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (
            _page_to_record(**row) for chunk in chunks for row in chunk.to_pylist()
        )
        for first in records:
            name = f"{unique_attempt_name()}.wacz"
            _write_package(
                f"{root}/{name}",
                chain([first], records),
                captured_at_utc,
                package_bytes,
            )
            yield ([name],)

    map_partitions(pages_to_write, write_partition, "name string").write.parquet(
        f"{root}/manifest"
    )
    return list_packages(spark, root)


def list_packages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the ``package`` paths that :func:`write_packages` committed to ``archive_dir``."""
    root = Folders(spark, archive_dir).root
    manifest = spark.read.schema("name string").parquet(f"{root}/manifest")
    return manifest.select(concat(lit(f"{root}/"), "name").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return each record's ``url``, ``mime``, ``status``, ``package``, ``offset`` and ``length``.

    Only ZIP directories and indexes are read. Filter the result before :func:`read_records` to
    fetch a subset of records. Fails on a corrupt package or index line, and on a WARC file that is
    compressed at the ZIP level or whose package has no index.
    """
    paths = packages.select("package").dropna().distinct()
    num_partitions = max(
        paths.count() // 4, packages.sparkSession.sparkContext.defaultParallelism
    )
    schema = "package string, name string, method int, offset long, size long"
    members = checkpoint_dataframe(
        map_chunks(paths.repartition(num_partitions), _list_package_members, schema)
    )
    warcs = members.filter(col("name").rlike(_WARC_NAME)).selectExpr(
        "package",
        "substring_index(name, '/', -1) AS filename",
        "offset AS base",
        "size",
    )
    fields = ["url", "mime", "status", "filename", "offset", "length"]
    entry = from_json(
        expr("substring(line, instr(line, ' {'))"),
        ", ".join(f"{name} string" for name in fields),
    )
    indexes = members.filter(col("name").rlike(_INDEX_NAME))
    entries = (
        map_chunks(indexes, _read_index_lines, "package string, line string")
        .filter("trim(line) <> '' AND NOT startswith(line, '!')")
        .select("package", "line", inline(array(entry)))
        .withColumn("filename", substring_index("filename", "/", -1))
        .withColumns(
            {name: col(name).try_cast("long") for name in ("offset", "length")}
        )
    )
    absolute_offset = when(
        expr("offset >= 0 AND length > 0 AND offset + length <= size"),
        expr("base + offset"),
    ).otherwise(
        raise_error(format_string("%s has a bad index line: %s", "package", "line"))
    )
    return lookup_join(entries, warcs, ["package", "filename"], "left").select(
        "url", "mime", "status", "package", absolute_offset.alias("offset"), "length"
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records at the byte ranges in ``index``, with the schema ``RECORD_COLUMNS``."""
    byte_ranges = materialize(
        index.select("package", "offset", "length"), "record-places"
    )
    total_bytes = byte_ranges.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // _TASK_BYTES, index.sparkSession.sparkContext.defaultParallelism
    )
    spans = byte_ranges.repartition(
        num_partitions, "package", expr(f"offset DIV {_MAX_SPAN_BYTES}")
    )
    return map_chunks(
        spans.sortWithinPartitions("package", "offset"), _fetch_records, RECORD_COLUMNS
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads and add ``payload_bytes`` (full size) and ``refers_to`` (original page id).

    Both are null for a revisit whose response is not in ``records``.
    """
    records = materialize(
        records.withColumn("payload_bytes", octet_length("payload").cast("long")).drop(
            "payload"
        ),
        "record-headers",
    )
    revisited_ids = records.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    originals = (
        records.filter("payload_bytes IS NOT NULL")
        .groupBy("record_id")
        .agg(
            F.min("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("full_bytes"),
        )
        .join(revisited_ids, "record_id", "left_semi")
        .withColumnRenamed("record_id", "refers_to_record")
    )
    return (
        lookup_join(records, originals, ["refers_to_record"], "left")
        .withColumn("payload_bytes", coalesce("payload_bytes", "full_bytes"))
        .select(*records.columns, "refers_to")
    )


def _page_to_record(
    page_id: int | None, url: str, sha1: str, first_id: int | None, html: str | None
) -> Record:
    url = quote(url, safe="!#$%&'()*+,/:;=?@[]") or "about:blank"
    warc_id = record_id(page_id, sha1)
    digest = base32(bytes.fromhex(sha1))
    if html is None:
        return Record(
            warc_id, "revisit", url, page_id, record_id(first_id, sha1), digest, None
        )
    return Record(warc_id, "response", url, page_id, None, digest, html.encode())


def _write_package(
    path: str, records: Iterator[Record], captured_at: datetime, max_bytes: int
) -> None:
    """Write one package, consuming ``records`` until the size or record limit is reached."""
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    with create_file(path) as file, ZipFile(file, "w") as package:
        with package.open("archive/data.warc.gz", "w", force_zip64=True) as warc:
            for record in records:
                data = build_record(record, warc_date)
                entry = {
                    "url": record.url,
                    "mime": "warc/revisit" if record.payload is None else "text/html",
                    "status": "200",
                    "digest": f"sha1:{record.payload_digest}",
                    "filename": "data.warc.gz",
                    "offset": size,
                    "length": len(data),
                }
                index_lines.append(
                    f"{_surt_key(record.url)} {timestamp} {json.dumps(entry)}\n"
                )
                size += warc.write(data)
                checksum.update(data)
                if size >= max_bytes or len(index_lines) >= PACKAGE_RECORDS:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr("indexes/index.cdxj", index, ZIP_DEFLATED, 1)
        resources = [
            _resource_descriptor("archive/data.warc.gz", checksum.hexdigest(), size),
            _resource_descriptor(
                "indexes/index.cdxj", hashlib.sha256(index).hexdigest(), len(index)
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))


def _resource_descriptor(path: str, sha256: str, size: int) -> dict:
    return {
        "name": path.split("/")[-1],
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }


def _surt_key(url: str) -> str:
    """Return the SURT key, such as ``org,example)/path``, which sorts a site's pages together."""
    host, path_and_query = _URL_PARTS.match(url.lower()).groups()
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))}){path_and_query or '/'}"


def _list_package_members(chunk: pa.RecordBatch) -> Iterator[Columns]:
    for path in chunk["package"].to_pylist():
        try:
            with open_file(path) as file:
                members = list(list_members(file))
        except BadZipFile as error:
            raise BadZipFile(f"{path}: {error}") from error
        warcs = [member for member in members if re.search(_WARC_NAME, member.name)]
        if any(member.method != ZIP_STORED for member in warcs):
            raise BadZipFile(
                f"{path} compresses a WARC file, whose ranges cannot be read"
            )
        if warcs and not any(re.search(_INDEX_NAME, member.name) for member in members):
            raise BadZipFile(f"{path} has no index")
        if members:
            yield [path] * len(members), *zip(*members)


def _read_index_lines(chunk: pa.RecordBatch) -> Iterator[Columns]:
    for row in chunk.to_pylist():
        path, partial_line = row.pop("package"), b""
        with open_file(path) as file:
            for block in chain(read_member_blocks(file, Member(**row)), [b"\n"]):
                *lines, partial_line = (partial_line + block).split(b"\n")
                yield [path] * len(lines), [
                    line.decode(errors="replace") for line in lines
                ]


def _fetch_records(chunk: pa.RecordBatch) -> Iterator[Columns]:
    paths = chunk["package"].to_numpy(zero_copy_only=False)
    starts = chunk["offset"].to_numpy()
    ends = starts + chunk["length"].to_numpy()
    is_read_boundary = (paths[1:] != paths[:-1]) | (
        starts[1:] - ends[:-1] > _MAX_GAP_BYTES
    )
    is_read_boundary |= np.diff(starts // _MAX_SPAN_BYTES) != 0
    for first, last in pairwise([0, *np.flatnonzero(is_read_boundary) + 1, len(chunk)]):
        base_offset = starts[first]
        with open_file(paths[first]) as file:
            data = file.read_at(ends[first:last].max() - base_offset, base_offset)
        records = []
        for start, end in zip(starts[first:last], ends[first:last]):
            try:
                records.append(
                    parse_record(data[start - base_offset : end - base_offset])
                )
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{paths[first]} at byte {start}: {error}") from error
        yield list(zip(*records))
