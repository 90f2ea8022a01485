"""Build, read and write WARC 1.1 records and files (ISO 28500).

A record is a row with two binary columns. ``head`` holds everything before the payload: the WARC
header and, for HTTP, the message header. A serialized record is ``head``, ``payload`` and two
CRLFs.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.llm.corpus import materialize_step, clean_text_column
from rulefold.llm.crowds import join_skewed
from rulefold.llm.expressions import extract_matches
from rulefold.operators.relational import fits_broadcast

RECORD_END = "\r\n\r\n"
DIGEST_LABEL = "sha256:"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 8 << 20


def build_page_records(
    pages: DataFrame, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 100
) -> DataFrame:
    """Build a WARC record, captured at ``date``, for each row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes the ``response`` and the others become ``revisit`` records with no payload.
    Rows tied for the smallest id are all responses, and null ids sort last. Null HTML is treated
    as empty, and a null or empty URL becomes ``about:blank``. Spaces and control characters in
    URLs are percent-encoded. Other columns are ignored.
    """
    rows = pages.select(
        "page_id", "url", clean_text_column("html").cast("binary").alias("payload")
    )
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    originals = materialize_step(
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1 AND original IS NOT NULL")
    )
    if fits_broadcast(originals):
        rows = rows.join(F.broadcast(originals), "digest", "left")
    else:
        rows = join_skewed(
            rows, originals, originals.select("digest", "copies"), "left"
        )
    is_revisit = F.expr("original IS NOT NULL AND NOT original <=> page_id")
    payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _build_record_id("page_id"),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": _build_target_uri(clean_text_column("url")),
            "WARC-Payload-Digest": F.concat(F.lit(DIGEST_LABEL), "digest"),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _build_record_id("original")),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_header) + F.length(payload),
        },
    )
    return rows.select(
        F.concat(warc_header, http_header).cast("binary").alias("head"),
        payload.alias("payload"),
    )


def get_header_field(name: str) -> Column:
    """Return the first value of a WARC header field in ``head``, or null if missing or empty."""
    header = F.substring_index(
        F.make_valid_utf8(F.col("head").cast("string")), RECORD_END, 1
    )
    value = F.regexp_extract(header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def extract_page_id(record_id: Column) -> Column:
    """Extract the ``page_id`` from a record id generated by ``build_page_records``."""
    return F.regexp_extract(record_id, "^<urn:x-page:(-?[0-9]+):", 1).try_cast("bigint")


def write_warc_files(
    records: DataFrame,
    path: str,
    compression: str = "gzip",
    records_per_file: int = 20_000,
) -> None:
    """Write records to a new directory in which each part file is a complete WARC file."""
    (
        records.select(F.concat("head", "payload").cast("string"))
        .write.option("maxRecordsPerFile", records_per_file)
        .text(path, compression=compression, lineSep=RECORD_END)
    )


def read_warc_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, with their source ``file`` and ``position``.

    Each task holds one file in memory at a time. Truncated or non-WARC files raise an error.
    """
    files = spark.read.format("binaryFile").load(pattern).select("path", "content")
    return files.mapInArrow(
        _parse_warc_batches, "file string, position bigint, head binary, payload binary"
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header terminated by a blank line, omitting fields with null values."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(RECORD_END))


def _build_record_id(id_column: str) -> Column:
    return F.format_string("<urn:x-page:%s:%s>", id_column, F.left("digest", F.lit(16)))


def _build_target_uri(url: Column) -> Column:
    def percent_encode(part: Column) -> Column:
        encoded = F.concat(F.lit("%"), F.hex(part))
        return F.when(part.rlike(r"[\x00-\x20\x7f]"), encoded).otherwise(part)

    parts = F.transform(
        extract_matches(url, r"[\x00-\x20\x7f]|[^\x00-\x20\x7f]+"), percent_encode
    )
    return F.when(url == "", "about:blank").otherwise(F.array_join(parts, ""))


def _parse_warc_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BytesIO(content.as_py())
            if content.as_buffer()[:2] == _GZIP_MAGIC:
                stream = gzip.open(stream)
            for position, (head, payload) in enumerate(_split_records(stream, path)):
                rows.append(
                    {
                        "file": path,
                        "position": position,
                        "head": head,
                        "payload": payload,
                    }
                )
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _split_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        while header.startswith(b"WARC/") and (line := stream.readline()):
            header += line
            if line == b"\r\n":
                break
        length_match = re.search(rb"(?im)^Content-Length:[ \t]*([0-9]+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(
                f"{path} has a damaged WARC record before byte {stream.tell()}"
            )
        is_http = re.search(rb"(?im)^Content-Type:[ \t]*application/http", header)
        blank_line = _BLANK_LINE.search(block) if is_http else None
        payload_start = blank_line.end() if blank_line else 0
        yield header + block[:payload_start], block[payload_start:]
