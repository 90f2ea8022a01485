"""Tests for byte-exact round trips through WARC files and the archive. All data is synthetic."""

import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rulefold.llm import warc
from rulefold.llm.archive import ContentArchive
from tests.llm.texts import with_clashing_columns
from tests.support import collect_row_counts

PAGE = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + "x" * 100
PAGES = [
    (5, "http://a.example/é b\r\nWARC-Type: forged", PAGE),
    (3, None, PAGE),
    (3, None, PAGE),
    (None, "", PAGE),
    *[(n, "http://b.example/", "é" * 49 + "x") for n in (6, 7)],
    *[(n, "http://c.example/", "é" * 50) for n in (-9, 8)],
    (10, "http://d.example/", None),
    (11, "http://e.example/", "long " * 2_000_000),
]


def pages(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table))


def record(headers, block):
    return b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


def test_duplicate_payloads_become_revisit_records_and_are_stored_once(strained_spark):
    records_df = warc.build_page_records(pages(strained_spark, PAGES))
    archive = ContentArchive(strained_spark)
    archive.add(records_df)
    restored_df = archive.records()
    assert collect_row_counts(restored_df, "head", "payload") == collect_row_counts(
        records_df
    )
    assert archive.target.read("payloads").count() == 4

    id_columns = [
        warc.extract_page_id(warc.get_header_field(f))
        for f in ("WARC-Record-ID", "WARC-Refers-To")
    ]
    revisits = {5: 3, None: 3, 8: -9}
    assert collect_row_counts(
        restored_df.select(
            *id_columns, warc.get_header_field("warc-type"), "full_payload"
        )
    ) == Counter(
        (
            n,
            revisits.get(n),
            "revisit" if n in revisits else "response",
            (html or "").encode(),
        )
        for n, _, html in PAGES
    )
    uris = {
        uri
        for (uri,) in collect_row_counts(
            restored_df.select(warc.get_header_field("WARC-Target-URI"))
        )
    }
    assert {"about:blank", "http://a.example/é%20b%0D%0AWARC-Type:%20forged"} < uris


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_through_warc_files(spark, tmp_path, compression):
    records_df = warc.build_page_records(pages(spark, PAGES))
    warc.write_warc_files(
        records_df, f"{tmp_path}/out", compression, records_per_file=4
    )
    restored_df = warc.read_warc_files(spark, f"{tmp_path}/out")
    assert collect_row_counts(restored_df, "head", "payload") == collect_row_counts(
        records_df
    )


def test_external_files_round_trip_exactly_across_loads(spark, tmp_path):
    body = bytes(range(256))
    content_type_header = b"Content-Type: application/http\r\n"
    bad_digest_header = (
        b"WARC-Payload-Digest: sha256:%b\r\n"
        % hashlib.sha256(b"other").hexdigest().encode()
    )
    content = b"".join(
        [
            record(b"WARC-Type: warcinfo\r\nX-Odd:\t\xff\r\n", b"software: none\r\n"),
            record(
                b"WARC-Type: response\r\n" + content_type_header + bad_digest_header,
                b"HTTP/1.0 200 \xe9\n\n" + body,
            ),
            record(b"WARC-Type: resource\r\n", body),
            record(b"WARC-Type: revisit\r\nWARC-Payload-Digest: sha1:ABC\r\n", b""),
        ]
    )
    archive = ContentArchive(spark, f"{tmp_path}/archive")
    for name, file_bytes in {
        "a.warc": content,
        "b.warc.gz": gzip.compress(content),
    }.items():
        (tmp_path / name).write_bytes(file_bytes)
        archive.add(warc.read_warc_files(spark, f"{tmp_path}/{name}"))
    assert archive.target.read("payloads").count() == 2

    sorted_df = archive.records().coalesce(1).sortWithinPartitions("file", "position")
    warc.write_warc_files(sorted_df, f"{tmp_path}/out", "none")
    assert [file.read_bytes() for file in tmp_path.glob("out/part-*")] == [content * 2]


def test_corrupt_data_raises_on_read(spark, tmp_path):
    # Both the file and the stored payload are deliberately corrupted.
    (tmp_path / "cut.warc").write_bytes(record(b"", b"whole")[:-6])
    with pytest.raises(Exception, match="damaged WARC record"):
        warc.read_warc_files(spark, f"{tmp_path}/cut.warc").collect()

    archive = ContentArchive(spark, f"{tmp_path}/archive")
    archive.add(warc.build_page_records(pages(spark, PAGES[:1])))
    corrupt_data = {
        "digest": [hashlib.sha256(PAGE.encode()).hexdigest()],
        "payload": [b"other"],
    }
    pq.write_table(
        pa.table(corrupt_data),
        Path(archive.target.path_of("payloads", 1), "part-x.parquet"),
    )
    with pytest.raises(Exception, match="damaged or missing"):
        archive.records().collect()


def test_empty_table(spark):
    archive = ContentArchive(spark)
    archive.add(warc.build_page_records(pages(spark, [])))
    assert archive.records().isEmpty()
