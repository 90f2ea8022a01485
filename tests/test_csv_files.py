"""Test CSV parsing from a text column and from disk against Python's ``csv`` reader."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from rulefold.functions.encodings import decoded
from rulefold.jobs.extracts import load_extracts
from rulefold.jobs.transcoding import transcode_files
from rulefold.operators.item_quality import infer_types, cast_fields
from rulefold.sources import csv_blocks, extracts
from rulefold.sources.catalog import load_catalog
from rulefold.sources.csv_files import CsvFiles, header_status, find_rejects
from rulefold.sources.extracts import classify_extracts, find_extracts
from rulefold.sources.item_exports import validate_exports, build_export_table
from tests.support import to_csv_text, make_df, collect_row_counts

# Synthetic quoting edge cases. The last text deliberately uses invalid quoting.
CELLS = [
    "",
    "a",
    " b ",
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\n\n",
    'x"\n"y',
    '",',
    "\\",
    "é",
    "007",
]
_rng = random.Random(3)
TEXTS = [
    *(
        to_csv_text(
            [_rng.choices(CELLS, k=_rng.randint(1, 4)) for _ in range(60)],
            line_terminator,
        )
        for line_terminator in ("\n", "\r\n")
    ),
    '\N{BOM}\r\n\n"a\nb",c\n\n1,\n,\n""\n \nlast,"no end"',
    to_csv_text([["long"], ['"x",\n' * 400], ["after"]]),
    "header,only\r\n",
    "",
    'size,note\n3/4" pipe,"a\nb"\n1",2"\nplain,x\n',
]
VALUES_HEADER = "Item Number,Rule #,SEQ #,Parent Sgmt,Segment Value\n"


def parsed(text):
    return [
        r
        for r in csv.reader(io.StringIO(text.removeprefix("\N{BOM}"), newline=""))
        if r
    ]


def assert_matches_python_csv(files: CsvFiles):
    records_by_file = {
        row.file_id: [row.header] if row.header else [] for row in files.files.collect()
    }
    for row in files.records().orderBy("record_no").collect():
        assert row.record_no == len(records_by_file[row.file_id])
        records_by_file[row.file_id].append(row.cells)
    assert records_by_file == {
        file_id: parsed(text) for file_id, text in enumerate(TEXTS, start=1)
    }


def test_parses_csv_from_text_column(spark):
    files_df = make_df(spark, "file_id file_text", *enumerate(TEXTS, start=1))
    assert_matches_python_csv(CsvFiles.from_table(files_df))


def test_large_cell_does_not_overflow_stack(spark):
    cell = 'a"\n' * 300_000
    files_df = make_df(spark, "file_id file_text", (1, to_csv_text([["h"], [cell]])))
    assert CsvFiles.from_table(files_df).records().first().cells == [cell]


@pytest.mark.parametrize("block_bytes", ["97", "1m"])
def test_parses_files_regardless_of_split_boundaries(spark, tmp_path, block_bytes):
    for index, text in enumerate(TEXTS):
        (tmp_path / f"a b+%20 part {7 + index}.csv").write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    files = CsvFiles.from_wildcard(session, f"{tmp_path}/*.csv")
    assert_matches_python_csv(files)
    assert files.files.where("file_id = 4").first().file_name == "a b+%20 part 10.csv"


def test_large_file_stays_distributed_across_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        to_csv_text([[n, "a\nb" * (n % 9 == 0)] for n in range(3001)])
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records_df = CsvFiles.from_wildcard(session, f"{tmp_path}/*.csv").sound_records()
    rows_per_partition = collect_row_counts(
        records_df.selectExpr("spark_partition_id()")
    )
    assert (
        rows_per_partition.total() == 3000 and max(rows_per_partition.values()) < 1500
    )


def test_loads_extracts_by_header_and_rejects_invalid_input(spark, tmp_path, target):
    header = VALUES_HEADER
    file_texts = {
        "b_cser_values_2.csv": header + "007,10.90,1.5,,NA\nshort\n",
        "b_cser_values_10.csv": "Segment Value,Parent Sgmt,SEQ #,Rule #,Item Number\nv,1,x,3,8\n",
        "b_cser_rules.csv": header,
        "b_air_rules.csv": "",
        "notes.csv": header,
    }
    for name, text in file_texts.items():
        (tmp_path / name).write_text(text)
    load_extracts(find_extracts(spark, f"{tmp_path}/*.csv"), target)

    columns = "row_ord item_number rule_no seq parent_segment segment_value".split()
    assert set(collect_row_counts(target.read("cser_values"), *columns)) == {
        (0, "007", 10, 1.5, None, "NA"),
        (1, "8", 3, None, "1", "v"),
    }
    assert set(
        collect_row_counts(target.read("rejected"), "file_name", "record_no", "reason")
    ) == {
        ("b_cser_values_2.csv", 2, "short_record"),
        ("b_cser_rules.csv", None, "bad_header"),
        ("b_air_rules.csv", None, "empty"),
        ("notes.csv", None, "unknown_kind"),
    }


def test_row_numbers_are_contiguous_across_chunks_and_ragged_records(
    spark, target, monkeypatch
):
    monkeypatch.setattr(extracts, "_RECORDS_PER_STRETCH", 4)
    text = VALUES_HEADER + "".join(
        f"{n},1,1,1,v\n" if n % 3 else "short\n" for n in range(20)
    )
    rows = [(file_id, "cser_values", "part.csv", text) for file_id in (7, -2)]
    files = CsvFiles.from_table(
        make_df(spark, "file_id file_kind file_name file_text", *rows)
    )
    loaded_rows = load_extracts(files, target).orderBy("file_id", "record_no").collect()
    assert [row.row_ord for row in loaded_rows] == list(range(26))


@pytest.mark.parametrize("on_disk", [False, True])
def test_rejects_unclosed_quote_instead_of_merging_records(
    spark, tmp_path, monkeypatch, on_disk
):
    # Deliberately unbalanced quotes: one never closed, one closed by the next quote, one in a header.
    texts = [
        'a,b\n1,2\n3,"open\n' + "5,6\n" * 5000,
        'a,b\n1,"open\n3,"x"\n5,6\n',
        'a,"b\n1,2\n',
    ]
    if on_disk:
        for index, text in enumerate(texts):
            (tmp_path / f"{index}.csv").write_text(text)
        original_split = csv_blocks.split_cells
        oversized_record_error = F.raise_error(
            "the lines after the quote were gathered"
        )
        monkeypatch.setattr(
            csv_blocks,
            "split_cells",
            lambda record: F.when(
                F.length(record) < 99, original_split(record)
            ).otherwise(oversized_record_error),
        )
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
        files = CsvFiles.from_wildcard(session, f"{tmp_path}/*.csv")
    else:
        files = CsvFiles.from_table(
            make_df(spark, "file_id file_text", *enumerate(texts, start=1))
        )
    validated_files = files.with_columns(status=header_status(F.lit(True)))
    assert set(
        collect_row_counts(validated_files.sound_records(), "file_id", "record_no")
    ) == {(1, 1), (2, 2)}
    assert set(
        collect_row_counts(
            find_rejects(validated_files), "file_id", "record_no", "reason"
        )
    ) == {
        (file_id, record_no, "unclosed_quote")
        for file_id, record_no in [(1, 2), (2, 1), (3, None)]
    }


@pytest.mark.parametrize(
    "encoding", ["utf8", "windows-1252", "latin-1", "UTF-16LE", "UTF-16BE"]
)
def test_decoding_matches_python_strict_mode(spark, encoding):
    rng = random.Random(1)
    contents = [bytes([byte]) for byte in range(256)]
    contents += [
        bytes(rng.choices(b"\0\nA\x80\xa9\xc3\xd8\xdc\xed", k=n % 7))
        for n in range(3000)
    ]

    def decode_or_none(content):
        try:
            return content.decode(encoding)
        except UnicodeDecodeError:
            return None

    files_df = make_df(spark, "file_bytes", *zip(contents))
    decoded_df = files_df.select("file_bytes", decoded(F.col("file_bytes"), encoding))
    assert dict(decoded_df.collect()) == {
        content: decode_or_none(content) for content in contents
    }


def test_loads_transcoded_files_and_reports_skipped_files(spark, tmp_path, target):
    content = f"\N{BOM}{VALUES_HEADER}½,1,1,1,\N{GRINNING FACE}\r\n".encode("utf-16-le")
    bytes_by_name = {
        "cser_values.csv": content,
        "cut.csv": content[:-1],
        "_x.csv": content,
        "z.csv": b"",
    }
    for name, file_bytes in bytes_by_name.items():
        (tmp_path / name).write_bytes(file_bytes)
    report_df = transcode_files(
        spark, f"{tmp_path}/*.csv", "UTF-16LE", target.folder.path
    )
    expected_statuses = ["decoded", "invalid_bytes", "hidden_name", "decoded"]
    assert set(collect_row_counts(report_df, "file_name", "status")) == set(
        zip(bytes_by_name, expected_statuses)
    )
    loaded_df = load_extracts(
        classify_extracts(CsvFiles.from_table(target.read("files"))), target / "load"
    )
    assert collect_row_counts(loaded_df, "item_number", "segment_value") == {
        ("½", "\N{GRINNING FACE}"): 1
    }


def test_load_catalog_raises_on_ragged_record(spark, tmp_path):
    (tmp_path / "catalog.csv").write_text("Item Number,Configured Family\n1,F\n2\n")
    with pytest.raises(ValueError, match="catalog.csv cannot be used: short_record"):
        load_catalog(spark, f"{tmp_path}/catalog.csv")


def test_builds_wide_export_table_with_inferred_types(spark):
    header = "Item Number K,Stocking Type Code S,Days D,Cost No. C,Planner P,Serial L,Blank B"
    text = f"{header}\n41,S,-3,1,0344,{'9' * 20},\n42,O,,2.50,12,1,\n"
    files_df = make_df(
        spark, "file_id folder source_name file_text", (1, "f", "master", text)
    )
    validated_files = validate_exports(CsvFiles.from_table(files_df))
    table = build_export_table(validated_files, "f", "master")
    assert (table.codes["item_number"], table.codes["Cost No."]) == ("K", "C")
    assert sorted(collect_row_counts(cast_fields(table, infer_types(table)))) == [
        (1, "41", "S", -3, 1.0, 344, 1e20, None),
        (2, "42", "O", None, 2.5, 12, 1.0, None),
    ]
    assert sorted(
        collect_row_counts(cast_fields(table, infer_types(table, keep_digits=True)))
    ) == [
        (1, "41", "S", -3, 1.0, "0344", "9" * 20, None),
        (2, "42", "O", None, 2.5, "12", "1", None),
    ]
    with pytest.raises(ValueError, match="usable macp export"):
        build_export_table(validated_files, "f", "macp")
