"""Test raw CSV parsing against a character-by-character reference parser. Malformed inputs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, size, transform, when
from pyspark.sql.types import StructType

from tablehaul.frames import create_small_df
from tablehaul.functions.csv_text import unquote_field, is_well_formed, split_fields
from tablehaul.operators.csv_records import validate_records, parse_headers
from tablehaul.plans.converting import HEADER_NAME, convert_with_inferred_types
from tablehaul.runbook.csv_staging import csv_to_inferred_parquet
from tablehaul.runbook.store import read_table
from tablehaul.session import create_job_session
from tablehaul.sources.raw_csv import read_text_records
from tests.site import utc_time
from tests.support import get_physical_plan, rows_of

UNCLOSED, BROKEN = "unclosed", "broken"


def parse_fields(text):
    """Return the fields of a record, or UNCLOSED or BROKEN if its quoting is invalid."""
    fields, pos = [], 0
    while True:
        if text.startswith('"', pos):
            value, pos = "", pos + 1
            while pos < len(text) and text[pos] != '"':
                pos += text[pos : pos + 2] in ('\\"', "\\\\")
                value, pos = value + text[pos], pos + 1
            if pos == len(text):
                return UNCLOSED
            pos += 1
            if text[pos : pos + 1] not in ("", ","):
                return BROKEN
        else:
            value = text[pos:].split(",")[0] or None
            pos += len(value or "")
        fields.append(value)
        if pos == len(text):
            return fields
        pos += 1


def parse_records(lines):
    """Return records keyed by starting line number. Lines after an unclosed quote remain separate records."""
    records, start = {}, 0
    while start < len(lines):
        end = start + 1
        while (
            end < len(lines) and parse_fields("\n".join(lines[start:end])) == UNCLOSED
        ):
            end += 1
        result = parse_fields("\n".join(lines[start:end]))
        if result == BROKEN and end > start + 1:
            end -= 1
        if result in (BROKEN, UNCLOSED):
            records |= dict(enumerate(lines[start:end], start))
        else:
            records[start] = "\n".join(lines[start:end])
        start = end
    return records


def test_field_parsing_matches_reference_parser_on_random_records(site):
    rng = random.Random(5)
    texts = sorted(
        {
            "".join(rng.choices('"",,\\a \n\r\U0001f600', k=rng.randrange(9)))
            for _ in range(20000)
        }
    )
    text_col = col("text")
    fields_col = when(
        is_well_formed(text_col), transform(split_fields(text_col), unquote_field)
    )
    for record, actual in (
        site.frame([(text,) for text in texts], "text string")
        .select(text_col, fields_col)
        .collect()
    ):
        expected = parse_fields(record)
        assert actual == (None if expected in (UNCLOSED, BROKEN) else expected), record


def test_long_records_do_not_cause_stack_overflow(site):
    df = site.frame([('"' + 'a\\"' * 300_000 + '"' + ',"b"' * 100_000,)], "text string")
    assert df.select(is_well_formed(df.text), size(split_fields(df.text))).first() == (
        True,
        100_001,
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_record_boundaries_are_independent_of_block_size(
    spark, configure, tmp_path, block_bytes
):
    rng = random.Random(7)
    sample_lines = [
        "a,b",
        "plain",
        "",
        'a,"open',
        'close",b',
        '"',
        '","',
        'a,"",b',
        'x"y',
        '\\"',
        'a,"end\\',
        '"a"b',
    ]
    files = {f"part-{i}.csv": rng.choices(sample_lines, k=300) for i in range(2)}
    files["long.csv"] = [
        "head",
        '"start',
        *["inside one long field"] * 20,
        'end"',
        "tail",
        '"never closed',
        "a",
        "b",
    ]
    files["tall.csv"] = ['"a header', 'of two lines",b', "1,2"]
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    configure("spark.sql.files.openCostInBytes", 0)
    configure("spark.sql.files.minPartitionNum", max(1, 4000 // block_bytes))
    actual = {name: {} for name in files}
    for record in read_text_records(spark, [str(tmp_path)]).collect():
        actual[record.csv_file.rsplit("/", 1)[1]][record.record_no] = record.record_text
    assert actual == {name: parse_records(lines) for name, lines in files.items()}


def test_distant_stray_quotes_do_not_drop_or_merge_lines(spark, configure, tmp_path):
    (tmp_path / "part.csv").write_text(
        'id,name\n0,"stray\n' + "1,good\n" * 1_000_000 + '2,stray"\n3,"two\nlines"\n'
    )
    configure("spark.sql.files.maxPartitionBytes", "1m")
    record_counts = dict(
        read_text_records(spark, [str(tmp_path)])
        .groupBy("record_text")
        .count()
        .collect()
    )
    assert record_counts == {
        "id,name": 1,
        '0,"stray': 1,
        "1,good": 1_000_000,
        '2,stray"': 1,
        '3,"two\nlines"': 1,
    }


def test_single_line_records_avoid_shuffle_and_headers_avoid_file_scan(spark, tmp_path):
    (tmp_path / "part.csv").write_text('id,name\n1,"one line"\n')
    assert "hashpartitioning" not in get_physical_plan(
        read_text_records(spark, [str(tmp_path)])
    )
    (tmp_path / "more.csv").write_text('id,name\n1,"two\nlines"\n')
    assert "FileScan text" not in get_physical_plan(
        parse_headers(read_text_records(spark, [str(tmp_path)]))
    )


def test_malformed_third_party_files_match_reference_parser(
    spark, small_store, tmp_path
):
    files = {
        f"{row.csv_id}.csv": row.file_text
        for row in read_table(spark, small_store, "path_map_files").collect()
    }
    actual = {name: {} for name in files}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    for record in read_text_records(spark, [str(tmp_path)]).collect():
        actual[record.csv_file.rsplit("/", 1)[1]][record.record_no] = (
            record.record_text.replace("\r\n", "\n")
        )
    for name, text in files.items():
        assert actual[name] == (
            parse_records(text.replace("\r\n", "\n").removesuffix("\n").split("\n"))
            if text
            else {}
        )


def test_crlf_terminates_records_only_outside_quotes(spark, tmp_path):
    (tmp_path / "part.csv").write_bytes(b'id,name\r\n1,"two\r\nlines"\r\n2,""\r\n')
    records_df = read_text_records(spark, [str(tmp_path)]).orderBy("record_no")
    assert [record.record_text for record in records_df.collect()] == [
        "id,name",
        '1,"two\r\nlines"',
        '2,""',
    ]


def test_records_are_cast_to_schema_or_rejected(site):
    schema = StructType.fromDDL(
        "code string, small tinyint, price decimal(5,2), ratio double, ok boolean, day date"
    )
    expected = {
        "007,-128,1.25,NaN,TRUE,2024-02-29": None,
        "a,128,,,,": "bad_number",
        "a,,1000.5,,,": "bad_number",
        "a,,,1d,,": "bad_number",
        "a,,,,yes,2023-02-29": "bad_time",
        "a,,,,yes,": "bad_value",
        ",x,,,,": "null_key",
        "a,1": "field_count",
        '"a,,,,,': "quoting",
    }
    records = [
        (1, record_no, text)
        for record_no, text in enumerate([",".join(schema.names), *expected])
    ]
    validated_df = validate_records(
        site.frame(records, "csv_id long, record_no long, record_text string"),
        schema,
        ["code"],
    )
    assert dict(validated_df.select("record_text", "reason").collect()) == expected
    accepted_df = validated_df.filter("reason IS NULL").selectExpr("string(`row`)")
    assert accepted_df.first()[0] == "{007, -128, 1.25, NaN, true, 2024-02-29}"


def test_conversion_infers_common_schema_across_different_headers(spark, site):
    files = [
        [
            "code,when,flag,run_ms,huge",
            "007,2024-02-29,TRUE,1," + "9" * 38,
            '"",,"",2.5,',
            "too,few",
        ],
        ["Code,when,code", '"",2024-02-29T01:02:03.456Z,2147483648', '"open,,'],
    ]
    rows = [
        (csv_id, 1, *record)
        for csv_id, lines in enumerate(files)
        for record in enumerate(lines)
    ]
    records_df = create_small_df(
        create_job_session(spark),
        rows,
        "csv_id long, run_ms long, record_no long, record_text string",
    )
    converted_df = convert_with_inferred_types(
        records_df, site.folder("typed"), site.folder("rejected")
    ).read()

    data_df = converted_df.drop("csv_id", "record_no", "run_ms")
    assert data_df.schema.simpleString() == (
        "struct<Code:string,code_:bigint,when:timestamp,flag:boolean,run_ms_:double,huge:decimal(38,0)>"
    )
    assert [
        field.metadata[HEADER_NAME] for field in data_df.schema if field.metadata
    ] == ["code", "run_ms"]
    assert rows_of(data_df) == [
        ("", 2**31, utc_time("2024-02-29 01:02:03.456"), None, None, None),
        (None, 7, utc_time("2024-02-29"), True, 1.0, 10**38 - 1),
        (None, None, None, None, 2.5, None),
    ]
    reasons_df = spark.read.parquet(site.folder("rejected").uri).select("reason")
    assert rows_of(reasons_df) == [("field_count",), ("quoting",)]


@pytest.mark.parametrize("store", ["small_store", "awkward_store", "empty_store"])
def test_conversion_keeps_every_record_that_matches_its_header(spark, request, store):
    store_path = request.getfixturevalue(store)
    records = read_table(spark, store_path, "path_map_csv").collect()
    parsed_records = {
        (record.csv_id, record.record_no): parse_fields(record.record_text)
        for record in records
    }
    valid_records = {
        key: values
        for key, values in parsed_records.items()
        if isinstance(values, list)
    }
    expected = {
        (csv_id, record_no): dict(
            zip(valid_records[csv_id, 0], values, strict=True)
        ).get("file_name")
        for (csv_id, record_no), values in valid_records.items()
        if record_no != 0 and len(values) == len(valid_records.get((csv_id, 0), ()))
    }
    converted_rows = csv_to_inferred_parquet(spark, store_path).collect()
    assert len(converted_rows) == len(expected)
    assert {
        (row.csv_id, row.record_no): row.file_name for row in converted_rows
    } == expected
