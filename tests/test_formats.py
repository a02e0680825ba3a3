"""Round-trip tests for the staging file formats. The edge-case strings are synthetic."""

import csv
import random

import pytest
from pyspark.sql.functions import array, lit, parse_json

from tablehaul.sources.exports import Export
from tablehaul.sources.formats import FILE_FORMATS, FileFormat
from tests.awkward_store import TEXTS
from tests.support import assert_same, local_path, rows_of

ALL_TYPE_EXPRS = [
    "-128Y AS tiny",
    "CAST('-99999999999999999999.000000000000000001' AS DECIMAL(38, 18)) AS `exact.number`",
    "array(float('NaN'), float('-Infinity'), 1.17549435E-38F, NULL) AS floats",
    "array(-0.0D, 0.1D + 0.2D) AS doubles",
    "TIMESTAMP '0001-01-01 00:00:00.000001Z' AS first_instant",
    "TIMESTAMP '2023-11-05 09:30:00Z' AS repeated_hour",
    "TIMESTAMP_NTZ '2023-03-12 02:30:00.999999' AS skipped_hour",
    "INTERVAL '-1 02:03:04.000005' DAY TO SECOND AS span",
    "X'000A0D22FF' AS `odd, \"name\"`",
    "map(1, map(DATE '2024-02-29', array(X'00', X'', NULL)), 2, map(), 3, NULL) AS keyed_by_number",
    """map('', struct(TIMESTAMP '1969-12-31 23:59:59.999999Z' AS t,
                      TIMESTAMP_NTZ '2000-01-01 00:00:00.000001' AS n)) AS m""",
    "array(struct(string(NULL) AS a, map(struct(1 AS k), 'v') AS b), NULL) AS structs",
    "struct(struct(int(NULL) AS inner) AS all_null) AS nested",
]


def round_trip(site, df, file_format="csv"):
    export = Export(site.folder("export"))
    export.replace(df, FileFormat(file_format))
    return export.read()


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_round_trips_all_types_and_nulls(spark, site, configure, file_format):
    populated_df = spark.range(1).selectExpr(*ALL_TYPE_EXPRS)
    # Arrow cannot convert a null struct with non-nullable fields.
    df = populated_df.unionByName(
        spark.range(1).select().to(populated_df.schema.toNullable())
    )
    round_trip(site, df, file_format)
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    actual_df = Export(site.folder("export")).read()
    assert actual_df.dtypes == df.dtypes
    assert repr(rows_of(actual_df)) == repr(rows_of(df))


@pytest.mark.parametrize("columns", [1, 3])
def test_csv_round_trips_random_strings(site, columns):
    rng = random.Random(columns)
    fragments = [*TEXTS, "N", "\x1a", "\x7f", ";"]

    def generate_text():
        return (
            None
            if rng.random() < 0.05
            else "".join(rng.choices(fragments, k=rng.randrange(4)))
        )

    schema = ", ".join(f"text_{i} string" for i in range(columns))
    df = site.frame(
        [[generate_text() for _ in range(columns)] for _ in range(5000)], schema
    ).repartition(16)
    assert_same(round_trip(site, df), df)


def test_csv_round_trips_control_characters_across_read_buffer_boundaries(site):
    rng = random.Random(4)
    alphabet = [*map(chr, range(33)), '"', ",", "\\", "\ufeff", "\uffff"]
    texts = [
        "".join(rng.choices(rng.sample(alphabet, 3), k=rng.randrange(400)))
        for _ in range(30_000)
    ]
    df = site.frame(
        zip(texts[::2], texts[1::2], strict=True), "one string, other string"
    )
    assert_same(round_trip(site, df), df)


def test_csv_round_trips_strings_in_nested_types(site):
    df = site.frame(
        [([text], [(text, text)]) for text in TEXTS],
        "list array<string>, pairs map<string,string>",
    )
    assert_same(round_trip(site, df), df)


def test_long_values_are_not_truncated(spark, site):
    df = (
        spark.range(1)
        .selectExpr("repeat('\"é\\n' || id, 6000000) AS text")
        .withColumn("list", array("text"))
    )
    checksum_exprs = ["md5(text)", "md5(list[0])"]
    assert (
        round_trip(site, df).selectExpr(checksum_exprs).collect()
        == df.selectExpr(checksum_exprs).collect()
    )


def test_round_trips_dates_and_timestamps_beyond_four_digit_years(spark, site):
    micros_df = spark.range(1).selectExpr(
        "explode(array(-100000000000000000L, 400000000000000001L)) AS micros"
    )
    df = micros_df.selectExpr(
        "timestamp_micros(micros) AS instant",
        "date_from_unix_date(micros DIV 86400000000) AS day",
    )
    assert round_trip(site, df).exceptAll(df).isEmpty()


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_round_trips_variant_type(spark, site, file_format):
    df = spark.range(1).select(parse_json(lit('{"a":[1,null]}')).alias("value"))
    assert rows_of(round_trip(site, df, file_format).selectExpr("to_json(value)")) == [
        ('{"a":[1,null]}',)
    ]


@pytest.mark.parametrize("table", ["embeddings", "events", "pages"])
def test_csv_round_trips_sample_tables(spark, site, small_store, table):
    df = spark.read.parquet(f"{small_store}/{table}.parquet")
    assert_same(round_trip(site, df), df)


def test_writes_standard_csv_with_header(site):
    round_trip(site, site.frame([(1, 'say "hi",\nthen go', None)]))
    (path,) = local_path(site.folder("export")).glob("*.csv")
    with path.open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["id", "name", "made"],
            ["1", 'say "hi",\nthen go', "\\N"],
        ]


@pytest.mark.parametrize("count", [2000, 8000])
def test_csv_files_with_wide_rows_stay_within_max_partition_bytes(
    spark, site, configure, count
):
    configure("spark.sql.files.maxPartitionBytes", 1 << 20)
    df = spark.range(count, numPartitions=1).select(
        "id", lit("a\n" * 500).alias("text")
    )
    folder = site.folder("csv")
    FileFormat("csv").write(df, folder)
    assert 1 << 18 < max(file.size for file in folder.data_files()) <= 1 << 20
    assert_same(FileFormat("csv").read(spark, [folder], df.schema), df)


def test_clustered_wide_rows_are_distributed_across_csv_files(spark, site, configure):
    configure("spark.sql.files.maxPartitionBytes", 1 << 20)
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "id", "repeat('a', if(id < 1000, 5000, 1)) AS text"
    )
    folder = site.folder("csv")
    FileFormat("csv").write(df, folder)
    assert max(file.size for file in folder.data_files()) <= 1 << 20
    assert_same(FileFormat("csv").read(spark, [folder], df.schema), df)
