"""Read schemaless CSV exports as raw records, including malformed ones.

Each record has ``csv_id`` (file ID), ``record_no`` (position in the file, 0 for the header), ``run_ms`` and
``record_text``. A run folder contains either CSV text files or a Parquet archive with one row per CSV record.
Timestamps in text files may use any time zone (``ANY_ZONE``); archived timestamps are in UTC.

Whether a line break ends a record depends on every preceding quote, which is why Spark reads a multi-line CSV
file in a single task. This module reads files in blocks, like plain text. A first pass computes each block's
quote state transition, then propagates the state across the file's few blocks. Single-line records are then
parsed in place, and only the lines of multi-line records are shuffled. The text is not materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    dense_rank,
    expr,
    lit,
    regexp_replace,
    shiftright,
    xxhash64,
)

from tablehaul.frames import union_all
from tablehaul.functions.csv_text import (
    ANY_ZONE,
    FIELD_PATTERN,
    MAY_BE_HEADER,
    QUOTED_TEXT_PATTERN,
    is_full_match,
)
from tablehaul.operators.skew import skew_aware_join
from tablehaul.sources.arrow_tasks import QUOTE_STATE_SCHEMA, track_quote_states
from tablehaul.sources.runs import StagedRun, group_runs, run_time_column
from tablehaul.storage.scratch import materialize

ARCHIVE_SCHEMA = "csv_id bigint, record_no bigint, record_text string"

# Cap the lines per record, since two stray quotes far apart look like one huge field.
MAX_RECORD_LINES = 50_000

# Match the first line of a multi-line record (ends inside quotes), a continuation line, and the last line.
_OPEN_QUOTE_PATTERN = rf'(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}'
_CONTINUE_QUOTE_PATTERN = rf'{QUOTED_TEXT_PATTERN}(?:",{_OPEN_QUOTE_PATTERN})?'
_CLOSE_QUOTE_PATTERN = rf'{QUOTED_TEXT_PATTERN}"(?:,{FIELD_PATTERN})*+\r?'

_FILE_KEY = ["csv_id", "csv_file"]
_BLOCK_KEY = ["csv_file", "block"]


def read_records(
    runs: Sequence[StagedRun], max_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Read the raw records of all CSV files in one or more runs."""
    spark, scans = runs[0].folder.spark, []
    for group in group_runs(runs, _is_archived):
        paths = [run.folder.uri for run in group]
        is_archive = _is_archived(group[0])
        if is_archive:
            records_df = (
                spark.read.schema(ARCHIVE_SCHEMA)
                .parquet(*paths)
                .withColumn(MAY_BE_HEADER, lit(True))
            )
        else:
            records_df = read_text_records(spark, paths, max_lines)
        path_column = "_metadata.file_path" if is_archive else "csv_file"
        scans.append(
            records_df.withColumns(
                {
                    "run_ms": run_time_column(group, path_column),
                    ANY_ZONE: lit(not is_archive),
                }
            )
        )
    return union_all(scans)


def _is_archived(run: StagedRun) -> bool:
    return run.folder.count("*.parquet") > 0


def read_text_records(
    spark: SparkSession, paths: Sequence[str], max_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Split CSV text files into records, with the source path in ``csv_file``.

    Within a folder, ``csv_id`` increases in file name order. ``record_no`` is the zero-based line number at which
    a record starts. If a quote is not closed within ``max_lines``, the following lines are returned as
    separate records instead of being merged.
    """
    lines_df = _read_lines(spark, paths)
    folder_hash = xxhash64(regexp_replace("csv_file", "[^/]*$", ""))
    csv_id = shiftright(folder_hash, 1) + dense_rank().over(
        Window.partitionBy(folder_hash).orderBy("csv_file")
    )
    blocks_df = materialize(
        _compute_block_states(lines_df).withColumn("csv_id", csv_id)
    )
    numbered_df = skew_aware_join(
        lines_df,
        blocks_df.drop("header", "spans_lines"),
        _BLOCK_KEY,
        ["place"],
        "inner",
    ).selectExpr(
        *_FILE_KEY,
        "text",
        "closes",
        "lines_before + place AS line_no",
        "coalesce(lines_before + if(entered_inside, start_if_in, start_if_out), start_before) AS record_no",
        "if(entered_inside, open_if_in, open_if_out) AS stays_open",
    )
    # Reuse the headers saved by the first pass so header-only queries do not rescan the files.
    headers_df = blocks_df.filter("header IS NOT NULL").selectExpr(
        *_FILE_KEY, "0L AS record_no", "header AS text"
    )
    parts = [
        (headers_df, True),
        (
            numbered_df.filter(
                "record_no <> 0 AND record_no = line_no AND NOT stays_open"
            ),
            False,
        ),
    ]
    has_multiline_records, has_multiline_header = blocks_df.selectExpr(
        "bool_or(spans_lines)", "bool_or(block = 0 AND header IS NULL)"
    ).first()
    if has_multiline_records:
        parts.append(
            (
                _assemble_records(
                    numbered_df.filter("record_no < line_no OR stays_open"), max_lines
                ),
                has_multiline_header,
            )
        )
    scans = [
        df.select(
            *_FILE_KEY, "record_no", "text", lit(may_be_header).alias(MAY_BE_HEADER)
        )
        for df, may_be_header in parts
    ]
    return union_all(scans).select(
        *_FILE_KEY,
        "record_no",
        expr(
            r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS record_text"
        ),
        MAY_BE_HEADER,
    )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line's file, block, ``text``, closing-quote flag (``closes``) and ``QUOTE_STATE_SCHEMA`` fields."""
    text = col("value")
    has_quote = text.contains('"')
    lines_df = spark.read.text(list(paths), lineSep="\n").select(
        col("_metadata.file_path").alias("csv_file"),
        col("_metadata.file_block_start").alias("block"),
        text.alias("text"),
        (has_quote & is_full_match(text, _OPEN_QUOTE_PATTERN)).alias("opens"),
        (~has_quote | is_full_match(text, _CONTINUE_QUOTE_PATTERN)).alias("continues"),
        (has_quote & is_full_match(text, _CLOSE_QUOTE_PATTERN)).alias("closes"),
    )
    # The UDF depends on preceding lines, so mark it nondeterministic to prevent filter pushdown.
    quote_state_udf = arrow_udf(
        track_quote_states, QUOTE_STATE_SCHEMA
    ).asNondeterministic()
    states = quote_state_udf(xxhash64(*_BLOCK_KEY), "opens", "continues", "closes")
    return lines_df.withColumn("states", states).select(
        *_BLOCK_KEY, "text", "closes", "states.*"
    )


def _compute_block_states(lines_df: DataFrame) -> DataFrame:
    """Compute each block's line offset, its initial quote state, and the start line of any record it continues."""
    blocks_df = lines_df.groupBy(_BLOCK_KEY).agg(
        expr("count(*) AS line_count"),
        expr("bool_or(open_if_out) AS spans_lines"),
        expr(
            "get(collect_list(if(block = 0 AND place = 0 AND NOT open_if_out, text, NULL)), 0) AS header"
        ),
        *(
            expr(f"max_by(open_if_{entry_state}, place) AS open_if_{entry_state}")
            for entry_state in ("out", "in")
        ),
        *(
            expr(f"max(start_if_{entry_state}) AS start_if_{entry_state}")
            for entry_state in ("out", "in")
        ),
    )
    # A block with the same exit state for both entry states resets the state; any other toggles it if open_if_out.
    preceding_blocks = (
        Window.partitionBy("csv_file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    openings_at_reset = coalesce(
        F.max(expr("if(open_if_out = open_if_in, openings, NULL)")).over(
            preceding_blocks
        ),
        lit(0),
    )
    last_record_start = F.max(
        expr("lines_before + if(entered_inside, start_if_in, start_if_out)")
    ).over(preceding_blocks)
    return (
        blocks_df.withColumn(
            "lines_before", coalesce(F.sum("line_count").over(preceding_blocks), lit(0))
        )
        .withColumn("openings", count_if("open_if_out").over(preceding_blocks))
        .withColumn("entered_inside", (col("openings") - openings_at_reset) % 2 == 1)
        .select(
            *_BLOCK_KEY,
            "header",
            "spans_lines",
            "lines_before",
            "entered_inside",
            last_record_start.alias("start_before"),
        )
    )


def _assemble_records(lines_df: DataFrame, max_lines: int) -> DataFrame:
    """Concatenate each record's lines, collecting them in chunks of ``max_lines`` to bound task memory."""
    chunks_df = lines_df.groupBy(
        *_FILE_KEY, "record_no", expr(f"(line_no - record_no) DIV {max_lines} AS chunk")
    ).agg(
        expr("sort_array(collect_list(struct(line_no AS record_no, text))) AS lines"),
        expr("bool_or(closes AND record_no < line_no AND NOT stays_open) AS is_closed"),
    )
    record_expr = r"array(struct(record_no, array_join(lines.text, '\n') AS text))"
    return chunks_df.selectExpr(
        *_FILE_KEY, f"inline(if(chunk = 0 AND is_closed, {record_expr}, lines))"
    )
