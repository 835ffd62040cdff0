"""Read and write CSV files with headers, preserving every value on a round trip.

This is the loader for a curated source directory, where one malformed value should fail the run.
``csv_drop`` loads files from multiple senders and rejects invalid files individually.

Files of any size are split across tasks at line feeds. A line with an odd number of quotes opens or
closes a multiline value, so a running count of those lines identifies record boundaries
regardless of input split boundaries.
"""

import csv
from collections.abc import Mapping
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from tallygate.concurrency import run_concurrently
from tallygate.functions.csv_fields import field_text, parse_value, split_fields
from tallygate.sources.feeds import FEEDS, Feed, Field, Sources
from tallygate.storage import SharedPath, checkpoint

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip files are not splittable, so cap the number of records per file.
_COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 1_000_000,
}
_SPLIT_KEY = ["file", "split_start"]


def write_csv(
    rows: DataFrame, target: SharedPath, feed: Feed, compressed: bool = False
) -> None:
    """Write rows to a new directory of CSV files, using the feed's header names."""
    renamed_df = rows.select(
        [F.col(field.name).alias(field.header) for field in feed.fields]
    )
    renamed_df.write.options(
        **_CSV_OPTIONS, **(_COMPRESSION_OPTIONS if compressed else {})
    ).csv(target.path)


def read_csv(source: SharedPath, feed: Feed) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, into a typed DataFrame.

    Columns are matched by header name, in any order, and extra columns are ignored. An empty field
    is read as null, a quoted empty field as an empty string, and empty lines are skipped.
    """
    return _read({feed: source})[0]


def read_source_folder(source_dir: SharedPath) -> Sources:
    """Read ``sales_ops.csv``, ``kpi_targets.csv`` and ``user_region.csv``."""
    return Sources(*_read({feed: source_dir / f"{feed.table}.csv" for feed in FEEDS}))


def write_source_folder(
    sources: Sources, output_dir: SharedPath, compressed: bool = False
) -> SharedPath:
    """Export the three feeds, unchanged, in the layout that ``read_source_folder`` expects."""
    write_tasks = [
        partial(write_csv, df, output_dir / f"{feed.table}.csv", feed, compressed)
        for feed, df in zip(FEEDS, sources)
    ]
    run_concurrently(output_dir.spark, write_tasks)
    return output_dir


def _read(source_paths: Mapping[Feed, SharedPath]) -> list[DataFrame]:
    """Profile all files in one pass without parsing, then build each feed's parsing plan."""
    spark = next(iter(source_paths.values())).spark
    line_dfs = run_concurrently(
        spark, [partial(_lines, *source) for source in source_paths.items()]
    )
    files = _files(reduce(DataFrame.union, line_dfs))
    parse_tasks = [
        partial(
            _rows,
            lines,
            [file for file in files if file.feed == feed.name],
            feed,
            source,
        )
        for lines, (feed, source) in zip(line_dfs, source_paths.items())
    ]
    return run_concurrently(spark, parse_tasks)


def _files(lines: DataFrame) -> list[Row]:
    """Collect the first line (``header``) and the flag counts of each non-empty file.

    Spark falls back to sort-based aggregation when an aggregate returns a string. To keep that sort
    small, lines are pre-aggregated on numeric values to one row per split and header candidate.
    """
    non_empty_df = lines.filter("line NOT IN ('', '\\r')").withColumn(
        "digest", F.xxhash64("line")
    )
    flag_sums = [F.sum(flag).alias(flag) for flag in ("toggles", "headings")]

    def collect_file_stats(is_candidate: Column) -> list[Row]:
        grouped = non_empty_df.groupBy(
            "feed", *_SPLIT_KEY, F.when(is_candidate, F.col("line")).alias("header")
        )
        split_aggs = [
            F.min_by(name, "read_order").alias(name)
            for name in ("read_order", "digest")
        ]
        position = F.struct("split_start", "read_order")
        file_aggs = [
            F.min_by(name, position).alias(name) for name in ("header", "digest")
        ]
        return (
            grouped.agg(*split_aggs, *flag_sums)
            .groupBy("feed", "file")
            .agg(*file_aggs, *flag_sums)
            .collect()
        )

    matches_header = F.col("headings") == 1
    files = collect_file_stats(matches_header)
    # Also fetch first lines that do not match the expected header, for error reporting.
    if unmatched_hashes := {file.digest for file in files if file.header is None}:
        return collect_file_stats(
            matches_header | F.col("digest").isin(unmatched_hashes)
        )
    return files


def _lines(feed: Feed, source: SharedPath) -> DataFrame:
    """Read lines with their position and 0/1 flags for unbalanced quotes and header candidates."""
    contains_all_headers = reduce(
        and_, (F.col("value").contains(field.header) for field in feed.fields)
    )
    return source.spark.read.text(source.path, lineSep="\n").select(
        F.lit(feed.name).alias("feed"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
        F.expr(
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS toggles"""
        ),
        contains_all_headers.cast("int").alias("headings"),
    )


def _rows(
    lines: DataFrame, files: list[Row], feed: Feed, source: SharedPath
) -> DataFrame:
    columns = _read_common_header(files, feed, source)
    if unclosed_quote_files := [file.file for file in files if file.toggles % 2]:
        raise ValueError(f"{unclosed_quote_files[0]} has a quote that is never closed")

    records_df = lines.filter("headings = 0")
    if files_to_reassemble := [
        file.file for file in files if file.toggles or file.headings > 1
    ]:
        needs_reassembly = F.col("file").isin(files_to_reassemble)
        single_line_df = records_df.filter(~needs_reassembly).select("line")
        records_df = single_line_df.union(
            _reassemble_multiline_records(lines.filter(needs_reassembly))
        )

    trimmed_line = F.expr(
        "IF(endswith(line, '\\r'), left(line, length(line) - 1), line)"
    ).alias("line")
    records_df = records_df.filter("line NOT IN ('', '\\r')").select(trimmed_line)
    tokenized_df = records_df.withColumn("fields", split_fields(F.col("line")))
    fields = F.when(F.size("fields") == len(columns), F.col("fields")).otherwise(
        _raise_malformed_record()
    )
    validated_df = tokenized_df.select(fields.alias("fields"))
    text_df = validated_df.select(
        [
            _extract_field_text(columns.index(f.header)).alias(f.header)
            for f in feed.fields
        ]
    )
    return text_df.select(
        [_cast_field(field).alias(field.name) for field in feed.fields]
    )


def _read_common_header(
    files: list[Row], feed: Feed, source: SharedPath
) -> tuple[str, ...]:
    headers = {tuple(next(csv.reader([file.header]))) for file in files} or {()}
    if len(headers) > 1:
        raise ValueError(f"the files of {source.path} do not share one header")
    [columns] = headers
    if missing := [
        field.header for field in feed.fields if field.header not in columns
    ]:
        raise ValueError(f"{source.path} lacks the columns {', '.join(missing)}")
    if duplicates := [
        field.header for field in feed.fields if columns.count(field.header) > 1
    ]:
        raise ValueError(f"{source.path} repeats the columns {', '.join(duplicates)}")
    return columns


def _reassemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble records from files where parsing a line depends on the preceding lines.

    Running counts use per-split offsets, so no task processes more than one split of a file.
    """

    def count_preceding_flags(
        partition_cols: list[str], order_col: str
    ) -> list[Column]:
        window = (
            Window.partitionBy(partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return [
            F.zeroifnull(F.sum(flag).over(window)) for flag in ("toggles", "headings")
        ]

    lines = checkpoint(lines)
    splits_df = (
        lines.groupBy(_SPLIT_KEY)
        .sum("toggles", "headings")
        .toDF(*_SPLIT_KEY, "toggles", "headings")
    )
    split_offsets = F.array(*count_preceding_flags(["file"], "split_start")).alias(
        "carried"
    )
    prior_toggles, prior_headers = count_preceding_flags(_SPLIT_KEY, "read_order")
    counts_df = lines.join(
        splits_df.select(*_SPLIT_KEY, split_offsets), _SPLIT_KEY
    ).withColumns(
        {
            "toggled": F.col("carried")[0] + prior_toggles,
            "headed": F.col("carried")[1] + prior_headers,
        }
    )
    data_df = counts_df.filter("headed > 0")
    is_fragment = F.expr("toggles = 1 OR toggled % 2 = 1")

    # Fail fast on a stray quote, before it causes the following lines to merge into one record.
    opens_quoted_field = split_fields(F.concat("line", F.lit('"'))).isNotNull()
    fragment = F.when(F.expr("toggled % 2 = 1") | opens_quoted_field, F.col("line"))
    fragments_df = data_df.filter(is_fragment).withColumn(
        "line", fragment.otherwise(_raise_malformed_record())
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("split_start", "read_order", "line"))
    )["line"]
    by_record = fragments_df.groupBy("file", F.expr("toggled DIV 2"))
    reassembled_df = by_record.agg(F.array_join(sorted_lines, "\n").alias("line"))
    return (
        data_df.filter(~is_fragment).select("line").union(reassembled_df.select("line"))
    )


def _raise_malformed_record() -> Column:
    return F.expr("raise_error('malformed record: ' || left(line, 200))")


def _extract_field_text(position: int) -> Column:
    field = F.col("fields")[position]
    return F.when(field == '""', "").otherwise(field_text(field))


def _cast_field(field: Field) -> Column:
    """Cast a field to its declared type. Malformed values fail the job regardless of ANSI mode."""
    text = F.col(field.header)
    if isinstance(field.data_type, StringType):
        return text
    is_date = isinstance(field.data_type, DateType)
    value = (
        parse_value(text, field.data_type)
        if is_date
        else text.try_cast(field.data_type)
    )
    cast_error = F.raise_error(F.concat(F.lit(f"malformed {field.header}: "), text))
    return F.when(text != "", F.coalesce(value, cast_error))
