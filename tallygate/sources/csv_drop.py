"""Ingest and validate CSV files from multiple senders, with varying headers and data quality.

The files are represented as a DataFrame of lines (``feed``, ``file_id``, ``line_no``, ``line_text``).
Each line is validated independently against its file's header, so one large file parallelizes as
well as many small ones. A single invalid line causes the entire file to be rejected.
"""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.concurrency import run_concurrently
from tallygate.functions.csv_fields import field_text, parse_value, split_fields
from tallygate.operators.joins import lookup
from tallygate.operators.ordering import with_position
from tallygate.sources.feeds import FEEDS, Feed
from tallygate.sources.records import from_records
from tallygate.sources.stored_table import VersionedTable
from tallygate.storage import SharedPath, checkpoint

logger = logging.getLogger(__name__)

BAD_HEADER = "bad header"
BAD_QUOTING = "bad quoting"
BAD_FIELD_COUNT = "field count"
BAD_VALUE = "bad value"

_FILE_KEY = ["feed", "file_id"]


def load_feeds(
    lines: DataFrame, feeds: Sequence[Feed], rejects_path: SharedPath
) -> list[DataFrame]:
    """Return each feed's rows from valid files and record rejected files at ``rejects_path``."""

    def parse_and_checkpoint(feed: Feed) -> DataFrame:
        return checkpoint(_parse_lines(lines, feed))

    parsed_dfs = run_concurrently(
        lines.sparkSession, [partial(parse_and_checkpoint, feed) for feed in feeds]
    )
    rejected_df = (
        VersionedTable(rejects_path)
        .replace(_summarize_refused_files(_errors(parsed_dfs)))
        .read()
    )
    if rejected_count := rejected_df.count():
        logger.warning(
            "%d malformed files were refused; see %s", rejected_count, rejects_path.path
        )
    return [
        lookup(df, rejected_df, _FILE_KEY, "left_anti").drop("feed", "problem")
        for df in parsed_dfs
    ]


def find_line_errors(lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the first error for each invalid line. A bad header is reported once, as line 1."""
    return _errors([_parse_lines(lines, feed) for feed in feeds])


def read_lines(landing_dir: SharedPath, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Read lines from a directory with one subdirectory per feed; ``file_id`` is the file path.

    A zero-byte file produces one empty line so that it is rejected rather than silently skipped.
    """
    raw_dfs = {
        feed.name: landing_dir.spark.read.text((landing_dir / feed.name).path)
        for feed in feeds
    }
    feed_dfs = [
        raw_df.select(
            F.lit(name).alias("feed"),
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("split_start"),
            # An input split is always read sequentially, so the order is stable across task retries.
            F.monotonically_increasing_id().alias("read_order"),
            F.col("value").alias("line_text"),
        )
        for name, raw_df in raw_dfs.items()
    ]
    # File scans and file listings format URIs without a host differently.
    normalized_path = F.regexp_replace("file_id", r"^(\w+):///", "$1:/")
    order_cols = ["split_start", "read_order"]
    lines = reduce(DataFrame.unionByName, feed_dfs).withColumn(
        "file_id", normalized_path
    )
    lines = with_position(lines, ["file_id"], order_cols, "line_no").drop(*order_cols)

    placeholders = [
        {"feed": name, "file_id": file, "line_text": "", "line_no": 1}
        for name, raw_df in raw_dfs.items()
        for file in raw_df.inputFiles()
    ]
    schema = "feed string, file_id string, line_text string, line_no bigint"
    placeholder_df = from_records(landing_dir.spark, placeholders, schema).withColumn(
        "file_id", normalized_path
    )
    return lines.unionByName(
        placeholder_df.join(lines.select("file_id").distinct(), "file_id", "anti")
    )


def _parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's data lines into typed columns, with any validation error in ``problem``."""
    lines = lines.filter(F.col("feed") == feed.name)
    has_invalid_header = F.col("width").isNull()
    is_data = (F.col("line_no") > 1) & (F.col("line_text") != "")
    tokenized_df = (
        lookup(lines, _parse_headers(lines, feed), ["file_id"])
        .filter(has_invalid_header | is_data)
        .withColumn("fields", split_fields(F.col("line_text")))
    )
    text_df = tokenized_df.withColumns(
        {field.name: F.get("fields", f"{field.name}_at") for field in feed.fields}
    ).withColumns({field.name: field_text(F.col(field.name)) for field in feed.fields})
    typed_cols = {
        field.name: parse_value(F.col(field.name), field.data_type)
        for field in feed.fields
    }
    typed_df = text_df.withColumns(
        {f"{name}_value": value for name, value in typed_cols.items()}
    )

    parse_failures = [
        F.col(name).isNotNull() & F.col(f"{name}_value").isNull() for name in typed_cols
    ]
    error = (
        F.when(has_invalid_header, BAD_HEADER)
        .when(F.col("fields").isNull(), BAD_QUOTING)
        .when(F.size("fields") != F.col("width"), BAD_FIELD_COUNT)
        .when(reduce(or_, parse_failures), BAD_VALUE)
    )
    return typed_df.select(
        *_FILE_KEY,
        "line_no",
        *[F.col(f"{name}_value").alias(name) for name in typed_cols],
        error.alias("problem"),
    )


def _parse_headers(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return each header's feed column indexes and field count (``width``, null if invalid)."""
    header = F.regexp_replace("line_text", "\\A\ufeff", "")
    headers_df = lines.filter(F.col("line_no") == 1).select(
        "file_id", F.transform(split_fields(header), field_text).alias("names")
    )
    positions = [
        (F.array_position("names", field.header) - 1)
        .cast("int")
        .alias(f"{field.name}_at")
        for field in feed.fields
    ]
    is_valid = reduce(
        and_, [_header_appears_once(field.header) for field in feed.fields]
    )
    return headers_df.select(
        "file_id", F.when(is_valid, F.size("names")).alias("width"), *positions
    )


def _header_appears_once(header: str) -> Column:
    return F.size(F.filter("names", lambda name: name == header)) == 1


def _errors(parsed_dfs: list[DataFrame]) -> DataFrame:
    error = F.col("problem")
    # Block predicate pushdown: a plain filter would be pushed below the parsing and repeat it per field.
    pushdown_barrier = F.explode(F.array(error)).alias("problem")
    validation_dfs = [
        df.select(*_FILE_KEY, "line_no", pushdown_barrier) for df in parsed_dfs
    ]
    invalid_df = reduce(DataFrame.unionByName, validation_dfs).filter(error.isNotNull())
    line_no = F.when(error == BAD_HEADER, 1).otherwise(F.col("line_no"))
    return invalid_df.withColumn("line_no", line_no).distinct()


def _summarize_refused_files(errors_df: DataFrame) -> DataFrame:
    return errors_df.groupBy(_FILE_KEY).agg(
        F.count("*").alias("faulty_lines"),
        F.min("line_no").alias("first_line_no"),
        F.min_by("problem", "line_no").alias("first_problem"),
    )
