"""Jobs that ingest raw CSV files and stage the sales feed."""

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators.kpis import REJECTED_VIEW, STAGED_VIEW
from tallygate.operators.staging import dropped_rows, quarantine, stage
from tallygate.plans.support import cast_output_types
from tallygate.sources.csv_drop import find_line_errors, load_feeds
from tallygate.sources.feeds import ACCESS, SALES, TARGETS, Feed
from tallygate.sources.stored_table import VersionedTable
from tallygate.sources.tables import Tables
from tallygate.storage import resolve_output_folder


def source_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load well-formed sales files as typed rows and record malformed files as rejected."""
    return _load(spark, data_dir, output_dir, SALES)


def source_targets_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load well-formed target files, keeping months as strings so invalid ones can be audited."""
    return _load(spark, data_dir, output_dir, TARGETS)


def source_access_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load well-formed access files verbatim, since normalizing values could broaden access."""
    return _load(spark, data_dir, output_dir, ACCESS)


def source_csv_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parse errors by line number for each rejected file, so it can be fixed upstream."""
    return find_line_errors(Tables(spark, data_dir).csv_lines)


def stage_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the validated, trimmed and deduplicated sales rows used to compute all KPIs."""
    table = VersionedTable(
        resolve_output_folder(spark, output_dir) / STAGED_VIEW, partition_by=["month"]
    )
    return cast_output_types(table.replace(stage(Tables(spark, data_dir).sales)).read())


def stage_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected sales rows unmodified, each with its first failed validation rule."""
    table = VersionedTable(resolve_output_folder(spark, output_dir) / REJECTED_VIEW)
    return cast_output_types(
        table.replace(quarantine(Tables(spark, data_dir).sales)).read()
    )


def stage_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that staging silently drops: duplicates and null revenues or order counts."""
    return cast_output_types(dropped_rows(Tables(spark, data_dir).sales))


def _load(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    rejected_files_path = (
        resolve_output_folder(spark, output_dir) / f"refused_{feed.name}_files"
    )
    [parsed_rows] = load_feeds(
        Tables(spark, data_dir).csv_lines, [feed], rejected_files_path
    )
    return cast_output_types(parsed_rows)
