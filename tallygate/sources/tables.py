"""Raw Parquet input tables for the built-in jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallygate.schema import SALES_COLUMNS, TARGET_COLUMNS
from tallygate.sources.feeds import ACCESS, SALES, TARGETS, Sources
from tallygate.storage import SharedPath

SCHEMAS = {
    SALES.table: SALES.schema,
    TARGETS.table: TARGETS.schema,
    ACCESS.table: ACCESS.schema,
    "csv_lines": "file_id bigint, line_no bigint, feed string, line_text string",
    "sales_deliveries": (
        f"record_id bigint, delivery_id bigint, received_at timestamp, {SALES.schema}"
    ),
    "target_revisions": f"revision_id bigint, revised_at timestamp, {TARGETS.schema}",
    "access_changes": (
        f"change_id bigint, changed_at timestamp, {ACCESS.schema}, is_granted boolean"
    ),
    "kpi_requests": (
        "request_id bigint, requested_at timestamp, user_email string, month string, region string"
    ),
}


@dataclass(frozen=True)
class Tables:
    """Lazy reader for a directory with one ``<table>.parquet`` file or dataset per table."""

    spark: SparkSession
    data_dir: str

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            self._location(table).path
        )

    def has(self, table: str) -> bool:
        return self._location(table).exists()

    @cached_property
    def sales(self) -> DataFrame:
        """The raw daily sales feed."""
        return self.read(SALES.table)

    @cached_property
    def targets(self) -> DataFrame:
        """Monthly revenue targets."""
        return self.read(TARGETS.table)

    @cached_property
    def access(self) -> DataFrame:
        """The user-to-region access mapping."""
        return self.read(ACCESS.table)

    @cached_property
    def csv_lines(self) -> DataFrame:
        """Unparsed source files, one row per line."""
        return self.read("csv_lines")

    @cached_property
    def deliveries(self) -> DataFrame:
        """New, late-arriving and corrected sales rows sent after the feed snapshot."""
        return self.read("sales_deliveries")

    @cached_property
    def revisions(self) -> DataFrame:
        """Revisions to the revenue targets."""
        return self.read("target_revisions")

    @cached_property
    def access_changes(self) -> DataFrame:
        """Grants and revocations made after the access mapping snapshot."""
        return self.read("access_changes")

    @cached_property
    def requests(self) -> DataFrame:
        """User requests for KPI rows."""
        return self.read("kpi_requests")

    @property
    def sources(self) -> Sources:
        """The three input DataFrames for a refresh."""
        return Sources(self.sales, self.targets, self.access)

    @property
    def sales_with_deliveries(self) -> DataFrame:
        """The union of the sales feed and all later deliveries, without conflict resolution."""
        return self.sales.unionByName(self.deliveries.select(SALES_COLUMNS))

    @property
    def targets_with_revisions(self) -> DataFrame:
        """The union of the targets and all revisions. Revised targets have duplicate keys."""
        return self.targets.unionByName(self.revisions.select(TARGET_COLUMNS))

    def _location(self, table: str) -> SharedPath:
        return SharedPath(self.spark, self.data_dir) / f"{table}.parquet"
