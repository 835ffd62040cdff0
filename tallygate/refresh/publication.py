"""The outputs of a refresh: the KPI extract, its supporting tables and the refresh log.

Each refresh writes to its own folder and writes the log last, as a commit marker. The newest folder
with a log is the current publication, so readers never see partial output or a mix of two runs.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallygate.functions.amounts import ratio_type
from tallygate.observation import run_with_observation
from tallygate.operators.kpis import KPI_DATASET
from tallygate.operators.measures import ATTAINMENT, MARGIN, REVENUE_PER_ORDER
from tallygate.operators.security import kpis_for_user
from tallygate.refresh.gates import GateResults
from tallygate.schema import MONEY_TOTAL
from tallygate.sources.csv_files import read_csv, write_csv
from tallygate.sources.feeds import Feed, Field
from tallygate.sources.records import from_records
from tallygate.storage import SharedPath, VersionedFolder

KPI_EXTRACT = "kpi_extract"
GRANTS_TABLE = "grants"
QUARANTINE_TABLE = "quarantine"
PROVENANCE_FILE = "_provenance.json"
LOG_FILE = "refresh_log.json"
LOG_SCHEMA = """
    refreshed_at string,
    raw_rows bigint, staged_rows bigint, rejected_rows bigint,
    duplicate_rows bigint, unclassified_rows bigint, kpi_rows bigint,
    quality_checks array<struct<
        check_name: string, severity: string, failed_rows: bigint, passed: boolean>>,
    reconciliation struct<
        staged_revenue: decimal(28,2), published_revenue: decimal(28,2), passed: boolean>,
    datasets array<struct<name: string, row_count: bigint, digest: string>>,
    duration_s decimal(12,3)
"""

# Schema of the CSV extract, with the headers that downstream consumers expect.
EXTRACT = Feed(
    "extract",
    KPI_DATASET,
    (
        Field("Month", "month"),
        Field("Region", "region"),
        Field("Department", "department"),
        Field("Revenue", "revenue", MONEY_TOTAL),
        Field("Profit", "profit", MONEY_TOTAL),
        Field("Orders", "order_count", LongType()),
        Field("ProfitMargin", MARGIN.name, ratio_type(MARGIN.places)),
        Field(
            "RevenuePerOrder",
            REVENUE_PER_ORDER.name,
            ratio_type(REVENUE_PER_ORDER.places),
        ),
        Field("RevenueTarget", "revenue_target", MONEY_TOTAL),
        Field("RevenueAttainment", ATTAINMENT.name, ratio_type(ATTAINMENT.places)),
    ),
)


@dataclass(frozen=True)
class Publication:
    """The output folder of one refresh."""

    folder: SharedPath

    @classmethod
    def current(cls, output: SharedPath) -> Publication | None:
        """Return the latest committed publication in ``output``, or ``None`` if there is none."""
        return next(map(cls, VersionedFolder(output, LOG_FILE).complete()), None)

    @classmethod
    def begin(cls, output: SharedPath) -> Publication:
        """Start a new publication, which is not visible to readers until ``write_log``."""
        return cls(VersionedFolder(output, LOG_FILE).next())

    def write_table(
        self, name: str, df: DataFrame, extra_aggregates: Sequence[Column] = ()
    ) -> dict:
        """Write a dataset and return its name, row count, digest and any extra aggregates."""
        _, metrics = run_with_observation(
            df,
            [*fingerprint_aggregates(df), *extra_aggregates],
            partial(self._store, name),
        )
        return {"name": name, **metrics}

    def write_provenance(self, report: str, provenance: Mapping) -> None:
        """Write a provenance file to the report's folder. Table readers ignore this file."""
        (self._location(report) / PROVENANCE_FILE).write_text(
            json.dumps(provenance, indent=2)
        )

    def write_log(
        self,
        gate_results: GateResults,
        fingerprints: Sequence[Mapping],
        refreshed_at: str,
        duration_s: float,
    ) -> None:
        """Write the refresh log, which commits this publication as the current one."""
        record = {
            "refreshed_at": refreshed_at,
            **asdict(gate_results),
            "datasets": fingerprints,
            "duration_s": duration_s,
        }
        # Spark serializes decimals as exact JSON numbers, which Python's encoder cannot do.
        log_df = from_records(self.folder.spark, [record], LOG_SCHEMA)
        log_json = log_df.select(F.to_json(F.struct("*"), {"pretty": "true"})).first()[
            0
        ]
        (self.folder / LOG_FILE).write_text(f"{log_json}\n")

    def extract(self) -> DataFrame:
        """Read the KPI rows from the CSV extract."""
        return self.table(KPI_EXTRACT)

    def table(self, name: str) -> DataFrame:
        """Read a published dataset by name."""
        if name == KPI_EXTRACT:
            return read_csv(self._location(name), EXTRACT)
        return self.folder.spark.read.parquet(self._location(name).path)

    def provenance(self, report: str) -> dict:
        """Read a report's provenance: its source dataset, owner, period and refresh details."""
        return json.loads((self._location(report) / PROVENANCE_FILE).read_text())

    def log_record(self) -> dict:
        """Read the refresh log as a dict, parsing amounts as exact decimals."""
        return json.loads((self.folder / LOG_FILE).read_text(), parse_float=Decimal)

    def log(self) -> DataFrame:
        """Read the refresh log as a single-row DataFrame with nested columns."""
        log_file = self.folder / LOG_FILE
        return log_file.spark.read.json(log_file.path, LOG_SCHEMA, multiLine=True)

    def kpis_for_user(self, email: str) -> DataFrame:
        """Return the KPI rows that a user can access under this publication's grants."""
        return kpis_for_user(self.table(KPI_DATASET), self.table(GRANTS_TABLE), email)

    def _location(self, name: str) -> SharedPath:
        return self.folder / (f"{EXTRACT.table}.csv" if name == KPI_EXTRACT else name)

    def _store(self, name: str, df: DataFrame) -> None:
        if name == KPI_EXTRACT:
            write_csv(df, self._location(name), EXTRACT)
        else:
            df.write.parquet(self._location(name).path, compression="zstd")


def fingerprint_aggregates(df: DataFrame) -> list[Column]:
    """Return aggregates for a table's ``row_count`` and order-independent content ``digest``."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in df.columns)
    digest_expr = f"string(coalesce(sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28, 0))), 0)) AS digest"
    return [F.expr("count(*) AS row_count"), F.expr(digest_expr)]
