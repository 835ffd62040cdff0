"""Staged sales and monthly KPIs from a stream of delivered records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallygate.functions.amounts import metric_totals
from tallygate.operators.deliveries import ARRIVAL_ORDER, get_valid_records
from tallygate.operators.kpis import KPI_DATASET, attach_targets
from tallygate.operators.measures import measure_columns
from tallygate.operators.staging import quarantine, filter_valid_rows, with_month
from tallygate.schema import CELL, BASE_MEASURE_COLUMNS, SALES_COLUMNS
from tallygate.sources.keyed_table import KeyedTable
from tallygate.storage import SharedPath
from tallygate.streaming.live_table import LiveTable, foreach_update_batch
from tallygate.streaming.repeats import deduplicate_stream
from tallygate.streaming.sinks import AppendSink


class LiveStaging(LiveTable):
    """Applies batch staging rules to a stream, appending staged and rejected rows exactly once."""

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self._staged = AppendSink(folder / "staged")
        self._quarantine = AppendSink(folder / "quarantine")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        staged = with_month(
            deduplicate_stream(filter_valid_rows(stream).select(SALES_COLUMNS))
        )
        return {
            "staged": foreach_update_batch(staged, self._staged.add),
            "quarantine": foreach_update_batch(
                deduplicate_stream(quarantine(stream)), self._quarantine.add
            ),
        }

    def read(self) -> DataFrame:
        return self._staged.read()

    def quarantined(self) -> DataFrame:
        """Return the quarantined records with their IDs and rejection reason."""
        return self._quarantine.read()


class LiveKpis(LiveTable):
    """Maintains monthly KPIs, with corrections superseding earlier records for the same day.

    Each cell's state holds the latest record for each of up to 31 days. State size per cell is
    fixed regardless of input volume, and the state alone is enough to recompute the cell.
    """

    def __init__(self, folder: SharedPath, targets: DataFrame):
        super().__init__(folder)
        self._targets = targets
        self._table = KeyedTable(folder / KPI_DATASET, CELL, "month")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        records = with_month(get_valid_records(stream)).select(
            *CELL,
            F.dayofmonth("order_date").alias("day"),
            F.struct(*ARRIVAL_ORDER, *BASE_MEASURE_COLUMNS).alias("record"),
        )
        daily_latest = [
            F.max(F.when(F.col("day") == day, F.col("record"))) for day in range(1, 32)
        ]
        cells = records.groupBy(CELL).agg(F.array(*daily_latest).alias("winners"))
        return {"kpis": foreach_update_batch(cells, self._restate)}

    def read(self) -> DataFrame:
        return self._table.read()

    def _restate(self, cells: DataFrame, _: int) -> None:
        totals = (
            cells.select(*CELL, F.inline("winners")).groupBy(CELL).agg(*metric_totals())
        )
        self._table.upsert(
            attach_targets(totals, self._targets).select(*CELL, *measure_columns())
        )
