"""Streaming monitors that detect problems in deliveries and access requests early."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallygate.functions.dates import MICROS_PER_HOUR, utc_date
from tallygate.functions.text import trim_spaces
from tallygate.operators.joins import lookup
from tallygate.operators.quality import (
    MISSING_DATE,
    NEGATIVE_REVENUE,
    NULL_KEYS,
    PROFIT_OVER_REVENUE,
    all_checks_pass,
)
from tallygate.operators.security import get_allowed_scopes
from tallygate.operators.staging import is_valid, filter_valid_rows, with_month
from tallygate.schema import DAY_KEY, GRANT_KEY, SALES_COLUMNS
from tallygate.sources.keyed_table import KeyedTable
from tallygate.storage import SharedPath
from tallygate.streaming.live_table import LiveTable, foreach_update_batch
from tallygate.streaming.repeats import deduplicate_stream
from tallygate.streaming.sinks import DailyTotalsSink

_BLOCKING_DEFECTS = (NULL_KEYS, PROFIT_OVER_REVENUE)


class QualityMonitor(LiveTable):
    """Counts defects in deduplicated records per UTC arrival date and source system."""

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self._counts = DailyTotalsSink(
            folder / "defects", "received_date", "data_source"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        defects = {
            **{
                check.counter: F.expr(check.failing)
                for check in (MISSING_DATE, NEGATIVE_REVENUE)
            },
            "negative_orders": F.col("order_count") < 0,
            **{
                check.counter: is_valid() & F.expr(check.failing)
                for check in _BLOCKING_DEFECTS
            },
        }
        flagged = stream.select(
            "record_id",
            utc_date("received_at").alias("received_date"),
            "data_source",
            *[condition.alias(name) for name, condition in defects.items()],
        )

        def count_defects(batch_df: DataFrame, batch_id: int) -> None:
            counts = batch_df.groupBy("received_date", "data_source").agg(
                F.count("*").alias("records"),
                *[F.count_if(name).alias(name) for name in defects],
            )
            self._counts.add(counts, batch_id)

        return {
            "defects": foreach_update_batch(deduplicate_stream(flagged), count_defects)
        }

    def read(self) -> DataFrame:
        return self._counts.read().withColumn(
            "would_block", ~all_checks_pass(_BLOCKING_DEFECTS)
        )


class GrainConflicts(LiveTable):
    """Tracks day keys that have more than one distinct delivered row (*version*).

    State is keyed by version instead of by day key, so a hot key with many versions does not
    cause skew. Each micro-batch reads only the affected key buckets.
    """

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self._versions = KeyedTable(
            folder / "versions", SALES_COLUMNS, "month", DAY_KEY
        )
        self._conflicts = KeyedTable(folder / "conflicts", DAY_KEY, "month")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        first_seen = F.min("received_at").alias("first_seen")
        versions = with_month(
            filter_valid_rows(stream).groupBy(SALES_COLUMNS).agg(first_seen)
        )
        return {"versions": foreach_update_batch(versions, self._rejudge_keys)}

    def read(self) -> DataFrame:
        return self._conflicts.read().drop("month")

    def _rejudge_keys(self, updates: DataFrame, _: int) -> None:
        versions = self._versions.upsert(updates).near(updates)
        stats = versions.groupBy(DAY_KEY).agg(
            F.count("*").alias("versions"),
            F.min("revenue").alias("min_revenue"),
            F.max("revenue").alias("max_revenue"),
        )
        # Spark pushes down the rank filter, so each task shuffles at most two versions per key.
        arrival_rank = F.row_number().over(
            Window.partitionBy(DAY_KEY).orderBy("first_seen")
        )
        second_versions = versions.withColumn("arrival", arrival_rank).filter(
            "arrival = 2"
        )
        conflict_times = second_versions.select(
            *DAY_KEY, F.col("first_seen").alias("conflict_at")
        )
        self._conflicts.upsert(
            with_month(lookup(stats.filter("versions > 1"), conflict_times, DAY_KEY))
        )


class SilentRegions(LiveTable):
    """Detects gaps longer than ``hours`` in which a region sent no records.

    Such a gap cannot fit inside a tumbling window of that length, so state holds only the first
    and last arrival per region and window. Late records update these bounds and the derived gaps.
    """

    def __init__(self, folder: SharedPath, hours: int = 72):
        super().__init__(folder)
        self._limit = hours * MICROS_PER_HOUR
        self._activity = KeyedTable(
            folder / "activity", ["region", "period"], bucket_by=["region"]
        )
        self._regions = KeyedTable(folder / "regions", ["region"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        period = F.floor(F.unix_micros("received_at") / self._limit).alias("period")
        activity = (
            stream.dropna(subset="region")
            .groupBy(trim_spaces("region").alias("region"), period)
            .agg(
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
            )
        )
        return {"activity": foreach_update_batch(activity, self._find_silences)}

    def read(self) -> DataFrame:
        """Return all gaps. Those still open at the latest overall arrival have no ``resumed_at``."""
        regions = self._regions.read()
        latest_arrival = regions.agg(F.max("last_at")).scalar()
        open_gaps = regions.filter(
            self._is_silence(F.col("last_at"), latest_arrival)
        ).select("region", F.col("last_at").alias("silent_from"))
        closed_gaps = regions.select("region", F.inline("ended_silences"))
        return closed_gaps.unionByName(open_gaps, allowMissingColumns=True)

    def _is_silence(self, start: Column, end: Column) -> Column:
        return F.unix_micros(end) - F.unix_micros(start) > self._limit

    def _find_silences(self, updates: DataFrame, _: int) -> None:
        """Recompute each updated region's last arrival and gaps (at most one per window)."""
        candidates = self._activity.upsert(updates).near(updates)
        activity = candidates.join(
            updates.select("region").distinct(), "region", "left_semi"
        )
        resumed_at = F.lead("first_at").over(
            Window.partitionBy("region").orderBy("period")
        )
        gap = F.when(
            self._is_silence(F.col("last_at"), F.col("resumed_at")),
            F.struct(F.col("last_at").alias("silent_from"), "resumed_at"),
        )
        self._regions.upsert(
            activity.withColumn("resumed_at", resumed_at)
            .groupBy("region")
            .agg(
                F.max("last_at").alias("last_at"),
                F.collect_list(gap).alias("ended_silences"),
            )
        )


class DeniedRequests(LiveTable):
    """Tracks requests denied by the access mapping, per user and UTC date."""

    def __init__(self, folder: SharedPath, access: DataFrame):
        super().__init__(folder)
        self._scopes = get_allowed_scopes(access)
        self._counts = DailyTotalsSink(
            folder / "requests", "request_date", "user_email"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        requests = deduplicate_stream(
            stream.select("request_id", "requested_at", *GRANT_KEY)
        )
        return {"denials": foreach_update_batch(requests, self._count)}

    def read(self) -> DataFrame:
        return self._counts.read().filter("denied > 0")

    def _count(self, requests: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by day so a hot user or region cannot skew the join with the grants.
        daily_requests = requests.groupBy(
            utc_date("requested_at").alias("request_date"), *GRANT_KEY
        ).agg(F.count("*").alias("requests"), F.min("requested_at").alias("first_at"))
        is_denied = F.col("allowed").isNull()
        counts = (
            lookup(daily_requests, self._scopes, GRANT_KEY)
            .groupBy("request_date", "user_email")
            .agg(
                F.sum("requests").alias("requests"),
                F.sum(F.when(is_denied, F.col("requests")).otherwise(0)).alias(
                    "denied"
                ),
                F.min(F.when(is_denied, F.col("first_at"))).alias("first_denied_at"),
            )
        )
        self._counts.add(counts, batch_id, earliest=["first_denied_at"])
