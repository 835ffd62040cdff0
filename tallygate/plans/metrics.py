"""Jobs that build the KPI table and evaluate the approved measures."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators import kpis, measures, targets, trends
from tallygate.operators.staging import stage
from tallygate.plans.support import build_ungated_kpis, cast_output_types
from tallygate.schema import DAY_KEY
from tallygate.sources.stored_table import VersionedTable
from tallygate.sources.tables import Tables
from tallygate.storage import resolve_output_folder

FIRST_QUARTER_CORE_RANGE = MappingProxyType(
    {
        "month": ("2025-01", "2025-02", "2025-03"),
        "department": ("Garden", "Hardware", "Footwear", "Pantry", "Toys, Games"),
    }
)

ROWS_AND_REVENUE_BY_MONTH = """
    SELECT month,
           count_if(dataset = 'staged') AS staged_rows,
           count_if(dataset = 'rejected') AS rejected_rows,
           count_if(dataset = 'kpi') AS kpi_rows,
           sum(revenue) AS revenue
    FROM (
        SELECT 'staged' AS dataset, month, NULL AS revenue FROM stg_sales_ops
        UNION ALL
        SELECT 'rejected', date_format(order_date, 'yyyy-MM'), NULL FROM stg_rejected
        UNION ALL
        SELECT 'kpi', month, revenue FROM fact_kpi_monthly
    )
    GROUP BY month
"""


def kpi_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the KPI table with all seven measures by month, region and department."""
    folder = resolve_output_folder(spark, output_dir) / kpis.KPI_DATASET
    table = VersionedTable(folder, partition_by=["month"])
    return cast_output_types(
        table.replace(build_ungated_kpis(Tables(spark, data_dir))).read()
    )


def kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four measures that the catalog defines at daily grain."""
    staged = stage(Tables(spark, data_dir).sales)
    return cast_output_types(
        measures.evaluate(staged, by=DAY_KEY, measures=measures.DAILY_MEASURES)
    )


def kpi_any_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute KPIs at every grain, so reports do not re-aggregate non-additive ratios."""
    tables = Tables(spark, data_dir)
    return cast_output_types(
        measures.evaluate_every_grain(stage(tables.sales), tables.targets)
    )


def kpi_filtered_slice(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("region",),
    filters: Mapping[str, Sequence] = FIRST_QUARTER_CORE_RANGE,
) -> DataFrame:
    """Compute the approved measures for a self-service query's grouping columns and filters."""
    tables = Tables(spark, data_dir)
    result = measures.evaluate(stage(tables.sales), tables.targets, by, filters=filters)
    return cast_output_types(result)


def sql_over_views(
    spark: SparkSession, data_dir: str, question: str = ROWS_AND_REVENUE_BY_MONTH
) -> DataFrame:
    """Run an ad hoc SQL query against the staged, rejected and KPI datasets."""
    tables = Tables(spark, data_dir)
    return cast_output_types(
        kpis.ask(question, kpis.build_ungated_datasets(tables.sales, tables.targets))
    )


def kpi_catalog_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per KPI value, with the owner and dataset that official reports must cite."""
    return kpis.unpivot_catalog_kpis(build_ungated_kpis(Tables(spark, data_dir)))


def kpi_definition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attainment under two target aggregations and flag differing met/missed outcomes."""
    tables = Tables(spark, data_dir)
    return cast_output_types(
        kpis.compare_attainment(build_ungated_kpis(tables), tables.targets)
    )


def kpi_period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth for each cell."""
    return cast_output_types(
        trends.compute_period_growth(stage(Tables(spark, data_dir).sales))
    )


def kpi_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar year-to-date KPIs for each region and department."""
    return cast_output_types(
        trends.compute_year_to_date(build_ungated_kpis(Tables(spark, data_dir)))
    )


def kpi_rolling_28_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 28-day KPIs per region to smooth out day-of-week effects."""
    return cast_output_types(
        trends.compute_rolling_region_kpis(stage(Tables(spark, data_dir).sales))
    )


def target_pacing_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's month-to-date revenue with its prorated target per trading day."""
    tables = Tables(spark, data_dir)
    return cast_output_types(trends.daily_pacing(stage(tables.sales), tables.targets))


def target_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every target version with its validity period (SCD Type 2)."""
    tables = Tables(spark, data_dir)
    table = VersionedTable(resolve_output_folder(spark, output_dir) / "target_history")
    versions = targets.build_target_history(tables.targets, tables.revisions)
    return cast_output_types(table.replace(versions).read())


def target_as_of_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue with month-end and latest targets to show the effect of late revisions."""
    tables = Tables(spark, data_dir)
    outcomes = targets.evaluate_targets_at_close(
        stage(tables.sales), tables.targets, tables.revisions
    )
    return cast_output_types(outcomes)
