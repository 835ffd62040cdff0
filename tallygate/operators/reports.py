"""Executive dashboard tables, aggregated from KPI rows.

Missing targets are treated as zero. Targets for cells without sales are excluded because those
cells have no KPI row. In contrast, ``measures.evaluate`` sums all targets.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.amounts import total
from tallygate.functions.labels import format_count, format_money, format_percent
from tallygate.operators.measures import ATTAINMENT, MARGIN, measure_columns
from tallygate.operators.ordering import with_position
from tallygate.operators.quality import BLOCKING

MONEY_LABELS = {
    "revenue_label": "revenue",
    "profit_label": "profit",
    "target_label": "revenue_target",
}
PERCENT_LABELS = {
    "margin_label": MARGIN.quotient,
    "attainment_label": ATTAINMENT.quotient,
}


def headline(kpis: DataFrame) -> DataFrame:
    """Return a single row of company-wide metrics."""
    return kpis.agg(*_totals()).select(*_scorecard_metrics())


def monthly_vs_target(kpis: DataFrame) -> DataFrame:
    """Return revenue versus target for each month, numbered chronologically."""
    return _select_monthly_series(kpis.groupBy("month").agg(*_totals()))


def region_scorecard(kpis: DataFrame) -> DataFrame:
    """Return metrics per region, ranked by revenue with ties broken by earliest sales month."""
    regions = kpis.groupBy("region").agg(
        *_totals(), F.min("month").alias("first_month")
    )
    return _select_scorecard(with_position(regions, [], _revenue_sort_order()))


def prepare_dashboard_builders(kpis: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Aggregate the KPI rows once and return report builders that share the result."""
    # with_position materializes the rows. Regions sort first so that their positions start at 1.
    sections = with_position(
        _compute_section_totals(kpis),
        [],
        [F.col("section") != "region", *_revenue_sort_order()],
    )
    return {
        "headline": lambda: sections.filter("section = 'total'").select(
            *_scorecard_metrics()
        ),
        "monthly_vs_target": lambda: _select_monthly_series(
            sections.filter("section = 'month'")
        ),
        "region_scorecard": lambda: _select_scorecard(
            sections.filter("section = 'region'")
        ),
        "dashboard": lambda: _format_sections(sections),
    }


def quality_panel(results: DataFrame) -> DataFrame:
    """Replace ``passed`` in check results with the ``result`` and ``tone`` display columns."""
    passed = F.col("passed")
    tone = (
        F.when(passed, "good")
        .when(F.col("severity") == BLOCKING, "bad")
        .otherwise("warn")
    )
    display_cols = [
        F.when(passed, "PASS").otherwise("FLAGGED").alias("result"),
        tone.alias("tone"),
    ]
    index = results.columns.index("passed")
    return results.select(
        *results.columns[:index], *display_cols, *results.columns[index + 1 :]
    )


def labels(
    money: Mapping[str, str] = MONEY_LABELS,
    percents: Mapping[str, tuple[str, str]] = PERCENT_LABELS,
) -> list[Column]:
    """Return a named display label for each money column and numerator/denominator pair."""
    return [
        *[format_money(F.col(amount)).alias(name) for name, amount in money.items()],
        *[
            format_percent(*map(F.col, operands)).alias(name)
            for name, operands in percents.items()
        ],
    ]


def row_count_labels() -> list[Column]:
    """Format the validated and quarantined row counts for the dashboard captions."""
    return [
        format_count(F.col("staged_rows")).alias("validated_label"),
        format_count(F.col("rejected_rows")).alias("quarantined_label"),
    ]


def dashboard(kpis: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Build the formatted total, month and region sections in one pass over the KPI rows.

    If ``per`` is given, build a separate dashboard for each group of those columns.
    """
    return _format_sections(_compute_section_totals(kpis, per), per)


def aggregate_by_region_month(kpis: DataFrame) -> DataFrame:
    """Aggregate KPI rows to the region and month grain required by ``dashboard``."""
    return kpis.groupBy("month", "region").agg(*_totals())


def _compute_section_totals(kpis: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute grand, monthly and regional totals, with the grouping level in ``section``."""
    section = (
        F.when(F.grouping("month") == 0, "month")
        .when(F.grouping("region") == 0, "region")
        .otherwise("total")
    )
    grouping_sets = [[*per], [*per, "month"], [*per, "region"]]
    sections = kpis.groupingSets(grouping_sets, *per, "month", "region")
    return sections.agg(
        section.alias("section"), *_totals(), F.min("month").alias("first_month")
    )


def _format_sections(sections: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    return sections.select(
        *per,
        "section",
        F.coalesce("month", "region").alias("item"),
        *labels(),
        F.when(_is_on_target(), "good").otherwise("bad").alias("tone"),
    )


def _select_monthly_series(monthly_totals: DataFrame) -> DataFrame:
    # The collected array has one entry per calendar month, regardless of the KPI table's size.
    entries = F.collect_list(F.struct("month", "revenue", "revenue_target"))
    series = monthly_totals.agg(F.sort_array(entries).alias("series"))
    numbered = series.select(F.posexplode("series")).select("pos", "col.*")
    position = (F.col("pos") + 1).cast("bigint").alias("position")
    return numbered.select(
        "month", position, "revenue", "revenue_target", _is_on_target()
    )


def _revenue_sort_order() -> list[Column | str]:
    return [F.desc("revenue"), "first_month", F.asc_nulls_last("region")]


def _select_scorecard(ranked_regions: DataFrame) -> DataFrame:
    return ranked_regions.select("region", "position", *_scorecard_metrics())


def _totals() -> list[Column]:
    return [
        F.zeroifnull(total("revenue")).alias("revenue"),
        total("profit").alias("profit"),
        F.zeroifnull(total("revenue_target")).alias("revenue_target"),
    ]


def _scorecard_metrics() -> list[Column | str]:
    return [
        "revenue",
        "profit",
        "revenue_target",
        *measure_columns([MARGIN, ATTAINMENT]),
        _is_on_target(),
    ]


def _is_on_target() -> Column:
    return (F.col("revenue") >= F.col("revenue_target")).alias("on_target")
