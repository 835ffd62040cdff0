"""Validate estimates against brute-force results, error bounds or held-out data."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallygate.estimators.forecast import forecast_revenue
from tallygate.estimators.outliers import detect_revenue_outliers
from tallygate.estimators.profit import estimate_profit
from tallygate.estimators.segments import assign_peer_segments
from tallygate.estimators.target_miss import predict_miss_probabilities
from tallygate.operators.staging import stage
from tallygate.plans import estimates
from tallygate.plans.catalog import jobs
from tallygate.plans.metrics_sql import KPI_MONTHLY
from tallygate.plans.shared_sql import SALES, STAGED
from tallygate.schema import CELL, DAY_KEY, UNIT_KEY
from tallygate.sources.tables import Tables
from tests.support import to_multiset, column, make_dataframe, run_sql, make_sale


@pytest.fixture(params=["medium_sample", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def staged_rows(data_dir: str) -> list[tuple]:
    return list(
        to_multiset(run_sql(f"WITH {STAGED} SELECT {SALES} FROM staged", data_dir))
    )


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def collect_estimates_by_key(df, key_cols: list[str], estimate_col: str) -> dict:
    return {
        tuple(key): value
        for *key, value in df.select(*key_cols, estimate_col).collect()
    }


def changed(staged_df, col_name: str, condition: str):
    """Halve the given column in staged rows that match the condition."""
    return staged_df.withColumn(
        col_name, F.expr(f"if({condition}, round({col_name} / 2, 2), {col_name})")
    )


def test_column_profile(spark, data_dir):
    raw_columns = run_sql("FROM sales_ops", data_dir).to_pydict()
    assert list(
        map(tuple, estimates.approx_column_profile(spark, data_dir).collect())
    ) == [
        (name, len(values), values.count(None), approx_count(len(set(values) - {None})))
        for name, values in raw_columns.items()
    ]


def test_revenue_quantiles(spark, data_dir):
    by_region = group_rows(staged_rows(data_dir), lambda row: row[1])
    actual = estimates.approx_revenue_quantiles(spark, data_dir).collect()
    assert {row.region: row.staged_rows for row in actual} == {
        k: len(v) for k, v in by_region.items()
    }
    for region, row_count, *quantiles in actual:
        revenues = sorted(float(row[3]) for row in by_region[region])
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, revenue in enumerate(revenues, start=1)
                if revenue == value
            ]
            assert any(
                abs(rank - q * row_count) <= 0.005 * row_count + 1 for rank in ranks
            )


def test_active_units(spark, data_dir):
    units = defaultdict(set)
    for day, region, department, revenue, *_ in staged_rows(data_dir):
        if revenue > 0 and None not in (region, department):
            for grain, prefix_length in (("day", 10), ("month", 7), ("year", 4)):
                units[grain, day.isoformat()[:prefix_length]].add((region, department))
    actual = estimates.approx_active_units(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        period: (
            approx_count(len({region for region, _ in pairs})),
            approx_count(len(pairs)),
        )
        for period, pairs in units.items()
    }


def clip_by_brute_force(rows: list[tuple]) -> Counter:
    removed = Counter()
    for remaining in group_rows(rows, lambda row: row[1:3]).values():
        for iteration in range(1, len(remaining)):
            values = [Fraction(row[3]) for row in remaining]
            mean, threshold = statistics.mean(values), 16 * statistics.variance(values)
            outliers = {
                row
                for row, value in zip(remaining, values)
                if (value - mean) ** 2 > threshold
            }
            if not outliers:
                break
            removed.update((*row, iteration) for row in outliers)
            remaining = [row for row in remaining if row not in outliers]
    return removed


def test_outliers_match_brute_force_on_sample(spark, small_sample):
    outliers_df = detect_revenue_outliers(stage(Tables(spark, small_sample).sales))
    assert (
        to_multiset(outliers_df) == clip_by_brute_force(staged_rows(small_sample)) != {}
    )


def test_outliers_match_brute_force_on_edge_cases():
    rng = random.Random(0)
    revenues = {
        "single": [5],
        "constant": [7] * 40,
        "exactly four deviations": [100] * 31 + [90, 110],
        "a cent apart": [2500] * 60 + [2500.01, 2600],
        "low side": [0] + [1000 + offset for offset in range(50)],
        "vast": [1] * 30 + ["9999999999999999.99"],
        "mostly vast": ["9999999999999999.99"] * 150 + ["9999999999999999.98", 1],
        "staircase": [1] * 40 + [10**power for power in range(1, 13)],
        None: [round(1000 + rng.paretovariate(1.1), 2) for _ in range(3_000)],
    }
    rows = [
        make_sale(
            date(2020, 1, 1) + timedelta(offset), department=name, revenue=revenue
        )
        for name, amounts in revenues.items()
        for offset, revenue in enumerate(amounts)
    ]
    expected = clip_by_brute_force(rows)
    assert max(row[-1] for row in expected) >= 12
    assert (
        to_multiset(detect_revenue_outliers(stage(make_dataframe("sales_ops", rows))))
        == expected
    )


def test_attainment_factors(spark, data_dir):
    kpis = run_sql(
        f"FROM ({KPI_MONTHLY}) WHERE revenue > 0 AND revenue_target > 0", data_dir
    )
    members = {
        dim: group_rows(kpis.to_pylist(), lambda row: row[dim]) for dim in UNIT_KEY
    }
    factors = defaultdict(lambda: 1.0)
    for dim, other_dim in [UNIT_KEY, UNIT_KEY[::-1]] * 10:
        for member, rows in members[dim].items():
            adjusted_target = sum(
                row["revenue_target"] * factors[other_dim, row[other_dim]]
                for row in rows
            )
            factors[dim, member] = sum(row["revenue"] for row in rows) / adjusted_target

    actual = estimates.attainment_drivers(spark, data_dir).collect()
    assert {row[:2]: row.factor for row in actual} == pytest.approx(
        dict(factors), rel=1e-9
    )
    assert all(
        row.kpi_rows == len(members[row.dimension][row.member]) for row in actual
    )


def test_forecast_outperforms_previous_month_baseline(spark, medium_sample):
    pdf = estimates.forecast_monthly_revenue(spark, medium_sample).toPandas()
    forecast_error, baseline_error = (
        (pdf[name] - pdf.actual_revenue).abs().sum()
        for name in ("forecast_revenue", "baseline_revenue")
    )
    assert forecast_error < 0.85 * baseline_error


def test_forecast_covers_all_units_from_previous_month(spark, data_dir):
    actual = estimates.forecast_monthly_revenue(spark, data_dir).toArrow()
    expected_sql = f"""
        WITH {STAGED}
        SELECT region, department, sum(if(month = '2025-05', revenue, NULL))::DOUBLE AS baseline,
               sum(if(month = '2025-06', revenue, 0))::DOUBLE
        FROM staged GROUP BY ALL HAVING baseline IS NOT NULL"""
    assert to_multiset(actual.drop_columns("forecast_revenue")) == to_multiset(
        run_sql(expected_sql, data_dir)
    )
    assert all(
        0 <= forecast < math.inf for forecast in actual["forecast_revenue"].to_pylist()
    )


def test_forecast_has_no_leakage_from_forecast_month(spark, small_sample):
    tables = Tables(spark, small_sample)
    staged_df = stage(tables.sales)
    with_future, without_future = (
        collect_estimates_by_key(
            forecast_revenue(df, tables.targets, "2025-03"),
            UNIT_KEY,
            "forecast_revenue",
        )
        for df in (staged_df, staged_df.where("month < '2025-03'"))
    )
    assert with_future == pytest.approx(without_future)


def test_miss_probabilities_outperform_base_rate(spark, medium_sample):
    pdf = estimates.predict_target_miss(spark, medium_sample).toPandas()
    [(base_rate,)] = to_multiset(
        run_sql(
            f"""SELECT avg((revenue < revenue_target)::INT) FROM ({KPI_MONTHLY})
            WHERE revenue_target > 0 AND month < '2025-04'""",
            medium_sample,
        )
    )
    missed = pdf.missed.astype(float)
    assert ((pdf.miss_probability - missed) ** 2).mean() < 0.65 * (
        (base_rate - missed) ** 2
    ).mean()


def test_miss_probabilities_cover_all_holdout_cells_with_targets(spark, data_dir):
    actual = estimates.predict_target_miss(spark, data_dir).toArrow()
    expected_sql = f"""
        WITH {STAGED}, planned AS (
            SELECT month, region, department, max(revenue_target) AS amount
            FROM kpi_targets GROUP BY ALL)
        SELECT month, region, department, amount::DOUBLE,
               sum(if(day(order_date) <= 15, revenue, 0))::DOUBLE, sum(revenue) < amount
        FROM staged JOIN planned USING (month, region, department)
        WHERE amount > 0 AND month >= '2025-04' GROUP BY month, region, department, amount"""
    assert to_multiset(actual.drop_columns("miss_probability")) == to_multiset(
        run_sql(expected_sql, data_dir)
    )
    assert all(
        0 <= probability <= 1 for probability in actual["miss_probability"].to_pylist()
    )


def test_miss_probabilities_have_no_leakage_after_mid_month(spark, small_sample):
    tables = Tables(spark, small_sample)
    staged_df = stage(tables.sales)
    perturbed_df = changed(
        staged_df, "revenue", "month >= '2025-04' AND day(order_date) > 15"
    )
    original, perturbed = (
        collect_estimates_by_key(
            predict_miss_probabilities(df, tables.targets, "2025-04"),
            CELL,
            "miss_probability",
        )
        for df in (staged_df, perturbed_df)
    )
    assert original == pytest.approx(perturbed, abs=1e-6)


def test_miss_probability_defaults_to_half_without_history(spark, small_sample):
    df = estimates.predict_target_miss(spark, small_sample, from_month="2000-01")
    assert set(column(df, "miss_probability")) == {0.5}


def test_estimated_profit_outperforms_overall_margin_baseline(spark, medium_sample):
    labeled_rows = [row for row in staged_rows(medium_sample) if row[4] is not None]
    training_rows = [row for row in labeled_rows if row[0] < date(2025, 4, 1)]
    margin = float(
        sum(row[4] for row in training_rows) / sum(row[3] for row in training_rows)
    )
    pdf = (
        estimates.impute_missing_profit(spark, medium_sample)
        .dropna(subset="profit")
        .toPandas()
    )
    error = (pdf.estimated_profit - pdf.profit).abs().sum()
    assert error < 0.4 * (pdf.revenue * margin - pdf.profit).abs().sum()


def test_estimates_valid_profit_for_all_non_training_rows(spark, data_dir):
    rows = estimate_profit(
        stage(Tables(spark, data_dir).sales), date(2025, 4, 1)
    ).collect()
    expected = [
        row
        for row in staged_rows(data_dir)
        if row[4] is None or row[0] >= date(2025, 4, 1)
    ]
    assert Counter(row[:7] for row in rows) == Counter(expected)
    assert all(-math.inf < row.estimated_profit <= float(row.revenue) for row in rows)


def test_estimated_profit_has_no_label_leakage(spark, small_sample):
    staged_df = stage(Tables(spark, small_sample).sales)
    original, perturbed = (
        collect_estimates_by_key(
            estimate_profit(df, date(2025, 4, 1)), DAY_KEY, "estimated_profit"
        )
        for df in (staged_df, changed(staged_df, "profit", "month >= '2025-04'"))
    )
    assert original == pytest.approx(perturbed)


def test_segments_converge_with_inertia_at_most_quadrant_baseline(spark, data_dir):
    pdf = estimates.segment_regions(spark, data_dir).toPandas()
    points = np.column_stack([pdf.profit_margin, np.log(pdf.revenue_per_order)])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_sq_distances(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        clusters, assignments = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in clusters]
        )
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return sq_distances[np.arange(len(points)), assignments], sq_distances.min(
            axis=1
        )

    assigned_sq_dist, nearest_sq_dist = compute_sq_distances(pdf.segment.to_numpy())
    assert set(pdf.segment) == {0, 1, 2, 3}
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.99
    assert (
        assigned_sq_dist.sum()
        <= compute_sq_distances((points > 0) @ [2, 1])[0].sum() + 1e-9
    )


def test_segments_group_identical_regions_and_exclude_ineligible_regions():
    identical = [make_sale(region=region) for region in "abc"]
    ineligible = [
        make_sale(region=None),
        make_sale(region="d", orders=0),
        make_sale(region="e", profit=None),
    ]
    segments_df = assign_peer_segments(
        stage(make_dataframe("sales_ops", identical + ineligible))
    )
    assert sorted(segments_df.collect()) == [
        (region, 0.2, 100.0, 0) for region in "abc"
    ]


@pytest.mark.parametrize(
    "name",
    [name for name, job in jobs().items() if job.__module__ == estimates.__name__],
)
def test_estimators_handle_empty_input(spark, no_data, name):
    rows = jobs()[name](spark, no_data).collect()
    assert [row[1:] for row in rows] == ([(0, 0, 0)] * 7 if "profile" in name else [])
