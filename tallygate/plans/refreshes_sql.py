"""DuckDB reference queries for the refresh jobs."""

from tallygate.plans.checks_sql import RECONCILIATION
from tallygate.plans.ingest_sql import parsed
from tallygate.plans.shared_sql import (
    CELL,
    DAY_KEY,
    BASE_MEASURES,
    GRANTS,
    IS_REJECTED,
    MEASURES,
    MERGED,
    SALES,
    SALES_WITH_DELIVERIES,
    SUMS,
    TARGETS_WITH_REVISIONS,
    checks,
    cast_to_doubles,
    kpis,
    staged,
    to_utc,
    select_valid_rows,
)
from tallygate.plans.updates_sql import REVISED
from tallygate.sources import feeds


def gated_refresh(feed: str = "sales_ops", targets: str = "kpi_targets") -> str:
    """Build the CTEs for ``checks``, the one-row ``run`` summary and the ``published`` KPI rows."""
    return f"""{staged(feed)}, {checks(feed, targets)}, {kpis("staged", targets)}, {RECONCILIATION},
    run AS (
        SELECT *,
               CASE WHEN EXISTS (FROM checks c WHERE severity = 'BLOCKING' AND NOT c.passed)
                         THEN 'quality_failed'
                    WHEN passed THEN 'published' ELSE 'reconciliation_failed' END AS outcome,
               (SELECT count(*) FROM {feed}) AS raw_rows,
               (SELECT count(*) FROM staged) AS staged_rows,
               (SELECT count(*) FROM {feed} WHERE {IS_REJECTED}) AS rejected_rows
        FROM reconciliation),
    published AS (FROM kpis WHERE (SELECT outcome FROM run) = 'published')"""


REFRESH_END_TO_END = f"WITH {gated_refresh()} SELECT {CELL}, {MEASURES} FROM published"

REFRESH_LOG = f"""
WITH {gated_refresh()}
SELECT checks.* EXCLUDE (ordinal), raw_rows, staged_rows, rejected_rows,
       (SELECT count(*) FROM published) AS kpi_rows, {cast_to_doubles("staged_revenue, published_revenue")},
       run.passed AS reconciled
FROM checks JOIN run ON outcome = 'published'"""

REFRESH_ENTRY_POINT = f"""
WITH {gated_refresh()}
SELECT outcome, (outcome <> 'published')::INT AS exit_code, raw_rows, staged_rows, rejected_rows,
       raw_rows - staged_rows - rejected_rows AS duplicates_removed,
       (SELECT count(*) FROM published) AS kpi_rows
FROM run"""

REFRESH_BLOCKED_BY_QUALITY = f"""
WITH feed AS {SALES_WITH_DELIVERIES}, {staged("feed")}, {checks("feed")}
SELECT check_name, severity, failed_rows FROM checks WHERE severity = 'BLOCKING' AND NOT passed"""

REFRESH_BLOCKED_BY_RECONCILIATION = f"""
WITH targets AS {TARGETS_WITH_REVISIONS}, {gated_refresh(targets="targets")}
SELECT outcome, {cast_to_doubles("staged_revenue, published_revenue")}, passed
FROM (SELECT outcome FROM run) LEFT JOIN reconciliation ON outcome <> 'quality_failed'"""

REFRESH_RESTART = f"""
WITH {gated_refresh()}
SELECT month, kpi_rows, {BASE_MEASURES}, (SELECT count(*) FROM published) AS logged_kpi_rows
FROM (SELECT month, count(*) AS kpi_rows, {SUMS} FROM published GROUP BY ALL)"""

CSV_DROP_REFRESH = f"""
WITH {parsed(feeds.SALES)}, {parsed(feeds.TARGETS)},
{gated_refresh("sales_rows", "targets_rows")}
SELECT {CELL}, {MEASURES} FROM published"""

REFRESH_WITH_UPDATES = f"""
WITH feed AS (WITH {MERGED} SELECT {SALES} FROM merged), {REVISED},
{gated_refresh("feed", "revised")}
SELECT {CELL}, {MEASURES} FROM published"""

_DATASET_ROW_COUNTS = f"""{GRANTS}, sizes(dataset, size) AS (
    SELECT unnest(['kpi_extract', 'fact_kpi_monthly']), count(*) FROM kpis
    UNION ALL SELECT 'headline', 1
    UNION ALL SELECT 'monthly_vs_target', count(DISTINCT month) FROM kpis
    UNION ALL SELECT 'region_scorecard', count(DISTINCT region) FROM kpis
    UNION ALL SELECT 'dashboard', 1 + count(DISTINCT month) + count(DISTINCT region) FROM kpis
    UNION ALL SELECT 'quality_panel', count(*) FROM checks
    UNION ALL SELECT 'stg_sales_ops', staged_rows FROM run
    UNION ALL SELECT 'quarantine', rejected_rows FROM run
    UNION ALL SELECT 'kpi_targets', count(*) FROM kpi_targets
    UNION ALL SELECT 'grants', count(*) FROM grants)"""

AUDIT_PUBLICATION = f"""
WITH {gated_refresh()}, {_DATASET_ROW_COUNTS},
figures AS (
    SELECT dataset, unnest(['rows', 'altered']) AS figure, unnest([size, 0]) AS amount FROM sizes
    UNION ALL
    SELECT unnest(['kpi_extract', 'headline', 'monthly_vs_target', 'region_scorecard']), 'revenue',
           published_revenue FROM run
    UNION ALL SELECT 'kpi_extract', 'cells', count(*) FROM kpis
    UNION ALL
    SELECT 'kpi_extract',
           'wrong ' || unnest(['Profit Margin', 'Revenue per Order', 'Revenue Attainment']), 0)
SELECT dataset, figure, amount::DOUBLE AS expected, amount::DOUBLE AS found, true AS passed
FROM figures WHERE (SELECT outcome FROM run) = 'published'
"""

REPORT_PROVENANCE = f"""
WITH {gated_refresh()}, {_DATASET_ROW_COUNTS}
SELECT sizes.dataset AS report,
       if(report = 'quality_panel', 'refresh_log', 'fact_kpi_monthly') AS dataset,
       if(report = 'quality_panel', 'Data Engineering', 'Business Analytics') AS owner,
       size AS report_rows, (SELECT min(month) FROM kpis) AS first_month,
       (SELECT max(month) FROM kpis) AS last_month, '2025-07-01T11:00:00+00:00' AS refreshed_at,
       staged_rows, rejected_rows, passed AS reconciled
FROM sizes JOIN run ON outcome = 'published'
WHERE sizes.dataset IN
    ('kpi_extract', 'headline', 'monthly_vs_target', 'region_scorecard', 'quality_panel')
"""

REFRESH_SCHEDULED_RUNS = f"""
WITH upcoming AS (
    SELECT arrival, arrival::DATE + unnest([0, 1, 2, 3]) AS day
    FROM (SELECT DISTINCT {to_utc("received_at")} AS arrival FROM sales_deliveries)),
runs AS (
    SELECT DISTINCT min(day) AS run_date FROM upcoming
    WHERE isodow(day) <= 5 AND day + INTERVAL 11 HOUR >= arrival GROUP BY arrival),
feed AS (
    SELECT run_date, {SALES} FROM runs JOIN (FROM sales_ops UNION ALL BY NAME FROM sales_deliveries)
      ON coalesce({to_utc("received_at")}, '-infinity') <= run_date + INTERVAL 11 HOUR),
staged AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, {DAY_KEY}) AS nth
    FROM (SELECT DISTINCT * FROM {select_valid_rows("feed")})),
loaded AS (
    SELECT run_date, count(*) AS raw_rows, count(*) FILTER {IS_REJECTED} AS rejected_rows
    FROM feed GROUP BY ALL),
counted AS (
    SELECT run_date, raw_rows, rejected_rows, count(nth) AS staged_rows,
           coalesce(sum(revenue), 0)::DOUBLE AS staged_revenue,
           count(nth) - count(region || department) AS null_keys,
           count(*) FILTER (nth = 2) AS duplicate_grain,
           count(*) FILTER (profit > revenue) AS profit_over_revenue
    FROM loaded LEFT JOIN staged USING (run_date) GROUP BY ALL)
SELECT *, max(if(gate_passed, run_date, NULL)) OVER (ORDER BY run_date) AS last_good_run
FROM (SELECT *, null_keys + duplicate_grain + profit_over_revenue = 0 AS gate_passed FROM counted)
"""
