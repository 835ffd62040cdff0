"""DuckDB reference queries for the final state of the live tables, once all rows have arrived."""

from tallygate.plans.shared_sql import (
    CELL,
    DAY_KEY,
    GRANTS,
    IS_VALID,
    MEASURES,
    SALES_OUTPUT_COLUMNS,
    PLAN,
    SALES,
    LATEST_DELIVERIES,
    kpis,
    staged,
    trim_spaces,
    to_utc,
    select_valid_rows,
)

STREAM_STAGE_SALES = f"WITH {staged('sales_deliveries')} SELECT {SALES_OUTPUT_COLUMNS}, month FROM staged"

STREAM_KPI_MONTHLY = f"""
WITH {LATEST_DELIVERIES}, {PLAN}, {kpis("winners", "planned")} SELECT {CELL}, {MEASURES} FROM kpis"""

STREAM_QUALITY_MONITOR = f"""
SELECT *, null_keys + profit_over_revenue > 0 AS would_block FROM (
    SELECT {to_utc("received_at")}::DATE AS received_date, data_source, count(*) AS records,
           count(*) - count(order_date) AS missing_date,
           count(*) FILTER (revenue < 0) AS negative_revenue,
           count(*) FILTER (order_count < 0) AS negative_orders,
           count(*) FILTER ({IS_VALID} AND region || department IS NULL) AS null_keys,
           count(*) FILTER ({IS_VALID} AND profit > revenue) AS profit_over_revenue
    FROM (SELECT DISTINCT * FROM sales_deliveries) GROUP BY ALL)"""

STREAM_GRAIN_CONFLICTS = f"""
SELECT {DAY_KEY}, count(*) AS versions, min(revenue)::DOUBLE AS min_revenue,
       max(revenue)::DOUBLE AS max_revenue, list(first_seen ORDER BY first_seen)[2] AS conflict_at
FROM (SELECT {SALES}, min(received_at) AS first_seen FROM {select_valid_rows("sales_deliveries")} GROUP BY ALL)
GROUP BY {DAY_KEY} HAVING count(*) > 1"""

STREAM_SILENT_REGIONS = f"""
WITH arrivals AS (
    SELECT DISTINCT {trim_spaces("region")} AS region, received_at
    FROM sales_deliveries WHERE region IS NOT NULL),
pauses AS (
    SELECT region, received_at AS silent_from, max(received_at) OVER () AS newest,
           lead(received_at) OVER (PARTITION BY region ORDER BY received_at) AS resumed_at
    FROM arrivals)
SELECT region, silent_from, resumed_at FROM pauses
WHERE {to_utc("coalesce(resumed_at, newest)")} > {to_utc("silent_from")} + INTERVAL 72 HOUR"""

STREAM_DENIED_REQUESTS = f"""
WITH {GRANTS},
judged AS (
    SELECT *, NOT EXISTS (
        FROM grants WHERE user_email = r.user_email AND region = coalesce(r.region, region))
        AS is_denied
    FROM (SELECT DISTINCT * FROM kpi_requests) r)
SELECT {to_utc("requested_at")}::DATE AS request_date, user_email, count(*) AS requests,
       count(*) FILTER (is_denied) AS denied,
       min(requested_at) FILTER (is_denied) AS first_denied_at
FROM judged GROUP BY 1, 2 HAVING bool_or(is_denied)"""
