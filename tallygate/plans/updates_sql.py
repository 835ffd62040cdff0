"""DuckDB reference queries for the merge jobs."""

from tallygate.plans.shared_sql import (
    CELL,
    GRANTS,
    MEASURES,
    MERGED,
    SALES_OUTPUT_COLUMNS,
    PLAN,
    SUMS,
    cast_to_doubles,
    kpis,
    null_safe_equals,
)

MERGE_SALES_DELIVERIES = (
    f"WITH {MERGED} SELECT {SALES_OUTPUT_COLUMNS}, status, record_id FROM merged"
)

REVISED = f"""{PLAN},
newest AS (
    SELECT DISTINCT ON ({CELL}) * FROM target_revisions
    WHERE month || region || department IS NOT NULL ORDER BY revised_at DESC, revision_id DESC),
revised AS (FROM newest UNION ALL BY NAME FROM planned ANTI JOIN newest USING ({CELL}))"""

MERGE_TARGET_REVISIONS = f"""
WITH {REVISED} SELECT {CELL}, {cast_to_doubles("revenue_target")}, revision_id FROM revised"""

MERGE_ACCESS_CHANGES = f"""
WITH {GRANTS},
decisions AS (
    SELECT DISTINCT ON (user_email, region) * FROM access_changes
    WHERE user_email || region IS NOT NULL ORDER BY changed_at DESC, change_id DESC)
SELECT user_email, region, change_id FROM grants FULL JOIN decisions USING (user_email, region)
WHERE is_granted IS NOT FALSE"""

REFRESH_INCREMENTAL = (
    f"WITH {MERGED}, {kpis('merged')} SELECT {CELL}, {MEASURES} FROM kpis"
)

KPI_RESTATEMENT_DIFF = f"""
WITH {MERGED},
old_cells AS (SELECT {CELL}, {SUMS} FROM staged GROUP BY ALL),
new_cells AS (SELECT {CELL}, {SUMS} FROM merged GROUP BY ALL)
SELECT n.month, n.region, n.department, if(o.month IS NULL, 'added', 'restated') AS change,
       o.revenue::DOUBLE AS old_revenue, n.revenue::DOUBLE AS new_revenue,
       o.profit::DOUBLE AS old_profit, n.profit::DOUBLE AS new_profit,
       o.order_count::BIGINT AS old_order_count, n.order_count::BIGINT AS new_order_count
FROM new_cells n LEFT JOIN old_cells o ON {null_safe_equals("n", "o", CELL)}
WHERE n.month IN (SELECT month FROM staged)
  AND NOT ({null_safe_equals("n", "o", "revenue, profit, order_count")})"""
