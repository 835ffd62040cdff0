"""DuckDB reference queries for the row-level security jobs."""

from tallygate.plans.reporting_sql import LABELS, TOTALS
from tallygate.plans.shared_sql import CELL, CELLS, GRANTS, KPIS, MEASURES, STAGED, SUMS

RLS_USER_KPIS = f"""
WITH {KPIS}, {GRANTS}
SELECT user_email,
       row_number() OVER (PARTITION BY user_email ORDER BY {CELL} NULLS LAST) AS position,
       {CELL}, {MEASURES}
FROM grants JOIN kpis USING (region)
WHERE user_email IN (
    'online.lead@corp.example', 'finance.chief@corp.example', 'visitor@corp.example')"""

RLS_MEASURES = f"""
WITH {STAGED}, {GRANTS},
users AS (SELECT user_email, count(*) AS regions FROM grants GROUP BY ALL),
sold AS (SELECT user_email, {SUMS} FROM grants JOIN staged USING (region) GROUP BY ALL),
planned AS (
    SELECT user_email, sum(revenue_target) AS revenue_target
    FROM grants JOIN kpi_targets USING (region) GROUP BY ALL)
SELECT user_email, regions, {MEASURES}
FROM users LEFT JOIN sold USING (user_email) LEFT JOIN planned USING (user_email)"""

RLS_DASHBOARD = f"""
WITH {KPIS}, {GRANTS}, seen AS (FROM grants JOIN kpis USING (region)),
sections AS (
    SELECT user_email, 'total' AS section, NULL AS item, {TOTALS} FROM seen GROUP BY user_email
    UNION ALL SELECT user_email, 'month', month, {TOTALS} FROM seen GROUP BY user_email, month
    UNION ALL SELECT user_email, 'region', region, {TOTALS} FROM seen GROUP BY user_email, region)
SELECT user_email, section, item, {LABELS}, if(revenue >= revenue_target, 'good', 'bad') AS tone
FROM sections"""

RLS_ENTITLEMENT_TABLE = f"""
WITH {KPIS}, {GRANTS} SELECT user_email, {CELL}, {MEASURES} FROM grants JOIN kpis USING (region)"""

RLS_REQUEST_BATCH = f"""
WITH {CELLS}, {GRANTS},
held AS (
    SELECT r.request_id, r.month, g.region
    FROM (SELECT DISTINCT * FROM kpi_requests) r
    LEFT JOIN grants g ON g.user_email = r.user_email AND g.region = coalesce(r.region, g.region))
SELECT request_id, count(h.region) > 0 AS allowed, count(c.month) AS visible_rows,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue,
       coalesce(sum(order_count), 0)::BIGINT AS order_count
FROM held h LEFT JOIN cells c ON c.region = h.region AND c.month = coalesce(h.month, c.month)
GROUP BY request_id"""

RLS_ACCESS_AUDIT = f"""
WITH {STAGED}, {GRANTS},
pairs AS (SELECT user_email, region, count(*) AS row_count FROM user_region GROUP BY ALL),
complete AS (FROM pairs WHERE user_email || region IS NOT NULL)
SELECT 'incomplete grant' AS finding, * FROM pairs WHERE user_email || region IS NULL
UNION ALL SELECT 'repeated grant', * FROM complete WHERE row_count > 1
UNION ALL SELECT 'unknown region', * FROM complete ANTI JOIN staged USING (region)
UNION ALL SELECT 'region without viewer', NULL, region, count(*)
FROM staged ANTI JOIN grants USING (region) GROUP BY region"""

RLS_ACCESS_AS_OF = """
SELECT request_id,
       coalesce(c.is_granted, EXISTS (
           FROM user_region WHERE user_email = r.user_email AND region = r.region)) AS allowed,
       c.change_id
FROM kpi_requests r LEFT JOIN access_changes c
  ON c.user_email = r.user_email AND c.region = r.region AND c.changed_at <= r.requested_at
WHERE r.region IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, change_id DESC) = 1"""
