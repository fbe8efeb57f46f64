"""Reference SQL (DuckDB) for dashboards, spot checks and composite checks."""

from silverline.plans.sqlparts import HOUR_US, pct_sql, strip_zone_ts, tenths_sql
from silverline.plans.staff_sql import STAFF_GOLDEN_RECORD_SQL, STAFF_SOURCE_XREF_SQL
from silverline.plans.crm_sql import CRM_OWNER_XREF_SQL, DESK_PEOPLE_XREF_SQL
from silverline.plans.tickets_sql import (
    BRONZE_TICKETS_SQL,
    CURRENT_VERSIONS_SQL,
    DAILY_TICKET_METRICS_SQL,
    SILVER_TICKETS_SQL,
    SLA_PERFORMANCE_SQL,
    TICKET_SUMMARY_SQL,
)

AS_OF_NTZ = "TIMESTAMP '2025-01-01 00:00:00'"

OPEN_BY_PRIORITY_SQL = f"""
SELECT priority_label, count(*) AS open_tickets, count(*) FILTER (WHERE is_resolution_sla_breached) AS breached
FROM ({TICKET_SUMMARY_SQL}) s WHERE is_open GROUP BY 1 ORDER BY open_tickets DESC, priority_label
"""

VOLUME_TREND_WEEKLY_SQL = f"""
SELECT CAST(date_trunc('week', metric_date) AS DATE) AS week_start, CAST(sum(tickets_created) AS BIGINT) AS created,
       CAST(sum(tickets_resolved) AS BIGINT) AS resolved, CAST(sum(tickets_closed) AS BIGINT) AS closed
FROM ({DAILY_TICKET_METRICS_SQL}) d GROUP BY 1 ORDER BY 1 DESC LIMIT 12
"""

VOLUME_TREND_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', metric_date) AS DATE) AS month_start, CAST(sum(tickets_created) AS BIGINT) AS created,
       CAST(sum(tickets_resolved) AS BIGINT) AS resolved, CAST(sum(tickets_closed) AS BIGINT) AS closed,
       {tenths_sql('sum(open_ticket_backlog)', 'count(*)')} AS avg_open_backlog
FROM ({DAILY_TICKET_METRICS_SQL}) d GROUP BY 1
"""

SLA_TREND_SQL = f"""
WITH o AS (SELECT * FROM ({SLA_PERFORMANCE_SQL}) s WHERE group_id IS NULL AND category IS NULL)
SELECT period_type, period_start, total_tickets, resolution_sla_pct, first_response_sla_pct FROM (
    SELECT * FROM o WHERE period_type = 'month' ORDER BY period_start DESC LIMIT 12)
UNION ALL
SELECT period_type, period_start, total_tickets, resolution_sla_pct, first_response_sla_pct FROM (
    SELECT * FROM o WHERE period_type = 'week' ORDER BY period_start DESC LIMIT 10)
"""

BREACHED_TICKETS_SQL = f"""
SELECT ticket_id, subject, status_label, priority_label, due_by, hours_since_created
FROM ({TICKET_SUMMARY_SQL}) s WHERE is_resolution_sla_breached ORDER BY ticket_id LIMIT 10
"""

KPI_CARDS_SQL = f"""
WITH silver AS ({SILVER_TICKETS_SQL}), summary AS ({TICKET_SUMMARY_SQL}), sla AS ({SLA_PERFORMANCE_SQL}),
res AS (SELECT count(*) AS n, sum(epoch_us(updated_at) - epoch_us(created_at)) AS us FROM silver
        WHERE status_label = 'Resolved'),
latest AS (SELECT resolution_sla_met, total_tickets FROM sla
           WHERE period_type = 'month' AND group_id IS NULL AND category IS NULL
           ORDER BY period_start DESC LIMIT 1)
SELECT (SELECT count(*) FROM summary WHERE is_open) AS open_tickets,
       (SELECT CASE WHEN n > 0 THEN {tenths_sql('us', f'(n * {HOUR_US})')} END FROM res) AS mean_resolution_hours,
       (SELECT {pct_sql('resolution_sla_met', 'total_tickets')} FROM latest) AS resolution_sla_pct_latest_month,
       (SELECT count(*) FROM silver WHERE CAST(created_at AS DATE) = DATE '2024-12-31') AS created_last_day
"""

OPEN_BREAKDOWN_SQL = f"""
WITH o AS (SELECT * FROM ({TICKET_SUMMARY_SQL}) s WHERE is_open)
SELECT 'category' AS dimension, priority_label, category, CAST(NULL AS BIGINT) AS group_id, count(*) AS open_tickets
FROM o GROUP BY 2, 3
UNION ALL
SELECT 'group', priority_label, CAST(NULL AS VARCHAR), group_id, count(*) FROM o GROUP BY 2, 4
"""

TOP_CATEGORIES_SQL = f"""
SELECT category, count(*) AS tickets, count(*) FILTER (WHERE is_open) AS open_tickets
FROM ({TICKET_SUMMARY_SQL}) s WHERE category IS NOT NULL GROUP BY 1 ORDER BY tickets DESC, category LIMIT 10
"""

TOP_GROUPS_SQL = f"""
SELECT group_id, count(*) AS tickets, count(*) FILTER (WHERE is_open) AS open_tickets
FROM ({TICKET_SUMMARY_SQL}) s WHERE group_id IS NOT NULL GROUP BY 1 ORDER BY tickets DESC, group_id LIMIT 10
"""

AGENT_WORKLOAD_SQL = f"""
WITH s AS ({TICKET_SUMMARY_SQL})
SELECT 'agent' AS dimension, responder_id AS member_id, count(*) AS assigned,
       count(*) FILTER (WHERE is_open) AS backlog, count(*) FILTER (WHERE is_resolution_sla_breached) AS breached
FROM s WHERE responder_id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'group', group_id, count(*), count(*) FILTER (WHERE is_open), count(*) FILTER (WHERE is_resolution_sla_breached)
FROM s WHERE group_id IS NOT NULL GROUP BY 2
"""

WORST_SLA_GROUPS_SQL = f"""
SELECT group_id, CAST(sum(total_tickets) AS BIGINT) AS total_tickets,
       CAST(sum(resolution_sla_met) AS BIGINT) AS resolution_sla_met,
       {pct_sql('sum(resolution_sla_met)', 'sum(total_tickets)')} AS resolution_sla_pct
FROM ({SLA_PERFORMANCE_SQL}) s WHERE period_type = 'month' AND group_id IS NOT NULL AND category IS NULL
GROUP BY 1 ORDER BY resolution_sla_pct, group_id LIMIT 10
"""

TICKET_LOOKUP_SQL = f"""
WITH b AS ({BRONZE_TICKETS_SQL}), silver AS ({SILVER_TICKETS_SQL}),
top AS (
    SELECT b.ticket_id FROM b WHERE CAST(b.ticket_id AS BIGINT) IN (SELECT ticket_id FROM silver)
    GROUP BY b.ticket_id ORDER BY count(*) DESC, CAST(b.ticket_id AS BIGINT) LIMIT 1
)
SELECT _airbyte_ab_id, _airbyte_emitted_at, status, updated_at FROM b WHERE ticket_id IN (SELECT ticket_id FROM top)
"""

GOLD_EXPRESSION_CHECKS_SQL = f"""
WITH d AS ({DAILY_TICKET_METRICS_SQL}), s AS ({SLA_PERFORMANCE_SQL}), m AS ({TICKET_SUMMARY_SQL}),
c AS (
    SELECT 'daily_counts_non_negative' AS check_name, (SELECT count(*) FROM d WHERE tickets_created < 0
        OR tickets_resolved < 0 OR tickets_closed < 0 OR open_ticket_backlog < 0 OR escalated_tickets_created < 0
        OR high_urgent_tickets_created < 0) AS failures
    UNION ALL SELECT 'daily_pct_in_range', (SELECT count(*) FROM d WHERE pct_resolved_same_day < 0
        OR pct_resolved_same_day > 100)
    UNION ALL SELECT 'sla_pct_in_range', (SELECT count(*) FROM s WHERE resolution_sla_pct NOT BETWEEN 0 AND 100
        OR first_response_sla_pct NOT BETWEEN 0 AND 100)
    UNION ALL SELECT 'summary_open_matches_status', (SELECT count(*) FROM m
        WHERE is_open <> (status_label IN ('Open', 'Pending')))
)
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM c
"""

TICKET_FRESHNESS_SQL = f"""
SELECT newest, age_hours,
       CASE WHEN newest IS NULL OR age_hours > 72 THEN 'error' WHEN age_hours > 36 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT max(_airbyte_emitted_at) AS newest,
             {tenths_sql(f"(epoch_us({AS_OF_NTZ}) - epoch_us(max(_airbyte_emitted_at)))", str(HOUR_US))} AS age_hours
      FROM ({SILVER_TICKETS_SQL}) s)
"""

SLA_GRAIN_UNIQUE_SQL = f"""
SELECT period_start, period_type, group_id, category, count(*) AS rows FROM ({SLA_PERFORMANCE_SQL}) s
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

STAFF_NOT_NULL_SQL = f"""
WITH s AS ({STAFF_GOLDEN_RECORD_SQL}), x AS ({STAFF_SOURCE_XREF_SQL})
SELECT 'staff.staff_id' AS check_name, count(*) FILTER (WHERE staff_id IS NULL) AS failures FROM s
UNION ALL SELECT 'staff.ms_graph_id', count(*) FILTER (WHERE ms_graph_id IS NULL) FROM s
UNION ALL SELECT 'staff.email', count(*) FILTER (WHERE email IS NULL) FROM s
UNION ALL SELECT 'staff.is_active', count(*) FILTER (WHERE is_active IS NULL) FROM s
UNION ALL SELECT 'staff._loaded_at', count(*) FILTER (WHERE _loaded_at IS NULL) FROM s
UNION ALL SELECT 'xref.surrogate_key', count(*) FILTER (WHERE surrogate_key IS NULL) FROM x
UNION ALL SELECT 'xref.staff_id', count(*) FILTER (WHERE staff_id IS NULL) FROM x
UNION ALL SELECT 'xref.source_system', count(*) FILTER (WHERE source_system IS NULL) FROM x
UNION ALL SELECT 'xref.source_user_id', count(*) FILTER (WHERE source_user_id IS NULL) FROM x
"""

STAFF_XREF_ALL_SYSTEMS_SQL = f"""
SELECT surrogate_key, staff_id, source_user_id AS ms_graph_id, source_system, source_user_id
FROM ({STAFF_SOURCE_XREF_SQL}) d
UNION ALL SELECT surrogate_key, staff_id, ms_graph_id, source_system, source_user_id FROM ({CRM_OWNER_XREF_SQL}) c
UNION ALL SELECT surrogate_key, staff_id, ms_graph_id, source_system, source_user_id FROM ({DESK_PEOPLE_XREF_SQL}) p
"""

XREF_SYSTEM_NAMES_SQL = f"""
SELECT source_system, count(*) AS rows, coalesce(regexp_full_match(source_system, '[a-z][a-z0-9_]*'), false) AS valid
FROM ({STAFF_XREF_ALL_SYSTEMS_SQL}) x GROUP BY 1
"""

LAYER_RECONCILIATION_SQL = f"""
WITH b AS ({BRONZE_TICKETS_SQL}), c AS ({CURRENT_VERSIONS_SQL}), s AS ({SILVER_TICKETS_SQL}),
m AS ({TICKET_SUMMARY_SQL}), d AS ({DAILY_TICKET_METRICS_SQL}), st AS ({STAFF_GOLDEN_RECORD_SQL}),
x AS ({STAFF_SOURCE_XREF_SQL}),
n AS (
    SELECT (SELECT count(DISTINCT ticket_id) FROM b) AS bronze_ticket_keys,
           (SELECT count(*) FROM c WHERE is_bad) AS quarantined_tickets,
           (SELECT count(*) FROM s) AS silver_tickets, (SELECT count(*) FROM m) AS summary_rows,
           (SELECT CAST(coalesce(sum(tickets_created), 0) AS BIGINT) FROM d) AS daily_created_sum,
           (SELECT count(*) FROM dir_users_raw) AS raw_users,
           (SELECT count(DISTINCT trim(id)) FROM dir_users_raw) AS distinct_user_ids,
           (SELECT count(*) FROM st) AS staff_rows, (SELECT count(*) FROM x) AS xref_rows
)
SELECT *, silver_tickets + quarantined_tickets = bronze_ticket_keys AND summary_rows = silver_tickets
          AND daily_created_sum = silver_tickets AND xref_rows = staff_rows AS balanced
FROM n
"""

RUN_CHECKS_SQL = f"""
WITH s AS ({SILVER_TICKETS_SQL}), f AS ({TICKET_FRESHNESS_SQL}),
c AS (
    SELECT 'not_null_ticket_id' AS check_name, 'error' AS severity,
           (SELECT count(*) FROM s WHERE ticket_id IS NULL) AS failures
    UNION ALL SELECT 'unique_ticket_id', 'error', (SELECT coalesce(sum(n), 0) FROM (
        SELECT count(*) AS n FROM s WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) > 1))
    UNION ALL SELECT 'accepted_status_label', 'warn', (SELECT count(*) FROM s
        WHERE status_label NOT IN ('Open', 'Pending', 'Resolved', 'Closed'))
    UNION ALL SELECT 'not_null_created_at', 'error', (SELECT count(*) FROM s WHERE created_at IS NULL)
    UNION ALL SELECT 'freshness', CASE WHEN (SELECT status FROM f) = 'error' THEN 'error' ELSE 'warn' END,
        CASE WHEN (SELECT status FROM f) = 'pass' THEN 0 ELSE 1 END
),
g AS (SELECT check_name, severity, CAST(failures AS BIGINT) AS failures,
             CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS verdict FROM c)
SELECT *, NOT bool_or(verdict = 'error') OVER () AS run_ok FROM g
"""


MEAN_TIME_TO_FIRST_RESPONSE_SQL = f"""
WITH cur AS (SELECT TRY_CAST(ticket_id AS BIGINT) AS ticket_id, {strip_zone_ts('created_at')} AS created
             FROM ({CURRENT_VERSIONS_SQL}) c WHERE NOT is_bad),
stats AS (SELECT TRY_CAST(_airbyte_data->>'ticket_id' AS BIGINT) AS ticket_id, _airbyte_data->>'first_responded_at' AS answered
          FROM desk_ticket_stats_raw),
fr AS (SELECT ticket_id, min({strip_zone_ts('answered')}) AS first_at FROM stats GROUP BY ticket_id),
t AS (SELECT CAST(cur.created AS DATE) AS d, epoch_us(fr.first_at) - epoch_us(cur.created) AS us,
             fr.first_at IS NOT NULL AS responded
      FROM cur LEFT JOIN fr ON cur.ticket_id = fr.ticket_id),
g AS (SELECT 'day' AS scope, d AS created_date, count(*) AS tickets, count(*) FILTER (WHERE responded) AS responded,
             sum(us) AS us FROM t GROUP BY d
      UNION ALL
      SELECT 'overall', NULL, count(*), count(*) FILTER (WHERE responded), sum(us) FROM t)
SELECT scope, created_date, CAST(tickets AS BIGINT) AS tickets, CAST(responded AS BIGINT) AS responded,
       CASE WHEN responded > 0 THEN {tenths_sql('us', f'(responded * {HOUR_US})')} END AS mean_hours_to_first_response
FROM g
"""
