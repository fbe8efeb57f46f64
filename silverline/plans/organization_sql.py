"""Reference SQL (DuckDB) for reporting lines, merged staff and support demand."""

from silverline.plans.crm_sql import DESK_PEOPLE_XREF_SQL
from silverline.plans.sqlparts import clean_sql
from silverline.plans.staff_sql import STAFF_GOLDEN_RECORD_INCREMENTAL_SQL, STAFF_GOLDEN_RECORD_SQL
from silverline.plans.tickets_sql import SILVER_TICKETS_SQL

ORG_CHART_SQL = f"""
WITH RECURSIVE staff AS MATERIALIZED ({STAFF_GOLDEN_RECORD_SQL}),
people AS (SELECT s.ms_graph_id AS id, m.ms_graph_id AS boss FROM staff s LEFT JOIN staff m ON s.manager_staff_id = m.staff_id),
above AS (SELECT id, boss AS upper FROM people WHERE boss IS NOT NULL
          UNION SELECT a.id, p.boss FROM above a JOIN people p ON p.id = a.upper WHERE p.boss IS NOT NULL),
loops AS (SELECT id FROM above WHERE id = upper),
caught AS (SELECT id FROM loops UNION SELECT id FROM above WHERE upper IN (SELECT id FROM loops))
SELECT id AS ms_graph_id, boss AS manager_ms_graph_id,
       CASE WHEN id NOT IN (SELECT id FROM caught) THEN CAST((SELECT count(*) FROM above a WHERE a.id = p.id) AS INTEGER) END AS level,
       CASE WHEN id IN (SELECT id FROM caught) THEN NULL WHEN boss IS NULL THEN id ELSE
            (SELECT min(a.upper) FROM above a JOIN people t ON t.id = a.upper WHERE a.id = p.id AND t.boss IS NULL) END AS top_ms_graph_id,
       (SELECT count(*) FROM people r WHERE r.boss = p.id AND r.id <> p.id) AS direct_reports,
       (SELECT count(*) FROM above a WHERE a.upper = p.id AND a.id <> p.id) AS all_reports,
       id IN (SELECT id FROM loops) AS in_loop
FROM people p
"""

MERGE_DUPLICATE_STAFF_SQL = f"""
WITH staff AS MATERIALIZED ({STAFF_GOLDEN_RECORD_INCREMENTAL_SQL}),
ranked AS (
    SELECT *, first_value(ms_graph_id) OVER (PARTITION BY coalesce(email, 'none:' || ms_graph_id)
                                             ORDER BY _source_updated_at DESC, ms_graph_id DESC) AS kept
    FROM staff)
SELECT s.ms_graph_id, s.email, s.display_name, s.job_title, s.department, s.is_active, m.kept AS manager_ms_graph_id,
       coalesce((SELECT list_sort(list(r.ms_graph_id)) FROM ranked r WHERE r.kept = s.ms_graph_id AND r.ms_graph_id <> r.kept),
                []) AS retired_ms_graph_ids
FROM ranked s LEFT JOIN ranked m ON s.manager_staff_id = m.staff_id WHERE s.ms_graph_id = s.kept
"""

DEPARTMENT_SUPPORT_DEMAND_SQL = f"""
WITH staff AS MATERIALIZED ({STAFF_GOLDEN_RECORD_SQL}), silver AS MATERIALIZED ({SILVER_TICKETS_SQL}), x AS ({DESK_PEOPLE_XREF_SQL}),
states AS MATERIALIZED (
    SELECT trim(id) AS k, _airbyte_extracted_at AS seen, {clean_sql('department')} AS department FROM dir_users_raw
    WHERE id IS NOT NULL AND userPrincipalName IS NOT NULL AND userPrincipalName NOT LIKE '%#EXT#%'
      AND (userType IS NULL OR userType <> 'Guest')
    QUALIFY row_number() OVER (PARTITION BY trim(id), _airbyte_extracted_at ORDER BY _airbyte_raw_id DESC) = 1),
matched AS (
    SELECT t.ticket_id, t.created_at, x.ms_graph_id, st.department
    FROM silver t LEFT JOIN x ON CAST(t.requester_id AS VARCHAR) = x.source_user_id LEFT JOIN states st ON st.k = x.ms_graph_id
    WHERE t.created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.ticket_id ORDER BY st.seen <= timezone('UTC', t.created_at) DESC,
        CASE WHEN st.seen <= timezone('UTC', t.created_at) THEN -epoch_us(st.seen) ELSE epoch_us(st.seen) END) = 1)
SELECT CAST(date_trunc('month', m.created_at) AS DATE) AS month_start, m.department, count(*) AS tickets,
       count(*) FILTER (WHERE m.ms_graph_id IS NOT NULL AND m.department IS DISTINCT FROM s.department) AS moved_tickets
FROM matched m LEFT JOIN staff s ON s.ms_graph_id = m.ms_graph_id GROUP BY 1, 2
"""

TICKET_FEATURES_SQL = f"""
WITH silver AS MATERIALIZED ({SILVER_TICKETS_SQL}),
t AS MATERIALIZED (
    SELECT ticket_id, requester_id, group_id, created_at AS c, status_label IN ('Open', 'Pending') AS is_open,
           CASE WHEN status_label IN ('Resolved', 'Closed') THEN updated_at END AS f
    FROM silver WHERE created_at IS NOT NULL),
of_requester AS (
    SELECT t.ticket_id, count(o.ticket_id) AS n, count(o.ticket_id) FILTER (WHERE o.c >= t.c - INTERVAL 720 HOUR) AS recent
    FROM t LEFT JOIN t o ON o.requester_id = t.requester_id AND o.c < t.c GROUP BY t.ticket_id),
of_group AS (
    SELECT t.ticket_id, count(*) FILTER (WHERE o.c < t.c AND (o.is_open OR o.f >= t.c)) AS n,
           avg((epoch_us(o.f) - epoch_us(o.c)) / 3.6e9) FILTER (WHERE o.f < t.c AND o.f >= t.c - INTERVAL 720 HOUR) AS hours
    FROM t JOIN t o ON o.group_id = t.group_id GROUP BY t.ticket_id)
SELECT t.ticket_id, t.c AS created_at, CASE WHEN t.requester_id IS NOT NULL THEN r.n END AS requester_tickets,
       CASE WHEN t.requester_id IS NOT NULL THEN r.recent END AS requester_tickets_30d, g.n AS group_open_tickets,
       g.hours AS group_mean_hours_30d, (epoch_us(t.f) - epoch_us(t.c)) / 3.6e9 AS hours_to_resolution
FROM t LEFT JOIN of_requester r ON r.ticket_id = t.ticket_id LEFT JOIN of_group g ON g.ticket_id = t.ticket_id
"""
