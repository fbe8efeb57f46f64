"""Reference SQL (DuckDB) for the service-desk queries, over ``desk_tickets_raw``.

Written in the naive form on purpose: the backlog is an inequality join of
tickets and calendar days, and the SLA mart is a union of six slices.
"""

from silverline.plans.sqlparts import HOUR_US, clean_sql, pct_sql, strip_zone_ts, tenths_sql

AS_OF_NTZ = "TIMESTAMP '2025-01-01 00:00:00'"

_FIELDS = ["id", "subject", "description", "status", "priority", "source", "requester_id", "responder_id",
           "group_id", "department_id", "category", "sub_category", "item_category", "type", "created_at",
           "updated_at", "due_by", "fr_due_by", "is_escalated", "spam"]
_INTS = ["id", "status", "priority", "source", "requester_id", "responder_id", "group_id", "department_id"]
_BOOLS = ["is_escalated", "spam"]
_TIMES = ["created_at", "updated_at", "due_by", "fr_due_by"]


def _col(key: str) -> str:
    return "ticket_id" if key == "id" else key


def _int_ok(c: str) -> str:
    return f"(regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL)"


def _bool_ok(c: str) -> str:
    return f"(lower({c}) IN ('true', 'false'))"


def _bad(key: str) -> str:
    c = _col(key)
    ok = _int_ok(c) if key in _INTS else _bool_ok(c) if key in _BOOLS else f"({strip_zone_ts(c)} IS NOT NULL)"
    return f"({c} IS NOT NULL AND NOT coalesce({ok}, false))"


def _int(c: str, typ: str = "BIGINT") -> str:
    return f"CAST(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END AS {typ})"


def _bool(c: str) -> str:
    return f"CASE lower({c}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def _label(c: str, mapping: dict) -> str:
    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in mapping.items())
    return f"CASE {c} {whens} ELSE 'Unknown' END"


def bronze_sql(source: str) -> str:
    """Bronze ticket columns over raw rows from ``source``."""
    return "SELECT " + ", ".join(
        f"json_extract_string(_airbyte_data, '$.{k}') AS {_col(k)}" for k in _FIELDS
    ) + f", _airbyte_ab_id, _airbyte_emitted_at, _airbyte_data AS _raw_json FROM {source}"


BRONZE_TICKETS_SQL = bronze_sql("desk_tickets_raw")

_ANY_BAD = " OR ".join(_bad(k) for k in _INTS + _BOOLS + _TIMES)

def current_versions_sql(bronze: str) -> str:
    return f"""
SELECT *, ({_ANY_BAD}) AS is_bad FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id
                                 ORDER BY _airbyte_emitted_at DESC, _airbyte_ab_id DESC) AS rn
    FROM ({bronze}) b WHERE ticket_id IS NOT NULL
) WHERE rn = 1
"""


CURRENT_VERSIONS_SQL = current_versions_sql(BRONZE_TICKETS_SQL)


def silver_sql(bronze: str, loaded_at: str) -> str:
    """Silver tickets from the bronze rows of ``bronze``, stamped with ``loaded_at``."""
    return f"""
SELECT {_int('ticket_id')} AS ticket_id, {clean_sql('subject')} AS subject, description,
       {_int('status', 'INTEGER')} AS status_code,
       {_label(_int('status', 'INTEGER'), {2: 'Open', 3: 'Pending', 4: 'Resolved', 5: 'Closed'})} AS status_label,
       {_int('priority', 'INTEGER')} AS priority_code,
       {_label(_int('priority', 'INTEGER'), {1: 'Low', 2: 'Medium', 3: 'High', 4: 'Urgent'})} AS priority_label,
       {_int('source', 'INTEGER')} AS source_code,
       {_label(_int('source', 'INTEGER'), {1: 'Email', 2: 'Portal', 3: 'Phone', 7: 'Chat', 9: 'Feedback Widget', 10: 'Yammer'})} AS source_label,
       {clean_sql('type')} AS ticket_type, {clean_sql('category')} AS category,
       {clean_sql('sub_category')} AS sub_category, {clean_sql('item_category')} AS item_category,
       {_int('requester_id')} AS requester_id, {_int('responder_id')} AS responder_id,
       {_int('group_id')} AS group_id, {_int('department_id')} AS department_id,
       {_bool('is_escalated')} AS is_escalated, {_bool('spam')} AS is_spam,
       {strip_zone_ts('created_at')} AS created_at, {strip_zone_ts('updated_at')} AS updated_at,
       {strip_zone_ts('due_by')} AS due_by, {strip_zone_ts('fr_due_by')} AS first_response_due_by,
       _airbyte_emitted_at, {loaded_at} AS _silver_loaded_at
FROM ({current_versions_sql(bronze)}) c WHERE NOT is_bad
"""


SILVER_TICKETS_SQL = silver_sql(BRONZE_TICKETS_SQL, AS_OF_NTZ)

CUTOVER_NTZ = "TIMESTAMP '2024-07-01 00:00:00'"

SILVER_TICKETS_INCREMENTAL_SQL = f"""
WITH stored AS ({silver_sql(bronze_sql(f"(SELECT * FROM desk_tickets_raw WHERE _airbyte_emitted_at < {CUTOVER_NTZ})"),
                            CUTOVER_NTZ)}),
late AS (
    SELECT * FROM ({BRONZE_TICKETS_SQL}) b
    WHERE {strip_zone_ts('updated_at')} > (SELECT max(updated_at) FROM stored)
),
batch AS ({silver_sql("late", AS_OF_NTZ)})
SELECT * FROM batch
UNION ALL
SELECT * FROM stored WHERE ticket_id NOT IN (SELECT ticket_id FROM batch)
"""

QUARANTINE_TICKET_CASTS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"SELECT _airbyte_ab_id, ticket_id, '{k}' AS field, {_col(k)} AS bad_value, _airbyte_emitted_at "
    f"FROM ({BRONZE_TICKETS_SQL}) b WHERE {_bad(k)}"
    for k in _INTS + _BOOLS + _TIMES
) + ")"

TICKET_SUMMARY_SQL = f"""
SELECT ticket_id, subject, status_label, priority_label, source_label, ticket_type, category, sub_category,
       requester_id, responder_id, group_id, department_id, is_escalated, created_at,
       CAST(created_at AS DATE) AS created_date, updated_at, due_by, first_response_due_by,
       {tenths_sql(f"(epoch_us({AS_OF_NTZ}) - epoch_us(created_at))", str(HOUR_US))} AS hours_since_created,
       status_label IN ('Open', 'Pending') AS is_open,
       coalesce(due_by IS NOT NULL AND status_label IN ('Open', 'Pending') AND {AS_OF_NTZ} > due_by, false)
           AS is_resolution_sla_breached,
       coalesce(first_response_due_by IS NOT NULL AND {AS_OF_NTZ} > first_response_due_by, false)
           AS is_first_response_sla_breached,
       {AS_OF_NTZ} AS _gold_built_at
FROM ({SILVER_TICKETS_SQL}) s
"""


def _daily_sql(backlog: str) -> str:
    if backlog == "current":
        backlog_expr = "(SELECT count(*) FROM t WHERE t.c <= d.d AND t.status_label IN ('Open', 'Pending'))"
    else:
        backlog_expr = ("(SELECT count(*) FROM t WHERE t.c <= d.d) - (SELECT count(*) FROM t WHERE "
                        "t.status_label NOT IN ('Open', 'Pending') AND t.u IS NOT NULL AND greatest(t.c, t.u) <= d.d)")
    return f"""
WITH t AS (
    SELECT CAST(created_at AS DATE) AS c, CAST(updated_at AS DATE) AS u, status_label, priority_label,
           is_escalated, epoch_us(updated_at) - epoch_us(created_at) AS us
    FROM ({SILVER_TICKETS_SQL}) s
),
bounds AS (SELECT min(c) AS lo FROM t),
days AS (
    SELECT CAST(lo + CAST(i AS INTEGER) AS DATE) AS d FROM bounds, range(0, (DATE '2025-01-01' - lo) + 1) r(i)
    WHERE lo <= DATE '2025-01-01'
),
agg AS (
    SELECT d.d AS metric_date,
        (SELECT count(*) FROM t WHERE t.c = d.d) AS created,
        (SELECT count(*) FROM t WHERE t.u = d.d AND t.status_label = 'Resolved') AS resolved,
        (SELECT sum(us) FROM t WHERE t.u = d.d AND t.status_label = 'Resolved') AS res_us,
        (SELECT count(*) FROM t WHERE t.u = d.d AND t.status_label = 'Closed') AS closed,
        {backlog_expr} AS backlog,
        (SELECT count(*) FROM t WHERE t.c = d.d AND t.is_escalated) AS escalated,
        (SELECT count(*) FROM t WHERE t.c = d.d AND t.priority_label IN ('High', 'Urgent')) AS high_urgent,
        (SELECT count(*) FROM t WHERE t.c = d.d AND t.status_label IN ('Resolved', 'Closed') AND t.u = t.c) AS same_day
    FROM days d
)
SELECT metric_date, CAST(created AS BIGINT) AS tickets_created, CAST(resolved AS BIGINT) AS tickets_resolved,
       CAST(closed AS BIGINT) AS tickets_closed,
       CASE WHEN resolved > 0 THEN {tenths_sql('res_us', f'(resolved * {HOUR_US})')} END AS avg_hours_to_resolution,
       CAST(backlog AS BIGINT) AS open_ticket_backlog, CAST(escalated AS BIGINT) AS escalated_tickets_created,
       CAST(high_urgent AS BIGINT) AS high_urgent_tickets_created,
       {pct_sql('same_day', 'created')} AS pct_resolved_same_day, {AS_OF_NTZ} AS _gold_built_at
FROM agg
"""


DAILY_TICKET_METRICS_SQL = _daily_sql("current")
DAILY_TICKET_METRICS_HISTORICAL_SQL = _daily_sql("historical")


def _sla_slice(period: str, dims: list[str]) -> str:
    start = f"CAST(date_trunc('{period}', CAST(created_at AS DATE)) AS DATE)"
    g = "group_id" if "group_id" in dims else "CAST(NULL AS BIGINT)"
    c = "category" if "category" in dims else "CAST(NULL AS VARCHAR)"
    where = " AND ".join(["status_label IN ('Resolved', 'Closed')"] + [f"{x} IS NOT NULL" for x in dims])
    group = ", ".join(["1"] + dims)
    return f"""
SELECT {start} AS period_start, '{period}' AS period_type, {g} AS group_id, {c} AS category,
       count(*) AS total,
       count(*) FILTER (WHERE due_by IS NULL OR updated_at <= due_by) AS res_met,
       count(*) FILTER (WHERE first_response_due_by IS NULL OR {AS_OF_NTZ} <= first_response_due_by) AS fr_met
FROM silver WHERE {where} GROUP BY {group}"""


SLA_PERFORMANCE_SQL = f"""
WITH silver AS ({SILVER_TICKETS_SQL}),
slices AS ({" UNION ALL ".join(_sla_slice(p, d) for p in ("week", "month") for d in ([], ["group_id"], ["category"]))})
SELECT period_start, period_type, group_id, category, CAST(total AS BIGINT) AS total_tickets,
       CAST(res_met AS BIGINT) AS resolution_sla_met, CAST(total - res_met AS BIGINT) AS resolution_sla_breached,
       {pct_sql('res_met', 'total')} AS resolution_sla_pct,
       CAST(fr_met AS BIGINT) AS first_response_sla_met, CAST(total - fr_met AS BIGINT) AS first_response_sla_breached,
       {pct_sql('fr_met', 'total')} AS first_response_sla_pct, {AS_OF_NTZ} AS _gold_built_at
FROM slices
"""

UNMAPPED_CODES_SQL = f"""
WITH s AS ({SILVER_TICKETS_SQL})
SELECT 'status' AS field, status_code AS code, count(*) AS tickets FROM s WHERE status_label = 'Unknown' GROUP BY 2
UNION ALL SELECT 'priority', priority_code, count(*) FROM s WHERE priority_label = 'Unknown' GROUP BY 2
UNION ALL SELECT 'source', source_code, count(*) FROM s WHERE source_label = 'Unknown' GROUP BY 2
"""

TICKET_STATUS_ACCEPTED_VALUES_SQL = f"""
SELECT ticket_id, status_code, status_label FROM ({SILVER_TICKETS_SQL}) s
WHERE status_label NOT IN ('Open', 'Pending', 'Resolved', 'Closed')
"""

TICKET_STATUS_PRIORITY_DISTRIBUTION_SQL = f"""
SELECT status_label, priority_label, status_label IN ('Open', 'Pending') AS is_open, count(*) AS tickets,
       count(*) FILTER (WHERE is_spam) AS spam_tickets
FROM ({SILVER_TICKETS_SQL}) s GROUP BY 1, 2
"""

TICKET_VALUE_COUNTS_SQL = f"""
WITH s AS ({SILVER_TICKETS_SQL})
SELECT 'status_label' AS field, status_label AS value, count(*) AS tickets FROM s GROUP BY 2
UNION ALL SELECT 'priority_label', priority_label, count(*) FROM s GROUP BY 2
UNION ALL SELECT 'source_label', source_label, count(*) FROM s GROUP BY 2
UNION ALL SELECT 'ticket_type', ticket_type, count(*) FROM s GROUP BY 2
UNION ALL SELECT 'category', category, count(*) FROM s GROUP BY 2
"""

TICKET_TIME_RANGES_SQL = f"""
SELECT min(created_at) AS min_created_at, max(created_at) AS max_created_at, min(updated_at) AS min_updated_at,
       max(updated_at) AS max_updated_at, max(_airbyte_emitted_at) AS max_emitted_at,
       count(*) FILTER (WHERE created_at > {AS_OF_NTZ} OR updated_at > {AS_OF_NTZ}) AS future_rows
FROM ({SILVER_TICKETS_SQL}) s
"""

DUPLICATE_TICKET_KEYS_SQL = f"""
SELECT ticket_id, count(*) AS rows, count(DISTINCT _raw_json) AS distinct_payloads
FROM ({BRONZE_TICKETS_SQL}) b WHERE ticket_id IS NOT NULL
GROUP BY ticket_id HAVING count(*) > 1
ORDER BY rows DESC, TRY_CAST(ticket_id AS DECIMAL(38, 0)), ticket_id LIMIT 20
"""

TICKET_JSON_KEYS_SQL = """
SELECT k AS json_key, count(*) AS payloads, min(_airbyte_emitted_at) AS first_emitted_at
FROM (SELECT unnest(json_keys(_airbyte_data)) AS k, _airbyte_emitted_at FROM desk_tickets_raw)
GROUP BY k ORDER BY k LIMIT 50
"""

DAILY_CALENDAR_GAPS_SQL = f"""
WITH d AS ({DAILY_TICKET_METRICS_SQL})
SELECT min(metric_date) AS first_date, max(metric_date) AS last_date,
       CAST(coalesce(max(metric_date) - min(metric_date) + 1, 0) AS BIGINT) AS expected_days,
       count(DISTINCT metric_date) AS actual_days,
       CAST(coalesce(max(metric_date) - min(metric_date) + 1, 0) - count(DISTINCT metric_date) AS BIGINT) AS missing_days,
       coalesce(max(metric_date) - min(metric_date) + 1, 0) - count(DISTINCT metric_date) = 0 AS passed
FROM d
"""

YESTERDAY_METRICS_SQL = f"""
SELECT metric_date, tickets_created, tickets_resolved, tickets_closed, avg_hours_to_resolution,
       open_ticket_backlog, pct_resolved_same_day
FROM ({DAILY_TICKET_METRICS_SQL}) d WHERE metric_date = DATE '2024-12-31'
"""


_SILVER_COLUMNS = ["ticket_id", "subject", "description", "status_code", "status_label", "priority_code",
                   "priority_label", "source_code", "source_label", "ticket_type", "category", "sub_category",
                   "item_category", "requester_id", "responder_id", "group_id", "department_id", "is_escalated",
                   "is_spam", "created_at", "updated_at", "due_by", "first_response_due_by",
                   "_airbyte_emitted_at", "_silver_loaded_at"]

PROFILE_TICKET_NULLS_SQL = f"""
WITH s AS ({SILVER_TICKETS_SQL}),
c AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) AS total_rows, count({c}) AS non_null FROM s"
                          for c in _SILVER_COLUMNS)})
SELECT column_name, total_rows, non_null, {pct_sql('total_rows - non_null', 'total_rows')} AS null_pct FROM c
"""


def _backlog_by_group_sql(backlog: str) -> str:
    if backlog == "current":
        expr = ("(SELECT count(*) FROM t WHERE t.group_id = d.group_id AND t.c <= d.d "
                "AND t.status_label IN ('Open', 'Pending'))")
    else:
        expr = ("(SELECT count(*) FROM t WHERE t.group_id = d.group_id AND t.c <= d.d) - "
                "(SELECT count(*) FROM t WHERE t.group_id = d.group_id AND t.status_label NOT IN ('Open', 'Pending') "
                "AND t.u IS NOT NULL AND greatest(t.c, t.u) <= d.d)")
    return f"""
WITH t AS (SELECT group_id, CAST(created_at AS DATE) AS c, CAST(updated_at AS DATE) AS u, status_label
           FROM ({SILVER_TICKETS_SQL}) s WHERE group_id IS NOT NULL),
g AS (SELECT group_id, min(c) AS lo FROM t GROUP BY group_id),
days AS (SELECT group_id, CAST(lo + CAST(i AS INTEGER) AS DATE) AS d
         FROM g, range(0, CAST((DATE '2025-01-01' - lo) + 1 AS BIGINT)) r(i) WHERE lo <= DATE '2025-01-01')
SELECT d.d AS metric_date, d.group_id,
       (SELECT count(*) FROM t WHERE t.group_id = d.group_id AND t.c = d.d) AS tickets_created,
       {expr} AS open_ticket_backlog
FROM days d
"""


OPEN_BACKLOG_BY_GROUP_SQL = _backlog_by_group_sql("current")
OPEN_BACKLOG_BY_GROUP_HISTORICAL_SQL = _backlog_by_group_sql("historical")
