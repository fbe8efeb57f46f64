"""Reference SQL (DuckDB) for landing API pages from ``api_page_log``."""

_OK = "(coalesce(json_valid(body), false) AND ltrim(body) LIKE '{%')"


def _chosen(stream_filter: str) -> str:
    return f"""
SELECT * FROM (
    SELECT *, {_OK} AS ok,
           row_number() OVER (PARTITION BY sync_id, page_no ORDER BY {_OK} DESC, fetched_at DESC, body DESC) AS rn
    FROM api_page_log WHERE {stream_filter}
) WHERE rn = 1 AND ok
"""


LAND_DIRECTORY_USERS_SQL = f"""
WITH chosen AS ({_chosen("stream = 'users'")}),
complete AS (
    SELECT sync_id FROM chosen GROUP BY sync_id
    HAVING bool_or(json_extract_string(body, '$."@odata.nextLink"') IS NULL)
),
recs AS (
    SELECT sync_id, page_no, fetched_at, unnest(from_json(json_extract(body, '$.value'), '["JSON"]')) AS r
    FROM chosen WHERE sync_id IN (SELECT sync_id FROM complete)
)
SELECT sync_id, page_no, json_extract_string(r, '$.id') AS user_id,
       json_extract_string(r, '$.userPrincipalName') AS user_principal_name, json_extract_string(r, '$.mail') AS mail,
       json_extract_string(r, '$.userType') AS user_type, json_extract_string(r, '$.accountEnabled') AS account_enabled,
       json_extract_string(r, '$.department') AS department, fetched_at AS extracted_at
FROM recs WHERE json_extract_string(r, '$.userType') = 'Member'
"""

LAND_DIRECTORY_GROUPS_SQL = f"""
WITH chosen AS ({_chosen("stream = 'groups'")}),
recs AS (SELECT sync_id, page_no, unnest(from_json(json_extract(body, '$.value'), '["JSON"]')) AS r FROM chosen),
typed AS (
    SELECT sync_id, page_no, json_extract_string(r, '$.id') AS group_id,
           json_extract_string(r, '$.displayName') AS display_name,
           json_extract_string(r, '$.description') AS description,
           from_json(json_extract(r, '$.groupTypes'), '["VARCHAR"]') AS group_types,
           CASE lower(json_extract_string(r, '$.mailEnabled')) WHEN 'true' THEN true WHEN 'false' THEN false END
               AS mail_enabled,
           CASE lower(json_extract_string(r, '$.securityEnabled')) WHEN 'true' THEN true WHEN 'false' THEN false END
               AS security_enabled
    FROM recs
)
SELECT *, CASE WHEN group_types IS NULL THEN NULL ELSE list_contains(group_types, 'Unified') END AS is_unified
FROM typed
"""

AUDIT_SYNC_PAGES_SQL = f"""
WITH p AS (SELECT *, {_OK} AS ok FROM api_page_log),
landed AS (
    SELECT sync_id, max(stream) AS stream, count(DISTINCT page_no) AS pages, count(*) AS landed_rows,
           count(DISTINCT page_no) - count(DISTINCT CASE WHEN ok THEN page_no END) AS bad_pages, max(page_no) AS max_page,
           count(DISTINCT CASE WHEN page_no >= 1 THEN page_no END) AS present, min(fetched_at) AS first_fetched_at
    FROM p GROUP BY sync_id
),
chosen AS ({_chosen("true")}),
good AS (
    SELECT sync_id,
           sum(coalesce(json_array_length(body, '$.value'), 0) + coalesce(json_array_length(body, '$.tickets'), 0))
               AS records,
           bool_or(json_extract_string(body, '$."@odata.nextLink"') IS NULL) AS final,
           arg_max(nullif(regexp_extract(json_extract_string(body, '$."@odata.nextLink"'),
                                         '\\$skiptoken=([^&]*)', 1), ''), page_no)
               FILTER (WHERE json_extract_string(body, '$."@odata.nextLink"') IS NOT NULL) AS token
    FROM chosen GROUP BY sync_id
)
SELECT l.sync_id, l.stream, CAST(l.pages AS BIGINT) AS pages, CAST(l.landed_rows AS BIGINT) AS landed_rows,
       CAST(l.bad_pages AS BIGINT) AS bad_pages, CAST(coalesce(g.records, 0) AS BIGINT) AS records,
       CASE WHEN l.stream = 'tickets' THEN NULL ELSE g.token END AS last_token,
       coalesce(CASE WHEN l.stream = 'tickets' THEN l.present = l.max_page AND l.bad_pages = 0
                     ELSE l.present = l.max_page AND coalesce(g.final, false) END, false) AS complete,
       l.first_fetched_at
FROM landed l LEFT JOIN good g ON l.sync_id = g.sync_id
"""

SOURCE_KEY_CHECK_SQL = f"""
WITH chosen AS ({_chosen("stream IN ('users', 'groups')")}),
syncs AS (SELECT sync_id, max(stream) AS stream FROM api_page_log WHERE stream IN ('users', 'groups') GROUP BY 1),
recs AS (SELECT sync_id, json_extract_string(unnest(from_json(json_extract(body, '$.value'), '["JSON"]')), '$.id') AS id
         FROM chosen),
ids AS (SELECT sync_id, CASE WHEN nullif(trim(id), '') IS NOT NULL THEN id END AS id FROM recs),
per AS (SELECT sync_id, id, count(*) AS n FROM ids GROUP BY 1, 2),
stats AS (
    SELECT sync_id, sum(n) AS records, sum(CASE WHEN id IS NULL THEN n ELSE 0 END) AS missing_ids,
           count(id) AS distinct_ids, sum(CASE WHEN id IS NOT NULL AND n > 1 THEN n ELSE 0 END) AS duplicate_ids
    FROM per GROUP BY 1
)
SELECT s.sync_id, s.stream, CAST(coalesce(t.records, 0) AS BIGINT) AS records,
       CAST(coalesce(t.missing_ids, 0) AS BIGINT) AS missing_ids, CAST(coalesce(t.distinct_ids, 0) AS BIGINT) AS distinct_ids,
       CAST(coalesce(t.duplicate_ids, 0) AS BIGINT) AS duplicate_ids,
       coalesce(t.records, 0) > 0 AND coalesce(t.missing_ids, 0) = 0 AND coalesce(t.duplicate_ids, 0) = 0 AS passed
FROM syncs s LEFT JOIN stats t ON s.sync_id = t.sync_id
"""

TABLE_INVENTORY_SQL = """
WITH t AS (
    SELECT 'api_page_log' AS table_name, count(*) AS rows FROM api_page_log
    UNION ALL SELECT 'crm_contacts_raw', count(*) FROM crm_contacts_raw
    UNION ALL SELECT 'crm_deals_raw', count(*) FROM crm_deals_raw
    UNION ALL SELECT 'crm_owners', count(*) FROM crm_owners
    UNION ALL SELECT 'desk_people', count(*) FROM desk_people
    UNION ALL SELECT 'desk_tickets_raw', count(*) FROM desk_tickets_raw
    UNION ALL SELECT 'dir_groups_raw', count(*) FROM dir_groups_raw
    UNION ALL SELECT 'dir_users_raw', count(*) FROM dir_users_raw
    UNION ALL SELECT 'hr_staff', count(*) FROM hr_staff
)
SELECT table_name, split_part(table_name, '_', 1) AS prefix, rows,
       count(*) OVER (PARTITION BY split_part(table_name, '_', 1)) AS tables_with_prefix
FROM t
"""

SYNC_DEALS_APPEND_SQL = """
WITH b AS (
    SELECT * FROM crm_deals_raw
    WHERE _airbyte_extracted_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
      AND _airbyte_extracted_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
)
SELECT * FROM b
UNION ALL
SELECT * FROM crm_deals_raw
WHERE _airbyte_extracted_at > (SELECT coalesce(max(_airbyte_extracted_at),
                                               TIMESTAMPTZ '2024-01-01 00:00:00+00' - INTERVAL 1 MICROSECOND) FROM b)
"""

BRONZE_TICKETS_EVOLVED_SQL = """
SELECT _airbyte_ab_id, json_extract_string(_airbyte_data, '$.id') AS ticket_id,
       json_extract_string(_airbyte_data, '$.updated_at') AS updated_at,
       CASE WHEN regexp_full_match(json_extract_string(_airbyte_data, '$.workspace_id'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(_airbyte_data, '$.workspace_id') AS BIGINT) END AS workspace_id,
       CAST(CASE WHEN regexp_full_match(json_extract_string(_airbyte_data, '$.custom_fields.impact'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(_airbyte_data, '$.custom_fields.impact') AS BIGINT) END AS INTEGER) AS impact,
       coalesce(list_contains(json_keys(_airbyte_data), 'custom_fields'), false) AS has_custom_fields
FROM desk_tickets_raw
"""


def _uuid(namespace: str, expr: str) -> str:
    from silverline.plans.sqlparts import uuid_sql
    return uuid_sql(namespace, expr)


LAND_TICKET_ENVELOPE_SQL = f"""
WITH chosen AS ({_chosen("stream = 'tickets'")}),
recs AS (
    SELECT sync_id, page_no, fetched_at, i, json_extract(body, '$.tickets[' || i || ']') AS r
    FROM chosen, range(0, CAST(coalesce(json_array_length(body, '$.tickets'), 0) AS BIGINT)) t(i)
)
SELECT {_uuid('ticket-envelope', "sync_id || chr(31) || CAST(page_no AS VARCHAR) || chr(31) || CAST(i AS VARCHAR)")}
           AS _airbyte_ab_id,
       CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS _airbyte_emitted_at, CAST(r AS VARCHAR) AS _airbyte_data,
       CASE WHEN regexp_full_match(json_extract_string(r, '$.id'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) END AS ticket_id
FROM recs
"""
