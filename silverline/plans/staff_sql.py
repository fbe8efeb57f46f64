"""Reference SQL (DuckDB) for the staff identity queries, over ``dir_users_raw``."""

from silverline.plans.sqlparts import clean_sql, uuid_sql

AS_OF_TZ = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

def staff_sql(source: str, as_of: str, manager_key: bool = False) -> str:
    """The staff record over raw directory rows from ``source``, stamped with ``as_of``.

    ``manager_key`` also returns the cleaned manager directory ID as ``_mgr``.
    """
    extra = ", a.mgr AS _mgr" if manager_key else ""
    return f"""
WITH ranked AS (
    SELECT *, trim(id) AS k,
           row_number() OVER (PARTITION BY trim(id)
                              ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) AS rn
    FROM {source}
),
internal AS (
    SELECT *, lower(trim(CASE WHEN trim(mail) <> '' THEN mail ELSE userPrincipalName END)) AS email
    FROM ranked
    WHERE rn = 1 AND k IS NOT NULL AND userPrincipalName IS NOT NULL
      AND userPrincipalName NOT LIKE '%#EXT#%' AND (userType IS NULL OR userType <> 'Guest')
),
by_email AS (
    SELECT *, row_number() OVER (PARTITION BY email
                                 ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) AS rn2
    FROM internal
),
clean AS (
    SELECT {uuid_sql('staff', 'k')} AS staff_id, k AS ms_graph_id,
           {clean_sql('employeeId')} AS erp_employee_id, email,
           {clean_sql('givenName')} AS first_name, {clean_sql('surname')} AS last_name,
           {clean_sql('displayName')} AS display_name, {clean_sql('jobTitle')} AS job_title,
           {clean_sql('department')} AS department,
           {clean_sql("json_extract_string(manager, '$.id')")} AS mgr,
           coalesce({clean_sql('mobilePhone')}, trim(json_extract_string(businessPhones, '$[0]'))) AS phone,
           NOT (accountEnabled IS NOT DISTINCT FROM 'false') AS is_active,
           _airbyte_extracted_at AS _source_updated_at
    FROM by_email WHERE rn2 = 1
)
SELECT a.staff_id, a.ms_graph_id, a.erp_employee_id, a.email, a.first_name, a.last_name, a.display_name,
       a.job_title, a.department, m.staff_id AS manager_staff_id, a.phone, a.is_active, a._source_updated_at,
       {as_of} AS _loaded_at, {as_of} AS _updated_at{extra}
FROM clean a LEFT JOIN clean m ON a.mgr = m.ms_graph_id
"""


STAFF_GOLDEN_RECORD_SQL = staff_sql("dir_users_raw", AS_OF_TZ)

DIM_STAFF_SQL = f"""
WITH staff AS ({STAFF_GOLDEN_RECORD_SQL})
SELECT s.staff_id, s.ms_graph_id, s.erp_employee_id, s.email, s.first_name, s.last_name, s.display_name,
       s.first_name || ' ' || s.last_name AS full_name, s.job_title, s.department, s.manager_staff_id,
       m.display_name AS manager_display_name, m.email AS manager_email, s.phone, s.is_active,
       s._loaded_at, s._updated_at
FROM staff s LEFT JOIN staff m ON s.manager_staff_id = m.staff_id
"""

SERVICE_ACCOUNTS_SQL = f"""
WITH staff AS ({STAFF_GOLDEN_RECORD_SQL})
SELECT ms_graph_id, email, display_name, is_active FROM staff
WHERE first_name IS NULL AND last_name IS NULL
"""

STAFF_LISTING_SQL = f"""
WITH staff AS ({STAFF_GOLDEN_RECORD_SQL})
SELECT ms_graph_id, email, display_name, department, is_active FROM staff ORDER BY email LIMIT 10
"""

STAFF_SOURCE_XREF_SQL = f"""
WITH staff AS ({STAFF_GOLDEN_RECORD_SQL})
SELECT md5('microsoft_365' || '||' || ms_graph_id) AS surrogate_key,
       {uuid_sql('xref', "md5('microsoft_365' || '||' || ms_graph_id)")} AS id,
       staff_id, 'microsoft_365' AS source_system, substr(ms_graph_id, 1, 500) AS source_user_id,
       {AS_OF_TZ} AS _loaded_at, {AS_OF_TZ} AS _updated_at
FROM staff
"""

BRONZE_DIRECTORY_USERS_SQL = """
SELECT _airbyte_raw_id, _airbyte_extracted_at, id AS user_id, givenName AS given_name, surname,
       displayName AS display_name, mail, userPrincipalName AS user_principal_name, jobTitle AS job_title,
       department, employeeId AS employee_id, mobilePhone AS mobile_phone, businessPhones AS business_phones,
       userType AS user_type, accountEnabled AS account_enabled, manager,
       lastPasswordChangeDateTime AS last_password_change
FROM dir_users_raw
"""

STAFF_CONTRACT_CHECK_SQL = f"""
WITH staff AS ({STAFF_GOLDEN_RECORD_SQL}),
spec(column_name, max_length, required, pos) AS (VALUES
    ('staff_id', 36, true, 1), ('ms_graph_id', 255, true, 2), ('erp_employee_id', 100, false, 3),
    ('email', 320, true, 4), ('first_name', 150, false, 5), ('last_name', 150, false, 6),
    ('display_name', 300, false, 7), ('job_title', 255, false, 8), ('department', 255, false, 9),
    ('phone', 50, false, 10), ('is_active', NULL, true, 11)),
vals AS (
    SELECT 'staff_id' AS c, staff_id AS v FROM staff UNION ALL SELECT 'ms_graph_id', ms_graph_id FROM staff
    UNION ALL SELECT 'erp_employee_id', erp_employee_id FROM staff UNION ALL SELECT 'email', email FROM staff
    UNION ALL SELECT 'first_name', first_name FROM staff UNION ALL SELECT 'last_name', last_name FROM staff
    UNION ALL SELECT 'display_name', display_name FROM staff UNION ALL SELECT 'job_title', job_title FROM staff
    UNION ALL SELECT 'department', department FROM staff UNION ALL SELECT 'phone', phone FROM staff
    UNION ALL SELECT 'is_active', CAST(is_active AS VARCHAR) FROM staff)
SELECT s.column_name, CAST(s.max_length AS INTEGER) AS max_length,
       CAST(count(*) FILTER (WHERE s.max_length IS NOT NULL AND length(v.v) > s.max_length) AS BIGINT) AS too_long,
       CAST(count(*) FILTER (WHERE v.v IS NULL) AS BIGINT) AS nulls, true AS type_ok,
       count(*) FILTER (WHERE s.max_length IS NOT NULL AND length(v.v) > s.max_length) = 0
         AND (NOT s.required OR count(*) FILTER (WHERE v.v IS NULL) = 0) AS passed
FROM spec s LEFT JOIN vals v ON v.c = s.column_name
GROUP BY s.column_name, s.max_length, s.required
"""

CUTOVER_TZ = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"

STAFF_GOLDEN_RECORD_INCREMENTAL_SQL = f"""
WITH stored AS ({staff_sql(f"(SELECT * FROM dir_users_raw WHERE _airbyte_extracted_at < {CUTOVER_TZ})", CUTOVER_TZ)}),
batch_raw AS (
    SELECT * FROM dir_users_raw
    WHERE _airbyte_extracted_at > (SELECT coalesce(max(_source_updated_at), TIMESTAMPTZ '1970-01-01 00:00:00+00')
                                   FROM stored)
),
fresh AS ({staff_sql("batch_raw", AS_OF_TZ, manager_key=True)}),
batch AS (
    SELECT coalesce(st.staff_id, f.staff_id) AS staff_id, f.ms_graph_id, f.erp_employee_id, f.email, f.first_name,
           f.last_name, f.display_name, f.job_title, f.department, f.phone, f.is_active, f._source_updated_at,
           coalesce(st._loaded_at, f._loaded_at) AS _loaded_at, f._updated_at, f._mgr AS mgr
    FROM fresh f LEFT JOIN stored st ON st.ms_graph_id = f.ms_graph_id
)
SELECT b.staff_id, b.ms_graph_id, b.erp_employee_id, b.email, b.first_name, b.last_name, b.display_name, b.job_title,
       b.department, coalesce(bm.staff_id, sm.staff_id) AS manager_staff_id, b.phone, b.is_active,
       b._source_updated_at, b._loaded_at, b._updated_at
FROM batch b
LEFT JOIN batch bm ON b.mgr = bm.ms_graph_id
LEFT JOIN stored sm ON b.mgr = sm.ms_graph_id
UNION ALL
SELECT * FROM stored WHERE ms_graph_id NOT IN (SELECT ms_graph_id FROM fresh)
"""

STAFF_EMAIL_DUPLICATES_SQL = f"""
SELECT email, count(*) AS records, list_sort(list(ms_graph_id)) AS ms_graph_ids
FROM ({STAFF_GOLDEN_RECORD_INCREMENTAL_SQL}) s WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""

STAFF_MANAGER_ORPHANS_SQL = f"""
WITH s AS ({STAFF_GOLDEN_RECORD_INCREMENTAL_SQL})
SELECT ms_graph_id, manager_staff_id FROM s
WHERE manager_staff_id IS NOT NULL AND manager_staff_id NOT IN (SELECT staff_id FROM s)
"""
