"""Reference SQL (DuckDB) for CRM, HR, people linking and directory groups."""

from silverline.plans.sqlparts import clean_sql, strip_zone_ts
from silverline.plans.staff_sql import STAFF_GOLDEN_RECORD_SQL
from silverline.plans.tickets_sql import SILVER_TICKETS_SQL

AS_OF_NTZ = "TIMESTAMP '2025-01-01 00:00:00'"
AS_OF_TZ = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

SILVER_CONTACTS_SQL = f"""
WITH p AS (
    SELECT json_extract_string(_airbyte_data, '$.Id') AS id, json_extract_string(_airbyte_data, '$.Email') AS email,
           json_extract_string(_airbyte_data, '$.FirstName') AS first_name,
           json_extract_string(_airbyte_data, '$.LastName') AS last_name,
           json_extract_string(_airbyte_data, '$.CreatedDate') AS created,
           json_extract_string(_airbyte_data, '$.LastModifiedDate') AS modified,
           row_number() OVER (PARTITION BY json_extract_string(_airbyte_data, '$.Id')
                              ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) AS rn
    FROM crm_contacts_raw
)
SELECT id AS contact_id, email, first_name, last_name, {strip_zone_ts('created')} AS created_at,
       {strip_zone_ts('modified')} AS updated_at, {AS_OF_NTZ} AS _dbt_loaded_at
FROM p WHERE rn = 1 AND id IS NOT NULL
"""

CRM_OWNER_XREF_SQL = f"""
WITH staff AS ({STAFF_GOLDEN_RECORD_SQL})
SELECT md5('hubspot' || '||' || CAST(o.hubspot_owner_id AS VARCHAR)) AS surrogate_key, s.staff_id, s.ms_graph_id,
       'hubspot' AS source_system, CAST(o.hubspot_owner_id AS VARCHAR) AS source_user_id
FROM crm_owners o JOIN staff s ON lower(trim(o.email)) = s.email
"""

DESK_PEOPLE_XREF_SQL = f"""
WITH staff AS ({STAFF_GOLDEN_RECORD_SQL}),
latest AS (
    SELECT id, primary_email, row_number() OVER (PARTITION BY id ORDER BY _airbyte_extracted_at DESC,
                                                 updated_at DESC NULLS LAST, primary_email DESC NULLS LAST) AS rn
    FROM desk_people
)
SELECT md5('freshservice' || '||' || CAST(l.id AS VARCHAR)) AS surrogate_key, s.staff_id, s.ms_graph_id,
       'freshservice' AS source_system, CAST(l.id AS VARCHAR) AS source_user_id
FROM latest l JOIN staff s ON lower(trim(l.primary_email)) = s.email WHERE l.rn = 1
"""

SILVER_DEALS_SQL = f"""
WITH xref AS ({CRM_OWNER_XREF_SQL}),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY _airbyte_extracted_at DESC, stage DESC NULLS LAST,
                                 close_date DESC NULLS LAST, amount DESC NULLS LAST, deal_name DESC NULLS LAST,
                                 hubspot_owner_id DESC NULLS LAST) AS rn
    FROM crm_deals_raw
)
SELECT l.deal_id, l.deal_name,
       CASE WHEN regexp_full_match(trim(l.amount), '[+-]?[0-9]+(\\.[0-9]{{1,2}})?')
            THEN TRY_CAST(trim(l.amount) AS DECIMAL(18, 2)) END AS amount,
       l.stage, {strip_zone_ts('l.close_date')} AS close_date, l.hubspot_owner_id, x.staff_id AS owner_staff_id,
       x.staff_id IS NOT NULL AS owner_mapped, l._airbyte_extracted_at AS _source_updated_at, {AS_OF_TZ} AS _loaded_at
FROM latest l LEFT JOIN xref x ON CAST(l.hubspot_owner_id AS VARCHAR) = x.source_user_id
WHERE l.rn = 1
"""

GOLD_DEALS_SQL = f"""
WITH deals AS ({SILVER_DEALS_SQL}), staff AS ({STAFF_GOLDEN_RECORD_SQL})
SELECT d.deal_id, d.deal_name, d.amount, d.stage, d.close_date, s.display_name AS deal_owner_name,
       s.email AS deal_owner_email, s.department AS deal_owner_department, s.is_active AS deal_owner_is_active
FROM deals d LEFT JOIN staff s ON d.owner_staff_id = s.staff_id
"""

UNMAPPED_DEAL_OWNERS_SQL = f"""
SELECT hubspot_owner_id, count(*) AS deals FROM ({SILVER_DEALS_SQL}) d
WHERE hubspot_owner_id IS NOT NULL AND owner_staff_id IS NULL GROUP BY 1
"""

SILVER_HR_STAFF_SQL = f"""
SELECT erp_employee_id, lower({clean_sql('email')}) AS email, TRY_CAST(TRY_STRPTIME(hire_date, '%Y-%m-%d') AS DATE) AS hire_date,
       {clean_sql('job_title')} AS job_title, {clean_sql('department')} AS department, {clean_sql('phone')} AS phone,
       _extracted_at AS _source_updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY erp_employee_id ORDER BY _extracted_at DESC, job_title DESC NULLS LAST) AS rn
      FROM hr_staff) WHERE rn = 1
"""

ENRICH_STAFF_FROM_HR_SQL = f"""
WITH staff AS ({STAFF_GOLDEN_RECORD_SQL}), hr AS ({SILVER_HR_STAFF_SQL}),
per_email AS (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY _source_updated_at DESC, erp_employee_id DESC) AS rn
    FROM hr WHERE email IS NOT NULL
)
SELECT s.ms_graph_id, s.email, CASE WHEN h.email IS NOT NULL THEN h.erp_employee_id ELSE s.erp_employee_id END AS erp_employee_id,
       coalesce(h.job_title, s.job_title) AS job_title, coalesce(h.department, s.department) AS department,
       coalesce(s.phone, h.phone) AS phone, h.hire_date, h.email IS NOT NULL AS hr_matched
FROM staff s LEFT JOIN (SELECT * FROM per_email WHERE rn = 1) h ON s.email = h.email
"""

TICKET_PEOPLE_RESOLUTION_SQL = f"""
WITH silver AS ({SILVER_TICKETS_SQL}), x AS ({DESK_PEOPLE_XREF_SQL})
SELECT t.ticket_id, t.requester_id, rq.staff_id AS requester_staff_id, rq.ms_graph_id AS requester_ms_graph_id,
       t.responder_id, rs.staff_id AS responder_staff_id, rs.ms_graph_id AS responder_ms_graph_id
FROM silver t
LEFT JOIN x rq ON CAST(t.requester_id AS VARCHAR) = rq.source_user_id
LEFT JOIN x rs ON CAST(t.responder_id AS VARCHAR) = rs.source_user_id
"""

UNMAPPED_TICKET_PEOPLE_SQL = f"""
WITH r AS ({TICKET_PEOPLE_RESOLUTION_SQL})
SELECT 'requester' AS role, requester_id AS desk_id, count(*) AS tickets FROM r
WHERE requester_id IS NOT NULL AND requester_staff_id IS NULL GROUP BY 2
UNION ALL
SELECT 'responder', responder_id, count(*) FROM r
WHERE responder_id IS NOT NULL AND responder_staff_id IS NULL GROUP BY 2
"""

LATEST_DIRECTORY_GROUPS_SQL = """
SELECT id AS group_id, displayName AS display_name, mail, visibility,
       CASE WHEN groupTypes IS NULL THEN NULL ELSE list_contains(groupTypes, 'Unified') END AS is_unified,
       CASE WHEN groupTypes IS NULL THEN NULL ELSE list_contains(groupTypes, 'DynamicMembership') END AS is_dynamic,
       CAST(len(proxyAddresses) AS INTEGER) AS proxy_addresses, securityEnabled AS security_enabled,
       mailEnabled AS mail_enabled, _airbyte_extracted_at AS _source_updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _airbyte_extracted_at DESC, _airbyte_raw_id DESC) AS rn
      FROM dir_groups_raw) WHERE rn = 1
"""

GROUP_PROVISIONING_ERRORS_SQL = f"""
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _airbyte_extracted_at DESC,
                                                _airbyte_raw_id DESC) AS rn FROM dir_groups_raw) WHERE rn = 1
),
e AS (SELECT id, displayName, unnest(serviceProvisioningErrors) AS err FROM latest)
SELECT id AS group_id, displayName AS display_name, err."@odata.type" AS error_type,
       err.serviceInstance AS service_instance, err.errorDetail AS error_detail, err.isResolved AS is_resolved,
       {strip_zone_ts('err.createdDateTime')} AS error_created_at
FROM e
"""
