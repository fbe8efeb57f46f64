"""Reference SQL (DuckDB) for the column catalog of the nine landed tables."""

LANDED = ("api_page_log", "crm_contacts_raw", "crm_deals_raw", "crm_owners", "desk_people", "desk_tickets_raw",
          "dir_groups_raw", "dir_users_raw", "hr_staff")

# DuckDB type text -> Spark simple type string (scalars, structs and one array level).
_SPARK_TYPE = """
CASE WHEN t LIKE '%[]' THEN 'array<' || left(t, length(t) - 2) || '>' ELSE t END
"""
_NORMALIZED = """
replace(regexp_replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(
    replace(c.data_type, 'TIMESTAMP WITH TIME ZONE', 'timestamp'), 'TIMESTAMP', 'timestamp_ntz', 'g'),
    'VARCHAR', 'string'), 'BIGINT', 'bigint'), 'INTEGER', 'int'), 'BOOLEAN', 'boolean'),
    'STRUCT(', 'struct<'), ')', '>'), '"', ''),
    ' (string|bigint|int|boolean|timestamp_ntz|timestamp)', ':\\1', 'g'), ', ', ',')
"""


def _table(name: str) -> str:
    return f"""
SELECT '{name}' AS table_name, c.column_name,
       (SELECT {_SPARK_TYPE} FROM (SELECT {_NORMALIZED} AS t)) AS data_type,
       CAST(NULL AS INTEGER) AS character_maximum_length, CAST(NULL AS INTEGER) AS numeric_precision,
       CAST(NULL AS INTEGER) AS numeric_scale, 'YES' AS is_nullable, CAST(NULL AS VARCHAR) AS column_default,
       CAST(c.ordinal_position AS INTEGER) AS ordinal_position,
       CAST(CASE WHEN c.data_type = 'VARCHAR' THEN l.len END AS INTEGER) AS observed_max_length,
       CAST(n.null_count AS BIGINT) AS null_count
FROM information_schema.columns c
JOIN (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {name}) ON COLUMNS(*)
      INTO NAME column_name VALUE null_count) n ON n.column_name = c.column_name
LEFT JOIN (UNPIVOT (SELECT max(length(CAST(COLUMNS(*) AS VARCHAR))) FROM {name}) ON COLUMNS(*)
           INTO NAME column_name VALUE len) l ON l.column_name = c.column_name
WHERE c.table_name = '{name}'"""


COLUMN_CATALOG_SQL = " UNION ALL ".join(_table(t) for t in LANDED)
