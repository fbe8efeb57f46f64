"""Reference SQL (DuckDB dialect) stating what several queries return.

The SQL lives beside each plan module (``*_sql.py``) as top-level
constants.  It is written independently and naively (inequality joins,
one query per slice) over the raw tables registered as DuckDB views under
their own names, so tests can compare the Spark jobs with it.
"""

from __future__ import annotations

from silverline.plans import crm_sql, organization_sql, reports_sql, staff_sql, tickets_sql
from silverline.sources import catalog_sql, pages_sql


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {
        "staff_golden_record_incremental": staff_sql.STAFF_GOLDEN_RECORD_INCREMENTAL_SQL,
        "staff_email_duplicates": staff_sql.STAFF_EMAIL_DUPLICATES_SQL,
        "staff_manager_orphans": staff_sql.STAFF_MANAGER_ORPHANS_SQL,
        "silver_tickets_incremental": tickets_sql.SILVER_TICKETS_INCREMENTAL_SQL,
        "land_directory_users": pages_sql.LAND_DIRECTORY_USERS_SQL,
        "land_directory_groups": pages_sql.LAND_DIRECTORY_GROUPS_SQL,
        "audit_sync_pages": pages_sql.AUDIT_SYNC_PAGES_SQL,
        "source_key_check": pages_sql.SOURCE_KEY_CHECK_SQL,
        "table_inventory": pages_sql.TABLE_INVENTORY_SQL,
        "sync_deals_append": pages_sql.SYNC_DEALS_APPEND_SQL,
        "bronze_tickets_evolved": pages_sql.BRONZE_TICKETS_EVOLVED_SQL,
        "land_ticket_envelope": pages_sql.LAND_TICKET_ENVELOPE_SQL,
        "profile_ticket_nulls": tickets_sql.PROFILE_TICKET_NULLS_SQL,
        "open_backlog_by_group": tickets_sql.OPEN_BACKLOG_BY_GROUP_SQL,
        "open_backlog_by_group_historical": tickets_sql.OPEN_BACKLOG_BY_GROUP_HISTORICAL_SQL,
        "column_catalog": catalog_sql.COLUMN_CATALOG_SQL,
        "bronze_directory_users": staff_sql.BRONZE_DIRECTORY_USERS_SQL,
        "staff_golden_record": staff_sql.STAFF_GOLDEN_RECORD_SQL,
        "dim_staff": staff_sql.DIM_STAFF_SQL,
        "service_accounts": staff_sql.SERVICE_ACCOUNTS_SQL,
        "staff_listing": staff_sql.STAFF_LISTING_SQL,
        "staff_source_xref": staff_sql.STAFF_SOURCE_XREF_SQL,
        "staff_contract_check": staff_sql.STAFF_CONTRACT_CHECK_SQL,
        "bronze_tickets": tickets_sql.BRONZE_TICKETS_SQL,
        "silver_tickets": tickets_sql.SILVER_TICKETS_SQL,
        "quarantine_ticket_casts": tickets_sql.QUARANTINE_TICKET_CASTS_SQL,
        "ticket_summary": tickets_sql.TICKET_SUMMARY_SQL,
        "daily_ticket_metrics": tickets_sql.DAILY_TICKET_METRICS_SQL,
        "daily_ticket_metrics_historical": tickets_sql.DAILY_TICKET_METRICS_HISTORICAL_SQL,
        "sla_performance": tickets_sql.SLA_PERFORMANCE_SQL,
        "unmapped_codes": tickets_sql.UNMAPPED_CODES_SQL,
        "ticket_status_accepted_values": tickets_sql.TICKET_STATUS_ACCEPTED_VALUES_SQL,
        "ticket_status_priority_distribution": tickets_sql.TICKET_STATUS_PRIORITY_DISTRIBUTION_SQL,
        "ticket_value_counts": tickets_sql.TICKET_VALUE_COUNTS_SQL,
        "ticket_time_ranges": tickets_sql.TICKET_TIME_RANGES_SQL,
        "duplicate_ticket_keys": tickets_sql.DUPLICATE_TICKET_KEYS_SQL,
        "ticket_json_keys": tickets_sql.TICKET_JSON_KEYS_SQL,
        "daily_calendar_gaps": tickets_sql.DAILY_CALENDAR_GAPS_SQL,
        "yesterday_metrics": tickets_sql.YESTERDAY_METRICS_SQL,
        "silver_contacts": crm_sql.SILVER_CONTACTS_SQL,
        "crm_owner_xref": crm_sql.CRM_OWNER_XREF_SQL,
        "desk_people_xref": crm_sql.DESK_PEOPLE_XREF_SQL,
        "silver_deals": crm_sql.SILVER_DEALS_SQL,
        "gold_deals": crm_sql.GOLD_DEALS_SQL,
        "unmapped_deal_owners": crm_sql.UNMAPPED_DEAL_OWNERS_SQL,
        "silver_hr_staff": crm_sql.SILVER_HR_STAFF_SQL,
        "enrich_staff_from_hr": crm_sql.ENRICH_STAFF_FROM_HR_SQL,
        "ticket_people_resolution": crm_sql.TICKET_PEOPLE_RESOLUTION_SQL,
        "unmapped_ticket_people": crm_sql.UNMAPPED_TICKET_PEOPLE_SQL,
        "latest_directory_groups": crm_sql.LATEST_DIRECTORY_GROUPS_SQL,
        "group_provisioning_errors": crm_sql.GROUP_PROVISIONING_ERRORS_SQL,
        "open_by_priority": reports_sql.OPEN_BY_PRIORITY_SQL,
        "volume_trend_weekly": reports_sql.VOLUME_TREND_WEEKLY_SQL,
        "volume_trend_monthly": reports_sql.VOLUME_TREND_MONTHLY_SQL,
        "sla_trend": reports_sql.SLA_TREND_SQL,
        "breached_tickets": reports_sql.BREACHED_TICKETS_SQL,
        "kpi_cards": reports_sql.KPI_CARDS_SQL,
        "open_breakdown": reports_sql.OPEN_BREAKDOWN_SQL,
        "top_categories": reports_sql.TOP_CATEGORIES_SQL,
        "top_groups": reports_sql.TOP_GROUPS_SQL,
        "agent_workload": reports_sql.AGENT_WORKLOAD_SQL,
        "worst_sla_groups": reports_sql.WORST_SLA_GROUPS_SQL,
        "ticket_lookup": reports_sql.TICKET_LOOKUP_SQL,
        "gold_expression_checks": reports_sql.GOLD_EXPRESSION_CHECKS_SQL,
        "ticket_freshness": reports_sql.TICKET_FRESHNESS_SQL,
        "sla_grain_unique": reports_sql.SLA_GRAIN_UNIQUE_SQL,
        "staff_not_null": reports_sql.STAFF_NOT_NULL_SQL,
        "staff_xref_all_systems": reports_sql.STAFF_XREF_ALL_SYSTEMS_SQL,
        "xref_system_names": reports_sql.XREF_SYSTEM_NAMES_SQL,
        "layer_reconciliation": reports_sql.LAYER_RECONCILIATION_SQL,
        "run_checks": reports_sql.RUN_CHECKS_SQL,
        "org_chart": organization_sql.ORG_CHART_SQL,
        "merge_duplicate_staff": organization_sql.MERGE_DUPLICATE_STAFF_SQL,
        "department_support_demand": organization_sql.DEPARTMENT_SUPPORT_DEMAND_SQL,
        "ticket_features": organization_sql.TICKET_FEATURES_SQL,
        "mean_time_to_first_response": reports_sql.MEAN_TIME_TO_FIRST_RESPONSE_SQL,
    }
