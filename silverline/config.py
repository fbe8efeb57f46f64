"""Named constants shared by the jobs."""

from __future__ import annotations

from datetime import datetime

# Reporting instant used by the scheduled jobs ("now" for the marts).
AS_OF = datetime(2025, 1, 1, 0, 0, 0)

# Cut-over between the stored state and the newer batch in incremental jobs.
INCREMENTAL_CUTOVER = datetime(2024, 7, 1, 0, 0, 0)

# Start date of the bronze append sync for deals.
DEALS_SYNC_START = datetime(2024, 1, 1, 0, 0, 0)

# Landed raw tables, by name.
RAW_TABLES = (
    "dir_users_raw",
    "dir_groups_raw",
    "api_page_log",
    "desk_people",
    "desk_tickets_raw",
    "crm_contacts_raw",
    "crm_owners",
    "crm_deals_raw",
    "hr_staff",
)

# Source system names used in the staff cross-reference.
SYSTEM_DIRECTORY = "microsoft_365"
SYSTEM_CRM = "hubspot"
SYSTEM_DESK = "freshservice"
