"""Physical plans of the pipelines: no Python UDFs, no cartesian products, single scans."""

from datetime import datetime

import pytest

from silverline.plans import  tickets

AS_OF = datetime(2025, 1, 1)


def _silver(spark, d):
    return tickets.silver_full_load(spark, d)

SINGLE_SCAN = ["daily_current", "daily_historical", "sla", "backlog_by_group", "ticket_summary", "run_checks"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_limits_rows_before_the_shuffle(spark, sf01):
    plan = plan_text(tickets.silver_full_load(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_ticket_json_is_parsed_once(spark, sf01):
    plan = plan_text(tickets.silver_full_load(spark, sf01))
    assert plan.count("json_tuple(") == 1 and "from_json(" not in plan
