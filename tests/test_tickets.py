"""Service-desk rules on hand-made ticket versions."""

from datetime import date, datetime

from silverline.plans.tickets import (
    bronze_tickets,
    daily_metrics,
    quarantine_ticket_casts,
    silver_tickets,
    sla_performance,
    ticket_summary,
)
from tests.rows import ticket, tickets_df

AS_OF = datetime(2025, 1, 1)


def base(tid, **over):
    d = {"id": tid, "subject": f" Ticket {tid} ", "description": " <p>x</p> ", "status": 2, "priority": 1,
         "source": 1, "requester_id": 7, "responder_id": None, "group_id": 1, "department_id": None,
         "category": "Hardware", "sub_category": None, "item_category": None, "type": "Incident",
         "created_at": "2024-06-03T09:00:00Z", "updated_at": "2024-06-03T10:00:00Z",
         "due_by": "2024-06-06T09:00:00Z", "fr_due_by": "2024-06-03T13:00:00Z",
         "is_escalated": False, "spam": False}
    d.update(over)
    return d


def silver(spark, rows, as_of=AS_OF):
    return silver_tickets(bronze_tickets(tickets_df(spark, rows)), as_of)


def by_id(df):
    return {r["ticket_id"]: r for r in df.collect()}


def test_current_version_is_latest_emission_not_latest_update(spark):
    rows = []
    ticket(rows, "a", datetime(2024, 6, 3, 11), **base(1, status=5, updated_at="2024-06-09T00:00:00Z"))
    ticket(rows, "b", datetime(2024, 6, 4, 11), **base(1, status=3, updated_at="2024-06-04T00:00:00Z"))
    assert by_id(silver(spark, rows))[1]["status_label"] == "Pending"


def test_labels_codes_and_text_cleaning(spark):
    rows = []
    ticket(rows, "a", datetime(2024, 6, 3), **base(1, status=99, priority="3", source=None, category="   ",
                                                    subject="  Hi  ", type=" Incident "))
    ticket(rows, "b", datetime(2024, 6, 3), **base(2, status=None, priority=9, source=10))
    got = by_id(silver(spark, rows))
    assert (got[1]["status_label"], got[1]["priority_code"], got[1]["priority_label"], got[1]["source_label"]) == \
        ("Unknown", 3, "High", "Unknown")
    assert got[1]["category"] is None and got[1]["subject"] == "Hi" and got[1]["ticket_type"] == "Incident"
    assert got[1]["description"] == " <p>x</p> "
    assert (got[2]["status_label"], got[2]["priority_label"], got[2]["source_label"]) == ("Unknown", "Unknown", "Yammer")


def test_big_ids_and_missing_flags(spark):
    rows = []
    payload = base(3_000_000_000, requester_id=5_000_000_000)
    del payload["is_escalated"]
    ticket(rows, "a", datetime(2024, 6, 3), **payload)
    got = by_id(silver(spark, rows))[3_000_000_000]
    assert got["requester_id"] == 5_000_000_000 and got["is_escalated"] is None


def test_uncastable_current_version_is_quarantined(spark):
    rows = []
    ticket(rows, "a1", datetime(2024, 6, 3), **base(1, due_by="not set"))
    ticket(rows, "a0", datetime(2024, 6, 2), **base(1))
    ticket(rows, "b0", datetime(2024, 6, 2), **base(2, due_by=""))
    ticket(rows, "b1", datetime(2024, 6, 3), **base(2))
    ticket(rows, "c0", datetime(2024, 6, 3), **base(3, is_escalated="TRUE", status="4"))
    got = by_id(silver(spark, rows))
    assert set(got) == {2, 3} and got[3]["is_escalated"] is True and got[3]["status_code"] == 4
    bad = sorted((r["_airbyte_ab_id"], r["field"], r["bad_value"])
                 for r in quarantine_ticket_casts(bronze_tickets(tickets_df(spark, rows + rows))).collect())
    assert bad == [("a1", "due_by", "not set"), ("b0", "due_by", "")]


def test_summary_boundaries(spark):
    rows = []
    ticket(rows, "a", datetime(2024, 12, 1), **base(1, status=2, due_by="2025-01-01T00:00:00Z",
                                                     fr_due_by="2025-01-01T00:00:00Z"))
    ticket(rows, "b", datetime(2024, 12, 1), **base(2, status=2, due_by="2024-12-31T23:59:59Z",
                                                     fr_due_by=None, created_at="2024-12-31T23:57:00Z"))
    ticket(rows, "c", datetime(2024, 12, 1), **base(3, status=5, due_by="2024-01-01T00:00:00Z",
                                                     fr_due_by="2024-01-01T00:00:00Z"))
    got = by_id(ticket_summary(silver(spark, rows), AS_OF))
    assert (got[1]["is_resolution_sla_breached"], got[1]["is_first_response_sla_breached"]) == (False, False)
    assert (got[2]["is_resolution_sla_breached"], got[2]["is_first_response_sla_breached"]) == (True, False)
    assert (got[3]["is_resolution_sla_breached"], got[3]["is_first_response_sla_breached"]) == (False, True)
    assert got[2]["hours_since_created"] == 0.1 and got[2]["created_date"] == date(2024, 12, 31)
    assert got[3]["is_open"] is False


def test_daily_gaps_zero_counts_and_carried_backlog(spark):
    rows = []
    ticket(rows, "a", datetime(2024, 12, 28), **base(1, status=2, created_at="2024-12-28T10:00:00Z",
                                                     updated_at="2024-12-28T10:00:00Z"))
    ticket(rows, "b", datetime(2024, 12, 30), **base(2, status=4, created_at="2024-12-30T08:00:00Z",
                                                     updated_at="2024-12-30T09:30:00Z"))
    daily = {r["metric_date"]: r for r in daily_metrics(silver(spark, rows), AS_OF).collect()}
    assert sorted(daily) == [date(2024, 12, 28), date(2024, 12, 29), date(2024, 12, 30), date(2024, 12, 31),
                             date(2025, 1, 1)]
    gap = daily[date(2024, 12, 29)]
    assert (gap["tickets_created"], gap["avg_hours_to_resolution"], gap["open_ticket_backlog"],
            gap["pct_resolved_same_day"]) == (0, None, 1, 0.0)
    d30 = daily[date(2024, 12, 30)]
    assert (d30["tickets_resolved"], d30["avg_hours_to_resolution"], d30["pct_resolved_same_day"]) == (1, 1.5, 100.0)


def test_historical_backlog_releases_finished_tickets(spark):
    rows = []
    ticket(rows, "a", datetime(2024, 12, 31), **base(1, status=5, created_at="2024-12-28T10:00:00Z",
                                                     updated_at="2024-12-30T10:00:00Z"))
    ticket(rows, "b", datetime(2024, 12, 31), **base(2, status=99, created_at="2024-12-29T10:00:00Z",
                                                     updated_at="2024-12-29T11:00:00Z"))
    s = silver(spark, rows)
    hist = {r["metric_date"]: r["open_ticket_backlog"] for r in daily_metrics(s, AS_OF, "historical").collect()}
    cur = {r["metric_date"]: r["open_ticket_backlog"] for r in daily_metrics(s, AS_OF, "current").collect()}
    assert [hist[date(2024, 12, d)] for d in (28, 29, 30, 31)] == [1, 1, 0, 0]
    assert set(cur.values()) == {0}


def test_no_rows_when_all_tickets_are_after_as_of(spark):
    rows = []
    ticket(rows, "a", datetime(2025, 2, 1), **base(1, created_at="2025-02-01T00:00:00Z",
                                                   updated_at="2025-02-01T00:00:00Z"))
    assert daily_metrics(silver(spark, rows), AS_OF).count() == 0
    assert daily_metrics(silver(spark, []), AS_OF).count() == 0


def test_sla_periods_null_slices_and_rounding(spark):
    rows = []
    # 80 finished tickets created on Sunday 2024-06-09, 23 resolved within the deadline.
    for i in range(80):
        met = i < 23
        ticket(rows, f"t{i}", datetime(2024, 6, 20), **base(
            i, status=4, created_at="2024-06-09T10:00:00Z",
            updated_at="2024-06-10T10:00:00Z" if met else "2024-06-15T10:00:00Z",
            due_by="2024-06-10T10:00:00Z", group_id=None if i == 0 else 5, category=None if i == 0 else "Net"))
    ticket(rows, "open", datetime(2024, 6, 20), **base(500, status=2, created_at="2024-06-09T10:00:00Z"))
    ticket(rows, "odd", datetime(2024, 6, 20), **base(501, status=99, created_at="2024-06-09T10:00:00Z"))
    ticket(rows, "none", datetime(2024, 6, 20), **base(502, status=None, created_at="2024-06-09T10:00:00Z"))
    sla = sla_performance(silver(spark, rows), AS_OF).collect()
    keys = {(str(r["period_start"]), r["period_type"], r["group_id"], r["category"]) for r in sla}
    assert len(sla) == 6
    assert keys == {("2024-06-01", "month", None, None), ("2024-06-01", "month", None, "Net"),
                    ("2024-06-01", "month", 5, None), ("2024-06-03", "week", None, None),
                    ("2024-06-03", "week", None, "Net"), ("2024-06-03", "week", 5, None)}
    overall = [r for r in sla if r["group_id"] is None and r["category"] is None]
    assert all((r["total_tickets"], r["resolution_sla_met"], r["resolution_sla_pct"]) == (80, 23, 28.8) for r in overall)
    by_group = [r for r in sla if r["group_id"] == 5]
    assert all(r["total_tickets"] == 79 for r in by_group)
