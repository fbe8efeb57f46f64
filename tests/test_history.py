"""Histories and open work on small made-up rows, and on the landed test tables."""

from datetime import datetime

from pyspark.sql import functions as F

from silverline.plans import history, staff, tickets
from tests.rows import ticket, tickets_df, user, users_df

DAY = [datetime(2024, 12, d) for d in range(1, 11)]


def test_status_spells_ignore_order_and_repeats(spark):
    rows = []
    for ab, emitted, at, status in (("a", 3, "2024-12-01T00:00:00Z", 2), ("b", 1, "2024-12-01T12:00:00Z", 2),
                                    ("c", 2, "2024-12-02T00:00:00Z", None), ("d", 4, "2024-12-03T00:00:00Z", 4),
                                    ("e", 5, "2024-12-03T00:00:00Z", 5), ("f", 6, "not set", 3), ("g", 6, "2024-12-04T00:00:00Z", "x")):
        ticket(rows, ab, DAY[emitted], id=1, updated_at=at, status=status)
    found = history.ticket_status_history(tickets.bronze_tickets(tickets_df(spark, rows + rows)), datetime(2024, 12, 4))
    assert [tuple(r)[1:4] + (r.hours_in_status, r.ended_at) for r in found.orderBy("spell_no").collect()] == [
        (1, 2, "Open", 24.0, datetime(2024, 12, 2)), (2, None, "Unknown", 24.0, datetime(2024, 12, 3)), (3, 5, "Closed", 24.0, None)]


def test_staff_changes_compare_neighbouring_states(spark):
    rows = []
    user(rows, DAY[0], "r1", "p1", jobTitle="Engineer", accountEnabled="true")
    user(rows, DAY[1], "r2", "p1", userType="Guest", jobTitle="Visitor")
    user(rows, DAY[2], "r3", " p1 ", jobTitle=" Lead ", accountEnabled="false")
    user(rows, DAY[3], "r4", "p1", jobTitle="Lead", accountEnabled="false", department=None)
    user(rows, DAY[3], "r5", None)
    found = history.staff_changes(staff.bronze_users(users_df(spark, rows + rows))).collect()
    assert sorted((r.field, r.old_value, r.new_value, r.changed_at.day) for r in found if r.field != "department") == [
        ("is_active", "true", "false", 3), ("job_title", "Engineer", "Lead", 3)]
    assert [(r.ms_graph_id, r.old_value, r.new_value) for r in found if r.field == "department"] == [("p1", "IT", None)]


def test_open_work_adds_up(spark, sf001):
    work = history.staff_open_work_job(spark, sf001)
    assert work.count() == work.select("ms_graph_id").distinct().count() > 0
    assert work.where("open_tickets + open_deals = 0 or overdue_tickets > open_tickets").isEmpty()


def test_staff_tests_and_replay(spark, sf001):
    report = history.staff_data_tests_job(spark, sf001)
    assert report.count() == 20
    assert report.where("(verdict = 'pass') != (failures = 0)").isEmpty()
    runs = history.staff_load_replay_job(spark, sf001, [datetime(2024, 2, 1), datetime(2024, 8, 1), datetime(2025, 1, 1)]).orderBy("run_at").collect()
    assert runs[0].mark is None and runs[0].updated == 0
    assert [r.stored_rows for r in runs] == [sum(r.inserted for r in runs[:i + 1]) for i in range(3)]
