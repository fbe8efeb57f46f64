"""A build goes on past a failed table, keeps former content, and resumes where it failed."""

import pytest

from silverline.plans import reports
from silverline.plans.resumable import Build, Step, resumable_daily_build_job
from silverline.session import run_folder


def test_failed_step_leaves_dependents_stale_and_resumes(spark):
    build, tried, broken = Build(spark, run_folder(spark, "build")), [], []

    def step(name, *needs):
        def rows():
            tried.append(name)
            return spark.range(len(tried))
        return Step(name, needs, rows, lambda table: ["made-up test: 1"] if name in broken else [])

    steps = [step("a"), step("b"), step("c", "b"), step("d", "a", "c"), step("e", "a")]
    status = lambda run: {r.table_name: (r.status, r.failed_upstream, r.table_rows) for r in build.run(steps, run).collect()}
    first = status("monday")
    assert first == {n: ("built", [], i) for i, n in enumerate("abcde", 1)}
    assert status("monday") == first and tried == list("abcde")

    broken.append("b")
    second = status("tuesday")
    assert tried[5:] == ["a", "b", "b", "b", "e"]
    assert second == {"a": ("built", [], 6), "b": ("failed", [], None), "c": ("stale", ["b"], None), "d": ("stale", ["b"], None),
                      "e": ("built", [], 10)}
    assert [build.read(n).count() for n in "bcd"] == [2, 3, 4]
    assert build.log().where("problem is not null").count() == 3

    broken.clear()
    assert {n: s for n, (s, _, _) in status("tuesday").items()} == dict.fromkeys("abcde", "built")
    assert tried[10:] == ["b", "c", "d"]


def test_daily_build_reports_every_table(spark, sf001):
    target = run_folder(spark, "daily")
    report = {r.table_name: r for r in resumable_daily_build_job(spark, sf001, target).collect()}
    assert len(report) == 11
    for row in report.values():
        assert (row.table_rows is not None) == (row.status == "built")
        assert bool(row.failed_upstream) == (row.status == "stale")
        if row.status == "built":
            assert Build(spark, target).read(row.table_name).count() == row.table_rows

    # Dashboards read the stored marts, give the same rows, and never touch the landed tables.
    for job in (reports.open_by_priority_job, reports.volume_trend_weekly_job, reports.worst_sla_groups_job, reports.kpi_cards_job):
        stored = job(spark, "/nowhere", built=target)
        assert stored.collect() == job(spark, sf001).collect()
        assert all(target in file for file in stored.inputFiles())
    with pytest.raises(LookupError):
        reports.open_by_priority_job(spark, sf001, built=target + "/nothing")
