"""A daily build that keeps what it can: stored tables in order of dependency, resumed where they failed.

Each table is versioned in its own folder, and a version becomes visible only
after its data tests passed.  Readers therefore see the last good content of
a table, also while it or a table that it depends on can't be built.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.config import AS_OF, SYSTEM_DESK
from silverline.plans import checks, crm, history, people, publish, staff, tickets
from silverline.plans.common import CheckFailed
from silverline.session import run_folder, use_utc
from silverline.sources.raw import read_raw
from silverline.sources.store import read_if_exists, read_stored, save_table, update_versioned

ATTEMPTS = 3
LOG = "run string, table_name string, attempt int, problem string"


@dataclass(frozen=True)
class Step:
    """One stored table: what it reads, its rows, and which of its data tests fail."""

    name: str
    needs: Sequence[str]
    rows: Callable[[], DataFrame]
    failing: Callable[[DataFrame], list[str]] = lambda table: []


class Build:
    """The stored tables at ``root`` and the log of their runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        """The last good content of a table."""
        return read_stored(self.spark, f"{self.root}/{name}")

    def log(self) -> DataFrame:
        """One row per built table (``problem`` is NULL) and per failed test or error of each attempt."""
        stored = read_if_exists(self.spark, f"{self.root}/log")
        return self.spark.createDataFrame([], LOG) if stored is None else stored

    def _note(self, run: str, name: str, attempt: int, problems: Sequence[str | None]) -> None:
        rows = self.spark.createDataFrame([(run, name, attempt, problem) for problem in problems], LOG)
        save_table(rows.coalesce(1), f"{self.root}/log", mode="append")

    def _store(self, step: Step) -> list[str]:
        """Build a table and return its problems; with any, the former content stays the visible one."""
        def accept(table: DataFrame) -> None:
            failing = step.failing(table)
            if failing:
                raise CheckFailed(*failing)

        try:
            update_versioned(self.spark, f"{self.root}/{step.name}", lambda stored: step.rows(), accept)
        except CheckFailed as failed:
            return list(failed.args)
        except (PySparkException, Py4JError) as error:
            return [str(error).splitlines()[0]]
        return []

    def run(self, steps: Sequence[Step], run: str) -> DataFrame:
        """Build all tables and report each one's status.

        ``steps`` come in order of dependency.  A step is tried three times;
        if it still fails, tables that depend on it stay as they were and all
        others are built.  Calling again with the same ``run`` keeps the
        tables that it has built and goes on with the others.
        """
        done = {r["table_name"] for r in self.log().where((F.col("run") == run) & F.col("problem").isNull()).select("table_name").collect()}
        failed, blockers, report = set(), {}, []
        for step in steps:
            blockers[step.name] = sorted({f for need in step.needs for f in ([need] if need in failed else blockers[need])})
            if blockers[step.name]:
                report.append((step.name, "stale", blockers[step.name], None))
                continue
            for attempt in range(1, ATTEMPTS + 1) if step.name not in done else ():
                problems = self._store(step)
                self._note(run, step.name, attempt, problems or [None])
                if not problems:
                    done.add(step.name)
                    break
            if step.name in done:
                report.append((step.name, "built", [], self.read(step.name).count()))
            else:
                failed.add(step.name)
                report.append((step.name, "failed", [], None))
        return self.spark.createDataFrame(report, "table_name string, status string, failed_upstream array<string>, table_rows long")


def failed_tests(report: DataFrame, *names: str) -> list[str]:
    """The tests of a report that ended in an error; a report has one row per declared test."""
    rows = report.where("verdict = 'error'").select(F.concat_ws(" ", *names).alias("test"), "failures").collect()
    return [f"{r['test']}: {r['failures']}" for r in rows]


def daily_steps(spark: SparkSession, data_dir: str, build: Build, as_of: datetime = AS_OF) -> list[Step]:
    """Contacts, staff, tickets, deals and the marts on them; each reads the stored tables that it needs."""
    raw, read = lambda name: read_raw(spark, data_dir, name), build.read

    def staff_tests(members: DataFrame) -> list[str]:
        report = history.staff_data_tests(staff.bronze_directory_users_job(spark, data_dir), members, staff.staff_xref(members, as_of))
        return failed_tests(report.where("table_name = 'staff'"), "test", "column_name")

    def accounts() -> DataFrame:
        members = read("staff_golden_record")
        return people.staff_xref_all_systems(
            staff.staff_xref(members, as_of), crm.crm_owner_xref(raw("crm_owners"), members), people.desk_people_xref(raw("desk_people"), members))

    def support_tickets() -> DataFrame:
        summary = read("ticket_summary")
        desk = read("staff_xref_all_systems").where(F.col("source_system") == SYSTEM_DESK)
        return publish.gold_support_tickets(summary, people.ticket_people_resolution(summary, desk), read("dim_staff"))

    return [
        Step("silver_contacts", [], lambda: crm.silver_contacts(raw("crm_contacts_raw"), as_of).select(*crm.CONTACT_COLUMNS)),
        Step("staff_golden_record", [], lambda: staff.staff_incremental(spark, data_dir), staff_tests),
        Step("silver_tickets", [], lambda: tickets.silver_full_load(spark, data_dir, as_of),
             lambda silver: failed_tests(checks.run_checks(silver, as_of), "check_name")),
        Step("ticket_summary", ["silver_tickets"], lambda: tickets.ticket_summary(read("silver_tickets"), as_of)),
        Step("daily_ticket_metrics", ["silver_tickets"], lambda: tickets.daily_metrics(read("silver_tickets"), as_of)),
        Step("sla_performance", ["silver_tickets"], lambda: tickets.sla_performance(read("silver_tickets"), as_of)),
        Step("dim_staff", ["staff_golden_record"], lambda: staff.dim_staff(read("staff_golden_record"))),
        Step("staff_xref_all_systems", ["staff_golden_record"], accounts),
        Step("silver_deals", ["staff_xref_all_systems"], lambda: crm.silver_deals(raw("crm_deals_raw"), read("staff_xref_all_systems"), as_of)),
        Step("gold_deals", ["silver_deals", "dim_staff"], lambda: crm.gold_deals(read("silver_deals"), read("dim_staff"))),
        Step("gold_support_tickets", ["ticket_summary", "staff_xref_all_systems", "dim_staff"], support_tickets),
    ]


def resumable_daily_build_job(spark: SparkSession, data_dir: str, target: str | None = None, as_of: datetime = AS_OF) -> DataFrame:
    """Build every stored table at ``target`` (a new folder by default) for the day of ``as_of``, or resume that day's build."""
    use_utc(spark)
    build = Build(spark, target or run_folder(spark, "daily_build"))
    return build.run(daily_steps(spark, data_dir, build, as_of), str(as_of.date()))
