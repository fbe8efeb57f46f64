"""One person behind the accounts of directory, service desk, CRM and HR.

Accounts that ever had an email or an employee ID in common belong to one
person, and so do accounts that are linked through others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.config import SYSTEM_CRM, SYSTEM_DESK, SYSTEM_DIRECTORY
from silverline.functions import clean_text, normalize_email
from silverline.operators.groups import connected_groups
from silverline.plans.common import materialize
from silverline.session import use_utc
from silverline.sources.raw import read_raw

SYSTEM_HR = "erp_legacy"
#: Systems in which a person has one account at most.
SINGLE_ACCOUNT = (SYSTEM_DIRECTORY, SYSTEM_HR)


def account_values(rows: DataFrame, system: str, native_id: str, email: Column, employee: Column | None = None) -> DataFrame:
    """One row per account and identifying value, from all landed rows; a row without values gives NULL."""
    employee = F.lit(None).cast("string") if employee is None else employee
    values = F.array_compact(F.array(F.concat(F.lit("email:"), clean_text(email)), F.concat(F.lit("employee:"), clean_text(employee))))
    return rows.select(
        F.lit(system).alias("source_system"), clean_text(F.col(native_id).cast("string")).alias("source_user_id"),
        F.explode_outer(values).alias("value")).where("source_user_id is not null").distinct()


def group_accounts(values: DataFrame) -> DataFrame:
    """Every account with its person, how many accounts that person has, and whether some conflict."""
    spark = values.sparkSession
    member = F.concat_ws(":", "source_system", "source_user_id")
    groups = connected_groups(values.select(member.alias("member"), "value"), lambda rows: materialize(spark, rows, "account_groups"))
    accounts = values.select("source_system", "source_user_id", member.alias("member")).distinct().join(groups, "member")
    of_system = lambda system: F.count_if(F.col("source_system") == system)
    persons = accounts.groupBy("group").agg(
        F.count("*").alias("accounts"), F.greatest(*[of_system(s) for s in SINGLE_ACCOUNT]).alias("most"))
    return accounts.join(persons, "group").select(
        "source_system", "source_user_id", F.col("group").alias("person_id"), "accounts", (F.col("most") > 1).alias("is_conflict"))


def person_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accounts by person, and apart from them the persons whose accounts conflict."""
    use_utc(spark)
    lower = lambda c: F.lower(F.trim(F.col(c)))
    values = [
        account_values(read_raw(spark, data_dir, "dir_users_raw"), SYSTEM_DIRECTORY, "id",
                       normalize_email("mail", "userPrincipalName"), F.col("employeeId")),
        account_values(read_raw(spark, data_dir, "desk_people"), SYSTEM_DESK, "id", lower("primary_email")),
        account_values(read_raw(spark, data_dir, "crm_owners"), SYSTEM_CRM, "hubspot_owner_id", lower("email")),
        account_values(read_raw(spark, data_dir, "hr_staff"), SYSTEM_HR, "erp_employee_id", lower("email"), F.col("erp_employee_id")),
    ]
    values = materialize(spark, reduce(DataFrame.unionByName, values), "account_values")
    accounts = materialize(spark, group_accounts(values), "person_accounts")
    materialize(spark, accounts.where("is_conflict"), "conflicting_accounts")
    return accounts
