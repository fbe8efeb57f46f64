"""HR export: a silver employee table and field-level survivorship into staff.

HR wins job title and department, the directory wins phone, and HR adds
the employee ID and hire date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions import clean_text
from silverline.operators.dedupe import latest_per_key
from silverline.operators.incremental import incremental_entity
from silverline.session import run_folder, use_utc
from silverline.sources.raw import read_raw
from silverline.sources.store import update_versioned

HR_COLUMNS = ["erp_employee_id", "email", "hire_date", "job_title", "department", "phone", "_source_updated_at"]
ENRICHED_COLUMNS = ["ms_graph_id", "email", "erp_employee_id", "job_title", "department", "phone", "hire_date", "hr_matched"]


def silver_hr_staff(hr: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Latest typed row per employee (filter -> dedupe -> type -> merge)."""
    def contract(latest: DataFrame) -> DataFrame:
        return latest.select(
            "erp_employee_id",
            F.lower(clean_text("email")).alias("email"),
            F.try_to_date(F.col("hire_date"), "yyyy-MM-dd").alias("hire_date"),
            clean_text("job_title").alias("job_title"),
            clean_text("department").alias("department"),
            clean_text("phone").alias("phone"),
            F.col("_extracted_at").alias("_source_updated_at"),
        )

    return incremental_entity(
        hr, existing, ["erp_employee_id"], "_extracted_at",
        [F.col("_extracted_at").desc_nulls_last(), F.col("job_title").desc_nulls_last()],
        contract, "_source_updated_at")


def enrich_staff(staff: DataFrame, hr: DataFrame) -> DataFrame:
    """One row per staff row with HR attributes merged field by field.

    For each email the newest HR row wins (tie by greater employee ID);
    HR rows without an email match nothing.
    """
    per_email = latest_per_key(hr.where(F.col("email").isNotNull()), ["email"],
                               [F.col("_source_updated_at").desc_nulls_last(),
                                F.col("erp_employee_id").desc_nulls_last()])
    h = per_email.select(
        F.col("email").alias("_hr_email"), F.col("erp_employee_id").alias("_hr_id"),
        F.col("job_title").alias("_hr_title"), F.col("department").alias("_hr_dept"),
        F.col("phone").alias("_hr_phone"), F.col("hire_date"),
    )
    joined = staff.join(h, F.col("email") == F.col("_hr_email"), "left")
    matched = F.col("_hr_email").isNotNull()
    return joined.select(
        "ms_graph_id", "email",
        F.when(matched, F.col("_hr_id")).otherwise(F.col("erp_employee_id")).alias("erp_employee_id"),
        F.coalesce("_hr_title", "job_title").alias("job_title"),
        F.coalesce("_hr_dept", "department").alias("department"),
        F.coalesce("phone", "_hr_phone").alias("phone"),
        "hire_date",
        matched.alias("hr_matched"),
    )


def silver_hr_staff_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Latest typed row per HR employee, merged into the stored table at ``target`` (a new one by default)."""
    use_utc(spark)
    hr = read_raw(spark, data_dir, "hr_staff")
    return update_versioned(spark, target or run_folder(spark, "silver_hr_staff"),
                            lambda existing: silver_hr_staff(hr, existing))


def enrich_staff_from_hr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff records with HR title, department, employee ID and hire date merged field by field."""
    from silverline.plans.staff import staff_full_load
    use_utc(spark)
    return enrich_staff(staff_full_load(spark, data_dir), silver_hr_staff(read_raw(spark, data_dir, "hr_staff")))
