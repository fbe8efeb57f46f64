"""Catalog jobs over the nine landed tables (inventory, column report, samples)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverline.config import RAW_TABLES
from silverline.plans.common import materialize
from silverline.session import run_folder, use_utc
from silverline.sources.catalog import column_catalog, export_sample, table_inventory, write_report_csv
from silverline.sources.raw import read_raw


def landed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {name: read_raw(spark, data_dir, name) for name in RAW_TABLES}


def table_inventory_job(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Landed tables with row counts and the number of tables per name prefix."""
    return table_inventory(landed_tables(spark, data_dir), prefix)


def column_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column report, also written as one CSV file with a header."""
    report = materialize(spark, column_catalog(landed_tables(spark, data_dir)), "column_report")
    out = run_folder(spark, "column_catalog")
    write_report_csv(report.orderBy("table_name", "ordinal_position"), out)
    return report


def export_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten rows of each non-empty landed table, also written as CSV per table."""
    return export_sample(landed_tables(spark, data_dir), run_folder(spark, "export_sample"))
