"""silverline: bronze -> silver -> gold analytics for SaaS data on Spark.

The library lands raw API records, cleans, deduplicates and merges them
incrementally, resolves people across systems into one staff record, and
builds service-desk marts (ticket summary, daily KPIs with backlog, SLA
compliance), with profiling, data-quality checks and reconciliation.

Every transformation is a plain function from DataFrames to a DataFrame;
jobs (functions of ``(spark, data_dir)``) read the landed tables and call
them.  Transformations read no clock: the reporting instant ``as_of`` is
always an argument.
"""

__version__ = "0.1.0"
