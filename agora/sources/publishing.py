"""Hand the reporting views to a BI tool.

* :func:`publish_reporting_views` registers the twelve views by name in the
  session catalog (temporary views; rankings are computed when the views are made).
* :func:`export_bi_reports` writes each view to its own Parquet dataset,
  replacing an earlier dataset of that name whole.
* :func:`refresh_bi_dataset` is the scheduled end-to-end run: typed load
  with quarantine, views over the written tables, export.
* :func:`upsert_monthly_performance` brings a stored monthly table up to
  date month by month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.plans.reports import REPORTING_VIEWS, monthly_performance
from agora.sources.loading import load_marketplace_tables, typed_tables_location
from agora.sources.storage import job_dir, shared_root
from agora.sources.tables import Marketplace


def register_views(m: Marketplace) -> list[str]:
    """Create or replace the twelve reporting views; returns their names."""
    for name, fn in REPORTING_VIEWS.items():
        fn(m).createOrReplaceTempView(name)
    return list(REPORTING_VIEWS)


def _row_counts(spark: SparkSession, frames: dict[str, DataFrame], column: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("view_name"), column) for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def publish_reporting_views(spark: SparkSession, source: str) -> DataFrame:
    """Register the twelve views over the tables under ``source`` and return
    each name with the number of rows reading it returns."""
    names = register_views(Marketplace.read(spark, source))
    return _row_counts(spark, {n: spark.table(n) for n in names}, "row_count")


def _export(spark: SparkSession, m: Marketplace, target: str) -> DataFrame:
    target = target.rstrip("/")
    register_views(m)
    for name in REPORTING_VIEWS:
        spark.table(name).write.mode("overwrite").parquet(f"{target}/{name}")
    return _row_counts(spark, {n: spark.read.parquet(f"{target}/{n}") for n in REPORTING_VIEWS}, "rows_written")


def export_bi_reports(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write each reporting view over ``source`` to ``<target>/<view name>``
    (Parquet; an earlier dataset of that name is replaced whole) and return
    the rows written per view, read back from the datasets."""
    target = target or f"{job_dir(spark, 'bi_reports', source)}/reports"
    return _export(spark, Marketplace.read(spark, source), target)


def refresh_bi_dataset(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Load and validate the raw tables, rebuild the twelve views from the
    written typed tables and export them under ``<target>/reports``.  Each
    step replaces its output whole, so a run started again after a stop
    ends with the same datasets as one uninterrupted run."""
    target = (target or job_dir(spark, "bi_refresh", source)).rstrip("/")
    load_marketplace_tables(spark, source, target).collect()
    typed = Marketplace.read(spark, typed_tables_location(target), layout="folder")
    return _export(spark, typed, f"{target}/reports")


MONTH_KEY = "month"


def monthly_performance_changes(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Months to update, insert or delete: ``action`` is 'update' when any
    value differs (NULL-safe), 'insert' for a new month, 'delete' for a
    month that no longer occurs.  Unchanged months do not appear."""
    values = [c for c in current.columns if c != MONTH_KEY]
    c, s = current.alias("c"), stored.alias("s")
    joined = c.join(s, F.col(f"c.{MONTH_KEY}").eqNullSafe(F.col(f"s.{MONTH_KEY}")), "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"c.{v}").eqNullSafe(F.col(f"s.{v}")) for v in values])
    in_c = F.col("c.total_orders").isNotNull()
    in_s = F.col("s.total_orders").isNotNull()
    action = F.when(in_c & ~in_s, "insert").when(~in_c & in_s, "delete").when(~same, "update")
    return joined.select(
        F.coalesce(F.col(f"c.{MONTH_KEY}"), F.col(f"s.{MONTH_KEY}")).alias(MONTH_KEY),
        action.alias("action"),
        *[F.col(f"c.{v}").alias(v) for v in values],
    ).where(F.col("action").isNotNull())


def upsert_monthly_performance(spark: SparkSession, source: str, target_table: str | None = None) -> DataFrame:
    """Merge :func:`monthly_performance` over ``source`` into the catalog
    table ``target_table``, a Parquet table partitioned by month: partitions of
    changed months are replaced, new months added, vanished months dropped.
    Files of unchanged months stay as they are, so a second run changes
    nothing.  Returns the table's rows."""
    target_table = target_table or "agora_monthly_performance"
    current = monthly_performance(spark, source)
    if not spark.catalog.tableExists(target_table):
        current.write.partitionBy(MONTH_KEY).saveAsTable(target_table)
    elif MONTH_KEY not in [c.name for c in spark.catalog.listColumns(target_table) if c.isPartition]:
        raise ValueError(f"{target_table} must be partitioned by {MONTH_KEY}")
    else:
        shared_root(spark)
        changes = monthly_performance_changes(current, spark.table(target_table).select(*current.columns)).checkpoint()
        _replace_months(spark, target_table, changes)
    return spark.table(target_table).select(*current.columns)


def _replace_months(spark: SparkSession, table: str, changes: DataFrame) -> None:
    months = changes.select(MONTH_KEY, "action").collect()  # a row for each changed month
    if any(action != "delete" for _, action in months):
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
        rows = changes.where("action != 'delete'").drop("action").repartition(1)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH_KEY).parquet(location)
    for month, action in months:
        partition = f"PARTITION ({MONTH_KEY} = {f"DATE'{month}'" if month else 'NULL'})"
        spark.sql(f"ALTER TABLE {table} {'DROP IF EXISTS' if action == 'delete' else 'ADD IF NOT EXISTS'} {partition}")
    spark.catalog.refreshTable(table)
