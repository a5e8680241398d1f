"""Typed loading with quarantine.

Each raw table is read as stored, every declared column is converted with
``try_cast`` (no error on a bad value), and a row is set aside with its
reason when a value does not convert or a required column is NULL.  Valid
rows are written unchanged (exact repeats kept, text not trimmed), invalid
rows go to a quarantine dataset with the table name, the reason and the
original row as JSON.  Both writes replace earlier output whole, so a rerun
after a stop ends with exactly one complete copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from agora.sources.storage import job_dir
from agora.sources.tables import REQUIRED_COLUMNS, TABLE_NAMES, TABLE_SCHEMAS


def _raw(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def validate(raw: DataFrame, name: str) -> DataFrame:
    """Typed columns of ``name`` plus ``_reason`` (NULL for a valid row) and
    ``_raw`` (the row as stored, as JSON)."""
    declared = StructType.fromDDL(TABLE_SCHEMAS[name])
    present = set(raw.columns)
    typed, problems = [], []
    for field in declared.fields:
        if field.name in present:
            value = F.try_cast(F.col(field.name), field.dataType) if hasattr(F, "try_cast") else F.expr(
                f"try_cast(`{field.name}` AS {field.dataType.simpleString()})"
            )
            problems.append(F.when(F.col(field.name).isNotNull() & value.isNull(), F.lit(f"unconvertible {field.name}")))
            if isinstance(field.dataType, NumericType):
                exact = lambda column: F.expr(f"try_cast({column} AS DECIMAL(38,10))")
                stored = exact(f"`{field.name}`")
                problems.append(F.when(stored != value.cast("decimal(38,10)"), F.lit(f"inexact {field.name}")))
        else:
            value = F.lit(None).cast(field.dataType)
        typed.append(value.alias(field.name))
        if field.name in REQUIRED_COLUMNS[name]:
            problems.append(F.when(value.isNull(), F.lit(f"missing {field.name}")))
    reason = F.coalesce(*problems) if problems else F.lit(None).cast("string")
    return raw.select(*typed, reason.alias("_reason"), F.when(reason.isNotNull(), F.to_json(F.struct(*raw.columns))).alias("_raw"))


def load_marketplace_tables(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Read the seven raw tables under ``source``, quarantine invalid rows
    and write typed tables to ``<target>/tables/<name>`` (quarantine to
    ``<target>/quarantine/<name>``).  Returns one row per table: rows read,
    written and quarantined, counted from the written datasets."""
    target = (target or job_dir(spark, "typed_tables", source)).rstrip("/")
    summaries = []
    for name in TABLE_NAMES:
        raw = _raw(spark, source, name)
        checked = validate(raw, name)
        columns = [f.name for f in StructType.fromDDL(TABLE_SCHEMAS[name]).fields]
        checked.where(F.col("_reason").isNull()).select(*columns).write.mode("overwrite").parquet(
            f"{target}/tables/{name}"
        )
        checked.where(F.col("_reason").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), F.col("_raw").alias("row")
        ).write.mode("overwrite").parquet(f"{target}/quarantine/{name}")
        written = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{target}/tables/{name}")
        quarantined = spark.read.parquet(f"{target}/quarantine/{name}")
        flags = written.select(F.lit(1).alias("w"), F.lit(0).alias("q")).unionByName(
            quarantined.select(F.lit(0).alias("w"), F.lit(1).alias("q"))
        )
        summaries.append(
            flags.agg(
                F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("rows_written"),
                F.coalesce(F.sum("q"), F.lit(0)).cast("long").alias("rows_quarantined"),
            )
            .select(
                F.lit(name).alias("table_name"),
                F.lit(raw.count()).cast("long").alias("rows_read"),
                "rows_written",
                "rows_quarantined",
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def typed_tables_location(target: str) -> str:
    """Folder holding the typed tables written by :func:`load_marketplace_tables`."""
    return f"{target.rstrip('/')}/tables"


def _load_counts_sql(name: str) -> str:
    valid = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS[name])
    return (
        f"SELECT '{name}' AS table_name, COUNT(*) AS rows_read, "
        f"COUNT(*) FILTER (WHERE {valid}) AS rows_written, "
        f"COUNT(*) FILTER (WHERE NOT ({valid})) AS rows_quarantined FROM {name}"
    )


# Row counts when the stored types already match the declared ones, so only
# missing required values set rows aside.
LOAD_MARKETPLACE_TABLES_SQL = "\nUNION ALL\n".join(_load_counts_sql(name) for name in TABLE_NAMES)
