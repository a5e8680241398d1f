"""Tables that are replaced whole while others read them.

Every write goes to a new folder. Only when all its rows are there does the catalog
table change its location to that folder, in one step. Until then, and after a stop
half-way, readers see the earlier rows. Folders of earlier versions stay for readers
that still use them, until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from agora.sources.storage import shared_root


def replace_table(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Makes ``rows`` the content of the catalog table ``name`` and returns the table. Versions are
    written under ``folder``, by default one in the shared checkpoint folder."""
    spark = rows.sparkSession
    version = f"{(folder or f'{shared_root(spark)}/agora/tables/{name}').rstrip('/')}/version-{uuid.uuid4().hex}"
    rows.write.parquet(version)
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == rows.dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # its columns changed; the table is external, so its files stay
        spark.catalog.createTable(name, version, "parquet", rows.schema)
    # Read by path: a later version does not change what was returned here.
    return spark.read.schema(rows.schema).parquet(version)
