"""Handing over and erasing the data of a tenant who leaves.

Shared tables are not changed in place: what remains of each is written to a new folder, which the
caller then gives the table's name. Every step is written once. A step that was complete before a stop
is not repeated, and one that was not is written anew in a folder of its own. So a job that starts
again ends with the same export, even if some tables have lost the tenant's rows by then.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow import session
from tenantflow.sources.tables import read_table

#: The column that names the tenant in each shared table.
TENANT_COLUMNS = {
    "companies": "id",
    "campaigns": "company_id",
    "ads": "company_id",
    "ad_clicks": "company_id",
    "ad_impressions": "company_id",
    "statement_log": "tenant_id",
}

TENANT_OFFBOARDING_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) FILTER (WHERE {column} = 1) AS exported_rows,\n"
    f"       count(*) FILTER (WHERE {column} IS DISTINCT FROM 1) AS remaining_rows FROM {table}"
    for table, column in TENANT_COLUMNS.items()
)


def write_once(rows: DataFrame, root: str, step: str) -> DataFrame:
    """``rows`` as the first complete run of ``step`` under ``root`` wrote them."""
    spark, done = rows.sparkSession, f"{root}/done/{step}"
    try:
        folder = spark.read.schema("folder string").parquet(done).agg(F.min("folder")).first()[0]
    except AnalysisException as error:  # not complete yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        folder = None
    if folder is None:
        folder = f"{root}/{step}/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(done)
    return spark.read.schema(rows.schema).parquet(folder)


def offboard(tables: Mapping[str, DataFrame], tenant: int, root: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Each table's export and what remains of it. No table is rewritten before all are exported."""
    owned = {name: F.col(TENANT_COLUMNS[name]).eqNullSafe(F.lit(tenant)) for name in tables}
    exports = {name: write_once(rows.where(owned[name]), root, f"export/{name}") for name, rows in tables.items()}
    return {name: (exports[name], write_once(rows.where(~owned[name]), root, f"remaining/{name}")) for name, rows in tables.items()}


def tenant_offboarding(spark: SparkSession, tables_dir: str, company_id: int = 1) -> DataFrame:
    """Export a company's rows of every shared table, write the tables without them, and count both."""
    tables = {name: read_table(spark, tables_dir, name) for name in TENANT_COLUMNS}
    parts = offboard(tables, company_id, session.scratch_path(spark, f"offboarding-{company_id}"))
    counts = [
        rows.agg(F.count("*").alias("n")).select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "n")
        for name, pair in parts.items()
        for kind, rows in zip(("exported", "remaining"), pair, strict=True)
    ]
    return reduce(DataFrame.union, counts).groupBy("table_name").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(f"{kind}_rows") for kind in ("exported", "remaining")]
    )
