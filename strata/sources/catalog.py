"""Target tables in the Spark session catalog, created and extended with DDL.

Text columns are declared ``VARCHAR(1000)``, so inserting a longer value fails
instead of being truncated (a cast alone does not check the length).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import snapshots

# Partition column of target tables: 'open' for rows that later runs may change, and one
# value for the closed rows of each run.
PART = "part"


def _ddl_type(data_type: str) -> str:
    return "VARCHAR(1000)" if data_type == "string" else data_type


def reconcile_table(spark: SparkSession, database: str, table: str, columns: list[dict], location: str, in_parts: bool = False) -> None:
    """Create ``database.table`` if absent, then add the columns it lacks.

    Existing columns keep their position and type; added columns read null in
    existing rows.  Adding a column that exists would raise, so the difference
    is computed first.  ``in_parts`` makes a new table one for :func:`fill_from_store`.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}/{database}.db'")
    name = f"`{database}`.`{table}`"
    if not spark.catalog.tableExists(f"{database}.{table}"):
        ddl = ", ".join(f"`{c['column_name']}` {_ddl_type(c['data_type'])}" for c in columns)
        parts = f", `{PART}` STRING) USING parquet PARTITIONED BY (`{PART}`)" if in_parts else ") USING parquet"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}{parts}")
        return
    have = {f.name.lower() for f in spark.table(name).schema.fields}
    missing = [c for c in columns if c["column_name"].lower() not in have]
    if missing:
        ddl = ", ".join(f"`{c['column_name']}` {_ddl_type(c['data_type'])}" for c in missing)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({ddl})")


def _insert(spark: SparkSession, name: str, rows: DataFrame, mode: str) -> None:
    """Overwrite by column name; columns that ``rows`` lacks are null."""
    fields = spark.table(name).schema.fields
    have = {c.lower() for c in rows.columns}
    aligned = rows.select([F.col(f"`{f.name}`") if f.name.lower() in have else F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    # Inserts by name take the mode from the session, not from the writer.
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, mode)
    try:
        # At most two partitions: the open rows and those that one run closed.
        with snapshots.open_partitions(spark, 2):
            aligned.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(setting, before)


def replace_rows(spark: SparkSession, database: str, table: str, rows: DataFrame, columns: list[dict], location: str) -> None:
    """Make ``rows`` the whole content of a table.  Text over its limit fails the load."""
    reconcile_table(spark, database, table, columns, location)
    _insert(spark, f"`{database}`.`{table}`", rows, "static")


def fill_from_store(spark: SparkSession, database: str, table: str, store: str, columns: list[dict], location: str) -> None:
    """Bring a target table up to the newest snapshot of the history in ``store``.

    If the table holds the snapshot before, only that run's changes are written: its open
    rows replace the table's in the partition 'open', and the rows it closed become a
    partition of their own.  Both appear together, and a repeated call changes nothing.
    Otherwise the table is loaded anew."""
    reconcile_table(spark, database, table, columns, location, in_parts=True)
    name = f"`{database}`.`{table}`"
    versions = snapshots.committed_versions(spark, store)
    held = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    next_one = len(versions) > 1 and (held.get("strata.store"), held.get("strata.version")) == (store, str(versions[-2]))
    rows = snapshots.read_kinds(spark, store, only_newest=next_one)
    part = F.when(F.col("_kind") == "live", "open").otherwise(f"closed-{versions[-1]:08d}")
    _insert(spark, name, rows.withColumn(PART, part), "dynamic" if next_one else "static")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('strata.store' = '{store}', 'strata.version' = '{versions[-1]}')")
