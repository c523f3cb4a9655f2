"""Named Parquet tables of a warehouse folder, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PREFS_TYPE = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("newsletter", T.BooleanType()),
        T.StructField("locale", T.StringType()),
    ]
)

# Declared schema of the customer export records (one JSON object per line).
CUSTOMER_RECORD_FIELDS = T.StructType(
    [
        T.StructField("C_CUSTOMER_ID", T.StringType()),
        T.StructField("C_CUSTOMER_SK", T.LongType()),
        T.StructField("C_SALUTATION", T.StringType()),
        T.StructField("C_FIRST_NAME", T.StringType()),
        T.StructField("C_LAST_NAME", T.StringType()),
        T.StructField("C_EMAIL_ADDRESS", T.StringType()),
        T.StructField("C_PREFERRED_CUST_FLAG", T.StringType()),
        T.StructField("C_BIRTH_DAY", T.IntegerType()),
        T.StructField("C_BIRTH_MONTH", T.IntegerType()),
        T.StructField("C_BIRTH_YEAR", T.IntegerType()),
        T.StructField("C_BIRTH_COUNTRY", T.StringType()),
        T.StructField("C_LOGIN", T.StringType()),
        T.StructField("C_ACCTBAL", T.DoubleType()),
        T.StructField("C_LAST_REVIEW_DATE_SK", T.LongType()),
        T.StructField("C_PREFS", PREFS_TYPE),
    ]
)

# Warehouse history columns before any schema evolution.
HISTORY_VALUE_COLUMNS = [
    "c_customer_id",
    "c_customer_sk",
    "c_salutation",
    "c_preferred_cust_flag",
    "c_birth_day",
    "c_birth_month",
    "c_birth_year",
    "c_birth_country",
    "c_login",
    "c_acctbal",
    "c_last_review_date_sk",
    "c_email_domain",
]
AUDIT_COLUMNS = ["is_current", "etl_datetime", "created_by", "deactivated_date"]
HISTORY_COLUMNS = HISTORY_VALUE_COLUMNS + AUDIT_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


class Warehouse:
    """The tables of one warehouse folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
