"""Field-level encryption of personal data with AES-GCM (authenticated).

``aes_encrypt`` in GCM mode draws a fresh random IV per value and appends an
authentication tag, so equal plaintexts give different ciphertexts and a wrong
key or an altered value fails to decrypt.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def new_key_file(spark: SparkSession, path: str) -> str:
    """Write a random 256-bit key in hex to the new text folder ``path``."""
    spark.createDataFrame([(secrets.token_hex(32),)], "key string").coalesce(1).write.text(path)
    return path


def key_from_file(spark: SparkSession, path: str) -> Column:
    """The key held by a text file, read when the query runs, so that no plan or event
    log shows it.  A file without exactly one 256-bit hex key fails the query."""
    lines = spark.read.text(path).select(F.trim("value").alias("key")).where("key <> ''")
    one = lines.agg(F.count("key").alias("keys"), F.unhex(F.max("key")).alias("key"))
    valid = (F.col("keys") == 1) & (F.length("key") == 32)
    return one.select(F.when(valid, F.col("key")).otherwise(F.raise_error(F.lit("the key file must hold one 256-bit key in hex")))).scalar()


def encrypt_columns(df: DataFrame, columns: Sequence[str], key: Column) -> DataFrame:
    """Replace each column by its ciphertext (binary); null stays null."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot encrypt missing columns {missing}")
    out = df
    for c in columns:
        col = F.col(f"`{c}`")
        out = out.withColumn(c, F.when(col.isNull(), F.lit(None).cast("binary")).otherwise(F.aes_encrypt(col, key, F.lit("GCM"))))
    return out


def decrypt_column(col: Column, key: Column) -> Column:
    """Plaintext of a value made by :func:`encrypt_columns`; fails on a wrong key."""
    return F.aes_decrypt(col, key, F.lit("GCM")).cast("string")
