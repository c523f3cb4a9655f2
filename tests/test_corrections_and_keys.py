"""Files corrected more than once, and the key that encrypts personal data.

All rows and keys are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.operators import crypto, delivery

from .conftest import data_dir


def test_every_correction_is_compared_with_the_file_it_replaces(spark):
    at = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame([(i, "f.txt", at + dt.timedelta(days=i)) for i in (1, 2, 3)] + [(4, "g.txt", at)], "file_id long, file_name string, arrived_at timestamp")
    sides = delivery.correction_sides(files)
    assert sorted((r.correction.file_id, r.file_id, r.is_new) for r in sides.collect()) == [(2, 1, False), (2, 2, True), (3, 2, False), (3, 3, True)]
    # "a" changes and changes back, "b" only comes with the first correction and goes
    # with the second, "c" changes once, null is a key, "same" never changes.
    held = {
        1: [("a", "A", 1), ("c", "x", 1), (None, None, 1), ("same", None, None)],
        2: [("a", "X", 1), ("b", "B", 1), ("c", None, 1), (None, "n", 1), ("same", None, None)],
        3: [("a", "A", 1), ("a", "A", 1), ("c", None, 1), (None, "n", 1), ("same", None, None)],
    }
    rows = spark.createDataFrame([(i, *r) for i, rs in held.items() for r in rs], "file_id long, id string, login string, n long")
    got = delivery.correction_changes(rows.join(sides, "file_id"), "id", ["id", "login", "n"]).collect()
    assert {(r.file_name, r.id): (r.change, r.changed_columns) for r in got} == {
        ("f.txt", "a"): ("changed", ["login"]),
        ("f.txt", "b"): ("withdrawn", ["id", "login", "n"]),
        ("f.txt", "c"): ("changed", ["login"]),
        ("f.txt", None): ("changed", ["login"]),
    }
    assert len(got) == 4


def test_swapped_values_change_rows_but_no_column(spark):
    rows = [("f", 1, False, "k", "a", 1), ("f", 1, False, "k", "b", 2), ("f", 1, True, "k", "a", 2), ("f", 1, True, "k", "b", 1)]
    rows = spark.createDataFrame(rows, "file_name string, correction int, is_new boolean, id string, x string, y int")
    assert [tuple(r) for r in delivery.correction_changes(rows, "id", ["id", "x", "y"]).collect()] == [("f", "k", "changed", [])]


def test_personal_data_decrypts_with_the_key_file_and_plans_hide_the_key(spark, tmp_path):
    key = "0f" * 32
    (tmp_path / "key.txt").write_text(key + "\n")
    folder = data_dir("sf0.001")
    out = jobs.encrypt_pii_fields(spark, folder, str(tmp_path / "key.txt"))
    plain = out.select("file_id", crypto.decrypt_column(F.col("C_EMAIL_ADDRESS"), F.unhex(F.lit(key))).alias("C_EMAIL_ADDRESS"))
    given = spark.read.parquet(f"{folder}/customer_records.parquet").select("file_id", "C_EMAIL_ADDRESS")
    assert plain.exceptAll(given).isEmpty() and given.exceptAll(plain).isEmpty()
    out.collect()
    plan = out._jdf.queryExecution().toString().lower()
    assert key not in plan and "0f, 0f" not in plan and "15, 15" not in plan


def test_a_new_key_is_kept(spark, tmp_path):
    path = crypto.new_key_file(spark, f"{tmp_path}/key")
    row = spark.createDataFrame([("Ada",), (None,)], "name string")
    sealed = crypto.encrypt_columns(row, ["name"], crypto.key_from_file(spark, path))
    assert [r[0] for r in sealed.select(crypto.decrypt_column(F.col("name"), crypto.key_from_file(spark, path))).collect()] == ["Ada", None]


@pytest.mark.parametrize("text", ["", "0f", "0f" * 32 + "\n" + "1f" * 32, "zz" * 32])
def test_a_bad_key_file_fails(spark, tmp_path, text):
    (tmp_path / "key.txt").write_text(text)
    row = spark.createDataFrame([("Ada",)], "name string")
    with pytest.raises(Exception, match="one 256-bit key"):
        crypto.encrypt_columns(row, ["name"], crypto.key_from_file(spark, str(tmp_path / "key.txt"))).collect()
