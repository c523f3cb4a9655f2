"""Writing intermediate tables with bounded Arrow batches."""

import pyarrow as pa

from strata.llm.tables import saved


def test_saved_bounds_arrow_batches(spark):
    texts = spark.range(400).selectExpr("repeat('ab c', 1000) AS text").coalesce(1)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    found = saved(texts.mapInArrow(sizes, "rows long, size long"), "batch-sizes", 100_000).collect()
    assert sum(r["rows"] for r in found) == 400
    assert max(r["size"] for r in found) < 120_000
    assert spark.conf.get(setting) == before
