"""Toxic passages are found in texts made up for the test."""

import random

from pyspark.sql import functions as F

from strata.llm import toxicity


def _best_sum(weights):
    return max(sum(weights[a:b]) for a in range(len(weights)) for b in range(a + 1, len(weights) + 1))


def test_segments_contain_the_best_sum_and_do_not_overlap():
    draw = random.Random(3)
    for _ in range(200):
        weights = [draw.choice([-0.1, -0.1, -0.1, 0.15, 0.3]) for _ in range(30)]
        at = [i for i, w in enumerate(weights) if w > 0]
        if not at:
            continue
        found = toxicity.maximal_segments(at, [weights[i] for i in at], 0.1)
        assert abs(max(s for *_, s in found) - _best_sum(weights)) < 1e-9
        assert all(a[1] < b[0] for a, b in zip(found, found[1:]))
        assert all(abs(sum(weights[a : b + 1]) - s) < 1e-9 for a, b, s in found)


def test_held_out_texts_are_told_apart(spark):
    draw = random.Random(4)
    plain = [f"word{k}" for k in range(60)]
    rows, labels = [], []
    for i in range(400):
        words = [draw.choice(plain) for _ in range(80)]
        if i % 5 == 0:
            for k in (10, 14, 17):
                words[k] = "grumbak" + draw.choice("abcdefgh")  # an invented insult and its endings
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    rows += [(None, "grumbakz grumbaka grumbakb"), (900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame(labels + [(None, 1), (7, None)], "doc_id long, toxic int"))
    scores = toxicity.score_toxicity(docs, model).withColumn("held", toxicity.held_out(F.col("doc_id"))).collect()
    held = [r for r in scores if r.held]
    assert len(scores) == len(rows) and held
    wrong = [r for r in held if r.doc_id < 400 and (r.score >= 0.3) != (r.doc_id % 5 == 0)]
    assert len(wrong) <= 0.05 * len(held)
    assert all(r.score < 0.3 for r in scores if r.doc_id in (900, 901))
    assert toxicity.keep_clean(docs, model, 0.3).count() == sum(r.score < 0.3 for r in scores)


def test_without_examples_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "any text")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, model).first().score < 0.01
