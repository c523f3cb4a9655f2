"""Find toxic passages by maximum-scoring segments of token log-odds.

A token's weight is how many more toxic than clean labelled texts hold it, as
log-odds under a Dirichlet prior.  A word's prior comes from all words
that begin with the same letters, so unseen forms of a toxic stem count too, and a
weight is lowered by its own uncertainty.  All other tokens weigh a little less
than nothing.  One linear scan then finds every maximal segment: a stretch whose
sum cannot be raised by growing or shrinking it.

By extreme-value theory ``K * n * exp(-rate * S)`` segments of score S are expected
by chance in a clean text of n tokens.  Segments that beat chance are significant;
their evidence is added up per text and turned into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read

_TOKENS = re.compile(r"[^\W\d_]+").findall
_SPANS = re.compile(r"[^\W\d_]+").finditer
_MEMORY = 200_000


@dataclass
class Model:
    """Token weights and the calibration from segment scores to a probability."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    stem_letters: int = 4
    drift: float = 0.1
    rate: float = 1.0
    chance: float = 0.1  # the K of extreme-value theory
    slope: float = 0.0
    offset: float = -20.0

    def weight(self, token: str) -> float:
        found = self.words.get(token)
        return self.stems.get(token[: self.stem_letters], 0.0) if found is None else found

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * evidence + self.offset))))


def maximal_segments(at: list[int], weights: list[float], drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first token, last token, score).

    ``at`` lists the positions of tokens with positive ``weights``; each token
    between them costs ``drift``.  Every segment remembers the nearest earlier one
    that starts from a lower running total, so each is passed over once."""
    low: list[float] = []
    high: list[float] = []
    span: list[tuple[int, int]] = []
    lower: list[int] = []
    total, last = 0.0, -1
    for position, weight in zip(at, weights):
        total -= drift * (position - last - 1)
        last = position
        start, first = total, position
        total += weight
        while True:
            j = len(low) - 1
            while j >= 0 and low[j] >= start:
                j = lower[j]
            if j < 0 or high[j] >= total:
                break
            start, first = low[j], span[j][0]
            del low[j:], high[j:], span[j:], lower[j:]
        low.append(start)
        high.append(total)
        span.append((first, position))
        lower.append(j)
    return [(a, b, h - s) for (a, b), s, h in zip(span, low, high)]


class Scanner:
    """Scores texts under a model, remembering the weights of tokens it has met."""

    def __init__(self, model: Model):
        self.model = model
        self.known: dict[str, float] = {}

    def passages(self, text: str) -> tuple[list[tuple[int, int, float]], float]:
        """Significant segments (by token) and the logarithm of their summed evidence."""
        model, known = self.model, self.known
        tokens = _TOKENS(text.lower())
        distinct = set(tokens)
        new = distinct.difference(known)
        if len(known) + len(new) > _MEMORY:
            known.clear()
            new = distinct
        for token in new:
            known[token] = model.weight(token)
        toxic = {token for token in distinct if known[token] > 0}
        if not toxic:
            return [], 0.0
        at = [i for i, token in enumerate(tokens) if token in toxic]
        found, evidence = [], 0.0
        for first, last, score in maximal_segments(at, [known[tokens[i]] for i in at], model.drift):
            over_chance = model.rate * score - math.log(model.chance * len(tokens) + 1)
            if over_chance > 0:
                found.append((first, last, score))
                evidence += over_chance
        return found, math.log1p(evidence)


def held_out(doc_id: Column, parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept out of all learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def _token_counts(texts: DataFrame, letters: int) -> DataFrame:
    """Toxic and clean texts with every word, and its first letters as ``stem``.

    The empty word stands for the texts themselves.  A text counts once however
    often it repeats a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (Counter(), Counter())
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic].update({"", *_TOKENS((text or "").lower())})
            words = sorted(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_pydict({"word": words, "toxic": [counts[1][w] for w in words], "clean": [counts[0][w] for w in words]})

    words = texts.select("text", "toxic").mapInArrow(run, "word string, toxic long, clean long")
    return words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).withColumn("stem", F.substring("word", 1, letters))


def _log_odds(toxic_texts: int, clean_texts: int) -> Column:
    """Log-odds of the rates with half a count of prior each, less 99 % uncertainty."""
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    return F.log(toxic / (toxic_texts + 1)) - F.log(clean / (clean_texts + 1)) - 2.33 * F.sqrt(1 / toxic + 1 / clean)


def _growth_rate(weights: list[float], shares: list[float], drift: float) -> float:
    """The positive root of ``sum(share * exp(rate * weight)) = 1``."""
    rest = max(0.0, 1 - sum(shares))

    def excess(rate: float) -> float:
        return sum(p * math.exp(rate * w) for p, w in zip(shares, weights)) + rest * math.exp(-rate * drift) - 1

    low, high = 0.0, 8.0 / max(weights)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return max(low, 1e-3)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton steps with a weak pull to zero."""
    design, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * beta
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(beta[0]), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, stem_letters: int = 4) -> Model:
    """Learn token weights and calibration from labelled documents not held out.

    ``labels`` has ``doc_id`` and ``toxic`` (0/1; null rows are ignored, of repeated
    ids the highest counts).  At most ``max_labels`` labelled ids, drawn by hash,
    are used, so the model's size is bounded.  Without examples of both classes
    the model finds nothing toxic.
    """
    usable = labels.where("doc_id is not null and toxic is not null").where(~held_out(F.col("doc_id")))
    sample = usable.groupBy("doc_id").agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    # At most max_labels pairs of numbers: small enough to broadcast at any input size.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")

    counts = _token_counts(texts, stem_letters).persist()
    ahead = counts.groupBy((F.col("word") == "").alias("texts")).agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).collect()
    total = {r.texts: r for r in ahead}
    if not total or not total[True].toxic or not total[True].clean:
        counts.unpersist()
        return Model()
    weight = _log_odds(total[True].toxic, total[True].clean)
    counts = counts.where("word <> ''")
    by_stem = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    stems = by_stem.withColumn("weight", weight).where("weight > 0.5").collect()
    # A word seen often enough to differ from its stem has a weight of its own.
    own = F.col("stem").isin([r.stem for r in stems]) & (F.col("clean") > 2) & (F.col("weight") <= 0.5)
    words = counts.withColumn("weight", weight).where((F.col("weight") > 0.5) | own).collect()
    counts.unpersist()

    model = Model({r.word: r.weight if r.weight > 0.5 else 0.0 for r in words}, {r.stem: r.weight for r in stems}, stem_letters)
    heavy = stems + [r for r in words if r.weight > 0.5 and r.stem not in model.stems]
    if heavy:
        shares = [(r.clean + 0.5) / (total[False].clean + 1) for r in heavy]
        model.rate = _growth_rate([r.weight for r in heavy], shares, model.drift)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(model)
        for batch in batches:
            evidence = [scanner.passages(text or "")[1] for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(evidence, pa.float64()), batch.column(1)], names=["evidence", "toxic"])

    seen = texts.mapInArrow(run, "evidence double, toxic int").groupBy(F.round("evidence", 2).alias("evidence"), "toxic").count().collect()
    x = np.repeat([r.evidence for r in seen], [r["count"] for r in seen])
    y = np.repeat([float(r.toxic) for r in seen], [r["count"] for r in seen])
    model.slope, model.offset = _logistic(x, y)
    return model


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` (probability of being toxic) and ``passages`` to ``docs``.

    ``passages`` lists the significant toxic stretches of the whole text as character
    positions ``start`` (from 0) and ``stop`` with their ``score``.  Null and empty
    texts have no passages and the score of a text without toxic tokens.  Needs
    ``doc_id`` and ``text``; returns ``doc_id``, ``score``, ``passages`` for each row.
    """
    place = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(model)
        for batch in batches:
            scores, passages = [], []
            for text in batch.column("text").to_pylist():
                found, evidence = scanner.passages(text or "")
                spans = [m.span() for m in _SPANS(text.lower())] if found else []
                scores.append(model.probability(evidence))
                passages.append([{"start": spans[a][0], "stop": spans[b][1], "score": s} for a, b, s in found])
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array(scores, pa.float64()), pa.array(passages, pa.list_(place))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "passages"])

    schema = "doc_id long, score double, passages array<struct<start: long, stop: long, score: double>>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def keep_clean(docs: DataFrame, model: Model, threshold: float) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores below ``threshold``."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(model)
        for batch in batches:
            clean = [model.probability(scanner.passages(t or "")[1]) < threshold for t in batch.column(names.index("text")).to_pylist()]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def scored_documents(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of the documents table, learned from its labels outside the held-out part."""
    docs = read(spark, folder, "documents")
    scored = score_toxicity(docs, train(docs, read(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "passages"
    )
