"""Document fingerprints under edit distance, by randomised edit embedding.

All texts are read by the same random walk: at each time step the walk either
stays on its character or moves on, as a random bit for that step and character
says.  Two texts that differ by few edits fall back into step soon after each, so
the characters under the walk agree at most times: edit distance becomes Hamming
distance.  A fingerprint samples 256 of these times and writes each character as
one hexadecimal digit.  A sampled time depends on the text's length only through
rare jumps, so texts of similar length are sampled at the same times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read

DIGITS = 256
_PERIOD = 1 << 16
_CHUNK_CHARS = 4_000_000


@lru_cache(maxsize=1)
def _walk_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Steps until the walk moves on, by character class and time; the digit of each
    class; the times at which each sample jumps."""
    draw = np.random.default_rng(20240102)
    stay = np.empty((256, _PERIOD), dtype=np.uint8)
    times = np.arange(_PERIOD)
    for row in stay:
        moves = np.flatnonzero(draw.integers(0, 2, _PERIOD))
        moves = np.r_[moves, moves[0] + _PERIOD]
        row[:] = np.minimum(moves[np.searchsorted(moves, times)] - times, 254) + 1
    # Jump times r, r', ...: for every length the last one below it is uniform.
    jumps = np.zeros((DIGITS, 120), dtype=np.int64)
    for k in range(1, 120):
        ahead = (jumps[:, k - 1] + 1) / np.maximum(draw.random(DIGITS), 1e-9)
        jumps[:, k] = np.minimum(ahead, 2.0**60).astype(np.int64)
    return stay.ravel(), draw.permutation(np.arange(256) % 16).astype(np.uint8), jumps


def _classes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character classes of all texts in a row, and where each text starts."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    spread = (codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)
    return spread.astype(np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])]


def _walk(classes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Time at which each walk reaches each of its characters, and where it ends."""
    stay = _walk_tables()[0]
    order = np.argsort(-sizes, kind="stable")
    first, now = starts[order], begin[order].copy()
    alive = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), side="left")
    reached = np.zeros(len(classes), dtype=np.int64)
    for step, count in enumerate(alive.tolist()):
        at, time = first[:count] + step, now[:count]
        reached[at] = time
        time += stay[classes[at].astype(np.int64) * _PERIOD + (time & (_PERIOD - 1))]
    ends = np.empty_like(now)
    ends[order] = now
    return reached, ends


def _sampled(size: int) -> np.ndarray:
    """The sampled times for a text of ``size`` characters, whose walk takes about twice that."""
    jumps = _walk_tables()[2]
    return np.take_along_axis(jumps, (jumps < max(1, 2 * size)).sum(axis=1, keepdims=True) - 1, axis=1).ravel()


def _digits(classes: np.ndarray, reached: np.ndarray, end: int) -> np.ndarray:
    """One digit for each sample: the character under the walk, 0 past its end."""
    if not len(classes):
        return np.zeros(DIGITS, dtype=np.uint8)
    times = _sampled(len(classes))
    found = _walk_tables()[1][classes[np.searchsorted(reached, times, side="right") - 1]]
    return np.where(times < end, found, 0).astype(np.uint8)


def _hex(digits: np.ndarray) -> str:
    return (digits[::2] * 16 + digits[1::2]).tobytes().hex()


def fingerprints(texts: list[str]) -> list[str]:
    """Fingerprint of each whole text; equal texts have equal ones."""
    return [_hex(d) for d in _embedded(texts)[0]]


def _embedded(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    classes, starts = _classes(texts)
    sizes = np.diff(starts)
    reached, ends = _walk(classes, starts[:-1], sizes, np.zeros(len(texts), dtype=np.int64))
    digits = [_digits(classes[a:b], reached[a:b], e) for a, b, e in zip(starts, starts[1:], ends)]
    return digits, classes, starts, reached


def _compare(ids: list[int | None], texts: list[str]) -> Iterator[dict]:
    """A row for each text but the last, which is only the neighbour of the one before."""
    digits, classes, starts, reached = _embedded(texts)
    sizes = np.diff(starts)
    cut = sizes[:-1] // 3
    keep, taken = sizes[:-1] - cut, np.minimum(cut, sizes[1:])
    # The edited text shares the walk up to the cut and goes on from there.
    tails = np.concatenate([classes[s : s + t] for s, t in zip(starts[1:], taken)]) if len(taken) else classes[:0]
    tail_starts = np.r_[0, np.cumsum(taken)]
    last = starts[:-2] + keep
    begin = np.array([reached[at] if c else 0 for at, c in zip(np.minimum(last, max(0, len(reached) - 1)), cut)], dtype=np.int64)
    tail_reached, tail_ends = _walk(tails, tail_starts[:-1], taken, begin)
    for i, (doc_id, text, after) in enumerate(zip(ids, texts, texts[1:])):
        if cut[i]:
            a, b = tail_starts[i], tail_starts[i + 1]
            both = np.r_[classes[starts[i] : last[i]], tails[a:b]], np.r_[reached[starts[i] : last[i]], tail_reached[a:b]]
            edited = _digits(*both, int(tail_ends[i]))
        else:
            edited = digits[i]
        new_text = text[: keep[i]] + after[: taken[i]]
        yield {
            "doc_id": doc_id,
            "n_chars": len(text),
            "edited_sha256": hashlib.sha256(new_text.encode()).hexdigest(),
            "fingerprint": _hex(digits[i]),
            "edited_fingerprint": _hex(edited),
            "near_edited": float((digits[i] == edited).mean()),
            "near_next": float((digits[i] == digits[i + 1]).mean()),
        }


def with_neighbour(docs: DataFrame, parts: int) -> DataFrame:
    """Deal documents into ranges of descending ``doc_id``, each followed by the
    document after its last (``ahead``), so that every range can be read alone.

    Null ids come last; equal ids are ordered by their text's hash."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("tie", F.xxhash64("text")).withColumn("key", F.col("doc_id").cast("double"))
    cuts = docs.select("key").na.drop().approxQuantile("key", [i / parts for i in range(1, parts)], 0.2 / parts)
    ranges = Bucketizer(splits=[-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")], inputCol="key", outputCol="range", handleInvalid="keep")
    docs = ranges.transform(docs).withColumn("range", F.when(F.col("key").isNull(), -1).otherwise(F.col("range")).cast("int"))
    firsts = docs.groupBy("range").agg(F.max(F.struct("doc_id", "tie")).alias("first"))
    # One row a range: bounded by ``parts``, so it is listed on the driver and broadcast.
    found = sorted((r["range"], r["first"]["doc_id"], r["first"]["tie"]) for r in firsts.collect())
    edges = [(first[1], first[2], found[(i + 1) % len(found)][0]) for i, first in enumerate(found)]
    edges = docs.sparkSession.createDataFrame(edges, "edge_id long, edge_tie long, before int")
    here = F.col("doc_id").eqNullSafe(F.col("edge_id")) & (F.col("tie") == F.col("edge_tie"))
    dealt = docs.join(F.broadcast(edges), here, "left").withColumn(
        "to", F.explode(F.expr("filter(array(struct(range, false as ahead), struct(before as range, true as ahead)), x -> x.range is not null)"))
    )
    dealt = dealt.select("doc_id", "text", "tie", F.col("to.range").alias("range"), F.col("to.ahead").alias("ahead"))
    order = [F.col("range"), F.col("ahead"), F.col("doc_id").desc_nulls_last(), F.col("tie").desc()]
    return dealt.repartition(parts, "range").sortWithinPartitions(*order).select("range", "ahead", "doc_id", "text")


def compare_with_edits(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint every text, and see how an edit and another text change it.

    The edit replaces the last third of a text's characters by the first as many of
    the next document's, by descending ``doc_id`` (the first follows the last).
    ``docs`` needs ``doc_id`` and ``text``; null texts count as empty.  Returns for each
    row ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the part of equal digits with the edited text's
    (``near_edited``) and the next document's fingerprint (``near_next``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, chars, current = [], [], 0, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(list(_compare(ids, texts)), schema=kinds)

        for batch in batches:
            for place, ahead, doc_id, text in zip(*[c.to_pylist() for c in batch.columns]):
                if place != current:
                    ids, texts, chars, current, closed = [], [], 0, place, False
                if closed:
                    continue  # a repeated row of the document ahead
                ids.append(doc_id)
                texts.append(text)
                chars += len(text)
                closed = ahead
                if ahead or chars > _CHUNK_CHARS and len(texts) > 1:
                    yield done()
                    ids, texts, chars = ids[-1:], texts[-1:], len(text)

    kinds = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64())]
        + [(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
        + [(c, pa.float64()) for c in ("near_edited", "near_next")]
    )
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_neighbour(docs, parts).mapInArrow(run, schema)


def similar_fingerprints(prints: DataFrame, likeness: float = 0.75, bands: int = 32) -> DataFrame:
    """Pairs of different fingerprints that share a band and agree in enough digits.

    ``prints`` has ``fingerprint``.  Each band samples neighbouring digits; its members
    are compared with the band's smallest fingerprint.  Returns ``a``, ``b`` (the
    fingerprints) and ``likeness``.
    """
    width = DIGITS // bands
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda i: F.concat_ws(":", i, F.substring(F.col("b"), i * width + 1, F.lit(width)))))
    banded = prints.select(F.col("fingerprint").alias("b")).distinct().select("b", band.alias("band"))
    pairs = banded.join(banded.groupBy("band").agg(F.min("b").alias("a")), "band").where("a < b").select("a", "b").distinct()
    equal = F.expr(f"size(filter(sequence(1, {DIGITS}), i -> substr(a, i, 1) = substr(b, i, 1))) / {DIGITS}D")
    return pairs.withColumn("likeness", equal).where(F.col("likeness") >= likeness)


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table fingerprinted and compared with edited texts."""
    return compare_with_edits(read(spark, folder, "documents"))
