"""Join documents whose word n-gram sets have a high Jaccard similarity.

Two texts are linked when ``|A & B| / |A | B|`` of their n-gram sets reaches the
threshold; linked texts form groups.  The work goes in four steps:

1. *Shared n-grams.*  Every distinct set sends its n-grams, packed by hash range,
   to the range's task, which answers only with those that another set holds too,
   and how common they are.  A set that keeps fewer than the threshold's part of
   its n-grams cannot have a partner and leaves.
2. *Candidates.*  N-grams are ordered globally, common ones first.  Two sets with
   enough overlap share one of their last (rarest) few, so only those are posted.
3. *Prefix trees.*  A probe set is compared with many candidates at once: their
   ordered sets form a trie, whose paths share the overlap counted so far; a
   subtree ends as soon as its remaining length cannot reach the threshold.
4. *Groups without all pairs.*  Each posted n-gram first compares its holders with
   one of them only.  After linking those, only pairs still in different groups are
   compared.  So thousands of near copies cost a few comparisons each, and no link
   between groups is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.tables import read, saved
from strata.llm.words import mix, text_chunks, word_hashes

_STEP = np.uint64(0xD6E8FEB86659FD93)
_LOW_BITS = 48


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each row, flat; the set size; an id of the set.

    A text with fewer words has its whole word sequence as one n-gram, a text
    without words has the empty set and id 0."""
    hashes, counts = word_hashes(data, offsets)
    ends = np.cumsum(counts)
    grams = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        grams = grams * _STEP + hashes[k : k + len(grams)]
    grams = mix(grams)
    sets = []
    for end, count in zip(ends.tolist(), counts.tolist()):
        if count >= words:
            sets.append(np.unique(grams[end - count : end - words + 1]))
        elif count:
            whole = np.array([count], dtype=np.uint64)
            for h in hashes[end - count : end]:
                whole = whole * _STEP + h
            sets.append(mix(whole))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    flat = np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64)
    sums = np.zeros(len(flat) + 1, dtype=np.uint64)
    np.cumsum(mix(flat + np.uint64(1)), out=sums[1:])
    stops = np.cumsum(sizes)
    ids = mix(sums[stops] - sums[stops - sizes] + sizes.astype(np.uint64)) >> np.uint64(1)
    return flat, sizes, np.where(sizes > 0, ids, 0).astype(np.int64)


def set_ids(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` of every row, and its ``row_id`` if
    ``docs`` has one; equal sets have equal ids."""
    keys = [c for c in ("row_id",) if c in docs.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text")):
                _, sizes, ids = shingle_sets(data, offsets, words)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, len(sizes)).cast(pa.int64()) for c in ("doc_id", *keys)), pa.array(sizes), pa.array(ids)],
                    names=["doc_id", *keys, "n_shingles", "set_id"],
                )

    kinds = ", ".join(f"{c} long" for c in ("doc_id", *keys, "n_shingles", "set_id"))
    return docs.select("doc_id", *keys, "text").mapInArrow(run, kinds)


def _pack(tokens: np.ndarray) -> bytes:
    """The low 48 bits of each token as six byte planes."""
    return np.ascontiguousarray(tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].T).tobytes()


def _unpack(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(blob, dtype=np.uint8).reshape(6, -1)
    out = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    out[:, :6] = planes.T
    return out.view("<u8").ravel()


def _joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_py(), dtype=kind) for x in table[column]])


_PACKED = "part int, bucket int, sets binary, sizes binary, counts binary, tokens binary, levels binary"


def _rows(part_of_each: np.ndarray, bucket: int, sets: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, levels: np.ndarray | None) -> Iterator[dict]:
    """Split entries (already ordered by part, then set) into one packed row a part."""
    cuts = np.flatnonzero(np.diff(part_of_each)) + 1
    for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(part_of_each)]):
        firsts = np.r_[0, np.flatnonzero(np.diff(sets[lo:hi])) + 1]
        yield {
            "part": int(part_of_each[lo]),
            "bucket": bucket,
            "sets": sets[lo:hi][firsts].astype("<i8").tobytes(),
            "sizes": sizes[lo:hi][firsts].astype("<u4").tobytes(),
            "counts": np.diff(np.r_[firsts, hi - lo]).astype("<u4").tobytes(),
            "tokens": _pack(tokens[lo:hi]),
            "levels": b"" if levels is None else levels[lo:hi].astype(np.uint8).tobytes(),
        }


def _record(rows: list[dict]) -> pa.RecordBatch:
    kinds = [("part", pa.int32()), ("bucket", pa.int32())] + [(c, pa.binary()) for c in ("sets", "sizes", "counts", "tokens", "levels")]
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))


def _requests(words: int, parts: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                flat, sizes, ids = shingle_sets(data, offsets, words)
                _, firsts = np.unique(ids, return_index=True)  # copies within the chunk are sent once
                kept = np.zeros(len(ids), dtype=bool)
                kept[firsts] = True
                kept = np.repeat(kept, sizes)
                flat, of, size = flat[kept], np.repeat(ids, sizes)[kept], np.repeat(sizes, sizes)[kept]
                if len(flat):
                    part = ((flat >> np.uint64(_LOW_BITS)) * np.uint64(parts)) >> np.uint64(64 - _LOW_BITS)
                    order = np.argsort(part, kind="stable")
                    yield _record(list(_rows(part[order].astype(np.int64), 0, of[order], size[order], flat[order], None)))

    return run


def _answers(parts: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        bucket = table["part"][0].as_py()
        counts = _joined(table, "counts", "<u4")
        sets = np.repeat(_joined(table, "sets", "<i8"), counts)
        sizes = np.repeat(_joined(table, "sizes", "<u4"), counts)
        tokens = np.concatenate([_unpack(x.as_py()) for x in table["tokens"]])
        order = np.lexsort((sets, tokens))
        sets, sizes, tokens = sets[order], sizes[order], tokens[order]
        new = np.r_[True, (np.diff(tokens) != 0) | (np.diff(sets) != 0)]
        sets, sizes, tokens = sets[new], sizes[new], tokens[new]
        runs = np.r_[0, np.flatnonzero(np.diff(tokens)) + 1]
        holders = np.diff(np.r_[runs, len(tokens)])
        holders = np.repeat(holders, holders)
        shared = holders > 1
        sets, sizes, tokens = sets[shared], sizes[shared], tokens[shared]
        levels = np.log2(holders[shared]) * 4
        back = sets % parts
        order = np.lexsort((sets, back))
        rows = _rows(back[order], bucket, sets[order], sizes[order], tokens[order], levels[order]) if len(sets) else []
        return pa.Table.from_batches([_record(list(rows))])

    return run


def _gathered(percent: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        counts = [np.frombuffer(x.as_py(), dtype="<u4") for x in table["counts"]]
        sets = np.repeat(_joined(table, "sets", "<i8"), np.concatenate(counts))
        sizes = np.repeat(_joined(table, "sizes", "<u4"), np.concatenate(counts)).astype(np.int64)
        tokens = np.concatenate(
            [_unpack(x.as_py()) | np.uint64(b << _LOW_BITS) for x, b in zip(table["tokens"], table["bucket"].to_pylist())]
        ).astype(np.int64)
        levels = _joined(table, "levels", np.uint8)
        order = np.lexsort((tokens, -levels.astype(np.int16), sets))
        sets, sizes, tokens = sets[order], sizes[order], tokens[order]
        firsts = np.r_[0, np.flatnonzero(np.diff(sets)) + 1]
        held = np.diff(np.r_[firsts, len(sets)])
        stays = held * 100 >= sizes[firsts] * percent
        inside = np.repeat(stays, held)
        return pa.table(
            {
                "set_id": sets[firsts][stays],
                "size": sizes[firsts][stays],
                "tokens": pa.ListArray.from_arrays(np.r_[0, np.cumsum(held[stays])].astype(np.int32), tokens[inside]),
            }
        )

    return run


def shared_sets(docs: DataFrame, words: int, percent: int, parts: int) -> DataFrame:
    """``set_id``, ``size`` (of the whole set) and ``tokens``: the n-grams that
    another set holds too, common ones first, for every set that could have a
    partner at ``percent``."""
    asked = docs.select("text").mapInArrow(_requests(words, parts), _PACKED)
    told = asked.groupBy("part").applyInArrow(_answers(parts), _PACKED)
    return told.groupBy("part").applyInArrow(_gathered(percent), "set_id long, size long, tokens array<long>")


def needed_overlap(a: int, b: int, percent: int) -> int:
    """Smallest overlap of sets of these sizes that reaches the similarity."""
    return -(-percent * (a + b) // (100 + percent))


def probe_trie(probe: np.ndarray, size: int, sets: list[np.ndarray], sizes: list[int], percent: int) -> list[bool]:
    """Which of ``sets`` reach ``percent`` similarity with ``probe``.

    The sets are visited in dictionary order, which walks the trie of their paths
    depth first.  ``seen[d]`` is the overlap on the current path down to depth d,
    so a set only counts what follows the part it shares with the one before.
    When a node's overlap plus the longest remainder below falls short, the walk
    leaves it, and later sets through the same node are passed over."""
    found = [False] * len(sets)
    members = np.sort(probe)
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
    path, seen = np.empty(0, dtype=np.int64), np.zeros(1, dtype=np.int64)
    for i in order:
        ids = sets[i]
        short = min(len(ids), len(path))
        differ = np.flatnonzero(ids[:short] != path[:short])
        depth = int(differ[0]) if len(differ) else short
        need = needed_overlap(size, sizes[i], percent)
        # The overlap so far and all that remains of either set.
        bound = seen[: depth + 1] + np.minimum(len(ids) - np.arange(depth + 1), len(probe) - seen[: depth + 1])
        if min(size, sizes[i]) * 100 < max(size, sizes[i]) * percent or bound[depth] < need:
            path, seen = path[:depth], seen[: depth + 1]
            continue
        rest = ids[depth:]
        at = np.minimum(np.searchsorted(members, rest), len(members) - 1)
        seen = np.concatenate([seen[: depth + 1], seen[depth] + np.cumsum(members[at] == rest)])
        path = ids
        found[i] = bool(seen[-1] >= need)
    return found


def linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of set ids whose sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
            mine, theirs = batch.column("tokens"), batch.column("other")
            size, other_size = batch.column("size").to_numpy(), batch.column("other_size").to_pylist()
            found = np.zeros(len(a), dtype=bool)
            order = np.argsort(a, kind="stable")
            cuts = np.flatnonzero(np.diff(a[order])) + 1
            for rows in np.split(order, cuts) if len(a) else []:
                probe = mine[int(rows[0])].values.to_numpy()
                others = [theirs[int(r)].values.to_numpy() for r in rows]
                found[rows] = probe_trie(probe, int(size[rows[0]]), others, [other_size[r] for r in rows], percent)
            yield pa.RecordBatch.from_arrays([pa.array(a[found]), pa.array(b[found])], names=["a", "b"])

    other = sets.select(F.col("set_id").alias("b"), F.col("size").alias("other_size"), F.col("tokens").alias("other"))
    both = pairs.join(other, "b").join(sets.withColumnRenamed("set_id", "a"), "a")
    return both.select("a", "b", "size", "tokens", "other_size", "other").mapInArrow(run, "a long, b long")


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``node``, ``root``: groups of the sets linked at ``percent`` similarity."""
    # A partner shares one of the rarest few: all of a set's own n-grams stand
    # behind the shared ones, so of the latter these many remain in the prefix.
    rare = F.expr(f"size(tokens) - cast(ceil(size * {percent} / 100D) as int) + 1")
    posted = sets.select(
        "set_id", "size", F.size("tokens").alias("shared"), F.posexplode(F.reverse(F.slice("tokens", -rare, rare))).alias("place", "token")
    )
    # ``held``: the set's n-grams at least as common as this one.
    posted = posted.select("token", "set_id", "size", (F.col("shared") - F.col("place")).alias("held"), (F.col("shared") / F.col("size")).alias("part"))
    posted = saved(posted, "ngram-postings")

    # The holder with the largest shared part is the likeliest origin of the others.
    hubs = posted.groupBy("token").agg(F.max_by("set_id", F.struct("part", "set_id")).alias("hub"), F.count(F.lit(1)).alias("holders"))
    stars = posted.join(hubs.where("holders > 1"), "token").where("set_id <> hub")
    stars = stars.select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct()
    links = saved(linked_pairs(stars, sets, percent), "ngram-links")
    groups = connected_components(links)

    placed = posted.join(groups, F.col("set_id") == F.col("node"), "left")
    placed = placed.select("token", "set_id", "size", "held", F.coalesce("root", "set_id").alias("root"))
    split = placed.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("token")
    placed = saved(placed.join(split, "token"), "ngram-open")
    other = placed.select("token", *[F.col(c).alias(f"{c}_b") for c in ("set_id", "size", "held", "root")])
    # At the rarest n-gram that two sets share, their overlap is at most what either
    # holds of those as common; few pairs that are not linked pass this.
    enough = F.least("held", "held_b") * (100 + percent) >= percent * (F.col("size") + F.col("size_b"))
    pairs = placed.join(other, "token").where((F.col("root") < F.col("root_b")) & enough)
    pairs = pairs.select(F.least("set_id", "set_id_b").alias("a"), F.greatest("set_id", "set_id_b").alias("b")).distinct()
    return connected_components(links.unionByName(linked_pairs(pairs, sets, percent)))


def ngram_groups(docs: DataFrame, words: int = 5, percent: int = 75, parts: int | None = None) -> DataFrame:
    """Group documents by n-gram similarity.

    ``docs`` has ``doc_id`` (whole number) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest ``doc_id`` reachable over links, itself included.  Null and
    wordless texts have no n-grams and no links.  Rows with equal texts are linked.
    A null ``doc_id`` is never a smallest id; a group of such rows only has null.
    If ``docs`` has ``row_id``, a whole number of its own for every row, the result has
    it too, and ``first_row``: that of the group's row with the smallest ``doc_id``.
    ``parts`` is the number of hash ranges, by default the session's shuffle
    partitions; it affects speed only.
    """
    spark = docs.sparkSession
    parts = min(parts or int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 14)
    sets = saved(shared_sets(docs, words, percent, parts), "ngram-sets")
    groups = similar_sets(sets, percent)
    rows = saved(set_ids(docs, words), "ngram-ids")
    keyed = "row_id" in docs.columns
    keys = ["row_id"] if keyed else []
    placed = rows.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", *keys, "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")).alias("group")
    )
    leads = [F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))["row_id"].alias("lead")] if keyed else []
    smallest = placed.where("group is not null").groupBy(F.col("group").alias("g")).agg(F.min("doc_id").alias("component_id"), *leads)
    firsts = [F.coalesce("lead", "row_id").alias("first_row")] if keyed else []
    return placed.join(smallest, F.col("group") == F.col("g"), "left").select(
        "doc_id", *keys, "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), *firsts
    )


def keep_first(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One document of each group in the result of :func:`ngram_groups` for ``docs``:
    the one with the smallest ``doc_id``.  Documents without words have no group and
    all stay.

    Rows are told apart by ``row_id``.  Without it ``doc_id`` must be unique: of rows
    that repeat one only one stays, and all rows without id stay."""
    if "row_id" in docs.columns:
        return docs.join(groups.where("row_id <> first_row").select("row_id"), "row_id", "left_anti").select(*docs.columns)
    # Few rows have the id of a group they do not lead; only those ids leave.
    gone = groups.where("component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti")
    repeated = groups.where("n_shingles > 0").groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table grouped by five-word shingles at 75 % similarity."""
    return ngram_groups(read(spark, folder, "documents"))
