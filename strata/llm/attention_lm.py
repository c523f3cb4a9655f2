"""Score texts with a small causal self-attention language model.

A text is its lower-cased words joined by single spaces, then an end.  Its subword
ids are predicted in two steps: self-attention over the ids before gives the next
id's class, and counts over the whole training part of the corpus give the id within
its class.  Frequent ids are a class of their own.  Classes come in groups: the network
gives the next group, then the class in it, so an id costs two short sums instead of one
over all classes.

The network is one causal attention layer with a direct path from the last id.  Both
learn from the whole training part: the direct path is the count of all neighbouring
classes, and the layer is trained with numpy on windows drawn evenly from whole texts,
first on a bounded number of them, then by every task on its share, whose weights are
averaged.  So what is learned grows with the corpus.  Scoring cuts every text into
overlapping windows: the first half of a window is context only, so each id is
scored once, with at least ``STRIDE`` ids before it, in large masked batches.

A word's probability is a fixed mix of the network's and the word's own rate in the
training part: the network knows context and unseen words, the rate rare but known ones.

For comparison every text also gets the score of a unigram word model with add-one
smoothing.  Counts of the most common words go to every task; all other words are
counted and looked up by hash range, packed, so no word's rows meet in one row or
group of unbounded size.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_bpe import SPLIT, vocabulary_lines
from strata.llm.tables import read, saved
from strata.llm.words import mix, text_chunks, word_hashes, word_spans

CLASSES, DEPTH, STRIDE = 512, 16, 16
WINDOW = 2 * STRIDE
GROUPS = 16  # of equally many classes with neighbouring numbers
MEMBERS = CLASSES // GROUPS
_BATCH = 512
EVERY = 256  # subword ids for each training window
BATCH_BYTES = 4 << 20  # of texts or their ids that a task holds at once
CHUNK_BYTES = 1 << 18  # of texts that are worked on together
KNOWN_WORDS = 300_000  # whose ids a task remembers


@lru_cache(maxsize=2)
def _tokenizer(lines: tuple[str, ...]) -> tiktoken.Encoding:
    ranks = {base64.b64decode(word): int(rank) for word, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _opens(tokenizer: tiktoken.Encoding) -> np.ndarray:
    """Which ids open a word: those that begin with its space, and the end."""
    return np.array([tokenizer.decode_single_token_bytes(i)[:1] == b" " for i in range(tokenizer.n_vocab)] + [True])


class Subwords:
    """Gives the ids of texts.  A word has the same ids everywhere, so it is encoded once
    and then looked up by its hash."""

    def __init__(self, tokenizer: tiktoken.Encoding):
        self.tokenizer, self.opens = tokenizer, _opens(tokenizer)
        self.forget()

    def forget(self) -> None:
        """Keep only the end, under the greatest hash."""
        self.words, self.ids = np.array([2**64 - 1], dtype=np.uint64), np.array([self.tokenizer.n_vocab], dtype=np.int32)
        self.starts, self.sizes = np.array([0]), np.array([1])

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words that are new, in the order of their hashes."""
        text = " " + " ".join(words)
        # Other white space, such as non-breaking spaces, would join neighbouring words in one id.
        each = [text] if text.split() == words else [f" {word}" for word in words]
        ids = np.array([*chain.from_iterable(map(self.tokenizer.encode_ordinary, each))], dtype=np.int32)
        starts = np.flatnonzero(self.opens[ids])
        at = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, at, hashes)
        self.starts = np.insert(self.starts, at, starts + len(self.ids))
        self.sizes = np.insert(self.sizes, at, np.diff(starts, append=len(ids)))
        self.ids = np.concatenate([self.ids, ids])

    def of(self, data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by an end id, and their numbers.

        ``hashes`` and ``counts`` are those of the texts' words."""
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = self.words[np.searchsorted(self.words, distinct)] != distinct
        if len(self.words) + new.sum() > KNOWN_WORDS:
            self.forget()
            new[:] = True
        if new.any():
            text, (starts, ends, _) = data.tobytes().lower(), word_spans(data, offsets)
            self.learn(distinct[new], [text[i:j].decode() for i, j in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        at, ends = np.searchsorted(self.words, distinct)[which], np.cumsum(counts)
        starts, sizes = np.insert(self.starts[at], ends, 0), np.insert(self.sizes[at], ends, 1)
        after = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - after + sizes, sizes) + np.arange(sizes.sum())]
        return ids, np.diff(after[ends + np.arange(len(ends))], prepend=0)


@dataclass
class Network:
    """Weights: class and place embeddings, query, key and value maps, the output maps
    to groups and classes, and the direct path from the last class."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, seed: int = 3) -> Network:
        draw = np.random.default_rng(seed)
        shapes = {"embed": (CLASSES, DEPTH), "place": (WINDOW, DEPTH), "query": (DEPTH, DEPTH), "key": (DEPTH, DEPTH), "value": (DEPTH, DEPTH), "group": (DEPTH, GROUPS), "out": (DEPTH, CLASSES)}
        weights = {name: draw.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
        weights["group"] *= 0.1
        weights["out"] *= 0.1
        return cls(weights | {"direct": np.zeros((CLASSES, CLASSES), dtype=np.float32)})

    def follow(self, pairs: np.ndarray) -> None:
        """Set the direct path from the counts of neighbouring classes, one row for each last class."""
        smooth = pairs + 0.05 + 20 * pairs.sum(axis=0) / max(1, pairs.sum())
        self.weights["direct"] = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)

    def paths(self) -> tuple[np.ndarray, np.ndarray]:
        """The direct path in two steps: from each last class to the groups, and to the
        classes of each group relative to their largest."""
        each = self.weights["direct"].reshape(CLASSES, GROUPS, MEMBERS)
        peak = each.max(axis=2, keepdims=True)
        return peak[..., 0] + np.log(np.exp(each - peak).sum(axis=2)), each - peak

    def train(self, windows: Iterable[np.ndarray], rate: float = 0.01) -> None:
        """Adam on batches of windows of ``WINDOW + 1`` classes; the direct path stays."""
        w = self.weights
        mask = np.triu(np.full((WINDOW, WINDOW), -1e9, dtype=np.float32), 1)
        learned = [name for name in w if name != "direct"]
        mean, square = ({name: np.zeros_like(w[name]) for name in learned} for _ in range(2))
        scale = np.float32(DEPTH**-0.5)
        to_group, to_member = self.paths()

        def slope_of(p: np.ndarray, wanted: np.ndarray) -> np.ndarray:
            """Turn logits into the slope of the mean log loss."""
            p = np.exp(p - p.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(p)), wanted] -= 1
            return p / np.float32(len(p))

        for step, rows in enumerate(windows, 1):
            seen, wanted = rows[:, :-1], rows[:, 1:]
            x = w["embed"][seen] + w["place"]
            q, k, v = x @ w["query"], x @ w["key"], x @ w["value"]
            a = np.exp(np.clip(q @ k.transpose(0, 2, 1) * scale, -30, 30) + mask)
            a /= a.sum(axis=2, keepdims=True)
            h = x + a @ v
            flat = lambda t: t.reshape(-1, t.shape[-1])
            # Positions that want the same group share its weights, so they are taken together.
            order = np.argsort(wanted.ravel() // MEMBERS, kind="stable")
            last, group, member, near = seen.ravel()[order], wanted.ravel()[order] // MEMBERS, wanted.ravel()[order] % MEMBERS, flat(h)[order]
            groups = slope_of(near @ w["group"] + to_group[last], group)
            back, out = groups @ w["group"].T, np.zeros_like(w["out"])
            cuts = np.searchsorted(group, np.arange(GROUPS + 1))
            for g in np.flatnonzero(np.diff(cuts)):
                rows, own = slice(cuts[g], cuts[g + 1]), slice(g * MEMBERS, (g + 1) * MEMBERS)
                # Weighed by their part of all positions, as the mean loss is over all.
                p = slope_of(near[rows] @ w["out"][:, own] + to_member[last[rows], g], member[rows]) * np.float32((cuts[g + 1] - cuts[g]) / len(last))
                back[rows] += p @ w["out"][:, own].T
                out[:, own] = near[rows].T @ p
            dh = np.empty_like(back)
            dh[order] = back
            dh = dh.reshape(h.shape)
            da = dh @ v.transpose(0, 2, 1)
            ds = a * (da - (da * a).sum(axis=2, keepdims=True)) * scale
            dq, dk, dv = ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh
            dx = dh + dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
            slope = {"query": flat(x).T @ flat(dq), "key": flat(x).T @ flat(dk), "value": flat(x).T @ flat(dv), "group": near.T @ groups, "out": out, "place": dx.sum(axis=0)}
            order = np.argsort(seen, axis=None, kind="stable")
            classes, starts = np.unique(seen.ravel()[order], return_index=True)
            slope["embed"] = np.zeros_like(w["embed"])
            slope["embed"][classes] = np.add.reduceat(flat(dx)[order], starts)
            for name, g in slope.items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                w[name] -= rate / (1 + step / 200) * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)

    def log_probabilities(self, ids: np.ndarray, counts: np.ndarray, end: int, opening: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every class in the rows of ``counts`` ids each, its natural log-probability and
        that of any class marked as ``opening`` a word in its place."""
        w, out, opens = self.weights, np.empty(len(ids), dtype=np.float64), np.empty(len(ids), dtype=np.float64)
        to_group, to_member = self.paths()
        member_weights = np.exp(to_member)
        opening = opening.reshape(GROUPS, MEMBERS).astype(np.float32)
        some = np.flatnonzero(opening.any(axis=1) & ~opening.all(axis=1))
        # One layer: queries, keys and values are sums of a class part and a place part.
        kept = {n: (w["embed"] @ w[n], w["place"] @ w[n]) for n in ("query", "key", "value")}
        kept["query"] = tuple(part * np.float32(DEPTH**-0.5) for part in kept["query"])
        # A last column of ones sums the attention along with the values.
        kept["value"] = tuple(np.pad(part, ((0, 0), (0, 1)), constant_values=one) for part, one in zip(kept["value"], (0, 1)))
        ones = np.ones(MEMBERS, dtype=np.float32)
        mask = np.triu(np.full((STRIDE, WINDOW), -1e9, dtype=np.float32), STRIDE + 1)
        lead = np.cumsum(counts) - counts
        windows = -(-counts // STRIDE)
        first = np.repeat(lead, windows)
        begin = first + STRIDE * (np.arange(len(first)) - np.repeat(np.cumsum(windows) - windows, windows))
        stop = np.repeat(lead + counts, windows)

        def members(h: np.ndarray, last: np.ndarray, group: int) -> tuple[np.ndarray, np.ndarray]:
            """Logits of a group's classes without the direct path, and weights with it."""
            part = h @ w["out"][:, group * MEMBERS : (group + 1) * MEMBERS]
            np.clip(part, -60, 60, out=part)
            weights = np.exp(part)
            weights *= member_weights[last, group]
            return part, weights

        for lo in range(0, len(begin), _BATCH):
            at = begin[lo : lo + _BATCH, None] + np.arange(-STRIDE - 1, STRIDE)
            here = np.where((at >= first[lo : lo + _BATCH, None]) & (at < stop[lo : lo + _BATCH, None]), ids[np.clip(at, 0, len(ids) - 1)], end)
            seen = here[:, :WINDOW]
            last = seen[:, STRIDE:]
            q = kept["query"][0][last] + kept["query"][1][STRIDE:]
            k, v = (kept[n][0][seen] + kept[n][1] for n in ("key", "value"))
            a = q @ k.transpose(0, 2, 1)
            np.clip(a, -30, 30, out=a)
            a += mask
            np.exp(a, out=a)
            found = a @ v
            h = w["embed"][last] + w["place"][STRIDE:] + found[..., :-1] / found[..., -1:]
            inside = at[:, STRIDE + 1 :] < stop[lo : lo + _BATCH, None]
            # Rows that want the same group share its weights, so they are taken together.
            where, last, wanted, h = at[:, STRIDE + 1 :][inside], last[inside], here[:, STRIDE + 1 :][inside], h[inside]
            order = np.argsort((wanted // MEMBERS).astype(np.int16), kind="stable")
            where, last, wanted, h = where[order], last[order], wanted[order], h[order]
            group, row = wanted // MEMBERS, np.arange(len(wanted))
            logits = np.clip(h @ w["group"], -60, 60) + to_group[last]
            weights = np.exp(logits)
            mass = np.log(weights.sum(axis=1))
            chosen = logits[row, group] - mass + to_member[last, group, wanted % MEMBERS]
            cuts = np.searchsorted(group, np.arange(GROUPS + 1))
            for g in np.flatnonzero(np.diff(cuts)):
                i, j = cuts[g], cuts[g + 1]
                part, each = members(h[i:j], last[i:j], g)
                chosen[i:j] += part[row[: j - i], wanted[i:j] % MEMBERS] - np.log(each @ ones)
            share = weights @ opening.all(axis=1).astype(np.float32)
            for g in some:
                each = members(h, last, g)[1]
                share += weights[:, g] * (each @ opening[g]) / (each @ ones)
            out[where], opens[where] = chosen, np.log(share) - mass
        return out, opens


@dataclass
class Model:
    """The trained network, the class of every id, its log-probability within it, and
    whether it opens a word."""

    network: Network
    class_of: np.ndarray
    within: np.ndarray
    opens: np.ndarray

    def word_scores(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Natural log-probability of each word and end, in order.

        That of a word counts that its first id opens a word, which is certain there, and
        that it ends with its last id, so all words and the end together have 1."""
        if not len(ids):
            return np.empty(0)
        # Ids of one class all open a word, or none does; classes without ids go with their group.
        opening = np.zeros(CLASSES)
        opening[self.class_of[self.opens]] = 1
        opening = np.repeat(opening.reshape(GROUPS, MEMBERS).max(axis=1), MEMBERS)
        opening[self.class_of[~self.opens]] = 0
        each, opens = self.network.log_probabilities(self.class_of[ids], counts, int(self.class_of[-1]), opening)
        firsts = np.flatnonzero(self.opens[ids])
        closes = np.append(opens[firsts[1:]], 0.0)
        closes[ids[firsts] == len(self.opens) - 1] = 0.0
        return np.add.reduceat(each + self.within[ids], firsts) - opens[firsts] + closes


def _mixed(network: np.ndarray, times: np.ndarray | int, trained: int, share: float) -> np.ndarray:
    """log10 of the mix of a word's rate and its network probability (natural log)."""
    with np.errstate(divide="ignore"):
        rate = np.log(share * times / max(1, trained))
    return np.logaddexp(rate, np.log(1 - share) + network) / np.log(10)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of all learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def _classes(counts: np.ndarray, tokenizer: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """Frequent ids (and the end) have their own class; others share one by first
    letter kind and frequency.  Classes that open a word have the highest numbers, and so
    many numbers stay free that no group holds both kinds.  Also which ids open a word."""
    order = np.argsort(-counts, kind="stable")
    used = CLASSES - MEMBERS + 1
    own = used - 17
    class_of = np.empty(len(counts), dtype=np.int64)
    opens = _opens(tokenizer)
    bands = np.minimum(7, np.arange(len(counts)) * 8 // len(counts) if not counts.any() else np.log2(np.arange(len(counts)) // own + 1).astype(int))
    class_of[order] = own + bands * 2 + opens[order]
    class_of[order[:own]] = np.arange(own)
    class_of[-1] = used - 1
    opening = np.zeros(used, dtype=bool)
    opening[class_of[opens]] = True
    number = np.where(opening, CLASSES - used + np.arange(used) + np.cumsum(~opening[::-1])[::-1], np.cumsum(~opening) - 1)
    return number[class_of], opens


def _within(counts: np.ndarray, class_of: np.ndarray) -> np.ndarray:
    """The smoothed log share of each id in its class."""
    smooth = counts + 0.5
    return np.log(smooth / np.bincount(class_of, smooth, CLASSES)[class_of])


def _pack(rows: dict[str, np.ndarray]) -> dict[str, bytes]:
    return {name: values.tobytes() for name, values in rows.items()}


def _batches(windows: np.ndarray, steps: int, size: int = 64, seed: int = 4) -> Iterator[np.ndarray]:
    draw = np.random.default_rng(seed)
    return (windows[draw.integers(0, len(windows), size)] for _ in range(steps if len(windows) else 0))


def trained_network(windows: DataFrame, pairs: np.ndarray, class_of: np.ndarray, steps: int, start_windows: int, parts: int) -> Network:
    """A network trained on all ``windows`` (``ids`` binary, ``draw`` long).

    It starts with ``steps`` batches from ``start_windows`` windows.  Then each of
    ``parts`` tasks goes on with its share of all windows, and their weights are averaged
    by the number of windows."""
    network = Network.new()
    network.follow(pairs)
    read_ids = lambda column: class_of[np.frombuffer(b"".join(column), dtype="<i4").reshape(-1, WINDOW + 1)]
    first = windows.orderBy("draw", "ids").limit(start_windows).collect()
    network.train(_batches(read_ids([r["ids"] for r in first]), steps))

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, seen = Network({name: values.copy() for name, values in network.weights.items()}), 0

        def share() -> Iterator[np.ndarray]:
            nonlocal seen
            for batch in batches:
                rows = read_ids(batch.column(0).to_pylist())
                for lo in range(0, len(rows), 64):
                    seen += len(rows[lo : lo + 64])
                    yield rows[lo : lo + 64]

        mine.train(share(), rate=0.001)
        if seen:
            packed = np.concatenate([mine.weights[name].ravel() for name in learned]).astype("<f8")
            yield pa.RecordBatch.from_pydict({"seen": [seen], "weights": [packed.tobytes()]})

    learned = [name for name in network.weights if name != "direct"]
    # One row of about 100 kB for each of ``parts`` tasks.
    ends = windows.repartition(parts, "draw").select("ids").mapInArrow(go_on, "seen long, weights binary").collect()
    if ends:
        mean = np.average([np.frombuffer(r["weights"]) for r in ends], axis=0, weights=[r["seen"] for r in ends]).astype(np.float32)
        for name in learned:
            shape = network.weights[name].shape
            network.weights[name], mean = mean[: np.prod(shape)].reshape(shape), mean[np.prod(shape) :]
    return network


def score_texts(docs: DataFrame, ranks: str, sample_docs: int = 1000, steps: int = 400, start_windows: int = 20_000, common_words: int = 4096, word_share: float = 0.6, parts: int | None = None) -> DataFrame:
    """Score every whole text, learning from the documents not held out.

    ``docs`` has ``doc_id`` and ``text``; ``ranks`` is the path of a subword rank file.
    All counts, the choice of frequent subwords, and the windows that the network learns from
    (one for ``EVERY`` subword ids) cover the whole training part.  ``sample_docs`` texts drawn by
    hash only name words to count in place instead of by hash range, which changes no count.  It starts
    with ``steps`` batches from ``start_windows`` windows; ``word_share`` is the weight of a word's own rate.
    Returns for each row ``doc_id``, ``held_out``,
    ``n_tokens`` (words and the end), ``n_known`` (of these, seen in training),
    ``train_tokens``, ``base_score`` (unigram) and ``score`` (the model), both log10
    probabilities.  Null and empty texts consist of their end.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), held_out(F.col("doc_id")).alias("held_out"))
    lines = spark.sparkContext.broadcast(tuple(vocabulary_lines(spark, ranks)))
    tokenizer = _tokenizer(lines.value)
    chosen = docs.where("not held_out").select("doc_id", F.xxhash64("doc_id").alias("draw")).orderBy("draw", "doc_id").limit(sample_docs)
    sample = [r.text for r in docs.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").select(F.substring("text", 1, 20_000).alias("text")).collect()]

    # The common words are named by the sample; their counts, as all counts, are exact.
    buffer = pa.array(sample or [""], pa.string())
    hashes = np.concatenate([word_hashes(data, offsets)[0] for _, data, offsets in text_chunks(buffer)])
    found, times = np.unique(hashes, return_counts=True)
    common = np.sort(found[np.argsort(-times, kind="stable")[:common_words]])
    size = tokenizer.n_vocab + 1

    def place(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(common, hashes), max(0, len(common) - 1))
        return at, (common[at] == hashes) if len(common) else np.zeros(len(hashes), dtype=bool)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, total = Subwords(_tokenizer(lines.value)), np.zeros(size + len(common) + 1, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0), CHUNK_BYTES):
                words, counts = word_hashes(data, offsets)
                ids, _ = subwords.of(data, offsets, words, counts)
                total[:size] += np.bincount(ids, minlength=size)
                at, known = place(words)
                total[size:-1] += np.bincount(at[known], minlength=len(common))
                total[-1] += len(words) + len(offsets) - 1
                yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([ids.astype("<i4").tobytes()], pa.binary())], names=counted)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used]), pa.nulls(len(used), pa.binary())], names=counted)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CLASSES**2, dtype=np.int64)
        for batch in batches:
            for chunk in batch.column(0):
                ids = np.frombuffer(chunk.as_py(), dtype="<i4")
                classes = class_of[ids]
                pairs += np.bincount(np.r_[CLASSES - 1, classes[:-1]] * CLASSES + classes, minlength=CLASSES**2)
                # Windows begin anywhere in the chunk, as its own content says.
                draw = np.random.default_rng(int(mix(ids.astype(np.uint64)).sum(dtype=np.uint64)))
                begin = draw.integers(0, max(1, len(ids) - WINDOW), -(-len(ids) // EVERY) if len(ids) > WINDOW else 0)
                windows = [ids[i : i + WINDOW + 1].tobytes() for i in begin]
                yield pa.RecordBatch.from_arrays([pa.nulls(len(begin), pa.int64()), pa.array(draw.integers(0, 2**62, len(begin))), pa.array(windows, pa.binary())], names=counted)
        used = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(pairs[used]), pa.nulls(len(used), pa.binary())], names=counted)

    def summed(found: DataFrame, size: int) -> np.ndarray:
        """The counts of all tasks: one row for each id and common word, or pair of classes, at most."""
        totals = np.zeros(size, dtype=np.int64)
        for r in found.where("at is not null").groupBy("at").agg(F.sum("times").alias("times")).collect():
            totals[r["at"]] = r["times"]
        return totals

    counted = ["at", "times", "ids"]
    found = saved(docs.where("not held_out").select("text").mapInArrow(count, "at long, times long, ids binary"), "subword-counts", BATCH_BYTES)
    totals = summed(found, size + len(common) + 1)
    class_of, opens = _classes(totals[:size], tokenizer)
    found = saved(found.where("at is null").select("ids").mapInArrow(follow, "at long, times long, ids binary"), "class-pairs", BATCH_BYTES)
    pairs = summed(found, CLASSES**2).reshape(CLASSES, CLASSES)
    windows = found.where("at is null").select(F.col("times").alias("draw"), "ids")
    network = trained_network(windows, pairs, class_of, steps, start_windows, parts)
    model, word_totals, trained = Model(network, class_of, _within(totals[:size], class_of), opens), totals[size:-1], int(totals[-1])
    train_docs = int(totals[size - 1])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, chunk = Subwords(_tokenizer(lines.value)), TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text"), CHUNK_BYTES):
                part = batch.slice(row, len(offsets) - 1)
                words, counts = word_hashes(data, offsets)
                network = model.word_scores(*subwords.of(data, offsets, words, counts))
                ends = np.cumsum(counts + 1) - 1
                scores = _mixed(network[ends], train_docs, trained, word_share)
                network = np.delete(network, ends)
                owner = np.repeat(np.arange(len(counts)), counts)
                at, known = place(words)
                logs = np.log10(word_totals + 1.0)[at[known]] if known.any() else np.empty(0)
                base = np.bincount(owner[known], logs, len(counts)) + np.log10(train_docs + 1)
                scores += np.bincount(owner[known], _mixed(network[known], word_totals[at[known]], trained, word_share), len(counts)) if known.any() else 0
                seen = np.bincount(owner[known], word_totals[at[known]] > 0, len(counts)) + (train_docs > 0)
                about = part.select(["doc_id", "held_out"]).to_pydict() | {"n_tokens": counts + 1, "n_known": seen.astype(np.int64), "base_score": base, "score": scores}
                about = pa.table(about, schema=rows_of)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, about.schema) as writer:
                    writer.write_table(about)
                words, owner, network = words[~known], owner[~known].astype("<u4"), network[~known].astype("<f4")
                bucket = ((words >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(parts + 1))
                learned = ~np.array(part.column("held_out").to_pylist(), dtype=bool)
                home, out = chunk % parts, []
                for b in range(parts):
                    mine = order[cuts[b] : cuts[b + 1]]
                    if len(mine) or b == home:
                        packed = _pack({"words": words[mine], "owners": owner[mine], "network": network[mine], "learned": learned[owner[mine]]})
                        out.append({"bucket": b, "chunk": chunk, "about": sink.getvalue().to_pybytes() if b == home else None} | packed)
                yield pa.RecordBatch.from_pylist(out, schema=asked)
                chunk += 1

    def tell(table: pa.Table) -> pa.Table:
        raw = {n: [np.frombuffer(x.as_py(), dtype=k) for x in table[n]] for n, k in (("words", "<u8"), ("owners", "<u4"), ("network", "<f4"), ("learned", "?"))}
        words, learned = np.concatenate(raw["words"]), np.concatenate(raw["learned"])
        distinct, which = np.unique(words, return_inverse=True)
        times = np.bincount(which, learned, len(distinct))
        logs, out, start = np.log10(times + 1), [], 0
        scores = _mixed(np.concatenate(raw["network"]).astype(np.float64), times[which], trained, word_share)
        for chunk, about, owners in zip(table["chunk"].to_pylist(), table["about"].to_pylist(), raw["owners"]):
            mine, score = which[start : start + len(owners)], scores[start : start + len(owners)]
            start += len(owners)
            docs_here, slot = np.unique(owners, return_inverse=True)
            sums = {"owners": docs_here, "logs": np.bincount(slot, logs[mine], len(docs_here)), "scores": np.bincount(slot, score, len(docs_here)), "known": np.bincount(slot, times[mine] > 0, len(docs_here)).astype("<u4")}
            out.append({"chunk": chunk, "about": about, "distinct": 0} | _pack(sums))
        out[0]["distinct"] = int((times > 0).sum())
        return pa.Table.from_pylist(out, schema=told)

    def finish(table: pa.Table) -> pa.Table:
        about = next(x for x in table["about"].to_pylist() if x is not None)
        about = pa.ipc.open_stream(about).read_all()
        base, score, known = (about[c].to_numpy().copy() for c in ("base_score", "score", "n_known"))
        for owners, logs, scores, seen in zip(*[table[c].to_pylist() for c in ("owners", "logs", "scores", "known")]):
            owners = np.frombuffer(owners, dtype="<u4")
            base[owners] += np.frombuffer(logs)
            score[owners] += np.frombuffer(scores)
            known[owners] += np.frombuffer(seen, dtype="<u4")
        return pa.table({"doc_id": about["doc_id"], "held_out": about["held_out"], "n_tokens": about["n_tokens"], "n_known": known, "base_score": base, "score": score})

    rows_of = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    asked = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("about", pa.binary())] + [(c, pa.binary()) for c in ("words", "owners", "network", "learned")])
    told = pa.schema([("chunk", pa.int64()), ("about", pa.binary()), ("distinct", pa.int64())] + [(c, pa.binary()) for c in ("owners", "logs", "scores", "known")])
    requests = docs.mapInArrow(ask, "bucket int, chunk long, about binary, words binary, owners binary, network binary, learned binary")
    answers = requests.groupBy("bucket").applyInArrow(tell, "chunk long, about binary, distinct long, owners binary, logs binary, scores binary, known binary")
    answers = saved(answers, "word-counts", BATCH_BYTES)
    rare = answers.agg(F.sum("distinct")).first()[0] or 0
    distinct = rare + int((word_totals > 0).sum()) + (train_docs > 0)
    scored = answers.drop("distinct").groupBy("chunk").applyInArrow(finish, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    share = float(np.log10(trained + distinct + 1))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"), (F.col("base_score") - F.col("n_tokens") * share).alias("base_score"), "score"
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table scored with the 50k byte-level subword vocabulary."""
    ranks = "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return score_texts(read(spark, folder, "documents"), ranks)
