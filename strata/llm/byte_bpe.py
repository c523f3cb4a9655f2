"""Byte-level BPE encoding and decoding by replaying merges over a whole corpus.

Instead of merging word by word, the distinct words of a slice of documents are
laid out as one row of symbols, and an inverted index lists, for every merge, the
positions where its pair stands.  Merges are then applied in rank order, each to
all its positions at once; only the pairs next to a merged symbol change and are
indexed anew.  Every word so gets exactly the merges, in the order, that encoding
it alone would apply.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from strata.llm.tables import read

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.int64(1 << 40)
_SLICE_CHARS = 2_000_000
_KNOWN_WORDS = 300_000


class Vocabulary:
    """Byte strings with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.words = {i: w for w, i in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        # Every way to make a token of two others, found under both ids.
        self.width = max(ranks.values()) + 1
        pairs = [
            (ranks[w[:k]] * self.width + ranks[w[k:]], i)
            for w, i in ranks.items()
            for k in range(1, len(w))
            if w[:k] in ranks and w[k:] in ranks
        ]
        pairs.sort()
        self.pairs = np.array([p for p, _ in pairs] + [np.iinfo(np.int64).max], dtype=np.int64)
        self.merged = np.array([i for _, i in pairs] + [0], dtype=np.int64)

    @classmethod
    def parse(cls, lines: Iterable[str]) -> Vocabulary:
        """From lines of a base64 byte string and its rank."""
        fields = (line.split() for line in lines if line.strip())
        return cls({base64.b64decode(word): int(rank) for word, rank in fields})

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the token that two neighbours form; a huge number if none."""
        keys = left * self.width + right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.merged[at], _NONE)


def encode_words(vocabulary: Vocabulary, words: list[bytes]) -> tuple[list[int], list[int]]:
    """Token ids of the (non-empty) words one after another, and where each word's end."""
    if not words:
        return [], []
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    symbol = vocabulary.bytes[np.frombuffer(b"".join(words), dtype=np.uint8)]
    size = len(symbol)
    word = np.repeat(np.arange(len(words)), lengths)
    after = np.arange(1, size + 1)  # the next living symbol, `size` if none
    before = np.arange(-1, size - 1)
    # The merge open between each symbol and the next one of its word.
    merge = np.full(size, _NONE)
    inner = np.flatnonzero(word[1:] == word[:-1])
    merge[inner] = vocabulary.merge_of(symbol[inner], symbol[inner + 1])

    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def post(positions: np.ndarray) -> None:
        ranks = merge[positions]
        positions, ranks = positions[ranks < _NONE], ranks[ranks < _NONE]
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        starts = [0, *cuts.tolist()] if len(ranks) else []
        for rank, lo, hi in zip(ranks[starts].tolist() if starts else [], starts, [*starts[1:], len(ranks)]):
            if rank not in index:
                index[rank] = []
                heapq.heappush(queue, rank)
            index[rank].append(positions[lo:hi])

    post(np.arange(size))
    while queue:
        rank = heapq.heappop(queue)
        found = index.pop(rank)
        at = np.unique(found[0] if len(found) == 1 else np.concatenate(found))
        at = at[merge[at] == rank]  # others were merged away meanwhile
        if not len(at):
            continue
        # Leftmost first: a word's further places wait until its pairs are up to date.
        first = np.ones(len(at), dtype=bool)
        first[1:] = word[at[1:]] != word[at[:-1]]
        later, at = at[~first], at[first]
        gone = after[at]
        follow = after[gone]
        symbol[at] = rank
        after[at] = follow
        inside = follow < size
        before[follow[inside]] = at[inside]
        merge[gone] = _NONE
        symbol[gone] = -1
        merge[at] = _NONE
        right = np.flatnonzero(inside)
        right = right[word[follow[right]] == word[at[right]]]
        merge[at[right]] = vocabulary.merge_of(symbol[at[right]], symbol[follow[right]])
        left = before[at]
        held = left >= 0
        held[held] = word[left[held]] == word[at[held]]
        left, own = left[held], at[held]
        merge[left] = vocabulary.merge_of(symbol[left], symbol[own])
        post(np.concatenate([at, left, later]))
    alive = symbol >= 0
    counts = np.bincount(word[alive], minlength=len(words))
    return symbol[alive].tolist(), np.cumsum(counts).tolist()


class Encoder:
    """Encodes texts slice by slice and remembers the words it has merged.

    The memory is emptied when full, which costs time only."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.digits = {i: str(i) for i in vocabulary.words}
        self.ids: dict[str, str] = {}
        self.decoded: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        new = list(words)
        ids, ends = encode_words(self.vocabulary, [word.encode() for word in new])
        digits, pieces = [self.digits[i] for i in ids], [self.vocabulary.words[i] for i in ids]
        start = 0
        for word, end in zip(new, ends):
            self.ids[word] = " ".join(digits[start:end])
            self.decoded[word] = b"".join(pieces[start:end])
            start = end

    def encode(self, texts: list[str]) -> Iterator[tuple[str, bytes]]:
        """The decimal ids of each text, joined by spaces, and the bytes they decode to."""
        split = regex.compile(SPLIT).findall
        pieces = [split(text) for text in texts]
        distinct = set().union(*pieces)
        new = distinct.difference(self.ids)
        if len(self.ids) + len(new) > _KNOWN_WORDS:
            self.ids, self.decoded, new = {}, {}, distinct
        self.learn(new)
        for words in pieces:
            yield " ".join(map(self.ids.__getitem__, words)), b"".join(map(self.decoded.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(lines: tuple[str, ...]) -> Encoder:
    """One encoder a worker process, so that its memory serves later tasks too."""
    return Encoder(Vocabulary.parse(lines))


def vocabulary_lines(spark: SparkSession, path: str) -> list[str]:
    """The lines of a rank file, read by Spark, so from any store."""
    return [row.value for row in spark.read.text(path).collect()]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = pc.utf8_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    row, ends = 0, np.cumsum(sizes)
    while row < len(sizes):
        done = ends[row] - sizes[row]
        stop = max(row + 1, int(np.searchsorted(ends, done + _SLICE_CHARS, side="right")))
        yield batch.slice(row, stop - row)
        row = stop


def encode_documents(docs: DataFrame, ranks: str, with_ids: bool = False) -> DataFrame:
    """Encode every text and decode it back.

    ``docs`` has ``doc_id`` (whole number) and ``text``; other columns are ignored.
    ``ranks`` is the path of a rank file: a base64 byte string and its rank on each
    line.  The vocabulary has a fixed size and goes to every task.  Returns one row
    per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by spaces) and ``decoded_sha256`` (of the bytes the ids decode to), and with
    ``with_ids`` the ``ids`` and the ``decoded`` text.  A null text counts as empty:
    no tokens and the digests of no bytes.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tuple(vocabulary_lines(spark, ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = encoder(shared.value)
        for batch in batches:
            for part in _slices(batch):
                rows = []
                for ids, decoded in memory.encode([t or "" for t in part.column("text").to_pylist()]):
                    row = [ids.count(" ") + bool(ids), hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()]
                    rows.append(row + [[int(i) for i in ids.split()], decoded.decode()] if with_ids else row)
                columns = [part.column("doc_id").cast(pa.int64())] + [pa.array(c) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<long>, decoded string" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def default_ranks(tokenizer_dir: str | None = None) -> str:
    """Path of the 50k rank file in ``tokenizer_dir``, by default the folder that the
    environment variable ``TOKENIZER_DIR`` names."""
    return "file://" + os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table encoded with the 50k byte-level vocabulary."""
    return encode_documents(read(spark, folder, "documents"), default_ranks())
