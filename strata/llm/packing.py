"""Pack documents into training sequences of bounded length, in order.

The documents of a partition form one stream of token ids, each document closed by
an end id.  The stream is cut into windows of at most ``limit`` tokens, preferably
between documents or sentences.  A window that is shorter than ``limit`` is padded,
unless its length is a power of two.  Dynamic programming chooses the cuts with the
least padding plus penalties for truncated texts: the best window ending at a cut
starts at the minimum of ``cost + position`` over the last ``limit`` tokens, which a
monotone queue keeps at hand.

Every partition is packed on its own in one pass, without a shuffle.  A run of
windows is chosen at a time; the last few stay open until more documents are known,
so memory holds one run and the longest document.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from strata.llm.tables import read

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Cost of a cut in tokens of padding.
BETWEEN_SENTENCES = 1
INSIDE_SENTENCE = 4
# Where no sentence ends, a cut is offered after so many tokens.
STRIDE = 32
RUN_TOKENS = 1 << 18
OPEN_WINDOWS = 8
_LONG_SPACE = re.compile(r"\s{50000}")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable
    ones for themselves, the others for the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class TokenStream:
    """Token ids of texts, with the places where a sentence ends."""

    def __init__(self, definition: str):
        self.exact = Tokenizer.from_str(definition)
        self.exact.encode_special_tokens = True
        letters = byte_alphabet()
        ranks = {bytes(letters[c] for c in word): i for word, i in self.exact.get_vocab(with_added_tokens=False).items() if all(c in letters for c in word)}
        special = {t.content.encode() for t in self.exact.get_added_tokens_decoder().values()}
        ranks = {word: i for word, i in ranks.items() if word not in special}
        # Gives the same ids as the definition several times faster.
        self.fast = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.closes = np.zeros(max(ranks.values()) + 2, dtype=bool)
        self.opens = self.closes.copy()
        for word, i in ranks.items():
            self.closes[i] = word[-1:] in b".!?\n"
            self.opens[i] = word[:1] in b" \n"

    def ids(self, text: str) -> np.ndarray:
        if len(text) >= 50_000 and _LONG_SPACE.search(text):
            # The fast encoder's pattern overflows its stack on such a run.
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return np.array(self.fast.encode_ordinary(text), dtype=np.uint32)

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Positions between two tokens where one sentence ends and the next begins."""
        return np.flatnonzero(self.closes[ids[:-1]] & self.opens[ids[1:]]) + 1


@lru_cache(maxsize=2)
def token_stream(definition: str) -> TokenStream:
    return TokenStream(definition)


def cut_places(sentences: np.ndarray, documents: np.ndarray, free_from: int) -> tuple[np.ndarray, np.ndarray]:
    """Every place where the stream may be cut, with its penalty.

    ``sentences`` and ``documents`` hold the ends of both, the latter up to the end of
    the stream.  Longer stretches are also open every ``STRIDE`` tokens, and the
    stream is open everywhere from ``free_from`` on."""
    size = int(documents[-1])
    penalty = np.full(size + 1, -1, dtype=np.int64)
    penalty[free_from:] = INSIDE_SENTENCE
    penalty[sentences] = BETWEEN_SENTENCES
    penalty[documents] = 0
    penalty[0] = 0
    ends = np.flatnonzero(penalty >= 0)
    gaps = np.diff(ends)
    for k in np.flatnonzero(gaps > STRIDE):
        penalty[ends[k] + STRIDE : ends[k + 1] : STRIDE] = INSIDE_SENTENCE
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


def best_cuts(places: np.ndarray, penalties: np.ndarray, limit: int) -> list[int]:
    """The cuts of least total cost, from the first place to the last.

    No two neighbouring places are more than ``limit`` apart."""
    at = np.full(int(places[-1]) + 1, -1, dtype=np.int64)
    at[places] = np.arange(len(places))
    exact: dict[int, list[int]] = {}
    length = 1
    while length < limit:
        here = np.flatnonzero(places >= length)
        starts = at[places[here] - length]
        for end, start in zip(here[starts >= 0].tolist(), starts[starts >= 0].tolist()):
            exact.setdefault(end, []).append(start)
        length *= 2
    spots, costs, came = places.tolist(), [0] * len(places), [0] * len(places)
    queue: deque[tuple[int, int]] = deque([(spots[0], 0)])  # (cost + position, place), both rising
    for end, penalty in enumerate(penalties.tolist()[1:], 1):
        spot = spots[end]
        while spots[queue[0][1]] < spot - limit:
            queue.popleft()
        least, start = queue[0]
        cost = least + limit - spot
        for other in exact.get(end, ()):
            if costs[other] < cost:
                cost, start = costs[other], other
        costs[end], came[end] = cost + penalty, start
        reach = cost + penalty + spot
        while queue and queue[-1][0] >= reach:
            queue.pop()
        queue.append((reach, end))
    cuts = [len(spots) - 1]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return [spots[k] for k in reversed(cuts)]


class Packer:
    """Collects the documents of one partition and gives their pieces, run by run."""

    def __init__(self, stream: TokenStream, end_id: int, limit: int, first_sequence: int):
        self.stream, self.limit, self.sequence = stream, limit, first_sequence
        self.end = np.array([end_id], dtype=np.uint32)
        self.ids: list[np.ndarray] = []
        self.documents: list[tuple[object, int, int]] = []  # id, tokens, tokens packed before
        self.waiting = 0

    def add(self, doc_id: object, text: str | None) -> None:
        ids = np.concatenate([self.stream.ids(text or ""), self.end])
        self.ids.append(ids)
        self.documents.append((doc_id, len(ids), 0))
        self.waiting += len(ids)

    def pieces(self, last: bool) -> Iterator[tuple]:
        """The pieces of all windows that are settled; with ``last``, of all."""
        if not self.documents:
            return
        ids = np.concatenate(self.ids)
        ends = np.cumsum([size - packed for _, size, packed in self.documents])
        free_from = max(0, len(ids) - self.limit) if last else len(ids)
        cuts = best_cuts(*cut_places(self.stream.sentence_ends(ids), ends, free_from), self.limit)
        if not last:
            cuts = cuts[: max(1, len(cuts) - OPEN_WINDOWS)]
        marks = np.union1d(cuts, ends[ends < cuts[-1]])
        documents = np.searchsorted(ends, marks[:-1], side="right")
        windows = np.searchsorted(cuts, marks[:-1], side="right") - 1
        starts = np.r_[0, ends]
        for lo, hi, document, window in zip(marks.tolist(), marks[1:].tolist(), documents.tolist(), windows.tolist()):
            doc_id, size, packed = self.documents[document]
            yield doc_id, lo - int(starts[document]) + packed, size, self.sequence + window, lo - cuts[window], ids[lo:hi]
        self.sequence += len(cuts) - 1
        rest = int(np.searchsorted(ends, cuts[-1], side="right"))
        self.documents = self.documents[rest:]
        if self.documents:
            doc_id, size, packed = self.documents[0]
            self.documents[0] = (doc_id, size, packed + cuts[-1] - int(starts[rest]))
        self.ids = [ids[cuts[-1] :].copy()]
        self.waiting = len(self.ids[0])


def pack_documents(docs: DataFrame, definition: str, end_id: int = 0, limit: int = 1024, with_ids: bool = False) -> DataFrame:
    """Cut documents into pieces and lay these into sequences of at most ``limit`` tokens.

    ``docs`` has ``doc_id`` (whole number) and ``text``; other columns are ignored.
    ``definition`` is the path of a byte-level tokenizer file whose ids are in merge
    order.  A document's ids are those of its text and then ``end_id``, so a null or
    empty text has one; each id lies in exactly one piece.  Returns one row per piece:
    ``doc_id``, ``start`` (ids of the document before it), ``length``, ``ids_crc32``
    (over the ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (tokens before it in its sequence), and with ``with_ids`` the ``ids``.

    Pieces keep the order of the rows.  Repeated rows and ids are documents of their
    own.  A text of any length is packed whole; only one at a time has to fit in
    memory.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = "\n".join(row.value for row in spark.read.text(definition).collect())
    shared = spark.sparkContext.broadcast(text)
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<long>" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = [pa.int64()] * 7 + [pa.list_(pa.int64())] * with_ids

    def table(pieces: Iterator[tuple]) -> pa.RecordBatch:
        rows = [
            (doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), size, sequence, offset, *([ids.astype(np.int64)] * with_ids))
            for doc_id, start, size, sequence, offset, ids in pieces
        ]
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(list(c), type=k) for c, k in zip(columns, kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(token_stream(shared.value), end_id, limit, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, body in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                packer.add(doc_id, body.as_py())
                if packer.waiting >= RUN_TOKENS:
                    yield table(packer.pieces(last=False))
        yield table(packer.pieces(last=True))

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def default_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Path of the 50k tokenizer in ``tokenizer_dir``, by default the folder that the
    environment variable ``TOKENIZER_DIR`` names."""
    return "file://" + os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into sequences of 1,024 tokens."""
    return pack_documents(read(spark, folder, "documents"), default_tokenizer())
