"""Conversation repair, whitening and packing, against brute force and exact round trips.

All turns, texts and vectors are made up for the tests."""

import hashlib
import os
import random
import zlib
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import conversation_repair, packing, whitening

TURNS = "conv_id long, turn int, role string, text string, place string, block int"
NAMES = {"u": "user", "a": "assistant"}


def _turns():
    draw = random.Random(3)
    texts = ["Yes.", "No!", "cut off", " \t", "", None, "Why?", "Fine. \n", "long " * 4000 + "end."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "User", "tool"]
    rows = [(c, draw.choice([None, *range(9)]), draw.choice(roles[: draw.choice((2, 5, 9))]), draw.choice(texts), "x", 1) for c in range(150) for _ in range(draw.randrange(1, 8))]
    rows += [(None, 1, "user", "Hi.", "x", 1), (None, 2, "user", "Hi?", "x", 1)]
    # One long conversation, split into blocks, with one turn repeated very often.
    return rows + [(1000, k, roles[k % 2 if k % 7 else 0], f"Turn {k}." if k % 5 else "Again.", "x", 1) for k in range(700)]


def _cheapest(rows):
    """Least (cost, edits, lines) by trying every edit at every turn."""

    @cache
    def go(at, last, inserted):
        wanted, found = "a" if last == "u" else "u", []

        def offer(cost, letter, line, then):
            if then:
                found.append((cost + then[0], letter + then[1], line + then[2]))

        if at == len(rows) and last in ("", "a"):
            found.append((0, "", ()))
        if inserted < 2:
            offer(2, "I", (NAMES[wanted] + ":",), go(at, wanted, inserted + 1))
        if at < len(rows):
            role, text, fault = rows[at]
            offer(3, "D", (), go(at + 1, last, 0))
            if fault not in "bd":
                late = int(fault == "t")
                if (role or " ")[:1] == wanted or (last == "" and (role or " ")[:1] == "s"):
                    offer(late, "K", (f"{role}:{text}",), go(at + 1, role[0], 0))
                offer(2 + late, "R", (f"{NAMES[wanted]}:{text}",), go(at + 1, wanted, 0))
        return min(found, default=None)

    for at in range(len(rows), -1, -1):  # from the end, so that the recursion stays flat
        for last in ("", "s", "u", "a"):
            go(at, last, 0)
    return go(0, "", 0)


def test_repairs_equal_trying_every_edit(spark):
    turns = spark.createDataFrame(_turns(), TURNS)
    given = {}
    for r in turns.collect():
        given.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    got = {r.conv_id: r for r in conversation_repair.repair_report(turns, spark.range(-2, 3).toDF("conv_id")).collect()}
    assert got.keys() == given.keys() | {-2, -1}
    assert tuple(got[-1])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for conv, said in given.items():
        said.sort(key=lambda turn: [(v is not None, 0 if v is None else v) for v in turn])
        seen, rows = set(), []
        for _, role, text in said:
            last = (text or "").rstrip(" \t\n\v\f\r")[-1:]
            rows.append((role, text, "b" if not last else "d" if (role, text) in seen else "-" if last in ".!?" else "t"))
            seen.add((role, text))
        cost, audit, lines = _cheapest(tuple(rows))
        numbers = {t for t, _, _ in said if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults = [f for _, _, f in rows]
        firsts = [(r or " ")[:1] or " " for r, _, _ in rows]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(firsts, firsts[1:]))
        want = (gaps, *map(faults.count, "bdt"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
        assert tuple(got[conv])[1:] == want, conv


def test_repaired_turns_alternate_in_order(spark):
    ordered = conversation_repair.ordered_turns(spark.createDataFrame(_turns(), TURNS))
    turns = conversation_repair.repaired_turns(ordered, conversation_repair.find_repairs(ordered)).collect()
    whole = {}
    for r in sorted(turns, key=lambda r: (str(r.conv_id), r.place)):
        whole.setdefault(r.conv_id, []).append(r)
    for rows in whole.values():
        roles = "".join(r.role[0] for r in rows).removeprefix("s")
        assert [r.place for r in rows] == list(range(len(rows))) and roles == "ua" * (len(roles) // 2) and roles


def test_rank_one_updates_equal_a_direct_decomposition():
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(300, 12)) * draw.uniform(0.1, 40, 12)).astype(np.int64) + 10**6
    vectors[:, 3], vectors[:, 7] = 5, vectors[:, 8]
    parts = [whitening.Spectrum.empty(12) for _ in range(3)]
    for k in range(0, 300, 7):
        parts[k % 3].add_vectors(vectors[k : k + 7])
    for other in parts[1:]:
        parts[0].add_spectrum(other)
    want = np.cov(vectors.T, bias=True) * 300
    got = parts[0]
    assert got.n == 300 and (got.sums == vectors.sum(axis=0)).all()
    assert np.allclose(got.axes * got.values @ got.axes.T, want, atol=1e-10 * np.abs(want).max())
    assert np.allclose(got.axes.T @ got.axes, np.eye(12), atol=1e-10)


def test_whitened_vectors_equal_a_direct_decomposition(spark):
    draw = np.random.default_rng(6)
    plain = draw.normal(size=(400, 5)) * [3, 2, 1, 0.5, 0] + 100
    rows = [(i, v.tolist(), "x", 7) for i, v in enumerate(plain)] + [(i % 3, plain[0].tolist(), "x", 7) for i in range(200)]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1e300] * 5, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(900 + i, v, "x", 7) for i, v in enumerate(odd)], "vec_id long, embedding array<double>, x string, n int")
    grid = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 10**6
    fit = np.unique(grid, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    away = (n * fit - sums) / n
    values, axes = np.linalg.eigh(away.T @ away / n)
    values, axes = values[:0:-1], axes[:, :0:-1]  # the last direction has no variance
    want = (n * grid - sums) / n @ axes / np.sqrt(values)
    got = whitening.whiten(table).collect()
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    seen = {(r.vec_id, r.component): r for r in got}
    signs = {c: np.sign(seen[5, c].whitened * want[5, c - 1]) for c in range(1, 5)}
    for i in range(3, 400):
        for c in range(1, 5):
            r = seen[i, c]
            assert r.whitened * signs[c] == pytest.approx(want[i, c - 1], abs=1e-9)
            assert r.explained == pytest.approx(values[c - 1] / values.sum()) and r.deviation == ((n * grid[i] - sums) ** 2).sum()


def test_vectors_without_variance_give_no_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(same).count() == whitening.whiten(same.where("false")).count() == 0


def test_deviation_beyond_a_long_is_null():
    vectors = np.array([[1], [1 << 40]])
    assert whitening.deviations(vectors, 1 << 33, np.array([1 << 33])) == [0, None]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    words = "The of wolf Birch. stone river é日 x-y 12 <|endoftext|> Why? \n".split(" ")
    made = [" ".join(draw.choices(words, k=draw.choice((3, 40, 900, 2500)))) for _ in range(150)]
    return [*made, "", None, " " * 1_200_000 + "x", "-" * 9000, made[0], made[0]]


def test_packed_pieces_give_back_every_document(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, start string, length int")
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    exact.encode_special_tokens = True
    want = {i: [*exact.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    pieces = packing.pack_documents(docs.repartition(2), packing.default_tokenizer(), with_ids=True).collect()
    got, filled = {i: [] for i in want}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(got[p.doc_id]) and p.length == len(p.ids) > 0 and p.doc_tokens == len(want[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, dtype="<u4").tobytes())
        got[p.doc_id] += p.ids
    assert got == want
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    padding = sum(1024 - size for size in filled.values() if size & (size - 1))
    assert max(filled.values()) <= 1024 and padding < 0.01 * sum(filled.values())
    assert packing.pack_documents(docs.where("false"), packing.default_tokenizer()).count() == 0


def test_cuts_cost_as_little_as_trying_all():
    draw = np.random.default_rng(9)
    for _ in range(60):
        places = np.r_[0, np.cumsum(draw.integers(1, 9, draw.integers(1, 60)))]
        penalties = draw.choice([0, 1, 4], len(places))
        cost = lambda size: 0 if size & (size - 1) == 0 else 32 - size
        least = [0]
        for k in range(1, len(places)):
            least.append(penalties[k] + min(least[j] + cost(int(places[k] - places[j])) for j in range(k) if places[k] - places[j] <= 32))
        cuts = packing.best_cuts(places, penalties, 32)
        assert cuts[0] == 0 and cuts[-1] == places[-1]
        penalty = dict(zip(places.tolist(), penalties.tolist()))
        assert sum(cost(b - a) + penalty[b] for a, b in zip(cuts, cuts[1:])) == least[-1]
