"""Corpus operators that give an exact result, against plain Python on small rows.

All texts, URLs and pages here are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from strata.llm import attention_lm, byte_bpe, edit_fingerprints, html_text, licenses, mixing, neighbours, ngram_jaccard, url_filters, words

DOCS = "doc_id long, text string, source string, size int, token string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    draw = random.Random(5)
    words = [draw.choice("the of wolf Birch stone river é日 x-y 12".split()) + str(draw.randrange(40)) for _ in range(400)]
    base = words[:120]
    near = [base[:k] + ["new"] + base[k + 1 :] for k in range(5, 100, 5)]
    rows = [" ".join(base)] * 3 + [" ".join(w) for w in near] + [" ".join(words[k : k + 60]) for k in range(0, 340, 17)]
    return rows + ["", None, " \t\n", "One two", "one TWO", "a b c d e", "a b c d e f", "word " * 3000, "end of\u0085line"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", 1, "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows + [rows[0], (None, "one two", "s1", 1, "clash")], DOCS)


def _shingles(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = WORD.findall(low)
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_ngram_groups_equal_all_pairs(docs):
    rows = [(r.doc_id, _shingles(r.text)) for r in docs.collect() if r.doc_id is not None]
    root = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in rows:
            for j, b in rows:
                if a and 100 * len(a & b) >= 75 * len(a | b) and root[i] > root[j]:
                    root[i], changed = root[j], True
    got = [r for r in ngram_jaccard.ngram_groups(docs).collect() if r.doc_id is not None]
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in rows}


def test_keep_first_leaves_one_of_each_group(docs):
    groups = ngram_jaccard.ngram_groups(docs)
    kept = [r.doc_id for r in ngram_jaccard.keep_first(docs, groups).collect()]
    want = {r.component_id for r in groups.collect() if r.doc_id is not None}
    assert sorted(i for i in kept if i is not None) == sorted(want)


def test_rows_with_missing_or_repeated_ids_are_decided_one_by_one(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(12)]
    rows = [(i, None if i < 6 else 7, t) for i, t in enumerate(texts)] + [(50, None, texts[0]), (51, 3, texts[7]), (52, None, None)]
    docs = spark.createDataFrame([(*r, "s", 9) for r in rows], "row_id long, doc_id long, text string, source string, n_chars long")
    kept = ngram_jaccard.keep_first(docs, ngram_jaccard.ngram_groups(docs))
    assert sorted(r.row_id for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 51, 52]
    mixed = mixing.mix_documents(docs, share=0.5, block_words=4)
    taken = {r.row_id: r.taken for r in mixed.collect()}
    words = dict.fromkeys(taken, 0)
    for r in mixing.take_words(docs, mixed).collect():
        words[r.row_id] += len(WORD.findall(r.text))
    assert words == taken and 0 in taken.values() and sum(taken.values()) > 100


def test_trie_probe_equals_set_overlap():
    draw = np.random.default_rng(2)
    base = np.arange(100)
    sets = [np.sort(draw.permutation(np.r_[base[: draw.integers(60, 100)], 200 + draw.permutation(60)[: draw.integers(0, 30)]])) for _ in range(60)]
    sizes = [len(s) for s in sets]
    want = [100 * len(set(base) & set(s)) >= 75 * len(set(base) | set(s)) for s in sets]
    assert ngram_jaccard.probe_trie(base, 100, sets, sizes, 75) == want and 0 < sum(want) < 60


def test_empty_table(docs):
    none = docs.where("false")
    assert ngram_jaccard.ngram_groups(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert edit_fingerprints.compare_with_edits(none).count() == 0


def test_mix_comes_near_targets_and_repeats(docs):
    first = mixing.mix_documents(docs, block_words=8).collect()
    assert sorted(map(str, first)) == sorted(map(str, mixing.mix_documents(docs, block_words=8).collect()))
    assert len(first) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in first)
    by_source = {}
    for r in first:
        by_source.setdefault(r.source, []).append(r)
    total = sum(r.size for r in first)
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(1.5 * total)
    for rows in by_source.values():
        assert rows[0].source_size == sum(r.size for r in rows) and rows[0].target <= 2 * rows[0].source_size + 1e-6
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 16


def test_mixed_text_has_the_taken_words(spark):
    docs = spark.createDataFrame([(i, f"a{i} b\tc  d e", f"s{i % 2}", 12) for i in range(40)], "doc_id long, text string, source string, n_chars long")
    mixed = mixing.mix_documents(docs, block_words=3)
    words = sum(len(WORD.findall(r.text)) for r in mixing.take_words(docs, mixed).collect())
    assert words == sum(r.taken for r in mixed.collect())


def test_bpe_equals_the_library_and_decodes_back(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.Vocabulary.parse(open(path)).words
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks={w: i for i, w in ranks.items()}, special_tokens={})
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in byte_bpe.encode_documents(docs, f"file://{path}", with_ids=True).collect():
        ids = plain.encode_ordinary(text[r.doc_id])
        assert (r.ids, r.n_tokens, r.decoded) == (ids, len(ids), text[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_fingerprints_follow_edits(docs):
    rows = sorted(((r.doc_id, r.text or "") for r in docs.where("doc_id is not null").distinct().collect()), reverse=True)
    got = {r.doc_id: r for r in edit_fingerprints.compare_with_edits(docs.where("doc_id is not null").distinct(), parts=3).collect()}
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert [got[i].fingerprint, got[i].edited_fingerprint] == edit_fingerprints.fingerprints([text, edited])


def test_neighbours_find_what_a_full_scan_finds(spark):
    draw = np.random.default_rng(1)
    points = draw.normal(size=(900, 8))
    points[500:560] = points[500]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000, None), (1100, [0.0] * 8), (1200, [float("nan")] * 8), (7, points[7].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0"), shard_rows=300).collect()
    hits = 0
    for i in range(0, 900, 100):
        away = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        want = [j for j in np.lexsort((np.arange(900), away)) if j != i][:10]
        mine = sorted((r.rank, r.vec_id) for r in got if r.query_id == i)
        assert [r for r, _ in mine] == list(range(1, 11))
        hits += len({v for _, v in mine} & set(want))
    assert hits >= 0.9 * 90 and {r.query_id for r in got} == set(range(0, 900, 100))
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 500] == list(range(501, 511))


def test_unigram_score_is_exact_and_texts_are_whole(docs):
    path = "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    got = attention_lm.score_texts(docs, path, steps=20, common_words=10).collect()
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    tokens = {i: ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in WORD.findall(t)] + [None] for i, t in text.items()}
    seen = [w for r in got if not r.held_out for w in tokens[r.doc_id]]
    counts = {w: seen.count(w) for w in set(seen)}
    for r in got:
        want = sum(np.log10((counts.get(w, 0) + 1) / (len(seen) + len(counts) + 1)) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), len(seen))
        assert r.n_known == sum(w in counts for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(want) and r.score < 0


def test_page_text_is_the_article(spark):
    def page(i, extra=""):
        return (
            f"<html><head><title>t{i}</title><script>x='</p>'</script></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy {i}</div>"
            f"<article><h1>Title {i}</h1><p>One &amp; \n two {i}<br>three<p>Last {i}.{extra}</article><footer>&copy; x</footer></body></html>"
        )

    rows = [(i, f"https://a.example.com/{i}", page(i)) for i in range(12)] + [(50, None, page(50)), (51, "https://b.example.com/", None), (52, "x", "")]
    rows.append((53, "https://a.example.com/53", page(53, "<div id='comments'>I agree</div>")))
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == len(rows) and got[51] == got[52] == ""
    for i in [*range(12), 50, 53]:
        assert got[i] == f"Title {i}\nOne & two {i} three\nLast {i}."


def test_class_names_do_not_discard_the_article():
    article = "<h1>Title</h1><p>One two three four five six seven.</p>"
    pages = [
        f"<body class='has-sidebar'><div class='sidebar'>Links</div><div>{article}</div></body>",
        f"<body><article class='post social'>{article}</article><div class='related'>{'More to read. ' * 9}</div></body>",
        f"<body><form id='page'><div class='menu'>Home</div><div class='post comments-open'>{article}</div></form></body>",
        f"<body><div class='with-menu'><main>{article}</main></div><div class='comments'>{'I agree. ' * 5}</div></body>",
    ]
    for page in pages:
        assert [text for _, text in html_text.blocks_of(page)[0]] == ["Title", "One two three four five six seven."]


def test_captures_meet_the_entries_of_their_time(spark):
    entries = [("bad", "Evil.example", "add", 10), ("bad", "evil.example", "remove", 20), ("bad", "evil.example", "add", 30), ("path", "ok.example/x/", "add", 5), ("bad", None, "add", 1)]
    captures = [(1, "http://www.evil.example/a", 9), (2, "http://www.evil.example/a", 10), (3, "https://evil.example:80/", 20), (4, "http://EVIL.example", 31)]
    captures += [(5, "http://ok.example/X/y?z=1", 6), (6, "http://ok.example/xy", 6), (7, None, 6), (8, "http://notevil.example/", 15), (2, "http://www.evil.example/a", 10)]
    got = url_filters.filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at long"), spark.createDataFrame(entries, "list string, pattern string, action string, listed_at long")
    ).collect()
    assert sorted((r.page_id, r.blocked) for r in got) == [(1, False), (2, True), (2, True), (3, False), (4, True), (5, True), (6, False), (7, False), (8, False)]


def test_licences_are_found_and_inherited(spark):
    mit, gpl = "Released under the MIT License.", "# This work is licensed under the GNU General Public License, version 3."
    rows = [("a/LICENSE", mit), ("a/b/c.py", "code of the tree"), ("a/b/d.py", f"x = 1\n{gpl}\n"), ("a/b/LICENSE", None), ("e/f.py", "no notice"), ("a/g/COPYING", gpl), ("a/g/h/i.py", ""), (None, mit)]
    got = {r.path: (r.license, r.found_in) for r in licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got["a/b/c.py"] == ("MIT", "a") and got["a/b/d.py"] == ("GPL-3.0", "a/b/d.py")
    assert got["e/f.py"] == (None, None) and got["a/g/h/i.py"] == ("GPL-3.0", "a/g") and len(got) == len(rows)


def test_whole_licence_files_headers_and_names_are_found(spark):
    texts = licenses.license_texts()
    rows = [(f"{i}/LICENSE", f"Copyright (c) 2020 A. Name\n\n{text}") for i, (_, text) in enumerate(texts)]
    want = {f"{i}/LICENSE": name for i, (name, _) in enumerate(texts)}
    apache = dict(t for t in texts if t[1].startswith("Licensed under the Apache"))["Apache-2.0"]
    more = {
        "h/a.py": ("# " + apache.replace("\n", "\n# ") + "\n" + "x = compute(y)\n" * 300, "Apache-2.0"),
        "h/b.c": ("/* SPDX-License-Identifier: MIT */\nint x;", "MIT"),
        "h/c.c": ("// SPDX-License-Identifier: (GPL-2.0+ OR MIT)\nint x;", "(GPL-2.0+ OR MIT)"),
        "h/d.md": ("# A tool\n\nMIT License\n", "MIT"),
        "h/e.md": ("This small tool of ours, written over two long winters, is released under the MIT License and comes with a manual.", "MIT"),
        "h/f.md": ("The permission to copy the software is not a matter of this text.", None),
        "0/src/g.py": ("x = 1", texts[0][0]),
    }
    files = spark.createDataFrame(rows + [(path, text) for path, (text, _) in more.items()], "path string, text string")
    got = {r.path: r.license for r in licenses.file_licenses(files).collect()}
    assert got == want | {path: name for path, (_, name) in more.items()}


def test_word_probabilities_sum_to_one():
    """Over all words of a tiny vocabulary in which every word has at most three ids."""
    draw = np.random.default_rng(1)
    opens = np.array([True, True, False, True])  # two ids that open a word, one that goes on, the end
    network = attention_lm.Network.new()
    network.weights["direct"] += draw.normal(size=network.weights["direct"].shape).astype(np.float32)
    network.weights["direct"][:, 4:] = -1e4  # no other class occurs
    network.weights["direct"][2, 2] = -1e4  # nor the third id twice in a row
    network.weights["out"] *= 0.1
    model = attention_lm.Model(network, np.arange(4), np.zeros(4), opens)
    total = 0.0
    for word in ([0], [1], [0, 2], [1, 2], [3]):
        ids = np.array([0, 2, 1, *word] + [3] * (word != [3]))
        total += np.exp(model.word_scores(ids, np.array([len(ids)]))[2])
    assert total == pytest.approx(1, abs=1e-4)


def test_texts_with_other_white_space_are_scored(spark):
    texts = ["a \xa0 \xa0 b", "\xa0", "a\xa0b   c", "\x1c \x85 x", " \xa0\xa0 \xa0"]
    docs = spark.createDataFrame(list(enumerate(texts * 3)), "doc_id long, text string")
    path = "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    got = {r.doc_id: r for r in attention_lm.score_texts(docs, path, steps=5).collect()}
    assert len(got) == 15 and all(r.n_tokens == len(WORD.findall(texts[i % 5])) + 1 and -1e3 < r.score < 0 for i, r in got.items())


def test_pages_keep_titles_subheadings_and_what_follows_open_tags(spark):
    body = lambda i: f"<p>Long words of page {i}. {'More of it here. ' * 20}</p>"
    made = {
        "a": lambda i: f"<body><nav>Home</nav><article><h1>Title {i}</h1><div>{body(i)}</div></article></body>",
        "b": lambda i: f"<body><div><h1>Title {i}</h1><div>{body(i)}</div></div></body>",
        "c": lambda i: f"<body><article><h1>Title {i}</h1><h2>Summary</h2>{body(i)}</article><footer>x</footer></body>",
        "d": lambda i: f"<body><article><h1>Title {i}</h1><svg width='1'/><iframe src='x'/><button>Go{body(i)}</article></body>",
    }
    rows = [(k, f"https://{host}.example.com/{k}", page(k)) for host, page in made.items() for k in range(12 if host < "d" else 3)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows)
    for r in got:
        title, *_, last = r.text.split("\n")
        assert title == f"Title {r.page_id}" and last.startswith(f"Long words of page {r.page_id}."), (r.url, r.text)
        assert ("Summary" in r.text) == ("//c." in r.url) and "Go" not in r.text and "Home" not in r.text


@pytest.mark.parametrize("shift, spread", [(0, 1), (1000, 1), (10, 0.001), (0, 1e25)])
def test_neighbours_are_found_wherever_vectors_lie(shift, spread):
    points = np.random.default_rng(7).normal(size=(1500, 16)) * spread + shift
    graph = neighbours.Graph.build(points)
    hits = 0
    for i in range(0, 1500, 30):
        want = np.argsort(((points - points[i]) ** 2).sum(axis=1))[:11]
        hits += len(set(graph.nearest(graph.placed(points[i]), 64)[:11]) & set(want.tolist()))
    assert hits >= 0.95 * 11 * 50
    assert len(graph.nearest(graph.placed(points[0] + 1e9 * spread), 10)) == 10


def test_network_learns_from_every_window(spark):
    """Classes repeat with period three here, so the two before the last one tell the next."""
    draw, width = np.random.default_rng(5), attention_lm.WINDOW + 1
    rows = [np.resize(draw.permutation(3), width) for _ in range(4000)]
    windows = spark.createDataFrame([(i, bytearray(r.astype("<i4").tobytes())) for i, r in enumerate(rows)], "draw long, ids binary")
    pairs = np.zeros((attention_lm.CLASSES, attention_lm.CLASSES))
    for row in rows:
        np.add.at(pairs, (row[:-1], row[1:]), 1)
    ids, counts = np.concatenate(rows[:50]), np.full(50, width)
    score = lambda net: net.log_probabilities(ids, counts, 255, np.ones(attention_lm.CLASSES))[0].mean()
    # The start sees ten windows only; the tasks' share of all of them must help.
    started = attention_lm.trained_network(windows.limit(10), pairs, np.arange(256), 50, 10, 2)
    trained = attention_lm.trained_network(windows, pairs, np.arange(256), 50, 10, 2)
    assert score(trained) > score(started)
    empty = attention_lm.trained_network(windows.where("false"), pairs * 0, np.arange(256), 50, 10, 2)
    assert np.isfinite(score(empty))


def test_long_fixed_text(spark):
    # A made-up notice of over 200 characters on every page, in no marked box.
    notice = "This site is kept by volunteers and lives on what its readers give. " * 5
    rows = [(i, f"http://long.example/{i}", f"<body><div><p>{notice}</p><p>Article {i} {'tells its own story. ' * (12 + i)}</p></div></body>") for i in range(12)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Article {i} {'tells its own story. ' * (12 + i)}".strip() for i in range(12)}


def test_frequent_subwords_come_from_all_texts(spark, monkeypatch):
    seen = []
    choose = attention_lm._classes
    monkeypatch.setattr(attention_lm, "_classes", lambda counts, tokenizer: seen.append(counts.sum()) or choose(counts, tokenizer))
    docs = spark.createDataFrame([(i, f"made up text number {i}") for i in range(60)], "doc_id long, text string")
    path = "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    few, all_of_them = (sorted(attention_lm.score_texts(docs, path, steps=5, sample_docs=n).collect()) for n in (2, 60))
    # The number of texts drawn to name common words changes neither the classes nor a score.
    assert seen[0] == seen[1] > 200
    assert [r.score for r in few] == pytest.approx([r.score for r in all_of_them], rel=1e-5)


def test_a_word_is_encoded_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as ranks:
        tokenizer = attention_lm._tokenizer(tuple(ranks.read().splitlines()))

    class Counted:
        n_vocab, decode_single_token_bytes, letters = tokenizer.n_vocab, tokenizer.decode_single_token_bytes, 0

        def encode_ordinary(self, text):
            self.letters += len(text)
            return tokenizer.encode_ordinary(text)

    counted = Counted()
    subwords = attention_lm.Subwords(counted)
    texts = ["It's  a Word,\ta WORD\n", "", None, "naïve\xa0word \xa0 42nd", " ", "it's a word, again"] * 50
    for data in (pa.array(texts), pa.array(texts[::-1])):
        for row, content, offsets in words.text_chunks(data, 200):
            ids, counts = subwords.of(content, offsets, *words.word_hashes(content, offsets))
            want = [[i for w in WORD.findall(t or "") for i in tokenizer.encode_ordinary(" " + w.lower())] + [tokenizer.n_vocab] for t in data[row : row + len(offsets) - 1].to_pylist()]
            assert ids.tolist() == sum(want, []) and counts.tolist() == [len(x) for x in want]
    assert counted.letters < 100
