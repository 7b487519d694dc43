"""The text operators against brute force on small rows made up here."""

from __future__ import annotations

import hashlib
import html
import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from treatlift.llm import (
    bpe, contamination, language_model, main_text, near_duplicates, paragraph_sketches, repeats, token_files, toxicity, warc,
)
from treatlift.llm.graph import connected_components

DOCS = "doc_id long, text string, lang string, n_chars long"


def frame(spark, texts, ids=None):
    """Documents with columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, text, "en", 7) for i, text in zip(ids, texts, strict=True)], DOCS)


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def vocabulary():
    rng = random.Random(5)
    return ["".join(rng.choice("abcdefghimnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(3000)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(5, 5), (10, 11)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(100, 140), 100)}


def test_near_duplicates_match_brute_force(spark, vocabulary):
    rng = random.Random(1)
    base = sentence(rng, vocabulary, 120).split()
    texts = [None, "", " \n ", "one", "One", "one two", "x y z", "X  y\nz"]
    for _ in range(60):
        copy = list(base)
        for at in rng.sample(range(120), rng.randint(0, 12)):
            copy[at] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += [sentence(rng, vocabulary, 50) for _ in range(30)]
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append(set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} - {()})
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    rows = near_duplicates.near_duplicate_components(frame(spark, texts), 2).collect()
    assert {row.doc_id: row.component_id for row in rows} == {i: root(i) for i in range(len(texts))}
    assert {row.doc_id: row.n_shingles for row in rows} == {i: len(x) for i, x in enumerate(sets)}
    assert sum(row.kept for row in rows) == len({root(i) for i in range(len(texts))})


def test_near_duplicates_of_no_rows_and_without_ids(spark):
    assert near_duplicates.near_duplicate_components(frame(spark, [])).count() == 0
    rows = near_duplicates.near_duplicate_components(frame(spark, ["a b c"] * 3, [None, 4, 4])).collect()
    assert [(row.doc_id, row.component_id, row.kept) for row in sorted(rows, key=lambda x: x.doc_id or 0)] == [
        (None, 4, False), (4, 4, True), (4, 4, True)
    ]


def test_repeats_match_brute_force(spark, vocabulary):
    rng = random.Random(2)
    shared = sentence(rng, vocabulary, 110)
    texts = [None, "", "short", "a" * 1500, "é" * 600, shared, shared]
    texts += [sentence(rng, vocabulary, 40) + shared[rng.randint(0, 90) :] + sentence(rng, vocabulary, 60) for _ in range(12)]
    texts += [sentence(rng, vocabulary, 200) for _ in range(5)] + ["xyz. " * 300]
    data = [(text or "").encode() for text in texts]
    starts = Counter(x[i : i + 400] for x in data for i in range(len(x) - 399))
    got = {row.doc_id: row for row in repeats.remove_repeats(frame(spark, texts)).collect()}
    for i, x in enumerate(data):
        gone = np.zeros(len(x), dtype=bool)
        for k in range(len(x) - 399):
            if starts[x[k : k + 400]] > 1:
                gone[k : k + 400] = True
        edges = np.diff(np.concatenate([[0], gone.astype(int)]))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(x), gone.sum(), (edges == 1).sum())
        assert bytes(got[i].kept) == np.frombuffer(x, np.uint8)[~gone].tobytes()
    assert repeats.remove_repeats(frame(spark, [])).count() == 0


def test_cuts_repeated_passages_of_over_fifty_short_words(spark, vocabulary):
    rng = random.Random(14)
    short = [word for word in vocabulary if len(word) < 5]
    long, brief = sentence(rng, short, 51), sentence(rng, short, 50)
    assert len(long) < 300
    own = [sentence(rng, vocabulary, 70) for _ in range(8)]
    texts = [f"{own[0]} {long} {own[1]}", f"{own[2]}\n{long.replace(' ', '  ')}\n{own[3]}"]
    texts += [f"{own[4]} {brief} {own[5]}", f"{own[6]} {brief} {own[7]}", "", None]
    docs = frame(spark, texts).withColumn("source", F.lit("web"))
    found = {row.doc_id: row.text for row in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert found == {0: f"{own[0]} {own[1]}", 1: f"{own[2]}\n{own[3]}", 2: texts[2], 3: texts[3], 4: "", 5: ""}


def test_bpe_equals_the_library_and_comes_back(spark):
    ranks = bpe.rank_table(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    own = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    parts = ["word", "Two ", " ", "  ", "\n", "\t", " \n", "don't", "12", "é", "!?", "\0", "\x1c ", "日本", "<|endoftext|>"]
    texts = [None, ""] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(400)]
    rows = bpe.decode(bpe.encode(frame(spark, texts), ranks, block_chars=500), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == own.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode() and row.n_tokens == len(row.ids) // 4
    assert bpe.encode(frame(spark, []), ranks).count() == 0


def test_prepared_corpus_has_the_token_ids(spark):
    ranks = bpe.rank_table(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    own = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["Some words, and some more.", "", "été"]
    rows = corpus_pipeline.encode_documents(spark, frame(spark, texts), "").collect()
    assert {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in rows} == dict(enumerate(map(own.encode_ordinary, texts)))
    assert {row.doc_id: row.decoded_sha256 for row in rows} == {i: hashlib.sha256(x.encode()).hexdigest() for i, x in enumerate(texts)}


def test_packed_numbers_come_back():
    rng = np.random.default_rng(4)
    for size in (0, 1, 3, 4, 1000):
        numbers = (2 ** (rng.random(size) * 32)).astype(np.uint32)
        control, data = token_files.pack(numbers)
        assert len(control) == -(-size // 4)
        assert (token_files.unpack(control, data, size) == numbers).all()


def test_token_files_are_in_order(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["some words here", None, "", "some  more\n words", "words words", "ends <|endoftext|> written out"]
    ids = [9, 3, -5, 3, 12, 10]
    token_files.write_token_files(frame(spark, texts, ids), f"{scratch}/tokens", path)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda x: x.start)
    assert [row.doc_id for row in rows] == sorted(ids)
    assert [row.start for row in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))]
    own = Tokenizer.from_file(path)
    expected = sorted((i, *own.encode(text or "", add_special_tokens=False).ids, 0) for i, text in zip(ids, texts, strict=True))
    assert sorted((row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows) == expected


def test_language_model_counts_and_prefers_likely_words(spark, vocabulary):
    rng = random.Random(6)
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=80)) for _ in range(60)] + [None, "", "Of OF of", "a b", "c"]
    texts.append("qqqq xxxx zzzz kkkk")  # held out, as is the text compared with it
    held_out = F.col("doc_id") % 7 == 2
    rows = {row.doc_id: row for row in language_model.score_texts(frame(spark, texts), held_out).collect()}
    tokens = [[*(text or "").encode().lower().split(), b"\n"] for text in texts]
    counts = Counter(word for i, words in enumerate(tokens) if i % 7 != 2 for word in words)
    total = sum(counts.values())
    for i, words in enumerate(tokens):
        base = sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
    assert rows[2].score / 81 > rows[65].score / 5
    assert language_model.score_texts(frame(spark, []), held_out).count() == 0


def test_probabilities_after_a_context_sum_to_one(spark):
    rows = [((ord("t") << 8) | byte, 10 if byte == 104 else 0, 1) for byte in range(256)]
    scores = language_model.gram_scores(spark.createDataFrame(rows, "gram long, n long, m long")).collect()
    assert sum(10**row.score for row in scores) == pytest.approx(1)
    assert max(scores, key=lambda x: x.score).gram & 255 == 104


def test_restores_disguised_words(spark):
    # Made-up texts: "scumbag" and "moron" mark those labelled toxic.
    rng = random.Random(8)
    plain = "the old road runs along the river and some people like to walk there in the morning".split()
    texts, labels = [], []
    for i in range(300):
        words = rng.choices(plain, k=20)
        if i % 5 == 0:
            words[rng.randrange(20)] = ("scumbag", "moron")[i // 5 % 2]
        texts.append(" ".join(words))
        labels.append((i, int(i % 5 == 0)))
    docs = frame(spark, texts)
    restorer = toxicity.fit_restorer(docs)
    lexicon, base = toxicity.learn_lexicon(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), restorer)
    assert set(lexicon) == {"scumbag", "moron"} and base == pytest.approx(0.2)
    written = ["a m0r0n", "m o r o n", "mmoorroonn", "you $cumb@g!", "m.o.r.o.n", "more on the road", None, "", "12345 @@@ ---"]
    scored = toxicity.with_toxicity(frame(spark, written), restorer, lexicon, base).collect()
    assert [row.toxicity >= 0.5 for row in sorted(scored, key=lambda x: x.doc_id)] == [True] * 5 + [False] * 4


def test_finds_where_spaced_words_begin_and_end(spark):
    # Made-up texts with insults whose letters are spaced.
    plain = "you are a man and i say that this is the stupid idiot of our old town who ran along a river".split()
    rng = random.Random(16)
    restorer = toxicity.fit_restorer(frame(spark, [" ".join(rng.choices(plain, k=30)) for _ in range(200)]))
    written = ["a s t u p i d man", "y o u i d i o t", "you stu pid man", "this 1 d i 0 t", "y o u a r e " * 30 + "a n i d i o t"]
    lexicon = {"stupid": 0.9, "idiot": 0.9}
    scored = toxicity.with_toxicity(frame(spark, [*written, "you are a man", "i say a b c"]), restorer, lexicon, 0.1).collect()
    assert [row.toxicity >= 0.5 for row in sorted(scored, key=lambda x: x.doc_id)] == [True] * 5 + [False] * 2


def test_words_that_are_not_decoded_stand_for_none_of_the_lexicon():
    rng = random.Random(12)
    lexicon = ["moron", "scumbag", "billig", "lull", "bob"]
    spelt = [*lexicon, "mora", "sun", "cum", "gib"]
    counts = Counter(f"^^{word}$"[k : k + 3] for word in spelt for k in range(len(word) + 1))
    restorer = toxicity.Restorer({gram: math.log(n / 50) for gram, n in counts.items()}, 9.0)
    outlines, allowed = toxicity.Outlines(lexicon), 0
    for _ in range(4000):
        written = "".join(
            rng.choice([letter, letter, letter * 2, *(sign for sign, letters in toxicity.STANDS_FOR.items() if letter in letters)])
            + rng.choice(["", "", "", rng.choice(".-!+ ²7x_")])
            for letter in rng.choice(spelt)
        ).strip()
        allowed += outlines.allow(written)
        assert outlines.allow(written) or set(lexicon).isdisjoint(restorer(written)), written
    assert allowed < 3500


def test_toxicity_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [row.toxicity for row in toxicity.score_toxicity(frame(spark, ["a b"]), labels).collect()] == [0.0]


def test_finds_reworded_items(spark, vocabulary):
    rng = random.Random(9)
    items = [sentence(rng, vocabulary, 35) for _ in range(20)]
    texts, expected = [], set()
    for i in range(80):
        text = sentence(rng, vocabulary, 150).split()
        if i % 4 == 0:
            item = items[i // 4].upper().split()
            for at in rng.sample(range(28), 5):
                item[at] = rng.choice(vocabulary)
            text[60:60] = item
            expected.add((i, i // 4))
        texts.append(" ".join(text))
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    found = contamination.find_contamination(frame(spark, [*texts, None, ""]), benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == expected
    assert contamination.find_contamination(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_finds_an_item_that_most_texts_hold(spark, vocabulary):
    rng = random.Random(15)
    items = [sentence(rng, vocabulary, 35) for _ in range(20)]
    texts = [sentence(rng, vocabulary, 100) + (f" {items[3]} " if i % 5 else " ") + sentence(rng, vocabulary, 60) for i in range(100)]
    texts += [items[3]] * 20
    found = contamination.find_contamination(frame(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert {(row.doc_id, row.item_id) for row in found.collect()} == {(i, 3) for i in range(120) if i % 5 or i >= 100}


def test_common_subsequence():
    rng = random.Random(10)
    for _ in range(50):
        a, b = ([rng.randrange(6) for _ in range(rng.randint(0, 90))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = _next_row(row, x, b)
        assert contamination.common_subsequence(a, b) == row[-1]


def _next_row(before, x, b):
    row = [0]
    for k, y in enumerate(b):
        row.append(before[k] + 1 if x == y else max(before[k + 1], row[-1]))
    return row


def test_archives_come_back(spark, scratch):
    # Made-up pages; the long one holds what looks like a record's beginning.
    long = "<p>é\r\n\r\nWARC/1.1\r\n" * 20_000
    pages = [(1, "http://a/x", long), (2, "http://a/y z", long), (3, None, ""), (4, "", None), (None, "u", long), (5, "u", "tiny"), (6, "u", "tiny")]
    df = spark.createDataFrame([(*page, "x") for page in pages], "page_id long, url string, html string, digest string")
    warc.write_archives(df, f"{scratch}/archives")
    rows = warc.read_archives(spark, f"{scratch}/archives").collect()
    assert sorted((row.page_id or 0, row.record_type, row.refers_to) for row in rows) == [
        (0, "response", None), (1, "response", None), (2, "revisit", 1), *((i, "response", None) for i in (3, 4, 5, 6))
    ]
    texts = {page_id: (text or "").encode() for page_id, _, text in pages}
    for row in rows:
        assert row.digest == hashlib.sha256(texts[row.page_id]).hexdigest()
        assert row.record_type == "revisit" or bytes(row.payload) == texts[row.page_id]


def test_broken_archives_are_errors():
    with pytest.raises(ValueError):
        warc._unchunked(b"5\r\nabc\r\n0\r\n\r\n")
    with pytest.raises(ValueError):
        list(warc._parse(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: x\r\nContent-Length: 10\r\n\r\nshort"))


def test_sketches_recover_the_difference(spark):
    rng = random.Random(11)
    rows = [(None, ""), ("", ""), ("a", "a"), ("a\nb\na", "b\n\na")]
    for size in (3, 20, 150):
        a = [f"line {rng.randrange(300)}" for _ in range(size)]
        rows.append(("\n".join(a), "\n".join(a[: size // 2] + [f"other {k}" for k in range(size // 3)])))
    df = spark.createDataFrame(rows, "a string, b string")
    keys = df.select("a", "b", *(paragraph_sketches.paragraph_keys(F.col(c)).alias(f"{c}_keys") for c in "ab"))
    part = F.lit(paragraph_sketches.PART)
    tables = keys.select("*", *(paragraph_sketches.sketch(F.col(f"{c}_keys"), part).alias(f"{c}_table") for c in "ab"))
    near = paragraph_sketches.likeness(*(F.col(c) for c in ("a_keys", "b_keys", "a_table", "b_table")))
    for row in tables.select("a", "b", near.alias("near")).collect():
        a, b = ({line for line in (text or "").split("\n") if line.strip()} for text in (row.a, row.b))
        assert row.near == pytest.approx(len(a & b) / len(a | b) if a | b else 1)


def test_main_text(spark):
    def page(k):
        return (
            f"<html><head><title>T{k}</title><style>p{{}}</style></head><body><nav><ul><li>Menu {k}</ul></nav>"
            f"<div>Welcome to our site</div><div class='cookie-notice'>We use cookies {k}</div>"
            f"<div id=story><h1>Title {k} &amp; more</h1><p>First  <b>bold</b>\n text {k}.<p>Second<br>line {k}</div>"
            f"<div class=comments><p>Nice {k}</p></div><form>Mail <input></form><footer>&copy; us</footer></body></html>"
        )

    pages = [(k, f"http://site.example/{k}", page(k)) for k in range(6)]
    pages += [(10, None, None), (11, "x", ""), (12, "http://one.example/", "<article>Only &lt;this&gt;</article><p>not this")]
    df = spark.createDataFrame([(*x, "t") for x in pages], "page_id long, url string, html string, text string")
    found = {row.page_id: row.text for row in main_text.extract_main_text(df).collect()}
    expected = {k: f"Title {k} & more First bold text {k}. Second line {k}" for k in range(6)}
    assert found == expected | {10: "", 11: "", 12: html.unescape("Only &lt;this&gt;")}


def test_main_text_keeps_what_many_pages_of_a_host_share(spark):
    """Half of the pages are edited copies of one article. No name tells what an
    element is for, so only the template tells the menu from the article."""

    def page(k):
        shared = [f"Shared paragraph {n}." for n in range(4)] if k < 6 else [f"Own paragraph {k} {n}." for n in range(3)]
        shared[k % 3] += f" Edited {k}." if k < 3 else ""
        story = "".join(f"<p>{x}</p>" for x in shared)
        text = " ".join([f"Title {k}", *shared])
        return f"<div class=a1><a>Home</a><p>About us</p></div><div class=b{k}2><h1>Title {k}</h1>{story}</div><div class=c3>All rights</div>", text

    pages = {k: page(k) for k in range(12)}
    df = spark.createDataFrame([(k, f"http://copies.example/{k}", x) for k, (x, _) in pages.items()], "page_id long, url string, html string")
    found = {row.page_id: row.text for row in main_text.extract_main_text(df).collect()}
    assert found == {k: text for k, (_, text) in pages.items()}


def test_tokens_out_of_order_or_across_a_larger_class():
    outer = [(1, n, n, [10 * n]) for n in range(4)]
    assert main_text.misplaced_tokens(outer) == set()
    assert main_text.misplaced_tokens([*outer[:1], (1, 1, 1, [35]), *outer[2:]]) == {1}
    inside, across = [(2, 0, 8, [11, 14]), (2, 1, 9, [12, 15])], [(2, 0, 8, [11, 22]), (2, 1, 9, [21, 23])]
    assert main_text.misplaced_tokens(outer + inside) == set()
    assert main_text.misplaced_tokens(outer + across) == {8, 9}
    assert main_text.misplaced_tokens([(2, 0, 8, [1, 2]), (2, 1, 9, [3, 4])]) == {9}


def test_near_duplicates_of_a_cluster_of_many_blocks(spark, vocabulary, monkeypatch):
    # A chain: each text shares enough with its neighbours only.
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rng = random.Random(12)
    words = sentence(rng, vocabulary, 400).split()
    texts = [" ".join(words[7 * i : 7 * i + 100]) for i in range(40)] + [sentence(rng, vocabulary, 100)]
    rows = near_duplicates.near_duplicate_components(frame(spark, texts), 2).collect()
    assert {row.doc_id: row.component_id for row in rows} == {**dict.fromkeys(range(40), 0), 40: 40}


def test_finds_a_late_part_of_a_long_item(spark, vocabulary):
    rng = random.Random(13)
    item = sentence(rng, vocabulary, 300)
    texts = [sentence(rng, vocabulary, 150) for _ in range(30)]
    texts[7] += " " + " ".join(item.split()[180:280])
    found = contamination.find_contamination(frame(spark, texts), spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert [(row.doc_id, row.item_id) for row in found.collect()] == [(7, 5)]


def test_stages_keep_one_of_repeated_rows_and_drop_what_they_should(spark, scratch, vocabulary):
    rng = random.Random(21)
    texts = [sentence(rng, vocabulary, 80) for _ in range(8)]
    near = texts[0] + " more"
    rows = [(1, texts[0]), (1, texts[0]), (2, near), (3, texts[1]), (3, texts[2]), (None, texts[3]), (None, texts[3]), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, text, "en", "made up", 7) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = [(row.doc_id, row.text) for row in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sum(text in (texts[0], near) for _, text in left) == 1
    assert sorted(map(repr, ((i, text) for i, text in left if text not in (texts[0], near)))) == sorted(
        map(repr, [(3, texts[1]), (3, texts[2]), (None, texts[3]), (4, None), (5, "")])
    )

    item = " ".join(texts[5].split()[:20])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/stages/benchmark.parquet")
    docs = spark.createDataFrame([(i, text, "en", "made up", 7) for i, text in [(1, texts[4]), (2, texts[5]), (3, None)]], docs.schema)
    assert sorted(row.doc_id for row in corpus_pipeline.drop_contaminated(spark, docs, f"{scratch}/stages").collect()) == [1, 3]
