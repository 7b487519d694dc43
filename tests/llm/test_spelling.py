"""Spelling variants against a comparison of all words. Words and texts are
made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from treatlift.llm.spelling import spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts: list[str | None]) -> list[tuple]:
    runs = (re.sub("[A-Z]", lambda x: x[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {word: k for word, k in Counter(runs).items() if len(word) >= 7 and k >= 2}
    form, n_near = {}, {}
    for word in n:
        others = [other for other in n if near(word, other)]
        n_near[word] = len(others)
        best = min(others, key=lambda other: (-n[other], other), default=None)
        form[word] = best if best and n[best] >= 10 * n[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return [(word, form[word], root(word), n[word], n_near[word], n.get(form[word])) for word in n]


def test_variants_match_brute_force(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("aéiÿnst") for _ in range(rng.randint(6, 12))) for _ in range(60)]
    words += ["aaaaaaa" + "a" * k for k in range(5)]
    for word in rng.choices(words, k=250):
        k, letter = rng.randrange(len(word) + 1), rng.choice("aÀzÉ×")
        words.append(rng.choice([word[:k] + letter + word[k:], word[:k] + word[k + 1 :], word[:k] + letter + word[k + 1 :]]))
    runs = [run for word in words for run in [rng.choice([word, word.upper()])] * rng.choice([1, 2, 3, 25, 400])]
    rng.shuffle(runs)
    texts = [rng.choice([" ", "1", "\n", "ā", "€"]).join(runs[k : k + 40]) for k in range(0, len(runs), 40)]
    texts += [None, "", "x" * 100_000, "x" * 100_000, "straße Ωmega " * 3]
    docs = spark.createDataFrame([(text, "clash") for text in texts], "text string, n string")
    found = [tuple(row) for row in spelling_variants(docs).collect()]
    want = expected(texts)
    assert any(row[1] is not None and row[2] != row[1] for row in want)  # a way of several steps
    assert sorted(found) == sorted(want)
    assert spelling_variants(docs.limit(0)).count() == 0
