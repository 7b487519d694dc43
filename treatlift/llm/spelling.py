"""Spelling variants: for every word of the documents the frequent word that it
most likely is a misspelling of.

Two words are near if one inserted, deleted or replaced letter makes them equal.
They are found by exact signatures of letter multisets, which are taken as binary
vectors with an element for each letter and repeat. Near words differ in at most
two elements:

* A replaced letter takes out one element and adds another, both in the same
  third of the word. The letters of each third are dealt to groups, and a
  signature leaves two groups of one third out.
* An inserted letter adds one element. A signature leaves one group of letters
  out, of the whole word.

Every choice of what is left out gives a signature, so near words have at least
one in common. Spark joins equal signatures, and the edit distance of each pair
decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treatlift.llm.shared import LOWER, RangeHash, buffers, mix, scratch_table, slices, utf8

#: Words have at least so many letters and occurrences.
LETTERS, OCCURRENCES = 7, 2
#: A word's form occurs at least so many times as often as the word.
TIMES = 10

#: Groups of letters in a third of a word, and in a whole word.
OF_THIRD, OF_WORD = 3, 6

#: Letters are A-Z, a-z and U+00C0 to U+00FF. The latter are two bytes in UTF-8,
#: of which the first is always C3.
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True


def letter_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the maximal runs of letters start and end in UTF-8 ``data``; they
    do not cross the row bounds ``ends``."""
    wide = data == 0xC3
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _ASCII_LETTER[data] | wide
    inside[2:-1] |= wide[:-1]
    bound = np.zeros(len(data) + 1, dtype=bool)
    bound[ends] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | bound))
    return starts, np.flatnonzero(inside[:-1] & (~inside[1:] | bound))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The long words of each slice of the texts and how often it has them."""
    for part in slices(batches, "text", 1 << 21):
        data, ends = buffers(part.column("text"))
        data = LOWER[data]
        starts, stops = letter_runs(data, ends)
        letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        long = letters[stops] - letters[starts] >= LETTERS
        starts, stops = starts[long], stops[long]
        _, first, n = np.unique(RangeHash(data)(starts, stops), return_index=True, return_counts=True)
        text = data.tobytes()
        words = [text[a:b] for a, b in zip(starts[first].tolist(), stops[first].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(n)], ["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: the words of all ``docs`` with their occurrences."""
    found = docs.select(utf8("text")).mapInArrow(_count, "word binary, n long")
    counted = found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= OCCURRENCES)
    return counted.select(F.col("word").cast("string").alias("word"), "n")


_LETTER = np.random.default_rng(13).integers(1, 2**63, (3, 256), dtype=np.uint64)


def _sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, firsts)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures of each word. ``role`` tells what they stand for: 0 the word
    with a letter replaced, 1 with a letter more, 2 with a letter less."""
    for part in slices(batches, "word", 1 << 18):
        text = b"".join(part.column("word").to_pylist()).decode().encode("utf-32-le")
        letters = np.frombuffer(text, dtype=np.uint32).astype(np.int64)
        length = part.column("length").to_numpy().astype(np.int64)
        firsts = np.cumsum(length) - length
        at = np.arange(len(letters)) - np.repeat(firsts, length)
        third = at * 3 // np.repeat(length, length)
        size = length.astype(np.uint64)
        found = []

        values = _LETTER[third, letters]
        whole = _sums(values, firsts)
        for k in range(3):
            groups = [_sums(np.where((third == k) & (letters % OF_THIRD == g), values, 0), firsts) for g in range(OF_THIRD)]
            for a, b in combinations(range(OF_THIRD), 2):
                found.append((0, whole - groups[a] - groups[b] + mix(size * np.uint64(64) + np.uint64(16 * k + 4 * a + b))))

        values = _LETTER[0, letters]
        whole = _sums(values, firsts)
        for g in range(OF_WORD):
            left = whole - _sums(np.where(letters % OF_WORD == g, values, 0), firsts)
            for role, longer in ((1, size + np.uint64(1)), (2, size)):
                found.append((role, left + mix(longer * np.uint64(64) + np.uint64(g))))

        for role, signature in found:
            columns = [pa.array(np.full(len(size), role, np.int8)), pa.array(mix(signature).view(np.int64))]
            yield pa.RecordBatch.from_arrays([*columns, part.column("word"), part.column("n")], ["role", "signature", "word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs of near words of ``words`` (``word,
    n``; no word twice), in both directions."""
    rows = words.select(F.col("word").cast("binary").alias("word"), F.char_length("word").alias("length"), "n")
    signed = scratch_table(rows.mapInArrow(_sign, "role byte, signature long, word binary, n long"), "word-signatures")
    signed = signed.withColumn("word", F.col("word").cast("string"))

    def side(role: int, name: str) -> DataFrame:
        return signed.where(F.col("role") == role).select("signature", F.col("word").alias(name), F.col("n").alias(f"{name}_n"))

    replaced = side(0, "word").join(side(0, "near"), "signature").where("word < near")
    inserted = side(1, "word").join(side(2, "near"), "signature")
    pairs = replaced.unionByName(inserted).where(F.levenshtein("word", "near", 1) == 1)
    pairs = pairs.select("word", "word_n", "near", "near_n").distinct()
    turned = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("word_n").alias("near_n"))
    return pairs.select(F.explode(F.array(F.struct("word", "near", "near_n"), turned)).alias("pair")).select("pair.*")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``docs``
    (``text``; further columns are ignored).

    Words are maximal runs of letters (A-Z, a-z and U+00C0 to U+00FF) with A-Z
    lower-cased, of at least seven letters and two occurrences. ``n_near``
    counts the near words. The most frequent of them (of equals the first in
    code-point order) is the word's ``form`` if it is ten times as frequent,
    else form is null; ``form_n`` is its frequency. ``root`` is where the forms
    lead from word to word, the word itself without a form. A text that is null
    has no words; repeated rows count each; no rows give none."""
    words = scratch_table(word_counts(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0)))
    fits = -F.col("best.rank") >= TIMES * F.col("n")
    found = found.withColumns({"form": F.when(fits, F.col("best.near")), "form_n": F.when(fits, -F.col("best.rank"))}).drop("best")
    found = scratch_table(found, "word-forms")

    # Every turn doubles the way; frequencies grow tenfold at each step, so ways are short.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch_table(roots.join(onward, "root", "left"), "word-roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            break
    found = found.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
