"""Code length of texts under a context-tree weighting model.

A text is coded as its words (A-Z lower-cased) with a space between them and a
line break at its end. Each byte is eight binary decisions, and each decision is
predicted from the bytes before it, at all depths from none to five at once:
every context keeps a Krichevsky-Trofimov estimate, and the weights of the
depths follow from how well each would have coded the training text.

A byte costs the same wherever it follows the same bytes, so the model works on
the table of distinct grams (a byte with its context) and their counts. Texts
meet that table twice, once to be counted and once to be scored. The common
grams go to every task by broadcast, bounded in number; the others are joined.
Single words, to which the model is compared, are treated in the same way.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treatlift.llm.shared import scratch_table, slices, utf8

#: Bytes of context at most; 6 is the most that a 64-bit key has room for.
DEPTH = 5
#: Words and grams that are looked up without a shuffle, at most.
COMMON_WORDS, COMMON_GRAMS = 100_000, 2_000_000
#: Size of the hash table of common grams, as a power of two.
SLOT_BITS = 22
#: Distinct words and grams counted in one task before they are passed on.
PENDING_WORDS, PENDING_GRAMS = 400_000, 3_000_000

END = b"\n"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of words and ends: in training texts ``n``, in all ``m``."""
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}

    def flush() -> Iterator[pa.RecordBatch]:
        for training, found in counts.items():
            m = np.fromiter(found.values(), np.int64, len(found))
            arrays = [pa.array(list(found), pa.binary()), pa.array(m * training), pa.array(m)]
            yield pa.RecordBatch.from_arrays(arrays, ["word", "n", "m"])
            found.clear()

    for batch in batches:
        for text, held_out in zip(batch.column("text"), batch.column("held_out").to_pylist(), strict=True):
            found = counts[not held_out]
            found.update(text.as_py().lower().split())
            found[END] += 1
            if len(counts[True]) + len(counts[False]) > PENDING_WORDS:
                yield from flush()
    yield from flush()


def _text_grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts, given as words, with the bytes before it, as one
    number whose lowest byte is the coded one; and how many each text has.
    Before a text there are only line breaks."""
    coded = [b" ".join(words) + END for words in texts]
    data = np.frombuffer(b"".join(coded), np.uint8).astype(np.int64)
    sizes = np.array([len(x) for x in coded], dtype=np.int64)
    begins = np.cumsum(sizes) - sizes
    grams = data.copy()
    for back in range(1, DEPTH + 1):
        before = np.full(len(data), END[0], dtype=np.int64)
        before[back:] = data[:-back]
        for place in range(back):
            before[(begins + place)[sizes > place]] = END[0]
        grams |= before << (8 * back)
    return grams, sizes


def _summed(grams: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct grams in order, with the sums of their counts."""
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[first], *(np.add.reduceat(x[order], first) for x in counts)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of grams: in training texts ``n``, in all ``m``."""
    pending: list[tuple[np.ndarray, ...]] = []
    for part in slices(batches, "text"):
        grams, sizes = _text_grams([x.as_py().lower().split() for x in part.column("text")])
        grams = np.sort(grams << 1 | np.repeat(np.array(part.column("held_out").to_pylist(), dtype=np.int64), sizes))
        first = np.flatnonzero(np.diff(grams, prepend=-1))
        m = np.diff(first, append=len(grams))
        pending.append((grams[first] >> 1, np.where(grams[first] & 1, 0, m), m))
        if sum(len(x[0]) for x in pending) > PENDING_GRAMS:
            pending = [_summed(*map(np.concatenate, zip(*pending, strict=True)))]
            if len(pending[0][0]) > PENDING_GRAMS // 2:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in pending.pop()], ["gram", "n", "m"])
    if pending:
        found = _summed(*map(np.concatenate, zip(*pending, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["gram", "n", "m"])


def _log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x >= 0.5: Stirling's series at x + 4."""
    x = x.cast("double")
    y = x + 4
    series = 1 / (12 * y) - 1 / (360 * y * y * y)
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - F.log(x * (x + 1) * (x + 2) * (x + 3))


def _sum_logs(a: Column, b: Column) -> Column:
    return F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))


def _bits(grams: DataFrame) -> DataFrame:
    """The eight decisions of every gram: ``key`` has the context and the
    bits of the byte that are known, behind a leading one."""
    steps = grams.withColumn("k", F.explode(F.expr("sequence(0, 7)")))
    known = F.expr("shiftleft(1L, k) | shiftright(gram & 255, 8 - k)")
    context = F.expr("gram & ~255L")
    return steps.withColumn("key", context.bitwiseOR(known)).withColumn("bit", F.expr("shiftright(gram, 7 - k) & 1"))


def gram_scores(grams: DataFrame) -> DataFrame:
    """``gram, m, score``: the log10 probability of each gram's byte after
    its context, by context-tree weighting on the counts ``n``."""
    estimate = _log_gamma(F.col("n0") + 0.5) + _log_gamma(F.col("n1") + 0.5) - _log_gamma(F.col("n0") + F.col("n1") + 1)
    estimate = estimate - math.log(math.pi)
    half = F.lit(math.log(0.5))
    counts = _bits(grams).groupBy("key").agg(
        F.sum(F.when(F.col("bit") == 0, F.col("n")).otherwise(0)).alias("n0"), F.sum(F.col("n") * F.col("bit")).alias("n1")
    )
    levels = [scratch_table(counts.withColumn("weighted", estimate).withColumn("own", F.lit(1.0)), "contexts")]
    for depth in range(DEPTH - 1, -1, -1):
        shorter = F.col("key").bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1)).alias("key")
        level = levels[0].groupBy(shorter).agg(*(F.sum(c).alias(c) for c in ("n0", "n1")), F.sum("weighted").alias("deeper"))
        level = level.withColumn("estimate", estimate)
        level = level.withColumn("weighted", half + _sum_logs(F.col("estimate"), F.col("deeper")))
        level = level.withColumn("own", F.exp(half + F.col("estimate") - F.col("weighted")))
        levels.insert(0, scratch_table(level.select("key", "n0", "n1", "weighted", "own"), "contexts"))

    # From no context to the longest: `mixed` and `rest` are the shares that
    # the shorter contexts have settled and left; a context without training
    # text predicts what the next shorter one does.
    met, one = F.col("n0") + F.col("n1") > 0, (F.col("n1") + 0.5) / (F.col("n0") + F.col("n1") + 1)
    placed = levels[0].select(
        "key", one.alias("p"), (F.col("own") * one).alias("mixed"), (1 - F.col("own")).alias("rest")
    )
    for depth, level in enumerate(levels[1:], 1):
        above = placed.select(F.col("key").alias("above"), F.col("p").alias("shorter"), "mixed", "rest")
        both = level.join(above, F.col("key").bitwiseAND(F.lit((1 << 8 * depth) - 1)) == F.col("above"))
        placed = both.select(
            "key",
            F.when(met, F.col("mixed") + F.col("rest") * one).otherwise(F.col("shorter")).alias("p"),
            (F.col("mixed") + F.col("rest") * F.col("own") * one).alias("mixed"),
            (F.col("rest") * (1 - F.col("own"))).alias("rest"),
        )
    decided = _bits(grams).join(placed.select("key", "p"), "key")
    score = F.sum(F.log10(F.when(F.col("bit") == 1, F.col("p")).otherwise(1 - F.col("p"))))
    return decided.groupBy("gram", "m").agg(score.alias("score"))


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


def _score_texts(
    batches: Iterator[pa.RecordBatch], words: dict[bytes, float], unknown: float, grams: tuple[np.ndarray, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Sums over the common words and grams of each text, and its others. A
    word that training texts lack costs ``unknown``, and no other does."""
    keys, values = grams
    # Most grams are found where their hash points; the others, of which two
    # share a slot or which aren't common, by search.
    index = np.zeros(1 << SLOT_BITS, dtype=np.int32)
    index[_slots(keys)] = np.arange(len(keys))
    for part in slices(batches, "text"):
        texts = [x.as_py().lower().split() for x in part.column("text")]
        sums, other_words = [], []
        for own in texts:
            own = [*own, END]
            found, others = list(map(words.get, own)), []
            if None in found:
                others = [word for word, x in zip(own, found, strict=True) if x is None]
                found = [x for x in found if x is not None]
            other_words.append(others)
            sums.append((len(own), len(found) - found.count(unknown), math.fsum(found)))
        met, sizes = _text_grams(texts)
        place = index[_slots(met)]
        others = np.flatnonzero(keys[place] != met)
        distinct, at = np.unique(met[others], return_inverse=True)
        place[others] = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)[at]
        rare = keys[place] != met
        score = np.where(rare, 0, values[place])
        row = np.repeat(np.arange(len(sizes)), sizes)
        ends = np.cumsum([0, *np.bincount(row[rare], minlength=len(sizes))]).astype(np.int32)
        n_tokens, n_known, base = zip(*sums, strict=True)
        arrays = [
            part.column("doc_id"), part.column("held_out"), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()),
            pa.array(base, pa.float64()), pa.array(np.bincount(row, score, len(sizes))),
            pa.array(other_words, pa.list_(pa.binary())), pa.ListArray.from_arrays(pa.array(ends), pa.array(met[rare])),
        ]
        names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "words", "grams"]
        yield pa.RecordBatch.from_arrays(arrays, names)


def _added(partial: DataFrame, column: str, table: DataFrame, key: str, *sums: Column) -> DataFrame:
    """Sums over ``table`` for what each text has in the list ``column``."""
    items = partial.select("row", F.explode(column).alias(key)).groupBy("row", key).agg(F.count("*").alias("k"))
    return items.join(table, key).groupBy("row").agg(*sums)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every row of ``docs`` (``doc_id long``, ``text``; other columns
    are ignored) by a model of the rows where ``held_out`` isn't true.

    Returns ``doc_id, held_out, n_tokens`` (words and the end), ``n_known``
    (those that training texts have), ``train_tokens``, ``base_score`` (log10
    probability by single words, one added to every count) and ``score``
    (log10 probability by the model). A null text is empty and is an end
    alone. Without training texts every decision has an even chance."""
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), utf8("text"))
    spark = docs.sparkSession
    counts = (F.sum("n").alias("n"), F.sum("m").alias("m"))
    words = scratch_table(source.mapInArrow(_count_words, "word binary, n long, m long").groupBy("word").agg(*counts), "vocabulary")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    base = F.log10((F.col("n") + 1) / F.lit(float(total + distinct + 1)))
    unknown = -math.log10(total + distinct + 1)
    words = words.select("word", "m", (F.col("n") > 0).alias("known"), base.alias("base"))
    grams = scratch_table(source.mapInArrow(_count_grams, "gram long, n long, m long").groupBy("gram").agg(*counts), "grams")
    scores = scratch_table(gram_scores(grams), "gram-scores")

    top = words.orderBy(F.desc("m"), "word").limit(COMMON_WORDS).toArrow().to_pylist()
    common_words = spark.sparkContext.broadcast({x["word"]: x["base"] if x["known"] else unknown for x in top})
    table = scores.orderBy(F.desc("m"), "gram").limit(COMMON_GRAMS).select("gram", "score").toArrow()
    order = np.argsort(table.column("gram").to_numpy())
    common_grams = spark.sparkContext.broadcast(tuple(table.column(name).to_numpy()[order] for name in ("gram", "score")))

    kinds = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, words array<binary>, grams array<long>"
    partial = source.mapInArrow(lambda x: _score_texts(x, common_words.value, unknown, common_grams.value), kinds)
    partial = scratch_table(partial.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    k, nothing = F.col("k"), F.lit(0.0)
    by_word = _added(partial, "words", words, "word", F.sum(k * F.col("known").cast("long")).alias("more_known"), F.sum(k * F.col("base")).alias("more_base"))
    by_gram = _added(partial, "grams", scores.select("gram", F.col("score").alias("cost")), "gram", F.sum(k * F.col("cost")).alias("more_score"))
    return partial.join(by_word, "row", "left").join(by_gram, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", nothing)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", nothing)).alias("score"),
    )


def text_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
