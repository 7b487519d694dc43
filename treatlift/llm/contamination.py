"""Finding benchmark items in a corpus, reworded ones too.

Texts are cut into overlapping passages, of which only the words that the
benchmark has matter. A randomised singular value decomposition of the TF-IDF
matrix of all such passages gives a latent space in which words that go
together lie close. Passages whose cosine to an item is high enough there are
candidates; they are confirmed by the longest common subsequence of words, and
by whether the item's answer, its last words, stands in the passage.

The benchmark is taken in blocks of bounded size, and what goes to every task
(its words, their weights and the latent space) is bounded with it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treatlift.llm.shared import scratch_table, utf8

#: Items in one block, words in a passage and from one passage to the next.
#: Items longer than a passage are searched in pieces, each of which counts.
ITEMS, WIDTH, STEP = 500, 96, 48
#: Dimensions of the latent space, and those computed on top for accuracy.
RANK, MORE, POWERS = 128, 16, 2
#: Words in over this share of texts and of items too carry no weight; a passage
#: needs so many different others to be looked at. Words of one item that many
#: texts hold are in many texts, but not in many items.
COMMON, LEAST = 0.05, 3
#: Cosine of a candidate, and share of an item's words that have to occur in
#: order; the smaller one is enough if the answer is there.
COSINE, SHARE, SHARE_WITH_ANSWER = 0.1, 0.6, 0.5
#: Last part of an item that is taken as its answer.
ANSWER = 0.2


@dataclass
class Items:
    """One block of the benchmark as word numbers."""

    ids: list[int | None]
    words: list[list[int]]
    numbers: dict[bytes, int]

    @classmethod
    def of(cls, rows: list) -> Items:
        texts = [(row.item_id, piece) for row in rows for piece in _pieces(row.text.lower().split())]
        numbers = {word: k for k, word in enumerate(sorted({word for _, text in texts for word in text}))}
        return cls([item_id for item_id, _ in texts], [[numbers[word] for word in text] for _, text in texts], numbers)

    def frequencies(self) -> tuple[Counter, int]:
        """In how many different items each word occurs, and their number."""
        own: dict[int | None, set[int]] = {}
        for item_id, words in zip(self.ids, self.words, strict=True):
            own.setdefault(item_id, set()).update(words)
        different = set(map(frozenset, own.values()))
        return Counter(word for words in different for word in words), len(different)


def _pieces(words: list[bytes]) -> list[list[bytes]]:
    """An item that fits into a passage as it is, a longer one in pieces that
    lie in one passage wherever they stand; the last ends with the item."""
    if len(words) <= WIDTH:
        return [words] if words else []
    return [words[at : at + STEP] for at in range(0, len(words) - STEP, STEP)] + [words[-STEP:]]


def _frequencies(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word of the benchmark occurs; -1 for all texts."""
    totals: Counter = Counter()
    for batch in batches:
        for text in batch.column("text"):
            totals[-1] += 1
            totals.update(map(numbers.__getitem__, numbers.keys() & set(text.as_py().lower().split())))
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(list(totals.values()), pa.int64())], ["word", "n"])


def _passages(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The benchmark's words in each passage that has enough telling ones."""
    get = numbers.get
    for batch in batches:
        docs, found = [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            words = np.array([get(word, -1) for word in text.as_py().lower().split()], dtype=np.int32)
            telling = np.cumsum(np.concatenate([[0], np.where(words >= 0, weights[words], 0) > 0]))
            starts = np.arange(0, max(1, len(words) - WIDTH + STEP), STEP)
            hits = telling[np.minimum(starts + WIDTH, len(words))] - telling[np.minimum(starts, len(words))]
            for start in starts[hits >= LEAST].tolist():
                own = words[start : start + WIDTH]
                own = own[own >= 0]
                if np.count_nonzero(weights[np.unique(own)]) >= LEAST:
                    docs.append(doc_id)
                    found.append(own)
        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "words"])


def _project(passages: list[np.ndarray], weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Weighted sums of the basis' rows, of length one for each passage."""
    out = np.zeros((len(passages), basis.shape[1]), dtype=np.float32)
    for k, own in enumerate(passages):
        terms, n = np.unique(own, return_counts=True)
        value = weights[terms] * (1 + np.log(n))
        out[k] = (value / max(np.linalg.norm(value), 1e-9)).astype(np.float32) @ basis[terms]
    return out


def _gram_product(passages: DataFrame, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The passages' TF-IDF matrix, transposed, times itself, times ``basis``.
    Every task sends one matrix of the basis' size, and a few tasks add them."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape, dtype=np.float32)
        for batch in batches:
            for own in batch.column("words"):
                terms, n = np.unique(own.values.to_numpy(), return_counts=True)
                value = weights[terms] * (1 + np.log(n))
                value = (value / max(np.linalg.norm(value), 1e-9)).astype(np.float32)
                total[terms] += np.outer(value, value @ basis[terms])
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape, dtype=np.float32)
        for batch in batches:
            for part in batch.column("part"):
                total += np.frombuffer(part.as_py(), np.float32).reshape(basis.shape)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    parts = passages.mapInArrow(multiply, "part binary").repartition(8).mapInArrow(add, "part binary").collect()
    return sum((np.frombuffer(row.part, np.float32).reshape(basis.shape) for row in parts), np.zeros(basis.shape, np.float32))


def latent_space(passages: DataFrame, weights: np.ndarray) -> np.ndarray:
    """The first right singular vectors of the passages' TF-IDF matrix."""
    size = min(len(weights), RANK + MORE)
    basis = np.random.default_rng(11).normal(size=(len(weights), size)).astype(np.float32)
    for _ in range(POWERS):
        product = _gram_product(passages, weights, basis)
        if not product.any():
            return np.eye(len(weights), size, dtype=np.float32)
        basis = np.linalg.qr(product)[0].astype(np.float32)
    values, turn = np.linalg.eigh(basis.T @ _gram_product(passages, weights, basis))
    return basis @ turn[:, np.argsort(values)[::-1][:RANK]].astype(np.float32)


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, 64 and more steps at once."""
    places: dict[int, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        met = row & places.get(word, 0)
        row = (row + met | row - met) & full
    return len(a) - row.bit_count()


def _matches(batches: Iterator[pa.RecordBatch], items: Items, weights: np.ndarray, basis: np.ndarray) -> Iterator[pa.RecordBatch]:
    def unit(x: np.ndarray) -> np.ndarray:
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    queries = unit(_project([np.array(x, dtype=np.int32) for x in items.words], weights, basis))
    counts = np.zeros((len(weights), len(items.words)), dtype=np.int16)
    for k, own in enumerate(items.words):
        np.add.at(counts[:, k], own, 1)
    least = SHARE_WITH_ANSWER * counts.sum(axis=0)
    for batch in batches:
        out = []
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            passages = [x.values.to_numpy() for x in part.column("words")]
            cosines = unit(_project(passages, weights, basis)) @ queries.T
            doc_ids = part.column("doc_id").to_pylist()
            # No more of an item's words can be in order than are there at all.
            shared = np.array([counts[np.unique(x)].sum(axis=0) for x in passages])
            for row, item in np.argwhere((cosines >= COSINE) & (shared >= least)).tolist():
                own, passage = items.words[item], passages[row].tolist()
                share = common_subsequence(own, passage) / len(own)
                if share < SHARE_WITH_ANSWER:
                    continue
                answer = own[-max(1, round(ANSWER * len(own))) :]
                answered = common_subsequence(answer, passage) == len(answer)
                if share >= SHARE or answered:
                    out.append((doc_ids[row], items.ids[item], float(cosines[row, item]), share, answered))
        columns = list(zip(*out, strict=True)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], _FOUND)


_FOUND = ["doc_id", "item_id", "cosine", "share", "answered"]


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, cosine, share, answered`` for every text of ``docs``
    (``doc_id long``, ``text``) that holds an item of ``benchmark`` (``item_id
    long``, ``text``); other columns are ignored.

    ``share`` is the part of the item's words that one passage has in order.
    Null and empty texts and items match nothing, nor do items of fewer than
    three words that aren't common in texts and items alike. Rows that repeat an id are taken together."""
    # Lower case here is that of all alphabets; that of bytes is A-Z's alone.
    docs, benchmark = (x.withColumn("text", F.lower("text")) for x in (docs, benchmark))
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text"))
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), utf8("text")).where("length(text) > 0")
    rows = rows.orderBy("item_id", "text").toLocalIterator()
    found = None
    while block := list(islice(rows, ITEMS)):
        items = Items.of(block)
        if not items.words:
            continue
        part = _search_block(source, items)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, cosine double, share double, answered boolean")
    best = (F.max(name).alias(name) for name in _FOUND[2:])
    return found.groupBy("doc_id", "item_id").agg(*best)


def _search_block(source: DataFrame, items: Items) -> DataFrame:
    numbers = source.sparkSession.sparkContext.broadcast(items.numbers)
    counted = source.select("text").mapInArrow(lambda x: _frequencies(x, numbers.value), "word long, n long")
    counts = {row.word: row.n for row in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}  # the block's words
    texts = counts.pop(-1, 0)
    weights = np.array([np.log(1 + (texts + 1) / (counts.get(k, 0) + 1)) for k in range(len(items.numbers))])
    in_items, n_items = items.frequencies()
    common = (k for k, n in counts.items() if n > max(COMMON * texts, LEAST))
    weights[[k for k in common if in_items[k] > max(COMMON * n_items, LEAST)]] = 0
    passages = source.mapInArrow(lambda x: _passages(x, numbers.value, weights), "doc_id long, words array<int>")
    passages = scratch_table(passages, "passages")
    basis = latent_space(passages, weights)
    shared = source.sparkSession.sparkContext.broadcast((items, weights, basis))
    kinds = "doc_id long, item_id long, cosine double, share double, answered boolean"
    return passages.mapInArrow(lambda x: _matches(x, *shared.value), kinds)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold benchmark items, with the items."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_contamination(docs, benchmark)
