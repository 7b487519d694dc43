"""Token files: the ids of a corpus in a compact, byte-aligned format.

Ids are replaced by their rank in the corpus' own frequency order, so that
common tokens have small numbers. Each number takes one to four bytes, low
byte first. How many it takes stands apart, in control bytes of four two-bit
fields each, and so a reader learns all lengths with one table lookup per
control byte and gathers the numbers without branches.

A token file is a Parquet table with one row per block of documents, in
ascending order of doc_id over the files and within them:
``first_token`` (tokens of all documents before it), ``doc_ids``, ``counts``
(tokens of each document), ``control`` and ``data``. Beside it, the table
``ranks`` has the token id of every rank.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from treatlift.llm.bpe import cut_words, spell_word
from treatlift.llm.shared import scratch_path, scratch_table

#: Id that ends every document.
_END = (0).to_bytes(4, "little")
#: Tokens in one block, but for a single longer document.
BLOCK = 1 << 20
#: Words whose ids a task keeps at most.
KNOWN_WORDS = 500_000

_LENGTHS = np.array([[(c >> 2 * k & 3) + 1 for k in range(4)] for c in range(256)], dtype=np.uint8)
_FILE = "first_token long, doc_ids array<long>, counts array<int>, control binary, data binary"
_NAMES = ["first_token", "doc_ids", "counts", "control", "data"]


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    sizes = 1 + (numbers > 0xFF) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fields = np.zeros(-(-len(numbers) // 4) * 4, dtype=np.uint8)
    fields[: len(numbers)] = sizes - 1
    control = (fields.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) < sizes[:, None]
    return control.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that :func:`pack` wrote."""
    sizes = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), dtype=np.uint8)
    out[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Blocks of documents in their order, as token ids. A word that this
    task has met lately isn't encoded again. A text in which a special token is
    written out has that token's id there, and is encoded as a whole."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_file(path)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    known: dict[str, bytes] = {}
    part = TaskContext.get().partitionId()

    def whole(text: str) -> list[str]:
        known[text] = np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return [text]

    doc_ids, counts, ids, first = [], [], [], 0

    def block() -> pa.RecordBatch:
        packed = zstandard.compress(b"".join(ids), 3)
        values = [part, first, doc_ids, counts, packed]
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
        arrays = [pa.array([v], k) for v, k in zip(values, kinds, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, ["part", "first_token", "doc_ids", "counts", "ids"])

    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = batch.slice(at, 256)
            if len(known) > KNOWN_WORDS:
                known.clear()
            texts = [x.as_py() or "" for x in rows.column("text")]
            texts = [whole(x) if any(token in x for token in special) else cut_words(x) for x in texts]
            new = list({word for words in texts for word in words} - known.keys())
            for word, found in zip(new, tokenizer.encode_batch_fast(list(map(spell_word, new))), strict=True):
                known[word] = np.array(found.ids, dtype="<u4").tobytes()
            for doc_id, words in zip(rows.column("doc_id").to_pylist(), texts, strict=True):
                ids.append(b"".join(map(known.__getitem__, words)) + _END)
                doc_ids.append(doc_id)
                counts.append(len(ids[-1]) // 4)
                if sum(counts) >= BLOCK:
                    yield block()
                    first += sum(counts)
                    doc_ids, counts, ids = [], [], []
    if doc_ids:
        yield block()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each id occurs in one task's blocks."""
    totals = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for packed in batch.column("ids"):
            found = np.bincount(np.frombuffer(zstandard.decompress(packed.as_py()), "<u4"))
            both = np.zeros(max(len(totals), len(found)), dtype=np.int64)
            both[: len(totals)] += totals
            both[: len(found)] += found
            totals = both
    used = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["id", "n"])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode every text of ``docs`` (``doc_id long``, ``text``; other columns
    are ignored) and write the token file ``path`` in ascending doc_id order.

    A null or empty text is the end id alone. Rows without doc_id come first;
    rows that repeat a doc_id follow each other. No rows give an empty file."""
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kinds = "part int, first_token long, doc_ids array<long>, counts array<int>, ids binary"
    blocks = scratch_table(ordered.mapInArrow(lambda x: _encode(x, tokenizer_file), kinds), "token-blocks")

    counts = blocks.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranks = [row.id for row in counts.orderBy(F.desc("n"), "id").collect()]  # the vocabulary at most
    sizes = F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")
    parts = blocks.groupBy("part").agg(sizes).orderBy("part").collect()  # one row per written part
    starts = dict(zip((row.part for row in parts), accumulate((row.n for row in parts), initial=0), strict=False))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_of = np.zeros(max(ranks, default=0) + 1, dtype=np.uint32)
        rank_of[ranks] = np.arange(len(ranks))
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                part, first = one.column("part")[0].as_py(), one.column("first_token")[0].as_py()
                packed = pack(rank_of[np.frombuffer(zstandard.decompress(one.column("ids")[0].as_py()), "<u4")])
                arrays = [
                    one.column("part"), pa.array([starts[part] + first]), one.column("doc_ids"), one.column("counts"),
                    *(pa.array([x], pa.binary()) for x in packed),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["part", *_NAMES])

    spark = docs.sparkSession
    blocks.mapInArrow(rank, f"part int, {_FILE}").write.partitionBy("part").parquet(f"{path}/blocks")
    table = pa.table({"rank": pa.array(range(len(ranks)), pa.int64()), "id": pa.array(ranks, pa.int64())})
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document of a token file:
    the tokens of all documents before it, its own, and its token ids as
    little-endian unsigned 32-bit integers, both with the end id."""
    ranks = [row.id for row in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()]  # the vocabulary at most

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_of = np.array(ranks, dtype="<u4")
        for batch in batches:
            for row in range(batch.num_rows):
                first, doc_ids, counts, control, data = (batch.column(name)[row].as_py() for name in _NAMES)
                ends = np.cumsum([0, *counts])
                found = id_of[unpack(control, data, int(ends[-1]))]
                own = [found[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                arrays = [
                    pa.array(doc_ids, pa.int64()), pa.array(first + ends[:-1]), pa.array(counts, pa.int64()),
                    pa.array(own, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(_FILE).parquet(f"{path}/blocks")
    return blocks.mapInArrow(ids, "doc_id long, start long, n_tokens long, ids binary")


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token file and read it back; ``doc_id, start,
    n_tokens, ids_crc32``."""
    path = scratch_path(spark, "token-file")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_file)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
