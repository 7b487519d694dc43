"""Byte-level BPE encoding and decoding of whole corpora.

Most text is made of words that occur again and again, so no text is encoded
by itself. One pass cuts the texts into words and numbers them: each block of
texts becomes a list of its distinct words and the sequence of their numbers,
which keeps every position. A shuffle by word brings equal words of all blocks
together; each is encoded once. A shuffle by block joins the ids back, and the
sequence puts them in order. Decoding looks the ids up in the token-byte table.

Words are dealt by their hash to as many buckets as a shuffle has partitions,
and the words that a block has in one bucket travel as one compressed row.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treatlift.llm.shared import scratch_table

#: How a text is cut before merges apply; no merge crosses a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of text in one block.
BLOCK = 24 << 20
#: Words that a task remembers at most; when it has met more it starts anew.
KNOWN_WORDS = 2_000_000

_BLOCKS = "block long, doc_ids array<long>, counts array<int>, sequence binary, buckets binary, words array<binary>"
_NOT_PLAIN = re.compile(r" \s|\0")
_CUT = re.compile(r"(?<=\S)(?= )")


def cut_words(text: str) -> list[str]:
    """Cut ``text`` before spaces, where the split pattern always cuts too.
    Each word is a key that :func:`spell_word` turns into its text: in plain
    texts all but the first just lack their space."""
    if not _NOT_PLAIN.search(text):
        found = text.split(" ")
    else:
        found = [x if not k else "\0" + x for k, x in enumerate(_CUT.split(text))]
    found[0] = "\0\0" + found[0]
    return found


def _pack_numbers(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed; first all low bytes, then all
    second ones and so on, as the higher ones are much alike."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def _unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


def _pack_strings(strings: list[bytes]) -> bytes:
    """Byte strings, compressed: how many, their lengths, and their bytes."""
    sizes = np.array([len(strings), *map(len, strings)], dtype="<u4")
    return zstandard.compress(sizes.tobytes() + b"".join(strings), 3)


def _unpack_strings(packed: bytes) -> list[bytes]:
    data = zstandard.decompress(packed)
    count = int.from_bytes(data[:4], "little")
    ends = (np.cumsum(np.frombuffer(data, "<u4", count + 1, 0)[1:], dtype=np.int64) + 4 * (count + 1)).tolist()
    return [data[a:b] for a, b in zip([4 * (count + 1), *ends], ends, strict=False)]


def _number_words(batches: Iterator[pa.RecordBatch], limit: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as numbers of their distinct words. ``buckets`` has the
    bucket of each number, and ``words`` the words of each bucket in order."""
    blocks = 0

    def block() -> pa.RecordBatch:
        number = (TaskContext.get().partitionId() << 32) + blocks
        packed = _pack_numbers(np.concatenate([np.zeros(0, np.uint32), *sequence]))
        dealt: list[list[bytes]] = [[] for _ in range(buckets)]
        places = np.empty(len(numbers), dtype=np.uint32)
        for k, word in enumerate(map(str.encode, numbers)):
            places[k] = crc32(word) % buckets
            dealt[places[k]].append(word)
        values = [[number], [ids], [counts], [packed], [_pack_numbers(places)], [[_pack_strings(x) if x else None for x in dealt]]]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.list_(pa.binary())]
        names = ["block", "doc_ids", "counts", "sequence", "buckets", "words"]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names)

    def empty() -> tuple[list, list, list, defaultdict]:
        numbers: defaultdict = defaultdict()
        numbers.default_factory = numbers.__len__
        return [], [], [], numbers

    ids, counts, sequence, numbers = empty()
    size = 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            found = cut_words(text.as_py() or "")
            ids.append(doc_id)
            counts.append(len(found))
            sequence.append(np.fromiter(map(numbers.__getitem__, found), np.uint32, len(found)))
            size += sum(map(len, found)) + len(found)
            if size >= limit:
                yield block()
                blocks, size = blocks + 1, 0
                ids, counts, sequence, numbers = empty()
    if ids:
        yield block()


def spell_word(word: str) -> str:
    """The text of a word that :func:`cut_words` made."""
    if word.startswith("\0\0"):
        return word[2:]
    return word[1:] if word.startswith("\0 ") else " " + word


def _encode_words(batches: Iterator[pa.RecordBatch], encoder: Callable[[], Callable[[str], list[int]]]) -> Iterator[pa.RecordBatch]:
    """Ids of the words of one bucket, for each block that has some. The same
    words come from many blocks and are encoded once."""
    encode, known = encoder(), {}
    for batch in batches:
        for row in range(batch.num_rows):
            words = _unpack_strings(batch.column("words")[row].as_py())
            if len(known) > KNOWN_WORDS:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = np.array(encode(spell_word(word.decode())), dtype="<u4").tobytes()
            ids = pa.array([_pack_strings([known[word] for word in words])], pa.binary())
            own = batch.slice(row, 1)
            yield pa.RecordBatch.from_arrays([own.column("block"), own.column("bucket"), ids], ["block", "bucket", "ids"])


def _assemble(texts: pa.Table, parts: pa.Table) -> pa.Table:
    """Put the ids of one block's words in the order of its texts."""
    doc_ids, out = [], []
    for row in texts.select(["doc_ids", "counts", "sequence", "buckets"]).to_pylist():
        order = np.argsort(_unpack_numbers(row["buckets"]), kind="stable").tolist()
        table = [b""] * len(order)
        found = (ids for part in parts.sort_by("bucket").column("ids") for ids in _unpack_strings(part.as_py()))
        for number, ids in zip(order, found, strict=True):
            table[number] = ids
        sequence, at = _unpack_numbers(row["sequence"]), 0
        doc_ids += row["doc_ids"]
        for count in row["counts"]:
            out.append(b"".join(map(table.__getitem__, sequence[at : at + count].tolist())))
            at += count
    sizes = pa.array([len(x) // 4 for x in out], pa.int64())
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": sizes, "ids": pa.array(out, pa.binary())})


def rank_table(path: str) -> dict[bytes, int]:
    """The byte string and rank of every token of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(docs: DataFrame, ranks: dict[bytes, int], block_chars: int = BLOCK) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row of ``docs`` (``doc_id long``,
    ``text``; other columns are ignored), in no order. ``ids`` holds the
    token ids as little-endian unsigned 32-bit integers, without special
    tokens. A null or empty text has no tokens; rows without doc_id and rows
    that repeat one stay rows of their own. ``ranks`` is a fixed vocabulary
    and goes to every executor."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encoder() -> Callable[[str], list[int]]:
        own = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        return own.encode_ordinary

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = scratch_table(source.mapInArrow(lambda x: _number_words(x, block_chars, buckets), _BLOCKS), "word-blocks")
    words = blocks.select("block", F.posexplode("words").alias("bucket", "words")).where("words is not null")
    encoded = words.repartitionById(buckets, "bucket").mapInArrow(lambda x: _encode_words(x, encoder), "block long, bucket int, ids binary")
    texts = blocks.select("block", "doc_ids", "counts", "sequence", "buckets").groupBy("block")
    return texts.cogroup(encoded.groupBy("block")).applyInArrow(_assemble, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes its ``ids`` stand
    for. An id outside the vocabulary is an error; no ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = (np.frombuffer(x.as_py() or b"", "<u4").tolist() for x in part.column("ids"))
                texts = pa.array([b"".join(map(table.__getitem__, x)) for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(look_up, f"{kinds}, decoded binary")


def _ranks(folder: str | None) -> dict[bytes, int]:
    return rank_table(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; ``doc_id, n_tokens, ids,
    decoded_sha256``, where the last equals the digest of the text."""
    ranks = _ranks(tokenizer_dir)
    decoded = decode(encode(docs, ranks), ranks)
    return decoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


def round_trip_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The same with ``ids_sha256`` in place of the ids."""
    return round_trip(docs, tokenizer_dir).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256")


def bpe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and round-trip digests of all documents."""
    return round_trip_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
