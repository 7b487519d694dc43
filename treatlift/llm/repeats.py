"""Removal of long passages that occur more than once in a corpus.

A byte goes when it lies in a run of ``length`` bytes that also starts
anywhere else, in the same text or another one. Runs can be counted in words
too, whatever white space is between them; below, a word then takes the place
of a byte. Sorting all suffixes of the
corpus would show every repeat next to its copy, but there is one suffix per
byte. Prefix-free parsing makes that affordable for text in which much recurs:

1. A rolling hash picks trigger positions by content alone, so that equal
   passages are cut alike wherever they stand. The suffixes that share their
   next trigger form one phrase.
2. The parse is sorted first: a phrase whose continuation after its trigger
   is found nowhere else can't hold a repeat, and drops out. Phrases that agree
   in all their bytes are one entry of the dictionary; each suffix of an entry
   met twice is a repeat.
3. Only where one continuation follows different dictionary entries, at the
   ends of repeated passages, are the suffixes themselves put in order, one set
   per entry, and compared with their neighbours.

Order serves to bring equal suffixes together, so hashes of their first
``length`` bytes stand in for the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treatlift.llm.shared import RangeHash, buffers, scratch_table, slices, utf8
from treatlift.llm.shared import words as find_words

_PHRASES = "tail long, entry long, text_key long, start int, n int"
_SUFFIXES = "suffix long, text_key long, at int"
_KEPT = "n_bytes long, n_removed long, n_spans long, kept binary"


def _windows(length: int) -> tuple[int, int]:
    """Bytes under the rolling hash, and suffixes among which one trigger is
    sure; a run of ``length`` bytes holds both."""
    return max(1, length // 25), max(1, 12 * length // 25)


def _units(data: np.ndarray, offsets: np.ndarray, by_words: bool) -> tuple[np.ndarray, np.ndarray]:
    """What runs are counted in, and where each text begins in it: the bytes,
    or one hash for each word."""
    if not by_words:
        return data, offsets
    starts, ends, rows = find_words(data, offsets)
    return RangeHash(data)(starts, ends), np.searchsorted(rows, np.arange(len(offsets)))


def _triggers(hashed: RangeHash, size: int, gram: int, reach: int) -> np.ndarray:
    """For each position the smallest rolling hash in reach, as a position."""
    starts = np.arange(max(0, size - gram + 1))
    low = hashed(starts, starts + gram) >> np.uint64(32) << np.uint64(32) | starts.astype(np.uint64)
    step = 1
    while 2 * step <= reach:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    low = np.minimum(low[: len(low) - reach + step], low[reach - step :])
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _phrases(batches: Iterator[pa.RecordBatch], length: int, by_words: bool) -> Iterator[pa.RecordBatch]:
    gram, reach = _windows(length)
    for part in slices(batches, "text"):
        data, offsets = _units(*buffers(part.column("text")), by_words)
        if len(data) < length:
            continue
        hashed = RangeHash(data)
        starts = np.arange(len(data) - length + 1)
        row = np.searchsorted(offsets, starts, side="right") - 1
        whole = starts + length <= offsets[row + 1]
        starts, row = starts[whole], row[whole]
        if not len(starts):
            continue
        trigger = _triggers(hashed, len(data), gram, reach)[starts]
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (np.diff(trigger) != 0) | (np.diff(row) != 0)
        first = np.flatnonzero(new)
        counts = np.diff([*first, len(starts)])
        begin, at = starts[first], trigger[first]
        tail = hashed(at, at + length - reach + 1)
        entry = hashed(begin, begin + counts + length - 1)
        keys = part.column("text_key").to_numpy()[row[first]]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array((tail >> np.uint64(24)).view(np.int64)),  # a filter; fewer bits to shuffle do
                pa.array(entry.view(np.int64)),
                pa.array(keys),
                pa.array((begin - offsets[row[first]]).astype(np.int32)),
                pa.array(counts.astype(np.int32)),
            ],
            ["tail", "entry", "text_key", "start", "n"],
        )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the texts, which are shuffled once."""
    for batch in batches:
        packed = pa.array([zstandard.compress(x.as_py(), 3) for x in batch.column("text")], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", packed)


def _unpacked(column: pa.Array) -> pa.Array:
    return pa.array([zstandard.decompress(x.as_py()) for x in column], pa.binary())


def _suffixes(batches: Iterator[pa.RecordBatch], length: int, by_words: bool) -> Iterator[pa.RecordBatch]:
    """Hashes of the suffixes' first ``length`` bytes, for the phrases that
    are listed with each text."""
    for part in slices(batches, "text", 1 << 19):
        data, offsets = _units(*buffers(_unpacked(part.column("text"))), by_words)
        spans = part.column("phrases").to_pylist()
        counts = np.array([p["n"] for own in spans for p in own])
        first = np.array([offsets[row] + p["start"] for row, own in enumerate(spans) for p in own])
        row = np.repeat(np.repeat(np.arange(len(spans)), [len(own) for own in spans]), counts)
        starts = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(RangeHash(data)(starts, starts + length).view(np.int64)),
                pa.array(part.column("text_key").to_numpy()[row]),
                pa.array((starts - offsets[row]).astype(np.int32)),
            ],
            ["suffix", "text_key", "at"],
        )


def _cut(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The bytes of each text that no repeated run covers. With a word goes
    the white space after it."""
    for part in slices(batches, "text"):
        sizes, removed, spans, kept = [], [], [], []
        for text, runs in zip(_unpacked(part.column("text")), part.column("runs").to_pylist(), strict=True):
            data = np.frombuffer(text.as_py(), np.uint8)
            depth = np.zeros(len(data) + 1, dtype=np.int32)
            places = None
            for run in runs or ():
                start, stop = run["start"], run["stop"]
                if run["by_words"]:
                    if places is None:
                        places = np.append(find_words(data, np.array([0, len(data)]))[0], len(data))
                    start, stop = places[start], places[stop]
                depth[start] += 1
                depth[stop] -= 1
            gone = np.cumsum(depth[:-1]) > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            kept.append(data[~gone].tobytes())
        counts = [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]
        own = [part.column(name) for name in names]
        out = ["n_bytes", "n_removed", "n_spans", "kept"]
        yield pa.RecordBatch.from_arrays([*own, *counts, pa.array(kept, pa.binary())], [*names, *out])


def _repeated_runs(keyed: DataFrame, packed: DataFrame, length: int, by_words: bool) -> DataFrame:
    """``text_key, start, stop, by_words``: what repeated runs of ``length``
    bytes or words cover, counted in the same. ``packed`` has the texts of
    ``keyed`` compressed."""
    texts = keyed.select("text_key", "text")
    phrases = scratch_table(texts.mapInArrow(lambda x: _phrases(x, length, by_words), _PHRASES), "phrases")

    tails = phrases.groupBy("tail").agg(F.count("*").alias("k")).where("k > 1").select("tail")
    phrases = scratch_table(phrases.join(tails, "tail"), "phrases-met-again")
    entries = phrases.groupBy("tail", "entry").agg(
        F.count("*").alias("k"), F.min(F.struct("text_key", "start", "n")).alias("first")
    )
    entries = scratch_table(entries, "dictionary")
    repeated = entries.where("k > 1").select("entry")
    runs = phrases.join(repeated, "entry").select("text_key", "start", "n")

    mixed = entries.groupBy("tail").agg(F.count("*").alias("entries")).where("entries > 1").select("tail")
    open_entries = entries.join(mixed, "tail").groupBy("first.text_key").agg(F.collect_list("first").alias("phrases"))
    listed = packed.join(open_entries, "text_key").dropDuplicates(["text_key"])
    suffixes = listed.mapInArrow(lambda x: _suffixes(x, length, by_words), _SUFFIXES)
    met = suffixes.groupBy("suffix").agg(F.count("*").alias("k")).where("k > 1").select("suffix")
    single = suffixes.join(met, "suffix").select("text_key", F.col("at").alias("start"), F.lit(1).alias("n"))
    stop = (F.col("start") + F.col("n") + (length - 1)).alias("stop")
    return runs.unionByName(single).select("text_key", "start", stop, F.lit(by_words).alias("by_words"))


def remove_repeats(docs: DataFrame, length: int = 400, n_words: int | None = None) -> DataFrame:
    """``docs`` without its column ``text``, with ``n_bytes`` (of the text in
    UTF-8), ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the
    remaining bytes, which may begin or end within a character).

    Repeated runs of ``length`` bytes go, and with ``n_words`` those of so many
    words as well, however few bytes they have. A null text is empty. Texts
    shorter than both stay whole; of longer equal texts nothing stays, in rows
    of one doc_id too. Columns of ``docs`` with the names of the result are
    replaced."""
    if length < 1 or (n_words is not None and n_words < 1):
        raise ValueError("length and n_words must be 1 or more")
    taken = {"text", "text_key", "runs", "n_bytes", "n_removed", "n_spans", "kept"}
    others = [name for name in docs.columns if name.lower() not in taken]
    keyed = docs.select(*(F.col(f"`{x}`") for x in others), utf8("text")).withColumn("text_key", F.xxhash64("doc_id", "text"))
    own = {"text": "binary", "text_key": "bigint"}
    kinds = ", ".join(f"`{name}` {own.get(name, kind)}" for name, kind in keyed.dtypes)
    # All joins with the texts take all their columns, so one shuffle serves them.
    packed = keyed.mapInArrow(_pack, kinds)
    runs = _repeated_runs(keyed, packed, length, False)
    if n_words is not None:
        runs = runs.unionByName(_repeated_runs(keyed, packed, n_words, True))

    spans = runs.groupBy("text_key").agg(F.collect_list(F.struct("start", "stop", "by_words")).alias("runs"))
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes if name in others)
    return packed.join(spans, "text_key", "left").mapInArrow(lambda x: _cut(x, others), f"{kinds}, {_KEPT}")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated runs of 400 bytes leaves of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
