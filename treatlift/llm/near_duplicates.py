"""Near-duplicate documents by b-bit MinHash.

A document's set is its distinct runs of ``shingle_words`` words (A-Z
lower-cased). Documents are linked when the Jaccard similarity of their sets
reaches a threshold. The steps:

1. One pass over the texts keeps, for each document, the low two bits of 256
   minima as bit planes (64 bytes), and hashes of groups of six whole minima.
2. Documents with the same set form one class; only one of each class goes on.
3. Classes that share a group hash are candidates. Their similarity is
   estimated by bit counts, corrected for chance collisions, and those not
   clearly below the threshold are clustered: first each class with the
   smallest and the largest of its bucket, so that a bucket of many alike costs
   a row per member and not one per pair; then the pairs of a bucket that are
   still in different clusters. Every link lies within a cluster.
4. Within a cluster, links are confirmed on the full sets, block by block,
   and only between texts that no link connects yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treatlift.llm.graph import connected_components
from treatlift.llm.shared import LOWER, RangeHash, buffers, mix, scratch_table, slices, utf8, words

#: Minima kept of every document, and how many of them one bucket key joins.
#: At a similarity of 0.8 a pair shares no key once in 350,000 pairs.
MINIMA, ROWS = 256, 6
#: An estimate has a standard error of 0.03 or less; pairs more than five of
#: them below the threshold aren't confirmed.
MARGIN = 0.15
#: Texts of one cluster that are compared in one task.
BLOCK = 512

_FACTORS = np.random.default_rng(7).integers(1, 2**32, (MINIMA, 1), dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_BAND = np.arange(1, MINIMA // ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

_OPEN = (("node", ""), ("component", "_component"), ("sketch", "_sketch"))
_SKETCHES = "doc_id long, n_shingles long, node binary, sketch array<long>, bands array<long>, text binary"


def _minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of the 256 permutations."""
    low = np.full(MINIMA, 2**32 - 1, dtype=np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(low, (short[at : at + 1024] * _FACTORS).min(axis=1), out=low)
    return low


def _shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of every row of one slice."""
    starts, ends, row = words(data, offsets)
    spans = RangeHash(LOWER[data])(starts, ends)
    bounds = np.searchsorted(row, np.arange(len(offsets)))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        own = spans[a:b]
        n = max(1, len(own) - size + 1)
        if not len(own):
            yield own
            continue
        joined = np.full(n, min(size, len(own)), dtype=np.uint64)
        for k in range(min(size, len(own))):
            joined = mix(joined * np.uint64(0xD6E8FEB86659FD93) + own[k : k + n])
        yield np.unique(joined)


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        counts, nodes, sketches, bands = [], [], [], []
        for found in _shingle_sets(*buffers(part.column("text")), size):
            counts.append(len(found))
            if not len(found):
                nodes.append(None), sketches.append(None), bands.append(None)
                continue
            nodes.append(np.array([found.sum(), mix(found).sum()], dtype=np.uint64).tobytes())
            low = _minima(found)
            planes = [np.packbits((low >> np.uint32(bit)) & 1).view(np.int64) for bit in (8, 9)]
            sketches.append(np.concatenate(planes))
            keys = _BAND.copy()
            for k in range(ROWS):
                keys = mix(keys + low[k : len(_BAND) * ROWS : ROWS])
            bands.append(keys.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array(counts, pa.int64()),
                pa.array(nodes, pa.binary()),
                pa.array(sketches, pa.list_(pa.int64())),
                pa.array(bands, pa.list_(pa.int64())),
                part.column("text"),
            ],
            ["doc_id", "n_shingles", "node", "sketch", "bands", "text"],
        )


def _estimate(a: str, b: str) -> Column:
    """Similarity by the share of equal two-bit values; a quarter of the
    unequal minima agree by chance."""
    unequal = sum(
        F.bit_count(
            F.col(a)[k].bitwiseXOR(F.col(b)[k]).bitwiseOR(F.col(a)[k + 4].bitwiseXOR(F.col(b)[k + 4]))
        )
        for k in range(MINIMA // 64)
    )
    return (1 - unequal / F.lit(MINIMA) - 0.25) / 0.75


def _shingle_text(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    found = text.lower().split()
    if len(found) <= size:
        return {tuple(found)}
    return set(zip(*(found[k:] for k in range(size)), strict=False))


def _likely(planes: np.ndarray, at: int, least: float) -> np.ndarray:
    """Which rows' estimated similarity to row ``at`` is ``least`` or more."""
    apart = planes ^ planes[at]
    unequal = np.bitwise_count(apart[:, :4] | apart[:, 4:]).sum(axis=1)
    return (1 - unequal / MINIMA - 0.25) / 0.75 >= least


def _link_block(rows: pa.Table, size: int, percent: int) -> pa.Table:
    """Confirmed links that connect the texts of one block, or if ``inside``
    marks only some of them, those with the others: none between texts that
    are of one ``group`` already or become so."""
    nodes, texts = rows.column("node").to_pylist(), rows.column("text").to_pylist()
    group = np.unique(np.array(rows.column("group").to_pylist(), dtype=object), return_inverse=True)[1]
    inside = np.array(rows.column("inside").to_pylist(), dtype=bool)
    planes = np.array(rows.column("sketch").to_pylist(), dtype=np.int64).view(np.uint64)
    sets, links = {}, []
    for i in np.flatnonzero(inside).tolist():
        open_to = _likely(planes, i, percent / 100 - MARGIN) & (group != group[i])
        open_to &= np.arange(len(nodes)) > i if inside.all() else ~inside
        for j in np.flatnonzero(open_to).tolist():
            if group[i] == group[j]:
                continue
            for k in (i, j):
                if k not in sets:
                    sets[k] = _shingle_text(texts[k], size)
            both = len(sets[i] & sets[j])
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                links.append((nodes[i], nodes[j]))
                group[group == group[j]] = group[i]
    return pa.table({"a": pa.array([x[0] for x in links], pa.binary()), "b": pa.array([x[1] for x in links], pa.binary())})


def _blocks(nodes: DataFrame) -> DataFrame:
    """The texts of each cluster (``node, component``) dealt to blocks."""
    counts = nodes.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return nodes.join(counts, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))


def _grouped(clusters: DataFrame, links: DataFrame) -> DataFrame:
    groups = connected_components(links).withColumnRenamed("component", "group")
    return clusters.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))


def _confirmed(clusters: DataFrame, table: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect the alike texts of each cluster (``node, component``).

    Texts are compared within blocks. In a cluster of several blocks, one text
    of each group found so far is then compared with those of other groups,
    which joins most groups of the blocks. What is still outside the cluster's
    largest group is compared with all its texts, so that no link between
    groups is missed and the largest one isn't compared with itself."""
    texts = table.join(clusters.select("node"), "node", "left_semi").groupBy("node").agg(
        F.min("text").alias("text"), F.first("sketch").alias("sketch")
    )

    def linked(rows: DataFrame, *keys: str) -> DataFrame:
        with_texts = rows.join(texts, "node").select(*keys, "node", "group", "inside", "text", "sketch")
        found = with_texts.groupBy(*keys).applyInArrow(lambda x: _link_block(x, size, percent), "a binary, b binary")
        return scratch_table(found, "minhash-links")

    def within(rows: DataFrame) -> DataFrame:
        marked = _blocks(rows).select("*", F.col("node").alias("group"), F.lit(True).alias("inside"))
        return linked(marked, "component", "block")

    links = within(clusters)
    large = clusters.groupBy("component").count().where(F.col("count") > BLOCK).select("component")
    if large.isEmpty():
        return links
    large = scratch_table(clusters.join(large, "component"), "minhash-large")
    links = links.unionByName(within(_grouped(large, links).where(F.col("node") == F.col("group")).select("node", "component")))
    groups = scratch_table(_grouped(large, links), "minhash-groups")
    sizes = groups.groupBy("component", "group").count().groupBy("component")
    largest = sizes.agg(F.max(F.struct("count", "group")).getField("group").alias("largest"))
    outside = groups.join(largest, "component").where(F.col("group") != F.col("largest")).select("component", "node", "group")
    outside = scratch_table(_blocks(outside), "minhash-outside")
    every = _blocks(groups)
    parts = every.select("component", F.col("block").alias("other"), "blocks").distinct()
    sent = outside.select("component", "node", "group", "block").join(parts.drop("blocks"), "component")
    others = every.select("component", "node", "group", F.col("block").alias("other"))
    others = others.join(outside.select("component", "block").distinct(), "component")
    both = sent.withColumn("inside", F.lit(True)).unionByName(others.withColumn("inside", F.lit(False)))
    return links.unionByName(linked(both, "component", "block", "other"))


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``
    (``doc_id long``, ``text``; other columns are ignored).

    Rows are linked when 100 * intersection >= ``percent`` * union of their
    shingle sets. ``component_id`` is the smallest doc_id reachable over
    links, and ``kept`` marks the row that bears it. A text with fewer words
    than a shingle is one shingle; a null text or one without words has an
    empty set and is linked with nothing. A row without doc_id is never kept
    unless its whole component has none; then component_id is null too. Rows
    that repeat a doc_id are judged by their own texts."""
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text"))
    table = scratch_table(source.mapInArrow(lambda x: _sketch(x, shingle_words), _SKETCHES), "minhash")
    filled = table.where("node is not null")
    classes = filled.groupBy("node").agg(
        F.min("doc_id").alias("lowest"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands")
    )
    classes = scratch_table(classes, "minhash-classes")
    sketches = classes.select("node", "sketch")
    banded = classes.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    members = scratch_table(banded.join(buckets, "band"), "minhash-buckets")

    near = _estimate("a_sketch", "b_sketch") >= percent / 100 - MARGIN
    ends = members.select(F.col("node").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a <> b")
    ends = ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for side in "ab":
        ends = ends.join(sketches.select(F.col("node").alias(side), F.col("sketch").alias(f"{side}_sketch")), side)
    loose = scratch_table(ends.where(near).select("a", "b"), "minhash-alike")
    clusters = connected_components(loose)

    placed = members.join(clusters, "node", "left")
    placed = placed.select("band", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    open_rows = scratch_table(placed.join(mixed, "band", "left_semi").join(sketches, "node"), "minhash-open")
    left, right = (
        open_rows.select("band", *(F.col(c).alias(side + end) for c, end in _OPEN)) for side in ("a", "b")
    )
    rest = left.join(right, (left.band == right.band) & (F.col("a_component") < F.col("b_component")) & near)
    clusters = connected_components(loose.unionByName(rest.select("a", "b")))
    links = _confirmed(clusters, filled, shingle_words, percent)

    groups = connected_components(links)
    placed = classes.select("node", "lowest").join(groups, "node", "left")
    placed = placed.select("node", "lowest", F.coalesce("component", "node").alias("component"))
    lowest = placed.groupBy("component").agg(F.min("lowest").alias("component_id"))
    ids = placed.join(lowest, "component").select("node", "component_id")
    rows = table.select("doc_id", "n_shingles", "node")
    linked = rows.where("node is not null").join(ids, "node").select("doc_id", "n_shingles", "component_id")
    alone = rows.where("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_report(spark, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents on two-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_components(docs, shingle_words=2)
