"""Prefix trie of conversations: which openings they share, and how much of
their text need be stored or computed only once.

A node is a sequence of turns that some conversation starts with. The turns of a
conversation are dealt to rows of :data:`WIDTH` columns, one for each position,
and a ``ROLLUP`` over these columns aggregates all prefixes at once. Longer
conversations have further rows. Those are grouped by the node at which the row
before ended, so all rows go through the same aggregation, whatever the length.

A node is known by two 64-bit numbers, the exclusive or of a hash of every turn
and its position. Taking out the last turn gives the parent.

Sums over subtrees need no walk either. Each node belongs to its member with the
smallest id. All that the other members own lies deeper than the node, and so
in its subtree; only what its own owner has above it is subtracted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treatlift.llm.shared import scratch_table

#: Positions in one row.
WIDTH = 8

_PLACES = [f"t{k}" for k in range(1, WIDTH + 1)]
_ROLLUP = f"""
    select block, from_x, from_y, {", ".join(_PLACES)}, {WIDTH} - bit_count(grouping_id()) as level, {{measures}}
    from {{rows}} group by block, from_x, from_y, rollup ({", ".join(_PLACES)})"""


def _xor(values: list[Column]) -> Column:
    found = values[0]
    for value in values[1:]:
        found = found.bitwiseXOR(value)
    return found


def position_rows(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """``conv_id, block, from_x, from_y, t1, t2, ..., end_x, end_y``: the turns
    of each conversation in order, a row for each block of positions, with the
    nodes where the row begins and ends."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.lit(True).alias("is_turn"), "turn", F.octet_length(text).cast("long").alias("n_bytes"),
        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"),
    )
    rows = rows.unionByName(ids.select("conv_id", F.lit(False).alias("is_turn")), allowMissingColumns=True)
    in_order = Window.partitionBy("conv_id").orderBy(F.desc("is_turn"), F.asc_nulls_first("turn"), "x", "y")
    at = F.when(F.col("is_turn"), F.row_number().over(in_order) - 1).otherwise(0)
    rows = rows.withColumn("at", at).withColumns({c: F.when(F.col("is_turn"), F.xxhash64("at", c)) for c in ("x", "y")})
    turn = F.when(F.col("is_turn"), F.struct("x", "y", "n_bytes"))
    blocks = rows.groupBy("conv_id", F.floor(F.col("at") / WIDTH).alias("block")).agg(
        *(F.max(F.when(F.col("at") % WIDTH == k, turn)).alias(place) for k, place in enumerate(_PLACES)),
        *(F.coalesce(F.bit_xor(c), F.lit(0)).alias(f"own_{c}") for c in ("x", "y")),
    )
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumns({f"from_{c}": F.coalesce(F.bit_xor(f"own_{c}").over(before), F.lit(0)) for c in ("x", "y")})
    ends = (F.col(f"from_{c}").bitwiseXOR(F.col(f"own_{c}")).alias(f"end_{c}") for c in ("x", "y"))
    return blocks.select("conv_id", "block", "from_x", "from_y", *_PLACES, *ends)


def _all_prefixes(rows: DataFrame, measures: str) -> DataFrame:
    """``x, y, parent_x, parent_y, depth, n_bytes`` (of the last turn) and
    ``measures`` for each prefix of ``rows``."""
    found = rows.sparkSession.sql(_ROLLUP.replace("{measures}", measures), rows=rows)
    last = F.coalesce(*(F.when(F.col("level") == k, F.col(place)) for k, place in enumerate(_PLACES, 1)))
    # A shorter conversation has empty places, which are no prefixes of their own.
    found = found.withColumn("last", last).where("last is not null or (level = 0 and block = 0)")
    for c in ("x", "y"):
        steps = [F.coalesce(F.col(f"{place}.{c}"), F.lit(0)) for place in _PLACES]
        found = found.withColumn(c, _xor([F.col(f"from_{c}"), *steps]))
        found = found.withColumn(f"parent_{c}", F.col(c).bitwiseXOR(F.col(f"last.{c}")))
    depth = (F.col("block") * WIDTH + F.col("level")).alias("depth")
    names = found.columns[found.columns.index("level") + 1 : found.columns.index("last")]
    return found.select("x", "y", "parent_x", "parent_y", depth, "last.n_bytes", *names)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node; rows come sorted."""
    node, digest = None, None
    for batch in batches:
        done = []
        for x, y, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
            if (x, y) == node:
                digest.update(b",%d" % conv_id)
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = (x, y), hashlib.sha256(b"%d" % conv_id)
        yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in done], kind) for k, kind in enumerate(_DIGEST.types)], _DIGEST.names)
    if node is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(_DIGEST.names, (*node, digest.hexdigest())))], _DIGEST)


_DIGEST = pa.schema([("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())])


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The prefix trie of ``turns`` (``conv_id, turn, role, text``; further
    columns are ignored), one row for each node:

    * ``conv_id`` (its smallest member) and ``depth``, together its key, and
      ``parent_conv_id`` (null for the root, the empty beginning at depth 0);
    * ``n_convs`` (members), ``n_children`` and ``n_leaves`` (nodes without
      children in its subtree, itself included);
    * ``saved_tokens``: UTF-8 bytes of text in the subtree that more than one
      conversation repeats, all but the first time;
    * ``ends_sha256``: digest of the ids of the conversations that end here, in
      numerical order, joined by commas.

    Turns are taken in the order of ``turn``, null first, equal ones by a hash
    of their content; a repeated row is a turn of its own. Null roles and texts
    are empty ones. Rows without conv_id belong to no conversation. ``ids``
    (``conv_id``) names conversations that count even if they have no turns.
    No conversations give no rows."""
    if ids is None:
        ids = turns.select("conv_id").limit(0)
    rows = scratch_table(position_rows(turns, ids.where("conv_id is not null")), "trie-positions")
    nodes = scratch_table(_all_prefixes(rows, "min(conv_id) as conv_id, count(*) as n_convs"), "trie-nodes")

    parents = nodes.select(F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy(F.col("parent_x").alias("x"), F.col("parent_y").alias("y")).agg(F.count("*").alias("n_children"))
    linked = nodes.join(parents, ["parent_x", "parent_y"], "left").join(children, ["x", "y"], "left").fillna(0, "n_children")
    linked = linked.withColumn("leaf", (F.col("n_children") == 0).cast("long"))
    linked = linked.withColumn("saved", F.coalesce((F.col("n_convs") - 1) * F.col("n_bytes"), F.lit(0)))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    linked = linked.withColumns({f"{c}_above": F.coalesce(F.sum(c).over(above), F.lit(0)) for c in ("leaf", "saved")})
    linked = scratch_table(linked, "trie-links")

    owned = linked.groupBy("conv_id").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    below = _all_prefixes(rows.join(owned, "conv_id"), "sum(leaf) as leaf_below, sum(saved) as saved_below")
    last = rows.groupBy("conv_id").agg(*(F.max_by(f"end_{c}", "block").alias(c) for c in ("x", "y")))
    ends = last.select("x", "y", F.col("conv_id").cast("long")).repartition("x", "y").sortWithinPartitions("x", "y", "conv_id")
    ends = ends.mapInArrow(_digests, "x long, y long, ends_sha256 string")
    joined = linked.join(below.select("x", "y", "leaf_below", "saved_below"), ["x", "y"]).join(ends, ["x", "y"], "left")
    return joined.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        (F.col("leaf_below") - F.col("leaf_above")).alias("n_leaves"),
        (F.col("saved_below") - F.col("saved_above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
