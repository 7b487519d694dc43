"""Global order statistics without a single-partition window: positions,
running sums, top fractions and exact quantiles.

A window with an ``ORDER BY`` but no ``PARTITION BY`` runs in one task. The
running sums here are computed in two levels instead:

1. range-partition the rows by the total order and sort each partition
   (Spark samples the bounds, so every range is about the same size, even
   when one score value covers a third of the rows: the order always ends
   with a unique id, so ties are split between ranges);
2. per partition, compute local positions and running sums with numpy over
   Arrow batches, and write them to a scratch table so that both following
   passes see exactly this layout;
3. aggregate one total row per partition (at most ``n_parts`` rows), turn
   them into offsets, broadcast that bounded table and add it back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treatlift.sources.scratch import scratch_table


def _local_running(measures: Sequence[str], schema_names: Sequence[str]):
    """Per-partition positions (1-based) and inclusive running sums."""
    measures = list(measures)
    names = list(schema_names)

    def run(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        k = 0
        acc = {m: 0 for m in measures}
        for b in batches:
            n = b.num_rows
            if n == 0:
                continue
            arrays = [b.column(i) for i in range(b.num_columns)]
            arrays.append(pa.array(np.full(n, pid, dtype=np.int32)))
            arrays.append(pa.array(np.arange(k + 1, k + n + 1, dtype=np.int64)))
            for m in measures:
                v = b.column(m).to_numpy(zero_copy_only=False).astype(np.int64)
                cs = np.cumsum(v) + acc[m]
                acc[m] = int(cs[-1])
                arrays.append(pa.array(cs))
            k += n
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def global_running(
    df: DataFrame,
    order: Sequence[Column],
    measures: Sequence[str] = (),
    n_parts: int | None = None,
) -> DataFrame:
    """Add ``k`` (1-based position in ``order``, which must be a total
    order), ``cum_<m>`` (inclusive running sum of each integer measure),
    ``n_total`` and ``tot_<m>`` (totals over all rows).

    Measures must be non-null integers. The result is written to a scratch
    table in the session's checkpoint folder.
    """
    spark = df.sparkSession
    if n_parts is None:
        n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    measures = list(measures)
    base = df.withColumns({m: F.col(m).cast("long") for m in measures})
    parts = base.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    out_fields = list(base.schema.fields) + [
        T.StructField("_pid", T.IntegerType(), False),
        T.StructField("_k", T.LongType(), False),
    ] + [T.StructField(f"_cum_{m}", T.LongType(), False) for m in measures]
    schema = T.StructType(out_fields)
    local = scratch_table(parts.mapInArrow(_local_running(measures, schema.names), schema), "ranks")

    totals = local.groupBy("_pid").agg(
        F.max("_k").alias("_n"), *[F.max_by(f"_cum_{m}", "_k").alias(f"_t_{m}") for m in measures]
    )
    # Offsets over at most n_parts rows: a one-partition window is fine here.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.sum("_n").over(everything).alias("n_total"),
        *[F.coalesce(F.sum(f"_t_{m}").over(before), F.lit(0)).alias(f"_off_{m}") for m in measures],
        *[F.sum(f"_t_{m}").over(everything).alias(f"tot_{m}") for m in measures],
    )
    joined = local.join(F.broadcast(offsets), "_pid")
    cols = [F.col(c) for c in base.columns]
    cols.append((F.col("_off_n") + F.col("_k")).alias("k"))
    cols += [(F.col(f"_off_{m}") + F.col(f"_cum_{m}")).alias(f"cum_{m}") for m in measures]
    cols.append(F.col("n_total"))
    cols += [F.col(f"tot_{m}") for m in measures]
    return joined.select(*cols)


def positions_by(df: DataFrame, group: str, order: Sequence[Column], measures: Sequence[str] = ()) -> DataFrame:
    """Add ``k``, the position (from 1) of each row within its ``group`` in
    ``order``, and ``cum_<m>`` within it. All groups are ordered together, so a
    group that holds most rows is shared by many tasks. Groups are meant to be a
    handful, such as campaigns: one row for each is broadcast."""
    ranked = global_running(df, [F.asc(group), *order], measures).drop("n_total", *(f"tot_{m}" for m in measures))
    before = {"k": F.min("k") - 1} | {f"cum_{m}": F.min_by(F.col(f"cum_{m}") - F.col(m), "k") for m in measures}
    starts = ranked.groupBy(group).agg(*(start.alias(f"_before_{c}") for c, start in before.items()))
    joined = ranked.join(F.broadcast(starts), group)
    return joined.withColumns({c: F.col(c) - F.col(f"_before_{c}") for c in before}).select(*ranked.columns)


def top_fraction(df: DataFrame, score: str, key: str, fraction: float, n_parts: int | None = None) -> DataFrame:
    """Rows with non-null ``score`` ranked by (score desc, key asc); keep ranks
    1..floor(fraction * n). Adds ``k``."""
    ranked = global_running(
        df.filter(F.col(score).isNotNull()), [F.col(score).desc(), F.col(key).asc()], n_parts=n_parts
    )
    return ranked.filter(F.col("k") <= F.floor(F.col("n_total") * F.lit(fraction))).drop("n_total")


def exact_quantiles_by(
    df: DataFrame, group: str, value: str, qs: Sequence[float], n_parts: int | None = None
) -> DataFrame:
    """Exact quantiles of the non-null ``value`` within each ``group`` with
    linear interpolation between order statistics (0-based position
    ``q*(n-1)``), as ``group, q, value``.

    Distributed: a histogram of (group, value) pairs by partial aggregation,
    cumulative counts over the sorted pairs by the two-level running sum,
    then a join with the few wanted positions. Nothing is gathered into one
    task. A group without values gives no row. The groups are meant to be a
    handful (columns of a report): per-group totals are broadcast.
    """
    spark = df.sparkSession
    hist = (
        df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy("g", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    ranked = global_running(hist, [F.col("g").asc(), F.col("v").asc()], ["c"], n_parts=n_parts)
    # Per-group size and start offset over the (few) groups.
    sizes = ranked.groupBy("g").agg(F.sum("c").alias("n_g"))
    start = Window.orderBy("g").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("start_g", F.coalesce(F.sum("n_g").over(start), F.lit(0)))
    local = ranked.join(F.broadcast(sizes), "g").withColumn("cum_c", F.col("cum_c") - F.col("start_g"))
    wanted = spark.createDataFrame([(float(q),) for q in qs], "q double")
    pos = F.col("q") * (F.col("n_g") - F.lit(1))
    lo_i = F.floor(pos)
    hi_i = F.ceil(pos)
    first_i = F.col("cum_c") - F.col("c")
    covers_lo = (first_i <= lo_i) & (lo_i < F.col("cum_c"))
    covers_hi = (first_i <= hi_i) & (hi_i < F.col("cum_c"))
    hits = local.join(F.broadcast(wanted), covers_lo | covers_hi).select(
        "g",
        "q",
        pos.alias("pos"),
        F.when(covers_lo, F.col("v")).alias("v_lo"),
        F.when(covers_hi, F.col("v")).alias("v_hi"),
    )
    got = hits.groupBy("g", "q").agg(
        F.first("pos").alias("pos"), F.max("v_lo").alias("v_lo"), F.max("v_hi").alias("v_hi")
    )
    frac = F.col("pos") - F.floor(F.col("pos"))
    result = F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo"))
    return got.select(F.col("g").alias(group), "q", result.alias("value")).orderBy(group, "q")


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float], n_parts: int | None = None) -> DataFrame:
    """Exact quantiles of one column as ``q, value`` (see :func:`exact_quantiles_by`)."""
    one = df.select(F.lit("all").alias("_g"), col)
    return exact_quantiles_by(one, "_g", col, qs, n_parts).drop("_g")


def quantile_values(df: DataFrame, col: str, qs: Sequence[float]) -> list[float | None]:
    """The exact quantiles as Python floats (a few scalars), in ``qs`` order."""
    rows = {r["q"]: r["value"] for r in exact_quantiles(df, col, qs).collect()}
    return [rows.get(float(q)) for q in qs]
