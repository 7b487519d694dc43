"""Descriptive statistics: describe table, correlation matrix, quantiles,
distinct and per-user counts, equal-frequency binning."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treatlift.operators.ranking import exact_quantiles, exact_quantiles_by, quantile_values


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column over its non-null values: n, mean, sample std (null for
    n < 2), min, exact p25 / p50 / p75, max. Moments come from one pass;
    the quartiles from one distributed histogram over all columns."""
    moments = []
    for c in columns:
        moments += [
            F.count(c).alias(f"{c}__n"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__std"),
            F.min(F.col(c).cast("double")).alias(f"{c}__min"),
            F.max(F.col(c).cast("double")).alias(f"{c}__max"),
        ]
    one = df.agg(*moments)
    rows = ", ".join(
        f"'{c}', `{c}__n`, `{c}__mean`, `{c}__std`, `{c}__min`, `{c}__max`" for c in columns
    )
    table = one.select(F.expr(f"stack({len(columns)}, {rows}) AS (column_name, n, mean, std, min, max)"))
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    long = df.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, v)"))
    q = exact_quantiles_by(long, "column_name", "v", [0.25, 0.5, 0.75])
    quart = q.groupBy("column_name").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("p25"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("p50"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("p75"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return (
        table.join(F.broadcast(quart), "column_name", "left")
        .select("column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max")
        .orderBy(order)
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair (and the diagonal) over rows
    where both are non-null; null when either has zero variance there. One
    aggregate pass computes each unordered pair once."""
    aggs = []
    names = {}
    for i, (a, b) in enumerate(combinations_with_replacement(columns, 2)):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        # Zero variance gives a null correlation, never NaN.
        ok = (F.var_pop(x) > 0) & (F.var_pop(y) > 0)
        aggs.append(F.when(ok, F.corr(x, y)).alias(f"c{i}"))
        names[(a, b)] = names[(b, a)] = f"c{i}"
    one = df.agg(*aggs)
    rows = ", ".join(f"'{a}', '{b}', {names[(a, b)]}" for a in columns for b in columns)
    n = len(columns) ** 2
    return one.select(F.expr(f"stack({n}, {rows}) AS (col_a, col_b, corr)"))


def quantiles(df: DataFrame, col: str, qs: Sequence[float]) -> DataFrame:
    return exact_quantiles(df, col, qs)


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy of n) from mergeable
    sketches; each value is an element of the column."""
    spark = df.sparkSession
    got = df.agg(F.percentile_approx(F.col(col).cast("double"), list(qs), accuracy).alias("vals"))
    wanted = spark.createDataFrame([(i, float(q)) for i, q in enumerate(qs)], "i int, q double")
    return (
        got.crossJoin(F.broadcast(wanted))
        .select("q", F.element_at("vals", F.col("i") + 1).alias("value"))
        .orderBy("q")
    )


def distinct_users(df: DataFrame, by: str, user: str = "user_id") -> DataFrame:
    """Rows and exact distinct non-null users per group."""
    return (
        df.filter(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(user).alias("n_users"))
        .orderBy(by)
    )


def distinct_users_estimate(df: DataFrame, by: str, user: str = "user_id", rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct users per group, never
    above the row count."""
    return (
        df.filter(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(user, rsd).alias("_est"))
        .select(by, "n_rows", F.least(F.col("_est"), F.col("n_rows")).alias("n_users_est"))
        .orderBy(by)
    )


def per_user_counts(df: DataFrame, user: str = "user_id") -> DataFrame:
    return df.filter(F.col(user).isNotNull()).groupBy(user).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("treatment_exposed") == 1, 1)).alias("n_treated"),
        F.sum(F.col("conversion").cast("long")).alias("conversions"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


class DuplicateEdges(ValueError):
    """Equal-frequency bin edges coincide, so the bins are not defined."""


TERTILE_NAMES = ("Low", "Medium", "High")


def tertile_edges(df: DataFrame, col: str) -> tuple[float, float]:
    """Exact 1/3 and 2/3 quantiles of the non-null values; equal edges raise."""
    e1, e2 = quantile_values(df, col, [1 / 3, 2 / 3])
    if e1 is None:
        raise DuplicateEdges(f"{col} has no values to bin")
    if e1 == e2:
        raise DuplicateEdges(f"bin edges of {col} are not unique: {e1} = {e2}")
    return e1, e2


def with_tertile(df: DataFrame, col: str, edges: tuple[float, float], names=TERTILE_NAMES, out: str = "spend_group") -> DataFrame:
    """Right-closed bins: x <= e1, e1 < x <= e2, x > e2; null x stays unbinned.
    Adds ``<out>_bin`` (1..3) and ``out`` (its name)."""
    e1, e2 = edges
    x = F.col(col)
    b = F.when(x.isNull(), None).when(x <= e1, 1).when(x <= e2, 2).otherwise(3)
    name = F.when(b == 1, names[0]).when(b == 2, names[1]).when(b == 3, names[2])
    return df.withColumn(f"{out}_bin", b.cast("int")).withColumn(out, name)


def bin_table(binned: DataFrame, col: str, edges: tuple[float, float], out: str = "spend_group") -> DataFrame:
    """Per bin: name, lowest and highest member, upper edge (the maximum for the
    last bin) and size."""
    stats = (
        binned.filter(F.col(f"{out}_bin").isNotNull())
        .groupBy(F.col(f"{out}_bin").alias("bin"), F.col(out).alias(out))
        .agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(F.lit(1)).alias("n_rows"))
    )
    e1, e2 = edges
    edge = F.when(F.col("bin") == 1, F.lit(e1)).when(F.col("bin") == 2, F.lit(e2)).otherwise(F.col("hi"))
    return stats.select("bin", out, "lo", "hi", edge.cast("double").alias("edge_hi"), "n_rows").orderBy("bin")
