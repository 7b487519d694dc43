"""Model inputs in bins, so that rows of equal inputs are fitted and scored together.

A tree tells two values apart only by the thresholds it may choose, which are a
few dozen for each input. Numeric inputs are therefore replaced by the upper edge
of their bin. The bins and the category levels together number every combination
of inputs, and how many of them occur hardly grows with the rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treatlift.operators.design import Design
from treatlift.operators.ranking import exact_quantiles_by
from treatlift.sources.scratch import scratch_table

#: Predictions of so many combinations, a few doubles each, are broadcast to their rows.
MOST_BROADCAST = 2_000_000


def _place(value: Column, edges: tuple[float, ...], first: int = 0) -> Column:
    """Where in ``edges`` the first one stands that ``value`` doesn't exceed, or
    else the last one, by halving; the count begins at ``first``."""
    if len(edges) == 1:
        return F.lit(first)
    half = len(edges) // 2
    return F.when(value <= edges[half - 1], _place(value, edges[:half], first)).otherwise(_place(value, edges[half:], first + half))


@dataclass(frozen=True)
class Bins:
    """Upper edges of the bins of numeric inputs, and the levels of the others."""

    edges: dict[str, tuple[float, ...]]
    levels: dict[str, tuple[str, ...]]

    def cell(self) -> Column:
        """The number of a row's combination of inputs. Values above the last
        edge are in the last bin; a null or unseen level is the baseline."""
        number = F.lit(0).cast("long")
        for name, edges in self.edges.items():
            number = number * len(edges) + _place(F.col(name), edges)
        for name, levels in self.levels.items():
            if levels:
                place = F.array_position(F.array(*map(F.lit, levels)), F.col(name)) - 1
                number = number * len(levels) + F.greatest(F.coalesce(place, F.lit(0)), F.lit(0))
        return number

    def inputs(self, cell: str) -> list[Column]:
        """The inputs that the column ``cell`` stands for."""
        rest, found = F.col(cell), []
        for name, values in reversed((self.edges | self.levels).items()):
            if not values:
                found.append(F.lit(None).cast("string").alias(name))
                continue
            place = F.pmod(rest, F.lit(len(values))).cast("int")
            found.append(F.get(F.array(*map(F.lit, values)), place).alias(name))
            rest = F.call_function("div", rest, F.lit(len(values)))
        return found[::-1]


def fit_bins(rows: DataFrame, design: Design, n_bins: int) -> Bins:
    """Bins of about equal numbers of ``rows``."""
    shares = [k / n_bins for k in range(1, n_bins + 1)]
    if not design.numeric:
        return Bins({}, design.levels)
    pairs = F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in design.numeric))
    found = exact_quantiles_by(rows.select(F.inline(pairs)), "name", "value", shares).collect()
    return Bins({c: tuple(sorted({r["value"] for r in found if r["name"] == c})) for c in design.numeric}, design.levels)


def weighted_cells(rows: DataFrame, bins: Bins, outcome: list[str], key: str, most: int) -> DataFrame:
    """``rows`` as few rows with a ``weight``: those equal in inputs and
    ``outcome`` are one, or several if they are more than one in ``most`` of all.
    Where rows are drawn at random, none then decides more than one of ``most``
    rows would. ``key`` numbers them."""
    share = rows.count() / most
    cells = rows.groupBy(bins.cell().alias("_cell"), *outcome).agg(F.count("*").alias("_n"))
    parts = F.ceil(F.col("_n") / share)
    split = cells.select("*", (F.col("_n") / parts).alias("weight"), F.explode(F.sequence(F.lit(1), parts)).alias("_part"))
    numbered = split.select(F.xxhash64("_cell", *outcome, "_part").alias(key), *bins.inputs("_cell"), *outcome, "weight")
    return scratch_table(numbered, "weighted-cells")


def with_scores(df: DataFrame, bins: Bins, score: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``df`` with the columns that ``score`` adds, which must follow from the
    inputs alone. They are made once for every combination that occurs."""
    numbered = df.withColumn("_cell", bins.cell())
    # Few bytes but much work: dealt out by number, or Spark would give them to few tasks.
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = numbered.select("_cell").distinct().repartition(n_parts).select("_cell", *bins.inputs("_cell"))
    scores = scratch_table(score(cells).drop(*bins.edges, *bins.levels), "cell-scores")
    few = scores.count() <= MOST_BROADCAST
    return numbered.join(F.broadcast(scores) if few else scores, "_cell").drop("_cell")
