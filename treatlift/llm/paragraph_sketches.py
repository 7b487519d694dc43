"""Fingerprints of documents from which differing paragraphs can be recovered.

A fingerprint is an invertible Bloom lookup table over the lines of a text.
Every line has a 64-bit key: 40 bits of digest and 24 bits that check it. A key
is added to one cell in each of three parts of the table, by exclusive or, and
each cell counts its keys. The tables of two versions are subtracted cell by
cell; what both have vanishes. A cell left with one key shows it, the key is
taken out of its other cells, and so on until nothing is left. If something
is, the difference was too large, and larger tables are tried.

All of it is column expressions; nothing leaves the JVM and nothing is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cells in each part of a fingerprint.
PART = 8
#: Times that a table's cells are looked through for single keys.
SWEEPS = 5


def paragraph_keys(text: Column) -> Column:
    """Keys of the distinct lines of a text that aren't blank; a null text
    has none."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.trim(x) != "")

    def key(line: Column) -> Column:
        digest = F.shiftrightunsigned(F.xxhash64(line), 24)
        return F.shiftleft(digest, 24).bitwiseOR(_check(digest))

    return F.array_distinct(F.transform(lines, key))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(0)).bitwiseAND(F.lit((1 << 24) - 1))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _toggle(state: Column, key: Column, sign: Column, part: Column, found: Column) -> Column:
    """Add a key to its three cells, or with sign -1 take it out."""
    places = [(F.pmod(F.xxhash64(key, F.lit(k + 1)), part) + k * part).cast("int") for k in range(3)]

    def changed(cells: Column, at: list[Column], change) -> Column:
        pieces = [F.slice(cells, F.lit(1), at[0])]
        for k in range(3):
            pieces.append(F.array(change(F.get(cells, at[k]))))
            length = at[k + 1] - at[k] - 1 if k < 2 else F.size(cells)
            pieces.append(F.slice(cells, at[k] + 2, length))
        return F.concat(*pieces)

    def both(chosen: Column) -> Column:
        at = [F.get(chosen, F.lit(k)) for k in range(3)]
        keys = changed(state["keys"], at, lambda x: x.bitwiseXOR(key))
        counts = changed(state["counts"], at, lambda x: x + sign)
        return F.struct(keys.alias("keys"), counts.alias("counts"), found.alias("found"))

    return _let(F.array(*places), both)


def sketch(keys: Column, part: Column) -> Column:
    """The table of three times ``part`` cells that holds ``keys``."""
    empty = F.struct(
        F.array_repeat(F.lit(0).cast("bigint"), (3 * part).cast("int")).alias("keys"),
        F.array_repeat(F.lit(0), (3 * part).cast("int")).alias("counts"),
        F.lit(0).alias("found"),
    )
    return F.aggregate(keys, empty, lambda state, key: _toggle(state, key, F.lit(1), part, state["found"]))


def fingerprint(table: Column) -> Column:
    """A table as text: the number of keys of each cell and their sum."""
    cells = F.zip_with(table["counts"], table["keys"], lambda n, key: F.concat(F.hex(n), F.lit("."), F.hex(key)))
    return F.lower(F.array_join(cells, "-"))


def differing(a: Column, b: Column, part: Column) -> Column:
    """How many keys one of two tables has and the other lacks, found by
    peeling their difference; null if some can't be recovered."""
    start = F.struct(
        F.zip_with(a["keys"], b["keys"], lambda x, y: x.bitwiseXOR(y)).alias("keys"),
        F.zip_with(a["counts"], b["counts"], lambda x, y: x - y).alias("counts"),
        F.lit(0).alias("found"),
    )

    def peel(state: Column, step: Column) -> Column:
        at = F.pmod(step, 3 * part).cast("int")
        key, count = F.get(state["keys"], at), F.get(state["counts"], at)
        sound = _check(F.shiftrightunsigned(key, 24)) == key.bitwiseAND(F.lit((1 << 24) - 1))
        out = _toggle(state, key, -count, part, state["found"] + 1)
        return F.when((F.abs(count) == 1) & sound, out).otherwise(state)

    def result(state: Column) -> Column:
        left = F.exists(state["keys"], lambda x: x != 0) | F.exists(state["counts"], lambda x: x != 0)
        return F.when(~left, state["found"])

    steps = F.sequence(F.lit(0), (SWEEPS * 3 * part - 1).cast("int"))
    return F.aggregate(steps, start, peel, result)


def likeness(a_keys: Column, b_keys: Column, a: Column, b: Column) -> Column:
    """Share of the lines of two texts that both have, from 0 to 1, by the
    difference of their tables ``a`` and ``b``. If it can't be peeled, tables
    with room for all lines are tried, then larger ones; should even those
    fail, the keys are compared. Two texts without lines are alike."""
    total = F.size(a_keys) + F.size(b_keys)

    def larger(factor: float) -> Column:
        def attempt(part: Column) -> Column:
            both = F.struct(sketch(a_keys, part).alias("a"), sketch(b_keys, part).alias("b"))
            return _let(both, lambda x: differing(x["a"], x["b"], part))

        return _let(F.floor(total * factor).cast("int") + 2, attempt)

    tries = [differing(a, b, F.lit(PART)), larger(0.6), larger(2)]
    exact = F.size(F.array_except(a_keys, b_keys)) + F.size(F.array_except(b_keys, a_keys))
    apart = F.coalesce(*tries, exact)
    share = _let(apart, lambda x: (total - x) / (total + x))
    return F.when(total == 0, F.lit(1.0)).otherwise(share)
