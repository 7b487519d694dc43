"""Allow and block lists for urls, of any length.

A rule is a host and the start of a path. It fits the urls of that host and of
its subdomains whose path starts so; the longest rule decides. Most urls of a
crawl fit no rule of a long list, so they are sorted out first:

1. Every rule is entered in a blocked Bloom filter, which Spark aggregates as
   one row per block. Its size is bounded, whatever the number of rules.
2. One pass over the urls tests each way to shorten a url against the filter.
   All bits of an entry lie in one block of 32 bytes.
3. What passes is joined with the rules by host and path, which removes the
   filter's false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treatlift.llm.joins import look_up
from treatlift.llm.shared import RangeHash, buffers, mix, scratch_table, slices, utf8

#: Rules for the sites of a crawl: host, start of the path, verdict.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
RULES = "host string, path string, verdict string"

#: Words of 32 bits in a block, and bits of the filter for each entry.
WORDS, BITS = 8, 16
#: The filter never takes more bytes. With more rules than it has room for,
#: more urls go to the join.
FILTER_BYTES = 1 << 24

_ODD = np.random.default_rng(11).integers(1, 2**32, WORDS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _entries(hosts: np.ndarray, paths: np.ndarray | None = None) -> np.ndarray:
    """Filter entries of hosts alone, or of hosts with the start of a path."""
    return mix(hosts) if paths is None else mix(mix(hosts + np.uint64(1)) + paths)


def _bits(entries: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each entry and its bits there, one in each word."""
    at = ((entries >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    low = entries.astype(np.uint32)[:, None] * _ODD
    return at.astype(np.int64), np.uint32(1) << (low >> np.uint32(27))


def _enter(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "path"):
        (hosts, host_ends), (paths, path_ends) = (buffers(part.column(c)) for c in ("host", "path"))
        of_host = RangeHash(hosts)(host_ends[:-1], host_ends[1:])
        of_path = RangeHash(paths)(path_ends[:-1], path_ends[1:])
        at, bits = _bits(np.concatenate([_entries(of_host), _entries(of_host, of_path)]), blocks)
        words = [pa.array(bits[:, k].astype(np.int64)) for k in range(WORDS)]
        yield pa.RecordBatch.from_arrays([pa.array(at), *words], ["block", *(f"w{k}" for k in range(WORDS))])


def blocked_filter(rules: DataFrame, filter_bytes: int = FILTER_BYTES) -> np.ndarray:
    """Bloom filter over ``host, path`` (binary) of ``rules``, one row per block."""
    room = filter_bytes // (4 * WORDS)
    blocks = int(np.clip(2 * rules.count() * BITS // (32 * WORDS), 1, room))
    schema = "block long, " + ", ".join(f"w{k} long" for k in range(WORDS))
    entered = rules.select("host", "path").mapInArrow(lambda x: _enter(x, blocks), schema)
    filled = entered.groupBy("block").agg(*(F.bit_or(f"w{k}").alias(f"w{k}") for k in range(WORDS))).toArrow()
    found = np.zeros((blocks, WORDS), dtype=np.uint32)
    at = filled.column("block").to_numpy()
    for k in range(WORDS):
        found[at, k] = filled.column(f"w{k}").to_numpy()
    return found


def _holds(found: np.ndarray, entries: np.ndarray) -> np.ndarray:
    at, bits = _bits(entries, len(found))
    return ((found[at] & bits) == bits).all(axis=1)


def _possible(part: pa.RecordBatch, found: np.ndarray, lengths: list[int]) -> list[list[dict[str, bytes]]]:
    """For each url, the rules that it may fit, by the filter."""
    (hosts, ends), (paths, path_ends) = (buffers(part.column(c)) for c in ("host", "path"))
    dots = np.flatnonzero(hosts == ord("."))
    row = np.concatenate([np.arange(len(ends) - 1), np.searchsorted(ends, dots, side="right") - 1])
    start = np.concatenate([ends[:-1], dots + 1])
    inside = start < ends[row + 1]
    row, start = row[inside], start[inside]
    host = RangeHash(hosts)(start, ends[row + 1])
    known = _holds(found, _entries(host))
    row, start, host = row[known], start[known], host[known]
    hits: list[list[dict[str, bytes]]] = [[] for _ in range(part.num_rows)]
    of_path, first = RangeHash(paths), path_ends[row]
    for length in lengths:
        long_enough = np.flatnonzero(path_ends[row + 1] - first >= length)
        begin = first[long_enough]
        passed = _holds(found, _entries(host[long_enough], of_path(begin, begin + length)))
        for i in long_enough[passed].tolist():
            own = {"rule_host": hosts[start[i] : ends[row[i] + 1]], "rule_path": paths[first[i] : first[i] + length]}
            hits[row[i]].append({name: value.tobytes() for name, value in own.items()})
    return hits


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``
    (``page_id``, ``url``; other columns are ignored) by ``rules`` (``host,
    path, verdict``).

    ``rule`` is the longest rule that fits, as host and path together (of two
    equally long ones that with the longer host), and ``verdict`` its verdict;
    where none fits they are null and ``default``. A url that is null or has no
    ``://`` has an empty host and fits nothing. A rule without path fits its
    whole host, one without host fits nothing. Of rules that repeat, the last
    verdict in alphabetical order counts, so a block wins over an allow.
    Repeated rows of ``pages`` are judged each; no rows give none."""
    spark = pages.sparkSession
    listed = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    listed = scratch_table(listed.where("host <> ''").groupBy("host", "path").agg(F.max("verdict").alias("verdict")), "url-rules")
    lengths = sorted(r[0] for r in listed.select(F.octet_length("path")).distinct().collect())  # one per length
    shared = spark.sparkContext.broadcast(blocked_filter(listed.select(utf8("host"), utf8("path")), filter_bytes))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("rule_host", pa.binary()), ("rule_path", pa.binary())]))
        for part in slices(batches, "path"):
            hits = pa.array(_possible(part, shared.value, lengths), kind)
            yield pa.RecordBatch.from_arrays([*part.columns, hits], ["page_id", "host", "path", "hits"])

    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    key = pages.schema["page_id"].dataType.simpleString()
    schema = f"page_id {key}, host binary, path binary, hits array<struct<rule_host:binary,rule_path:binary>>"
    tested = parts.select("page_id", utf8("host"), utf8("path")).mapInArrow(test, schema)
    tested = tested.select(
        F.monotonically_increasing_id().alias("row"), "page_id", F.col("host").cast("string"), F.col("path").cast("string"), "hits"
    )
    tested = scratch_table(tested, "url-tests")

    hits = tested.where(F.size("hits") > 0).select("row", "page_id", "host", "path", F.explode("hits").alias("hit"))
    hits = hits.select("row", "page_id", "host", "path", *(F.col(f"hit.{c}").cast("string").alias(c) for c in ("rule_host", "rule_path")))
    table = listed.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    joined = look_up(hits, table, ["rule_host", "rule_path"])
    rule = F.concat("rule_host", "rule_path")
    fit = F.when(F.col("verdict").isNotNull(), F.struct(F.char_length(rule), F.char_length("rule_host"), rule.alias("rule"), "verdict"))
    judged = joined.groupBy("row").agg(*(F.first(c).alias(c) for c in ("page_id", "host", "path")), F.max(fit).alias("fit"))
    judged = judged.select("page_id", "host", "path", "fit.rule", "fit.verdict")
    rest = tested.where(F.size("hits") == 0).select("page_id", "host", "path", *(F.lit(None).cast("string").alias(c) for c in ("rule", "verdict")))
    return judged.unionByName(rest).withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page by :data:`SITE_RULES`."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return judge_urls(pages, spark.createDataFrame(SITE_RULES, RULES))
