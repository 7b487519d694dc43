"""The main text of web pages, by deducing each site's page template.

Pages of one host are made from a template: its markup and its fixed words
occur equally often in every page, and what differs from page to page fills the
slots between them. The steps:

1. Every page is cut into blocks of text, each with the path of elements
   around it. Paths and texts are the tokens of the page.
2. Over all different pages of a host, each token's occurrence vector is summed
   up in a hash: tokens with the same vector form an equivalence class.
3. Classes that cover enough of the pages are the template, as far as their
   tokens come in one order and the classes nest: each occurrence of one lies
   between two tokens of another, or holds whole occurrences of it.
4. Texts of the template are no content, unless they stand in a slot: elements
   of a kind whose texts vary, such as the paragraphs of an article, are filled
   from page to page, also where many pages are filled alike.
5. Of the slots, the places in the nested elements tell menus, notices, adverts
   and comments from the article.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treatlift.llm.shared import scratch_table

#: Pages of a host that a token needs to belong to its template, and their
#: share of the host's pages.
LEAST_PAGES, LEAST_SHARE = 4, 0.5
#: Share of a host's pages from which on exceptions count: tokens out of place
#: are no template, and elements with texts of their own are slots.
ODD_SHARE = 0.1
#: Tokens of all templates together up to which these go to every task.
BROADCAST_TOKENS = 500_000

#: Elements that have no end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup, or is no text of the page.
SILENT = set("script style noscript template title textarea iframe svg math object canvas select button".split())
#: Elements that never hold the article, and one that doesn't outside of it.
ASIDE, OUTSIDE = set("nav footer aside form menu dialog fieldset head".split()), {"header"}
#: Elements within a line of text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Words, or beginnings of words, in a class, id or role that mark something
#: other than the article.
MARKS = re.compile(
    r"(?<![a-z])(?:(?:ads?|nav|menu|share|sharing|social|search|reply|replies|modal|popup|tags|toolbar|widget)(?![a-z])"
    r"|advert|banner|breadcrumb|comment|complementary|contentinfo|consent|cookie|disclaimer|discussion|disqus|footer"
    r"|masthead|navbar|navigation|newsletter|notice|notification|pagination|promo|related|sidebar|sponsor|subscri)"
)
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\s*=\s*.?true|(?<![\w-])hidden(?![\w-])", re.I)

_DIGITS = re.compile(r"\d+")

_PAGES = (
    "row long, page_id long, url string, host string, digest long, tokens array<long>, places array<array<int>>, "
    "texts array<string>, keys array<long>, kinds array<long>"
)


def _blocks(page: str) -> Iterator[tuple[str, str, str, bool, bool]]:
    """The blocks of text of a page: path of elements, the same with their
    names but for numbers, text, whether it lies in an article, and whether in
    something else, such as a menu."""
    stack: list[tuple[str, str, str, bool, bool]] = [("", "", "", False, False)]
    parts: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, str, bool, bool]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield *stack[-1][1:3], text, *stack[-1][3:]

    while match := _TAG.search(page, at):
        parts.append(page[at : match.start()])
        at = match.end()
        closing, tag, rest = match[1], (match[2] or "").lower(), match[3] or ""
        if tag in INLINE and not MARKS.search(rest.lower()) and not (closing and stack[-1][0] == tag):
            continue
        if not tag or tag == "br":
            parts.append(" " if tag else "")
            continue
        yield from block()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag in SILENT:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not rest.endswith("/"):
            names = " ".join(filter(None, (x for found in _NAMES.findall(rest) for x in found))).lower()
            _, path, kind, article, other = stack[-1]
            main = tag in ("article", "main")
            other = other or tag in ASIDE or (tag in OUTSIDE and not article) or bool(_HIDDEN.search(rest))
            other = other or (not main and tag not in ("html", "body") and bool(MARKS.search(names)))
            kind = f"{kind}/{tag}" if tag in ("html", "body") else f"{kind}/{tag} {_DIGITS.sub('', names)}"
            stack.append((tag, f"{path}/{tag}", kind, article or main, other))
    parts.append(page[at:])
    yield from block()


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lists = {"tokens": pa.int64(), "places": pa.list_(pa.int32()), "texts": pa.string(), "keys": pa.int64(), "kinds": pa.int64()}
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part, digests, columns = batch.slice(at, 256), [], {name: [] for name in lists}
            for page in part.column("html"):
                found = list(_blocks(page.as_py() or ""))
                keys = [_hash(f"{path} {text}") for path, _, text, *_ in found]
                met = defaultdict(list)
                for k, (path, *_) in enumerate(found):
                    met[_hash(path)].append(2 * k)
                    met[keys[k]].append(2 * k + 1)
                slots = [(text, key, _hash(kind), article) for key, (_, kind, text, article, other) in zip(keys, found, strict=True) if not other]
                slots = [x for x in slots if x[3]] or slots
                digests.append(_hash(" ".join(map(str, keys))))
                values = met, met.values(), *([x[k] for x in slots] for k in range(3))
                for column, value in zip(columns.values(), values, strict=True):
                    column.append(list(value))
            own = [part.column(name) for name in ("row", "page_id", "url", "host")]
            arrays = [pa.array(columns[name], pa.list_(kind)) for name, kind in lists.items()]
            names = ["row", "page_id", "url", "host", "digest", *lists]
            yield pa.RecordBatch.from_arrays([*own, pa.array(digests, pa.int64()), *arrays], names)


def _longest_rise(values: list[int]) -> list[int]:
    """Indices of a longest rising subsequence of different values."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for k, value in enumerate(values):
        at = bisect(tops, value)
        before.append(ends[at - 1] if at else -1)
        tops[at : at + 1], ends[at : at + 1] = [value], [k]
    found, k = [], ends[-1] if ends else -1
    while k >= 0:
        found.append(k)
        k = before[k]
    return found[::-1]


def misplaced_tokens(members: list[tuple[int, int, int, list[int]]]) -> set[int]:
    """The tokens of a page that break the order of their class, or whose class
    doesn't nest with a larger one. ``members`` has the class of each token,
    its position in the order of the class, the token, and its places."""
    classes = defaultdict(list)
    for label, _, token, places in sorted(members):
        classes[label].append((token, places))
    odd: set[int] = set()
    nested: list[tuple[int, list[int]]] = []
    for found in sorted(classes.values(), key=len, reverse=True):
        ordered = [found[k] for k in _longest_rise([places[0] for _, places in found])]
        rounds = list(pairwise([*ordered[0][1], float("inf")]))
        ordered = [x for x in ordered if all(a <= at < b for at, (a, b) in zip(x[1], rounds, strict=True))]
        spans = list(zip(ordered[0][1], ordered[-1][1], strict=True))
        cuts = ((size, bisect(places, a), bisect(places, b)) for size, places in nested for a, b in spans)
        if all(a == b or a % size == b % size == 0 for size, a, b in cuts):
            nested.append((len(ordered), sorted(at for _, places in ordered for at in places)))
            odd.update({token for token, _ in found} - {token for token, _ in ordered})
        else:
            odd.update(token for token, _ in found)
    return odd


def _find_misplaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = (misplaced_tokens([tuple(x.values()) for x in row]) for row in batch.column("members").to_pylist())
        tokens = pa.array([list(x) for x in members], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("host"), tokens], ["host", "tokens"])


def _join_hosts(pages: DataFrame, hosts: DataFrame, column: str) -> DataFrame:
    """``pages`` with what ``hosts`` has for each host, such as the array ``column``."""
    if (hosts.agg(F.sum(F.size(column))).first()[0] or 0) <= BROADCAST_TOKENS:
        hosts = F.broadcast(hosts)
    return pages.join(hosts, "host", "left")


def _is_in(column: str, value: Column) -> Column:
    return F.coalesce(F.array_contains(column, value), F.lit(False))


def _templates(pages: DataFrame) -> DataFrame:
    """``host, fixed, slots``: the tokens of each host's template, and the kinds
    of elements that are filled with texts of their own. Equal pages count once."""
    pages = pages.select("host", "digest", "row", "tokens", "places", "keys", "kinds").dropDuplicates(["host", "digest"])
    pages = scratch_table(pages, "page-tokens")
    sizes = pages.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    tokens = pages.select("host", "row", F.explode(F.arrays_zip("tokens", "places")).alias("x"))
    vectors = tokens.groupBy("host", F.col("x.tokens").alias("token")).agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64("row", F.size("x.places")).cast("decimal(20,0)")).alias("vector"),
        F.min(F.struct("row", F.col("x.places")[0].alias("place")))["place"].alias("place"),
    )
    frequent = vectors.where(F.col("n") >= LEAST_PAGES).join(sizes, "host").where(F.col("n") >= LEAST_SHARE * F.col("pages"))
    member = F.struct(F.xxhash64("vector", "n").alias("class"), "place", "token")
    classes = scratch_table(frequent.groupBy("host", "pages").agg(F.collect_list(member).alias("classes")), "page-classes")

    places = F.transform(
        F.filter("classes", lambda x: F.array_contains("tokens", x["token"])),
        lambda x: F.struct(x["class"], x["place"], x["token"], F.get("places", F.array_position("tokens", x["token"]).cast("int") - 1)),
    )
    met = _join_hosts(pages, classes, "classes").where("classes is not null").select("host", places.alias("members"))
    misplaced = met.mapInArrow(_find_misplaced, "host string, tokens array<long>").select("host", F.explode("tokens").alias("token"))
    odd = misplaced.groupBy("host", "token").agg(F.count("*").alias("n")).join(sizes, "host")
    odd = odd.where(F.col("n") >= ODD_SHARE * F.col("pages")).groupBy("host").agg(F.collect_list("token").alias("odd"))
    fixed = F.array_except(F.col("classes")["token"], F.coalesce("odd", F.array().cast("array<bigint>")))
    template = scratch_table(classes.join(odd, "host", "left").select("host", "pages", fixed.alias("fixed")), "page-template")

    own = F.filter(F.arrays_zip("keys", "kinds"), lambda x: ~_is_in("fixed", x["keys"]))
    filled = _join_hosts(pages, template, "fixed").where("fixed is not null")
    kinds = filled.select("host", "pages", F.explode(F.array_distinct(F.transform(own, lambda x: x["kinds"]))).alias("kind"))
    kinds = kinds.groupBy("host", "pages", "kind").agg(F.count("*").alias("n")).where(F.col("n") >= ODD_SHARE * F.col("pages"))
    return template.join(kinds.groupBy("host").agg(F.collect_list("kind").alias("slots")), "host", "left").select("host", "fixed", "slots")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id
    long``, ``url``, ``html``; other columns are ignored).

    White space within a block is one space, and blocks are joined by one. A
    page whose blocks are all fixed ones, such as one copy of many, keeps them.
    A page without article, or with a null or empty html, has an empty text.
    Pages of a host with fewer than four different pages, or without a host, are judged
    by their markup alone; so are rows without url."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/?#:]+)", 1))
    source = pages.select(
        F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"), host.alias("host"), F.col("html").cast("string").alias("html"),
    )
    read = scratch_table(source.mapInArrow(_read_pages, _PAGES), "page-blocks")
    templates = scratch_table(_templates(read.where("host <> ''")), "page-templates")
    found = _join_hosts(read.select("page_id", "url", "host", "texts", "keys", "kinds"), templates, "fixed")
    blocks = F.arrays_zip("texts", "keys", "kinds")
    slots = F.filter(blocks, lambda x: ~_is_in("fixed", x["keys"]) | _is_in("slots", x["kinds"]))
    content = F.array_join(F.transform(slots, lambda x: x["texts"]), " ")
    text = F.when(content == "", F.array_join("texts", " ")).otherwise(content)
    return found.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
