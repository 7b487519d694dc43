"""Toxicity of texts whose insults may be disguised.

What is written is taken as a noisy copy of what was meant: letters replaced
by digits or signs, signs or spaces put between letters, letters repeated. Each
written word spans a lattice of letters it may stand for, and Viterbi decoding
finds the likeliest words in it under a character trigram model of the corpus.
Where short pieces stand that are no words of the corpus, the lattice runs over
them and their neighbours, and decoding also finds where words begin and end.
The restored words are then scored by a lexicon learned from labelled texts:
words that occur in toxic texts too much more often than in others for chance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treatlift.llm.shared import scratch_table

#: Labelled texts to learn from at most, and character trigrams to keep.
LABELLED, TRIGRAMS = 100_000, 200_000
#: Words kept in a process, and restorations tried of one word.
KNOWN, PATHS = 200_000, 6
#: Share of a word's texts in which the same other word may occur too.
ALONE = 0.7
#: A longer run of signs without white space isn't a disguised word.
LONGEST = 40
#: Letters of a piece that may be part of a word, and how often a word of that
#: length has to occur to be one: so many times, and in this share of all words.
SHORT, LEAST, LEAST_SHARE = 4, 4, 1e-6

#: What letters a digit or sign may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l", "¡": "i",
}
#: Costs of the channel, as negative logarithms: a letter replaced, a sign
#: put in, a letter repeated, a space put in, a space left out.
REPLACED, INSERTED, REPEATED, SPLIT, JOINED = 1.0, 0.3, 0.5, 0.5, 4.0

_LETTERS = re.compile(r"[^\W\d_]+")
_EDGES = ".,;:?!\"'()[]{}…“”‘’«»¿-–—"
_RUN = re.compile(r"(.)\1")
_RUNS = re.compile(r"(.)\1+")

#: Letters that a sign may confuse are taken as one, here i and l, and b and g.
_ALIKE = {"l": "i", "b": "g"}
_DIGITS = str.maketrans(_ALIKE | {sign: _ALIKE.get(letters[0], letters[0]) for sign, letters in STANDS_FOR.items() if sign.isdigit()})
_SIGNS = str.maketrans({sign: _ALIKE.get(letters[0], letters[0]) for sign, letters in STANDS_FOR.items() if not sign.isdigit()})
_EITHER = re.compile("[" + re.escape("".join(sign for sign in STANDS_FOR if not sign.isdigit())) + "]")


def _outline(word: str) -> str:
    """What stays of a word however it is disguised: its letters without
    repeats, those that are confused taken as one."""
    return _RUNS.sub(r"\1", "".join(filter(str.isalpha, word.translate(_DIGITS))))


class Outlines:
    """Tells written words that can't stand for any of ``words``, so that only
    the few others need decoding."""

    def __init__(self, words: Iterable[str]) -> None:
        self._words = frozenset(words)
        self._outlines = frozenset(map(_outline, self._words))

    def allow(self, written: str) -> bool:
        if written in self._words:
            return True
        if written.isalpha() and not _RUN.search(written):
            return False
        if not self._words.isdisjoint(_LETTERS.findall(written)):
            return True
        signs = len(_EITHER.findall(written))
        if signs > 1:  # each may be a letter or put in
            return bool(self._words)
        found = {_outline(written), _outline(written.translate(_SIGNS))} if signs else {_outline(written)}
        if " " in written:
            return any(outline in x for outline in self._outlines for x in found)
        return not self._outlines.isdisjoint(found)


@dataclass
class Restorer:
    """Turns written words into the words they may stand for."""

    trigrams: dict[str, float]
    floor: float
    short: frozenset[str] = frozenset()
    known: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def __call__(self, word: str) -> tuple[str, ...]:
        """Words that one written word (lower-cased) stands for: its runs of
        letters, and its likeliest restorations if it has signs or repeated
        letters. Pieces with spaces between them stand for the likeliest words
        that they make up."""
        if " " in word:
            return self._segment(word)
        plain = word.strip(_EDGES)
        pieces = tuple(_LETTERS.findall(plain))
        if len(word) > LONGEST or not pieces or (pieces == (plain,) and plain == word and not _RUN.search(plain)):
            return pieces
        return tuple(dict.fromkeys((*pieces, *self._decode(plain), *(self._decode(word) if word != plain else ()))))

    def _decode(self, word: str) -> list[str]:
        beams = [(0.0, "^^")]
        for sign in word:
            grown: dict[str, float] = {}
            for cost, text in beams:
                options = [(sign, 0.0)] if sign.isalpha() else [(x, REPLACED) for x in STANDS_FOR.get(sign, "")]
                for letter, extra in options:
                    path = text + letter
                    total = cost + extra - self.trigrams.get(path[-3:], self.floor)
                    grown[path] = min(total, grown.get(path, math.inf))
                if not sign.isalnum() or text[-1] == sign:
                    total = cost + (REPEATED if sign.isalpha() else INSERTED)
                    grown[text] = min(total, grown.get(text, math.inf))
            beams = sorted((cost, text) for text, cost in grown.items())[: 4 * PATHS] or beams
        ended = sorted((cost - self.trigrams.get(text[-2:] + "$", self.floor), text[2:]) for cost, text in beams)
        return [text for _, text in ended[:PATHS] if text]

    def _segment(self, pieces: str) -> tuple[str, ...]:
        """The words of the likeliest ways to read ``pieces``, whose spaces
        may be dropped and others added. A path is the word it is in, and the
        words before that as a linked list."""

        def ended(cost: float, word: str) -> float:
            return cost - self.trigrams.get(word[-2:] + "$", self.floor)

        beams: list[tuple[float, str, tuple | None]] = [(0.0, "^^", None)]
        for sign in pieces:
            grown: dict[str, tuple[float, tuple | None]] = {}

            def reach(word: str, cost: float, before: tuple | None, grown: dict = grown) -> None:
                if word not in grown or cost < grown[word][0]:
                    grown[word] = (cost, before)

            if sign == " ":
                for cost, word, before in beams:
                    reach(word, cost + (SPLIT if word != "^^" else 0.0), before)
                    if word != "^^":
                        reach("^^", ended(cost, word), (word[2:], before))
            else:
                options = [(sign, 0.0)] if sign.isalpha() else [(x, REPLACED) for x in STANDS_FOR.get(sign, "")]
                cost, word, before = min(((ended(c, w) + JOINED, w, b) for c, w, b in beams if w != "^^"), default=(0.0, "", None), key=lambda x: x[:2])
                added = [(cost, "^^", (word[2:], before))] if word else []
                for cost, word, before in (*beams, *added):
                    for letter, extra in options:
                        path = word + letter
                        reach(path, cost + extra - self.trigrams.get(path[-3:], self.floor), before)
                    if not sign.isalnum() or word[-1] == sign:
                        reach(word, cost + (REPEATED if sign.isalpha() else INSERTED), before)
            best = sorted((cost, word) for word, (cost, _) in grown.items())[: 4 * PATHS]
            beams = [(cost, word, grown[word][1]) for cost, word in best] or beams
        found: dict[str, None] = {}
        seen: set[int] = set()  # paths share what lies before they part
        for _, word, before in sorted(((ended(c, w) if w != "^^" else c, w, b) for c, w, b in beams), key=lambda x: x[:2])[:PATHS]:
            found[word[2:]] = None
            while before and id(before) not in seen:
                seen.add(id(before))
                found[before[0]] = None
                before = before[1]
        return tuple(filter(None, found))

    def _is_part(self, piece: str) -> bool:
        """Whether a written word is short, has letters and is none of the corpus."""
        plain = piece.strip(_EDGES)
        return len(plain) <= SHORT and plain not in self.short and bool(_LETTERS.search(plain))

    def written(self, text: str) -> set[str]:
        """Distinct words of a text as written. Single signs in a row, and
        pieces that are no words, are taken with their neighbours as well."""
        pieces = text.lower().split()
        found = set(pieces)
        parts = {x for x in found if len(x) <= SHORT + 2 and self._is_part(x)}
        loose = parts | {x for x in found if len(x) == 1}
        if not loose:
            return found
        start = None
        for at, piece in enumerate([*pieces, ""]):
            if piece in loose:
                start = at if start is None else start
            elif start is not None:
                if at - start > 2 or not parts.isdisjoint(pieces[start:at]):
                    near = (x for x in pieces[max(0, start - 1) : at + 1] if len(x) <= LONGEST)
                    found.add(" ".join(near))
                start = None
        return found

    def words(self, text: str) -> set[str]:
        """All words that a text stands for."""
        return {x for word in self.written(text) for x in self.of(word)}

    def of(self, word: str) -> tuple[str, ...]:
        if word not in self.known:
            if len(self.known) > KNOWN:
                self.known.clear()
            self.known[word] = self(word)
        return self.known[word]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigrams of the letters of all words, ``^`` before and ``$`` after, and
    the short words themselves after a ``=``."""
    totals, words = Counter(), Counter()

    def spend() -> None:
        for word, n in words.items():
            marked = f"^^{word}$"
            for at in range(len(marked) - 2):
                totals[marked[at : at + 3]] += n
            if len(word) <= SHORT:
                totals[f"={word}"] += n
        words.clear()

    for batch in batches:
        for text in batch.column("text"):
            words.update(x for x in (text.as_py() or "").lower().split() if x.isalpha())
            if len(words) > KNOWN:
                spend()
    spend()
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array(list(totals.values()), pa.int64())], ["gram", "n"])


def fit_restorer(docs: DataFrame) -> Restorer:
    """The character model of all texts of ``docs``."""
    counted = docs.select("text").mapInArrow(_count_trigrams, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counted = scratch_table(counted, "character-model")
    is_word = F.col("gram").startswith("=")
    rows = counted.where(~is_word).orderBy(F.desc("n"), "gram").limit(TRIGRAMS).collect()
    contexts: Counter = Counter()
    for row in rows:
        contexts[row.gram[:2]] += row.n
    known = {row.gram: math.log(row.n / (contexts[row.gram[:2]] + 1)) for row in rows}
    least = max(LEAST, LEAST_SHARE * contexts["^^"])
    short = counted.where(is_word & (F.col("n") >= least)).orderBy(F.desc("n"), "gram").limit(TRIGRAMS).collect()
    return Restorer(known, -math.log(sum(contexts.values()) + 2), frozenset(row.gram[1:] for row in short))


def learn_lexicon(docs: DataFrame, labels: DataFrame, restorer: Restorer) -> tuple[dict[str, float], float]:
    """The words that mark toxic texts, each with the share of toxic texts
    among those that have it, and that share among texts with none of them.

    ``labels`` has ``doc_id`` and ``toxic``. At most 100,000 of them are used,
    the same whatever their order. A word is a candidate if its texts are toxic
    so often that, of all words seen, hardly one would be by chance. Copies of a
    toxic text make candidates of all its words, so a word is taken only for
    toxic texts that no more frequent word explains."""
    sample = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("int"))
    shared = docs.sparkSession.sparkContext.broadcast(restorer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                totals[toxic > 0].update(shared.value.words(text.as_py() or "") | {""})
            if len(totals[0]) + len(totals[1]) > KNOWN:
                yield from tell(totals)
        yield from tell(totals)

    def tell(totals: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
        for toxic, found in enumerate(totals):
            n = pa.array(list(found.values()), pa.int64())
            none = pa.array([0] * len(found), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), *((none, n) if toxic else (n, none))], ["word", "clean", "toxic"])
            found.clear()

    counts = chosen.mapInArrow(count, "word string, clean long, toxic long").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    counts = scratch_table(counts, "labelled-words")
    totals, words = counts.where("word = ''").first(), counts.count()
    if totals is None or not totals.toxic or not totals.clean:
        return {}, (totals.toxic + 0.5) / (totals.toxic + totals.clean + 1) if totals else 0.0
    base = totals.toxic / (totals.toxic + totals.clean)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    ratio = F.col("toxic") * F.log(share / base) + F.when(F.col("clean") == 0, 0.0).otherwise(
        F.col("clean") * F.log(F.when(F.col("clean") > 0, (1 - share) / (1 - base)).otherwise(1.0))
    )
    least = math.log(words) + 1
    marked = counts.where("toxic > 0 and word <> ''").where((share > 0.5) & (ratio > least)).collect()
    candidates = docs.sparkSession.sparkContext.broadcast({row.word for row in marked})

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(candidates.value & shared.value.words(x.as_py() or "")) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["words"])

    texts = chosen.where("toxic > 0").select("text").mapInArrow(matches, "words array<string>").groupBy("words").count().collect()
    taken = _explaining([(row.words, row["count"]) for row in texts], -least / math.log(base))
    return {row.word: (row.toxic + 0.5) / (row.toxic + row.clean + 1) for row in marked if row.word in taken}, base


def _explaining(texts: list[tuple[list[str], int]], least: float) -> set[str]:
    """The words that explain toxic texts: again and again the most frequent
    one in those left, as long as it has ``least`` of them; then those that no
    other word goes along with regularly."""
    left: Counter = Counter()
    having: dict[str, list[int]] = {}
    for k, (words, n) in enumerate(texts):
        for word in words:
            left[word] += n
            having.setdefault(word, []).append(k)
    taken, done = set(), set()
    while left:
        word, n = max(left.items(), key=lambda x: (x[1], x[0]))
        if n < least:
            break
        taken.add(word)
        for k in having[word]:
            if k not in done:
                done.add(k)
                left.subtract(dict.fromkeys(texts[k][0], texts[k][1]))
        del left[word]
    # Words of copies come together; an insult has ever other company.
    for word, found in having.items():
        company = Counter(x for k in found for x in texts[k][0] if x != word)
        if len(found) >= least and max(company.values(), default=0) <= ALONE * len(found):
            taken.add(word)
    return taken


def with_toxicity(docs: DataFrame, restorer: Restorer, lexicon: dict[str, float], base: float) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1: the chance that a text with its
    restored words is toxic, each word counting by itself. Texts without words
    of the lexicon, empty and null ones included, have a fifth of the overall
    share. A column named toxicity is replaced."""
    docs = docs.drop("toxicity")
    # The last two are filled by each process, for all its tasks: words that it
    # has met, and those of them that stand for one of the lexicon.
    shared = docs.sparkSession.sparkContext.broadcast((restorer, lexicon, Outlines(lexicon), set(), {}))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore, shares, outlines, met, marked = shared.value
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                words = restore.written(text.as_py() or "")
                for word in filter(outlines.allow, words - met):
                    hits = shares.keys() & restore(word)
                    if hits:
                        marked[word] = max(hits, key=lambda x: (shares[x], x))
                if len(met) > KNOWN:
                    met.clear()
                met |= words
                found = {marked[word] for word in marked.keys() & words}
                scores.append(1 - (1 - base / 5) * math.prod(1 - shares[x] for x in sorted(found)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "toxicity"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(score, f"{kinds}, toxicity double")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (``doc_id long``, ``text`` and any others) with ``toxicity``,
    learned from ``labels`` of these texts. Without labels of both kinds no
    word is held against a text."""
    restorer = fit_restorer(docs)
    return with_toxicity(docs, restorer, *learn_lexicon(docs, labels, restorer))


def held_out_fold() -> Column:
    """Whether a doc_id belongs to the fifth that labels aren't learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out_fold())
    scored = score_toxicity(docs, labels)
    predicted = (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out_fold().alias("held_out"), F.col("toxicity").alias("score"), predicted)
