"""Toxicity scores from boosted trees over dense text features.

The features are densities of insulting words, their closeness to the second
person, and rates of capitals, punctuation and disguised spellings. Insults come
from a short list and from the labelled rows: beginnings of words that occur in
significantly more toxic texts. Scores are calibrated by isotonic regression on
predictions for rows that the respective trees have not seen, and corrected for
the share of each label's rows that training used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.shingles import mix, slices
from ledgerfold.llm.tables import read

#: Plain English insults.
INSULTS = ("clown", "crap", "disgusting", "dumb", "fool", "idiot", "jerk", "loser", "moron", "pathetic", "scum", "stupid", "trash", "ugly", "worthless")
#: "You" and "your" in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "youre", "ur", "du", "dich", "dir", "dein", "deine", "tu", "toi", "ton", "vous", "votre", "te", "eres", "usted")
#: Digits and signs used in place of letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
ROWS_PER_LABEL = 5000  # labelled rows of each class that training uses, on average
STEM_BYTES = (4, 5, 6)
NEAR_WORDS = 3
LEAST_SCORE = 0.7

_U = np.uint64
_POWERS = np.cumprod(np.full(16, 0x9E3779B97F4A7C15, _U))
_LETTERS = np.arange(1, 257, dtype=_U)
_LETTERS[65:91] = _LETTERS[97:123]
for _sign, _letter in LOOKALIKES.items():
    _LETTERS[ord(_sign)] = _LETTERS[ord(_letter)]


def _table(characters: str, high: bool = False) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    table[128:] = high
    return table


_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ALPHA = _table(_LOWER + _LOWER.upper(), high=True)
_WORD = _ALPHA | _table("0123456789@$")
_CAPITAL, _SIGN = _table(_LOWER.upper()), _table("!?.,;:*#%&|\"'()-")


def stem_hash(word: str) -> int:
    codes = _LETTERS[np.frombuffer(word.encode(), np.uint8)]
    return int(mix(np.array([(codes * _POWERS[: len(codes)]).sum(dtype=_U) + _U(len(codes))], _U))[0])


def _member(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


_SEED = np.sort(np.array([stem_hash(w[: STEM_BYTES[-1]]) for w in INSULTS], _U))
_YOU = np.sort(np.array([stem_hash(w) for w in SECOND_PERSON], _U))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of letters and digits; runs end where a text ends."""
    word = np.concatenate([[False], _WORD[data], [False]])
    inner = word[:-1] & word[1:]
    inner[offsets] = False
    starts = np.flatnonzero(word[1:-1] & ~inner[:-1])
    ends = np.flatnonzero(word[1:-1] & ~inner[1:]) + 1
    return starts, ends - starts


def _beginnings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, word numbers, hashes) of the first one to six bytes of the words that are long enough."""
    at, total = np.arange(len(starts)), np.zeros(len(starts), _U)
    for size in range(1, STEM_BYTES[-1] + 1):
        enough = lengths[at] >= size
        at, total = at[enough], total[enough]
        total = total + _LETTERS[data[starts[at] + size - 1]] * _POWERS[size - 1]
        yield size, at, mix(total + _U(size))


def stems(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct hashed beginnings, of four to six bytes, of each text's words."""
    for data, offsets in slices(texts):
        starts, lengths = _words(data, offsets)
        found = [(at, hashes) for size, at, hashes in _beginnings(data, starts, lengths) if size in STEM_BYTES]
        bounds = [np.searchsorted(starts[at], offsets) for at, _ in found]
        for i in range(len(offsets) - 1):
            yield np.unique(np.concatenate([hashes[b[i] : b[i + 1]] for (_, hashes), b in zip(found, bounds)]))


def features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """One row of dense features for each text."""
    out = []
    for data, offsets in slices(texts):
        starts, lengths = _words(data, offsets)
        listed, learned, you = (np.zeros(len(starts), bool) for _ in range(3))
        for size, at, hashes in _beginnings(data, starts, lengths):
            whole = lengths[at] == size
            you[at[whole]] = _member(hashes[whole], _YOU)
            if size in STEM_BYTES:
                learned[at] |= _member(hashes, lexicon)
                end = whole | (size == STEM_BYTES[-1])
                listed[at[end]] |= _member(hashes[end], _SEED)
        around = np.concatenate([np.zeros(NEAR_WORDS + 1), np.cumsum(you), np.full(NEAR_WORDS, you.sum())])
        near = (listed | learned) & (around[2 * NEAR_WORDS + 1 :] > around[: len(you)])
        alpha = _ALPHA[data]
        disguised = np.zeros(len(data), bool)
        disguised[1:-1] = alpha[:-2] & ~alpha[1:-1] & (data[1:-1] > 32) & alpha[2:]

        def words(flags: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[np.searchsorted(starts, offsets)])

        def signs(flags: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

        number, size, letters = np.maximum(np.diff(np.searchsorted(starts, offsets)), 1), np.maximum(np.diff(offsets), 1), np.maximum(signs(alpha), 1)
        counts = [words(x) for x in (listed, learned, near)]
        rates = [signs(_CAPITAL[data]) / letters, signs(_SIGN[data]) / size, signs(data == 33) / size, signs(disguised) / number]
        out.append(np.column_stack([*(np.log1p(c) for c in counts), *(c / number for c in counts), *rates, np.log1p(number)]))
    return np.concatenate(out) if out else np.zeros((0, 11))


@dataclass
class Trees:
    """Boosted trees of equal depth; node 1 is a tree's root, and 2n and 2n + 1 follow node n."""

    depth: int = 3
    start: float = 0.0
    grown: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def logits(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for column, limit, value in self.grown:
            total += value[self._leaf(x, column, limit)]
        return total

    def _leaf(self, x: np.ndarray, column: np.ndarray, limit: np.ndarray) -> np.ndarray:
        node = np.ones(len(x), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (x[np.arange(len(x)), column[node]] > limit[node])
        return node

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 60, rate: float = 0.2, calm: float = 1.0) -> Trees:
        """Add trees by second-order gradient boosting of the logistic loss; ``calm`` shrinks small leaves."""
        self.start = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
        limits = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[:-1])) for c in x.T]
        bins = np.column_stack([np.searchsorted(s, c, "left") for s, c in zip(limits, x.T)])
        total = np.full(len(y), self.start)
        for _ in range(rounds):
            chance = 1 / (1 + np.exp(-total))
            slope, bend = y - chance, chance * (1 - chance)
            column, limit, value = np.zeros(2 << self.depth, np.int64), np.full(2 << self.depth, np.inf), np.zeros(2 << self.depth)
            rows = {1: np.arange(len(y))}
            for node in range(1, 1 << self.depth):
                own = rows[node]
                best = (1e-6, 0, np.inf)
                whole = slope[own].sum() ** 2 / (bend[own].sum() + calm)
                for c, steps in enumerate(limits):
                    g = np.cumsum(np.bincount(bins[own, c], slope[own], len(steps) + 1))
                    h = np.cumsum(np.bincount(bins[own, c], bend[own], len(steps) + 1))
                    gain = g**2 / (h + calm) + (g[-1] - g) ** 2 / (h[-1] - h + calm) - whole
                    at = int(gain[:-1].argmax())
                    best = max(best, (float(gain[at]), c, float(steps[at])))
                _, column[node], limit[node] = best
                above = x[own, column[node]] > limit[node]
                rows[2 * node], rows[2 * node + 1] = own[~above], own[above]
            for node in range(1 << self.depth, 2 << self.depth):
                value[node] = rate * slope[rows[node]].sum() / (bend[rows[node]].sum() + calm)
                total[rows[node]] += value[node]
            self.grown.append((column, limit, value))
        return self


def isotonic(scores: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising function of ``scores`` that fits ``y`` best (pool adjacent violators)."""
    pools: list[list[float]] = []  # sum of y, rows, lowest and highest score
    for s, value in sorted(zip(scores.tolist(), y.tolist()), key=lambda p: (p[0], -p[1])):  # falling y pools equal scores first
        pools.append([value, 1, s, s])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            value, number, _, high = pools.pop()
            pools[-1] = [pools[-1][0] + value, pools[-1][1] + number, pools[-1][2], high]
    levels = [(value + 0.01) / (number + 0.02) for value, number, _, _ in pools]
    return np.array([p for _, _, low, high in pools for p in (low, high)]), np.maximum.accumulate(np.repeat(levels, 2))


def reweighted(chances: np.ndarray, toxic: float, clean: float) -> np.ndarray:
    """``chances`` learned from a sample in which each toxic row stands for ``toxic`` rows and each clean one for ``clean``."""
    return chances * toxic / (chances * toxic + (1 - chances) * clean)


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    trees: Trees
    points: tuple[np.ndarray, np.ndarray]

    def score(self, texts: pa.Array) -> np.ndarray:
        return np.interp(self.trees.logits(features(texts, self.lexicon)), *self.points)


def picked(labelled: DataFrame, rows_per_label: int) -> tuple[DataFrame, dict[int, int]]:
    """About ``rows_per_label`` rows of each label, by a hash of the id, and how many rows have each label."""
    labelled = labelled.where("toxic in (0, 1)")
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(1 << 20)) / (1 << 20)
    share = F.when(F.col("toxic") == 1, min(1.0, rows_per_label / sizes.get(1, 1))).otherwise(min(1.0, rows_per_label / sizes.get(0, 1)))
    return labelled.where(place < share), sizes


def fit(labelled: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> ToxicityModel | None:
    """Learn from ``labelled`` (doc_id, text, toxic); None unless both labels occur."""
    rows, sizes = picked(labelled.where("text is not null"), rows_per_label)
    return learn(rows.select("text", "toxic"), sizes)


def fit_documents(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> ToxicityModel | None:
    """Learn from the rows of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks; of contradicting labels the higher one holds.

    Rows are picked by id before their texts are read, so no text is shuffled.
    """
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen, sizes = picked(docs.where("text is not null").select("doc_id").join(marks, "doc_id"), rows_per_label)
    return learn(docs.where("text is not null").join(F.broadcast(chosen.distinct()), "doc_id").select("text", "toxic"), sizes)


def learn(rows: DataFrame, sizes: dict[int, int]) -> ToxicityModel | None:
    """The model of a bounded sample (text, toxic), taken from ``sizes`` rows of each label.

    The rows' features, and the counts of word beginnings, come to the driver, not
    the texts. Scores are chances among all labelled rows, however few of a label
    were picked.
    """
    if len(sizes) < 2:
        return None
    rows = rows.cache()
    toxic, clean = (rows.where(F.col("toxic") == x).count() for x in (1, 0))
    if not toxic or not clean:
        return None

    @F.arrow_udf("array<bigint>")
    def beginnings(text: pa.Array) -> pa.Array:
        return pa.array([x.view(np.int64) for x in stems(text)], pa.list_(pa.int64()))

    counts = rows.select("toxic", F.explode(beginnings("text")).alias("stem")).groupBy("stem").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    bad, good, whole = F.col("bad"), F.col("all") - F.col("bad"), toxic / (toxic + clean)
    fit_ratio = 2 * (bad * F.log(bad / (F.col("all") * whole)) + good * F.log(F.greatest(good, F.lit(0.5)) / (F.col("all") * (1 - whole))))
    typical = counts.where((bad * clean > 4 * good * toxic) & (bad > 0)).where(fit_ratio > 40)  # likelihood ratio of a real difference
    lexicon = np.sort(np.array([r.stem for r in typical.select("stem").collect()], np.int64).view(_U))

    @F.arrow_udf("array<double>")
    def dense(text: pa.Array) -> pa.Array:
        return pa.array(list(features(text, lexicon)), pa.list_(pa.float64()))

    table = rows.select(dense("text").alias("x"), "toxic").toArrow()
    rows.unpersist()
    x, y = np.array(table["x"].to_pylist()), table["toxic"].to_numpy().astype(float)
    fold = np.random.default_rng(5).permutation(len(y)) % 4
    unseen = np.concatenate([Trees().fit(x[fold != k], y[fold != k]).logits(x[fold == k]) for k in range(4)])
    limits, chances = isotonic(unseen, np.concatenate([y[fold == k] for k in range(4)]))
    return ToxicityModel(lexicon, Trees().fit(x, y), (limits, reweighted(chances, sizes[1] / toxic, sizes[0] / clean)))


def toxicity_of(text: Column, model: ToxicityModel | None, spark: SparkSession) -> Column:
    """Calibrated chance from 0 to 1 that the whole text is toxic; null texts count as empty, and no model gives 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(text: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(text) if shared.value else np.zeros(len(text)), pa.float64())

    return scored(text)


def civil(docs: DataFrame, model: ToxicityModel | None, least: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` that score under ``least``, unchanged."""
    return docs.where(toxicity_of(docs["text"], model, docs.sparkSession) < least)


def run_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the other rows are held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_documents(docs.where(~held_out), read(spark, folder, "labels"))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity_of(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))
