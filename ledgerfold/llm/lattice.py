"""Marginal likelihood of texts under a subword vocabulary.

A word may be cut into vocabulary pieces in many ways. The lattice holds all of
them; a forward recursion in log space adds up their probabilities, so a
text's score is its true probability and not that of one chosen segmentation.
The vocabulary is an existing tokenizer's; its piece probabilities are fitted to
the training words by expectation maximisation. Words seen in training are arcs
of their own.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.shingles import mix
from ledgerfold.llm.tables import kept, read

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
ITERATIONS = 2
BLOCK_BYTES = 1 << 19
COUNTED_WORDS = 400_000
FREQUENT_SHARE = 1_000_000  # words that make up at least one millionth of all tokens: so there are at most a million


@dataclass
class Pieces:
    """A vocabulary of byte strings with log10 probabilities; a leading blank marks a word's start."""

    strings: list[bytes]
    log10p: np.ndarray

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.strings))
        powers = np.cumprod(np.full(self.longest, _BASE, _U))
        starts = [np.cumsum((np.frombuffer(s, np.uint8).astype(_U) + _U(1)) * powers[: len(s)]) for s in self.strings]
        hashes = mix(np.array([s[-1] for s in starts], _U))
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.begun = np.zeros(1 << 21, bool)  # hashes of all beginnings of pieces, the pieces included
        self.begun[(mix(np.concatenate(starts)) >> _U(43)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are pieces, and the pieces' numbers."""
        place = np.searchsorted(self.hashes, hashes)
        place[place == len(self.hashes)] = 0
        hit = np.flatnonzero(self.hashes[place] == hashes)
        return hit, self.order[place[hit]]


def vocabulary(path: str) -> Pieces:
    """The pieces of a sentencepiece model, and every single byte, with probabilities that fall with the piece's rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = (model.id_to_piece(i).replace("▁", " ").encode() for i in range(len(model)) if not model.is_control(i) and not model.is_byte(i) and not model.is_unknown(i))
    strings = list(dict.fromkeys([s for s in names if b" " not in s[1:]] + [bytes([b]) for b in range(256)]))
    weight = 1 / (np.arange(len(strings)) + 10.0)
    return Pieces(strings, np.log10(weight / weight.sum()))


def _blocks(words: list[bytes]) -> Iterator[np.ndarray]:
    """Word numbers in descending length, about ``BLOCK_BYTES`` at a time."""
    lengths = np.array([len(w) for w in words])
    order = np.argsort(-lengths, kind="stable")
    first = 0
    while first < len(order):
        last = first + max(1, BLOCK_BYTES // (int(lengths[order[first]]) + 1))
        yield order[first:last]
        first = last


def word_scores(words: list[bytes], pieces: Pieces, expected: np.ndarray | None = None) -> np.ndarray:
    """log10 of each word's probability, summed over all segmentations of blank + word.

    Each piece's expected number of uses is added to ``expected``, if given. The
    probabilities of all words add up to one: a word ends where the next piece
    would begin with a blank.
    """
    out = np.zeros(len(words))
    power = np.cumprod(np.full(pieces.longest + 1, _BASE, _U))
    natural = pieces.log10p * math.log(10)
    for block in _blocks(words):
        size = len(words[block[0]]) + 1
        lengths = np.array([len(words[i]) + 1 for i in block])
        data = np.frombuffer(b"".join(b" " + words[i].ljust(size - 1, b"\0") for i in block), np.uint8).reshape(len(block), size)
        codes = np.ascontiguousarray(data.T).astype(_U) + _U(1)
        active = np.searchsorted(-lengths, -np.arange(size + 1), "right")  # rows at least so long
        forward = np.full((size + 1, len(block)), -np.inf)
        forward[0] = 0
        arcs = []
        for start in range(size):
            rows, hashes = np.arange(active[start + 1]), np.zeros(active[start + 1], _U)
            for length in range(1, min(pieces.longest, size - start) + 1):
                inside = np.searchsorted(rows, active[start + length])
                hashes = hashes[:inside] + codes[start + length - 1, rows[:inside]] * power[length - 1]
                mixed = mix(hashes)
                alive = np.flatnonzero(pieces.begun[(mixed >> _U(43)).astype(np.int64)])
                if not len(alive):
                    break
                rows, hashes = rows[alive], hashes[alive]
                hit, piece = pieces.find(mixed[alive])
                if len(hit):
                    at = rows[hit]
                    target = forward[start + length]
                    target[at] = np.logaddexp(target[at], forward[start, at] + natural[piece])
                    if expected is not None:
                        arcs.append((start, length, at, piece))
        total = forward[lengths, np.arange(len(block))]
        out[block] = total / math.log(10)
        if expected is not None:
            backward = np.full((size + 1, len(block)), -np.inf)
            backward[lengths, np.arange(len(block))] = 0
            for start, length, at, piece in reversed(arcs):
                rest = natural[piece] + backward[start + length, at]
                backward[start, at] = np.logaddexp(backward[start, at], rest)
                share = np.exp(forward[start, at] + rest - total[at])
                expected += np.bincount(piece, share, len(expected))
    return out


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): every word of ``docs`` (text, training) with its count in the training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])
            found.clear()
            return out

        for batch in batches:
            for text, training in zip(batch.column(0), batch.column(1)):
                words = (text.as_py() or "").encode().lower().split()
                found.update(words if training.as_py() else dict.fromkeys(words, 0))
                if len(found) > COUNTED_WORDS:
                    yield flush()
        yield flush()

    return docs.select("text", "training").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fitted(pieces: Pieces, counts: DataFrame, iterations: int = ITERATIONS) -> Pieces:
    """Piece probabilities after some rounds of expectation maximisation over all distinct training words.

    Each word weighs the same: the lattice is there for words not yet seen, and
    those resemble the rare words and not the frequent ones.
    """
    for _ in range(iterations):
        shared = counts.sparkSession.sparkContext.broadcast(pieces)

        def uses(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            expected = np.zeros(len(shared.value.strings))
            for batch in batches:
                word_scores(batch.column(0).to_pylist(), shared.value, expected)
            used = np.flatnonzero(expected)
            yield pa.record_batch([pa.array(used, pa.int64()), pa.array(expected[used])], ["piece", "uses"])

        sums = counts.where("n > 0").select("word").mapInArrow(uses, "piece long, uses double")
        expected = np.full(len(pieces.strings), 0.1)
        for row in sums.groupBy("piece").agg(F.sum("uses").alias("uses")).collect():  # one row per vocabulary piece
            expected[row.piece] += row.uses
        pieces = Pieces(pieces.strings, np.log10(expected / expected.sum()))
    return pieces


@dataclass
class Corpus:
    """Token statistics of the training texts; the end of a text counts as a word."""

    tokens: int
    distinct: int
    once: int
    twice: int
    texts: int

    @property
    def discount(self) -> float:
        """Count taken from every seen word in favour of unseen ones (Ney's estimate)."""
        return (self.once + 0.5) / (self.once + 2 * self.twice + 1)

    def base(self, n: Column | int) -> Column | float:
        """log10 probability of a word seen ``n`` times, by counts with 0.1 added."""
        whole = self.tokens + 0.1 * (self.distinct + 1)
        return F.log10((n + 0.1) / whole) if isinstance(n, Column) else math.log10((n + 0.1) / whole)

    def probability(self, n: np.ndarray, lattice: np.ndarray) -> np.ndarray:
        """log10 probability of words seen ``n`` times: as whole words, or spelt out through the lattice."""
        unseen = (self.discount * self.distinct + 1) / (self.tokens + 1)
        return np.logaddexp(
            np.log(np.maximum(n - self.discount, 1e-300) / (self.tokens + 1)), math.log(unseen) + lattice * math.log(10)
        ) / math.log(10)


def text_scores(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """log10 probability of every text under the lattice, beside that of smoothed word counts.

    The lattice of a text has an arc for every word seen in training and arcs for
    the vocabulary pieces of all its words. ``docs`` has doc_id, text and training
    (whether to learn from the row). Words are runs without ASCII white space, with
    A-Z in lower case. One row comes back for each row, repeated or null ids
    included; a null text counts as empty and has only its end.
    """
    docs = docs.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"))
    counts = kept(word_counts(docs), "word-counts")
    texts = docs.where("training").count()
    seen = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), *(F.count_if(c) for c in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2))).first()
    corpus = Corpus(seen[0] + texts, seen[1] + (texts > 0), seen[2], seen[3], texts)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((fitted(pieces, counts), corpus))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, corpus = shared.value
        for batch in batches:
            lattice = word_scores(batch.column(0).to_pylist(), pieces)
            yield batch.append_column("log10p", pa.array(corpus.probability(batch.column(1).to_numpy(), lattice)))

    words = kept(counts.mapInArrow(scored, "word binary, n long, log10p double"), "word-scores")
    frequent = (F.col("n") > 0) & (F.col("n") * FREQUENT_SHARE >= corpus.tokens)
    table = context.broadcast({r.word: (r.n, corpus.base(r.n), r.log10p) for r in words.where(frequent).toLocalIterator()})
    end_score = float(corpus.probability(np.array([texts]), np.array([-3.0]))[0])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, row = table.value, TaskContext.get().partitionId() << 40
        names = ["row", "n_tokens", "n_known", "base_score", "score", "rare"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.map_(pa.binary(), pa.int64())]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = Counter((text.as_py() or "").encode().lower().split())
                known, base, score, rare = int(texts > 0), corpus.base(texts), end_score, []
                for word, n in words.items():
                    if found := frequent.get(word):
                        known += n
                        base += n * found[1]
                        score += n * found[2]
                    else:
                        rare.append((word, n))
                rows.append((row, words.total() + 1, known, base, score, rare))
                row += 1
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [[]] * 6, kinds)]
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", *names])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    sums = "row long, n_tokens long, n_known long, base_score double, score double"
    parts = kept(docs.select("doc_id", "text").mapInArrow(summed, f"doc_id {doc_type}, {sums}, rare map<binary,bigint>"), "text-parts")
    rare = parts.select("row", F.explode("rare").alias("word", "times")).join(words.where(~frequent), "word")
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * corpus.base(F.col("n"))).alias("base"),
        F.sum(F.col("times") * F.col("log10p")).alias("spelt"),
    )
    zero = F.lit(0)
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("known", zero)).alias("n_known"),
        F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("spelt", zero)).alias("score"),
    )


def run_text_scores(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score all documents by a model of nine tenths of them; the rest, chosen by a hash of the id, is held out."""
    pieces = vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = read(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("training"))
    scores = text_scores(docs, pieces)
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
