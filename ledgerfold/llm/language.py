"""Language identification by averaged embeddings of hashed subwords.

A text is the average of the embeddings of its two- to four-byte letter
sequences; a linear softmax on top names the language. Both layers are trained
together by stochastic gradient descent. As averaging and the softmax's input
are linear, prediction needs one small table: each subword's vote per language.
Confidence is calibrated on rows kept from training, and texts whose calibrated
confidence is too low are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.shingles import slices
from ledgerfold.llm.tables import read

BUCKETS, DIMENSIONS = 4096, 16
ROWS_PER_LANGUAGE = 1500  # labelled rows that training uses, on average
LEAST_CONFIDENCE = 0.5
UNKNOWN = "und"


def _letter_codes() -> np.ndarray:
    codes = np.zeros(256, np.uint32)
    for b in [*range(97, 123), *range(128, 256)]:
        codes[b] = b
    codes[65:91] = codes[97:123]
    return codes


_LETTERS = _letter_codes()


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, buckets) of the two-, three- and four-byte sequences that hold no more than one non-letter in a row."""
    codes = _LETTERS[data]
    hashes = codes.copy()
    for size in (2, 3, 4):
        hashes = hashes[:-1] * np.uint32(0x01000193) ^ codes[size - 1 :]
        if not len(hashes):
            return
        inside = codes[: len(hashes)] + codes[1 : len(hashes) + 1] > 0
        crossing = offsets[1:-1]  # a sequence must not begin in one text and end in the next
        for back in range(1, size):
            inside[crossing[(crossing >= back) & (crossing - back < len(inside))] - back] = False
        at = np.flatnonzero(inside)
        mixed = hashes[at] * np.uint32(0x9E3779B1)
        yield at, (mixed >> np.uint32(20)).astype(np.int64)


def averages(texts: pa.Array) -> Iterator[np.ndarray]:
    """Share of each bucket among the subwords of each text; all zero for a text without any."""
    for data, offsets in slices(texts):
        counts = np.zeros((len(offsets) - 1, BUCKETS), np.float32)
        for at, bucket in subwords(data, offsets):
            text = np.searchsorted(offsets, at, "right") - 1
            counts += np.bincount(text * BUCKETS + bucket, minlength=counts.size).reshape(counts.shape)
        yield from counts / np.maximum(counts.sum(1, keepdims=True), 1)


@dataclass
class LanguageModel:
    languages: list[str]
    votes: np.ndarray  # buckets x languages
    bias: np.ndarray
    sharpness: float = 1.0

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each text, and its calibrated probability."""
        logits = []
        for data, offsets in slices(texts):
            sums, number = np.zeros((len(offsets) - 1, len(self.languages))), np.zeros(len(offsets) - 1)
            for at, bucket in subwords(data, offsets):
                bounds = np.searchsorted(at, offsets)
                number += np.diff(bounds)
                for k in range(len(self.languages)):
                    running = np.concatenate([[0.0], np.cumsum(self.votes[bucket, k])])
                    sums[:, k] += running[bounds[1:]] - running[bounds[:-1]]
            logits.append(sums / np.maximum(number, 1)[:, None] + self.bias)
        chances = softmax(np.concatenate(logits) * self.sharpness) if logits else np.zeros((0, len(self.languages)))
        return chances.argmax(1), chances.max(1)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def trained(shares: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 30, rate: float = 20.0, seed: int = 7) -> LanguageModel:
    """Fit both layers by stochastic gradient descent on nine tenths of the rows, and the sharpness on the others."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(labels))
    kept_back, order = order[: len(order) // 10], order[len(order) // 10 :]
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    weights[:] = random.normal(0, 0.1, weights.shape)
    bias = np.zeros(len(languages), np.float32)
    wanted = np.eye(len(languages), dtype=np.float32)[labels]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = random.permutation(order)
        for first in range(0, len(order), 64):
            rows = order[first : first + 64]
            x = shares[rows]
            hidden = x @ embedding
            error = (softmax(hidden @ weights + bias) - wanted[rows]) / len(rows)
            change = error @ weights.T
            weights -= 0.05 * step * hidden.T @ error
            bias -= 0.005 * step * error.sum(0)
            embedding -= step * x.T @ change
    model = LanguageModel(languages, embedding @ weights, bias)
    if len(kept_back):
        logits = shares[kept_back] @ model.votes + bias
        right = np.arange(len(kept_back)), labels[kept_back]
        losses = {s: -np.log(softmax(logits * s)[right] + 1e-9).mean() for s in (0.25, 0.5, 1.0, 2.0, 4.0)}
        model.sharpness = min(losses, key=losses.get)
    return model


def fit(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from the rows of ``docs`` (doc_id, text, lang) that have text and lang; None without any.

    A hash of the id picks about ``rows_per_language`` rows of each language. Only
    their bucket shares come to the driver, whatever the texts' lengths. The bias
    makes up for languages of which a smaller part was picked, so that confidence is
    the chance among all rows.
    """
    known = docs.where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return None
    languages = sorted(sizes)
    picked = [min(1.0, rows_per_language / sizes[lang]) for lang in languages]
    share = F.create_map(*(F.lit(x) for pair in zip(languages, picked) for x in pair))
    place = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "lang"), F.lit(1 << 20)) / (1 << 20)

    @F.arrow_udf("binary")
    def bag(text: pa.Array) -> pa.Array:
        return pa.array([x.astype(np.float16).tobytes() for x in averages(text)], pa.binary())

    rows = known.where(place < share[F.col("lang")]).select("lang", bag(F.lower("text")).alias("bag")).toArrow()
    if not len(rows):
        return None
    shares = np.stack([np.frombuffer(x, np.float16) for x in rows["bag"].to_pylist()]).astype(np.float32)
    number = {lang: i for i, lang in enumerate(languages)}
    model = trained(shares, np.array([number[x] for x in rows["lang"].to_pylist()]), languages)
    model.bias = model.bias - np.log(picked) / model.sharpness
    return model


def language_of(text: Column, model: LanguageModel | None, spark: SparkSession) -> Column:
    """Struct (lang, score) of the whole text: ``und`` and 0 if it is null or has no letter, or nothing was learned."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predicted(text: pa.Array) -> pa.Array:
        own = shared.value
        if own is None:
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(text)), pa.array([0.0] * len(text))], ["lang", "score"])
        best, score = own.predict(text)
        return pa.StructArray.from_arrays([pa.array([own.languages[i] for i in best], pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicted(F.lower(text))).otherwise(nothing)


def known_language(docs: DataFrame, model: LanguageModel | None, least: float = LEAST_CONFIDENCE) -> DataFrame:
    """The rows of ``docs`` whose language is recognised with at least ``least`` confidence, unchanged."""
    found = language_of(docs["text"], model, docs.sparkSession)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= least)) if model else docs


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language and confidence of every document, learned from three quarters of them; the others are held out."""
    docs = read(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    model = fit(docs.where(fold != 2).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", language_of(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
