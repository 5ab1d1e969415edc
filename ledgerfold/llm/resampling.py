"""Importance resampling: draw the documents that look most like a target collection.

Texts are split into words by a pattern; windows of consecutive words are hashed
into a fixed number of buckets. Each bucket's gain says how much more frequent it
is in the target than in the documents. A document's weight is its mean gain, and
adding Gumbel noise to weights draws documents without replacement in proportion
to their exponentials.
"""

from __future__ import annotations

import math
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from ledgerfold.llm.tables import kept, read

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII digits and lower-case letters, and everything outside ASCII
BUCKETS = 10_000
_GAPS = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def feature_buckets(text: str, words: pre_tokenizers.Split, longest: int, buckets: int) -> tuple[int, list[int]]:
    """The number of words, and the bucket of every run of 1 to ``longest`` words, its words joined by one space.

    A run is a window of the text, from its first word's start to its last word's end.
    """
    text = text.encode().lower().decode()  # bytes know no letters outside ASCII
    spans = words.pre_tokenize_str(text)
    found = [crc32(word.encode()) % buckets for word, _ in spans]
    for size in range(2, longest + 1):
        windows = (text[first[0] : last[1]] for (_, first), (_, last) in zip(spans, spans[size - 1 :]))
        found += [crc32(_GAPS.sub(" ", window).encode()) % buckets for window in windows]
    return len(spans), found


def hashed_features(text: Column, longest: int, buckets: int) -> Column:
    """A text's number of words, and its features' bucket numbers; null texts have none."""

    @F.arrow_udf("words long, features array<int>")
    def found(text: pa.Array) -> pa.Array:
        split = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)
        counts, lists = [], [np.zeros(0, np.int32)]
        for t in text:
            count, features = feature_buckets(t.as_py() or "", split, longest, buckets)
            counts.append(count)
            lists.append(np.array(features, np.int32))
        bounds = np.cumsum([len(x) for x in lists])
        features = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(lists)))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), features], ["words", "features"])

    return found(text)


def histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in column ``features`` of all rows."""
    counts = np.zeros(buckets, np.int64)
    for bucket, count in features.select(F.explode("features").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = count
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of target over source frequency, one added to every count, rounded down."""
    size, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    pairs = zip(source.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + size) / ((s + 1) * (all_target + size)))) for s, t in pairs], np.int64)


def drawn(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` (doc_id, score, entitled, ...) with ``rank`` of the ``percent`` highest scores among entitled rows.

    Rows are ordered inside each score, and scores by a table of their counts, so
    no task sorts all rows.
    """
    wanted = percent * scored.where("entitled").count() // 100
    before = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    scores = scored.where("entitled").groupBy("score").count()
    scores = scores.select("score", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")).where(F.col("before") < wanted)
    inside = Window.partitionBy("score", "entitled").orderBy("doc_id")
    place = F.when(F.col("entitled"), F.col("before") + F.row_number().over(inside))
    return scored.join(scores, "score", "left").withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))


def resampled(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, longest: int = 1, buckets: int = BUCKETS
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, those like ``target`` likelier.

    Both tables have ``text``, the documents ``doc_id`` too; further columns are
    ignored. Returns (doc_id, n_features, weight, score, rank) for every row of
    ``docs``. rank is 1 for the highest score and null for rows not drawn; ties go
    to the smaller doc_id. Rows that share a doc_id are drawn as often as they
    occur. Null and empty texts have no features and weight 0; a null doc_id counts
    as an empty one for the noise. Without a target, rare words weigh most.
    """
    def hashed(table: DataFrame) -> DataFrame:
        return table.withColumn("found", hashed_features(table["text"], longest, buckets))

    stored = kept(hashed(docs.select("doc_id", "text")).select("doc_id", "found.*"), "features")
    gains = bucket_gains(histogram(stored, buckets), histogram(hashed(target.select("text")).select("found.*"), buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.arrow_udf("long")
    def mean_gain(features: pa.Array) -> pa.Array:
        sums, bounds = np.concatenate([[0], np.cumsum(shared.value[features.values.to_numpy()])]), features.offsets.to_numpy()
        return pa.array(np.diff(sums[bounds]) // np.maximum(np.diff(bounds), 1), pa.int64())

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = stored.select(
        "doc_id", F.size("features").cast("long").alias("n_features"), mean_gain("features").alias("weight"), (F.col("words") >= least_words).alias("entitled")
    )
    scored = kept(scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scores")
    return drawn(scored, percent).select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long"))


def run_benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of twenty words or more, drawn towards the wording of the benchmark."""
    return resampled(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
