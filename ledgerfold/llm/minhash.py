"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity.

Two permutations give the whole signature. The first deals shingles to places
on a circle; the second ranks the places, and coordinate k reads it shifted by k.
A shingle's ranks for all coordinates therefore lie side by side in one table.

Documents whose signatures agree in a band are candidates. Groups of copies may
be large, so candidates are not paired with each other: each band's bucket picks
a random centre, and its members are compared with that. Members that remain
apart from their bucket are then compared with the rest of it, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.llm.components import components
from ledgerfold.llm.shingles import mix, shingle_sets
from ledgerfold.llm.tables import free_name, kept, numbered, read

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
BANDS, ROWS = 40, 6  # finds a pair of similarity 0.8 with a chance of 0.999995
CIRCLE = 1 << 20
BLOCK_ROWS = 1024
SLACK = 0.12  # by which a signature may understate the similarity: over four standard errors
_U = np.uint64
_ranks: list[np.ndarray] = []


def ranks() -> np.ndarray:
    """Row p holds the ranks of place p for every coordinate."""
    if not _ranks:
        order = np.argsort(mix(np.arange(CIRCLE, dtype=_U) + _U(1 << 40))).astype(np.uint32)
        size = BANDS * ROWS
        _ranks.append(np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[: size - 1]]), size))
    return _ranks[0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash signature of a non-empty set of hashed shingles."""
    places, table = (mix(shingles) >> _U(44)).astype(np.int64), ranks()
    return np.min([table[places[i : i + 2048]].min(0) for i in range(0, len(places), 2048)], 0)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether intersection over union of two sorted sets reaches ``percent``."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(a) + len(b) - common) and common > 0


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """Adds to (row, doc_id, text) the shingle count, a digest of the set, its band hashes and a byte of each coordinate."""
    kinds = "n_shingles long, digest binary, bands array<bigint>, sketch binary"
    step = np.cumprod(np.full(ROWS, 0x9E3779B97F4A7C15, _U))

    @F.arrow_udf(kinds)
    def fingerprint(text: pa.Array) -> pa.Array:
        sizes, digests, bands, sketches = [], [], [], []
        for shingles in shingle_sets(text, size):
            sizes.append(len(shingles))
            if not len(shingles):
                digests.append(None), bands.append([]), sketches.append(None)
                continue
            own = signature(shingles)
            digests.append(np.array([shingles.sum(), mix(shingles ^ _U(1 << 63)).sum()]).tobytes())
            bands.append(mix((own.reshape(BANDS, ROWS).astype(_U) + _U(1)) @ step + np.arange(BANDS, dtype=_U)).view(np.int64))
            sketches.append(own.astype(np.uint8).tobytes())
        columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "bands", "sketch"])

    return docs.select("row", "doc_id", fingerprint("text").alias("f")).select("row", "doc_id", "f.*")


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of rows whose texts are as similar as ``percent`` asks."""

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([similar(a, b, percent) for a, b in zip(shingle_sets(left, size), shingle_sets(right, size))], pa.bool_())

    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.where(linked("text_a", "text_b")).select("a", "b")


def links_left(members: DataFrame, prints: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between components that share a bucket.

    ``members`` has bucket, row and component, without the buckets' centres, as all
    have been compared with those; ``prints`` has row and sketch, ``texts`` row and
    text. Only buckets with several components are looked at. One is compared in
    blocks of about a thousand rows against each other, so no task holds a large
    one. Inside a block, sketches rule out most pairs; a component that has been
    linked is not compared again.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("rows"), F.min("component").alias("low"), F.max("component").alias("high"))
    sizes = sizes.where("low != high").select("bucket", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = kept(members.join(sizes, "bucket"), "split-buckets").join(prints, "row").join(texts, "row")
    own = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    least = (percent / 100 - SLACK) * BANDS * ROWS

    def compare(block: pa.Table) -> pa.Table:
        rows, component = block["row"].to_numpy(), block["component"].to_numpy()
        names, component = np.unique(component, return_inverse=True)
        found: list[tuple[int, int]] = []
        if len(names) > 1:
            sketches = np.frombuffer(b"".join(block["sketch"].to_pylist()), np.uint8).reshape(len(rows), -1)
            sets = list(shingle_sets(block["text"].combine_chunks(), size))
            main = np.bincount(component).argmax()
            for i in np.flatnonzero(component != main):
                alike = (sketches == sketches[i]).sum(1)
                alike[component == component[i]] = 0
                for j in np.argsort(-alike, kind="stable")[: int((alike >= least).sum())]:
                    if component[j] != component[i] and similar(sets[i], sets[j], percent):
                        found.append((int(rows[i]), int(rows[j])))
                        component[component == component[i]] = component[j]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    columns = dealt.select("bucket", "low", "high", "row", "component", "sketch", "text")
    return columns.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """The component of near-duplicates that each row of ``docs`` (row, doc_id, text) belongs to.

    Two rows are linked if their sets of ``size``-word shingles have an intersection
    of at least ``percent`` of the union. Returns row, doc_id, n_shingles,
    component_id (smallest doc_id reachable over links) and first_row (likewise,
    over ``row``, which must be unique and the same in every scan). Null and blank texts have no shingles and
    are linked with nothing. Rows that share a doc_id are linked by text only.
    """
    prints = kept(fingerprints(docs, size), "fingerprints")
    sets = prints.where("digest is not null").groupBy("digest").agg(
        F.min("row").alias("row"), F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")
    )
    sets = kept(sets, "distinct-sets")
    in_bucket = Window.partitionBy("bucket")
    buckets = sets.select("row", F.explode("bands").alias("bucket"))
    centre = F.min(F.struct(F.xxhash64("bucket", "row").alias("h"), "row")).over(in_bucket)["row"]
    members = kept(buckets.select("bucket", "row", centre.alias("centre"), F.count("*").over(in_bucket).alias("rows")).where("rows > 1").drop("rows"), "buckets")
    texts = kept(docs.select("row", "text").join(members.select("row").distinct(), "row"), "candidate-texts")
    pairs = members.where("row != centre").select(F.col("row").alias("a"), F.col("centre").alias("b")).distinct()
    links = kept(confirmed(pairs, texts, size, percent), "links")
    found = kept(components(links), "components").withColumnRenamed("node", "row")
    apart = members.where("row != centre").select("bucket", "row").join(found, "row", "left").withColumn("component", F.coalesce("component", "row"))
    more = kept(links_left(apart, sets.select("row", "sketch"), texts, size, percent), "more-links")
    if not more.isEmpty():
        joined = found.where("row != component").select(F.col("row").alias("a"), F.col("component").alias("b"))
        found = kept(components(joined.union(more)), "components").withColumnRenamed("node", "row")
    named = sets.select("digest", "row", "doc_id", "copies").join(found, "row", "left").withColumn("component", F.coalesce("component", "row"))
    groups = named.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min("row").alias("first_row"), F.sum("copies").alias("copies"))
    groups = kept(groups.where("copies > 1").drop("copies"), "groups")
    labels = kept(named.select("digest", "component").join(groups, "component").drop("component"), "labels")
    return prints.select("row", "doc_id", "n_shingles", "digest").join(labels, "digest", "left").select(
        "row", "doc_id", "n_shingles",
        F.when(F.col("first_row").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("first_row", "row").alias("first_row"),
    )


def one_of_each(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """``docs`` with only the first row of each group of near-duplicates, repeated rows included; columns stay as they are."""
    key = free_name(docs, "row")
    keyed = numbered(docs, key)
    labels = near_duplicates(keyed.select(F.col(key).alias("row"), F.lit(None).cast("long").alias("doc_id"), "text"), size, percent)
    copies = labels.where("row != first_row").select(F.col("row").alias(key))
    return keyed.join(copies, key, "left_anti").drop(key)


def run_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on pairs of words; the smallest doc_id of each group is kept."""
    docs = numbered(read(spark, folder, "documents").select("doc_id", "text"), "row")
    groups = near_duplicates(docs, size=2)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
