"""Alignment of two tokenizers: which tokens of one overlap which of the other.

Both token sequences of a text cover the same bytes. One pointer into each moves
along: the tokens it points at are linked, then the one that ends first gives way
to its successor; where both end, the text is cut into groups. All texts of a batch
move in lockstep, as one vector of pointers, from which finished texts drop out.

Every link counts for its pair of ids in the whole collection. The counts tell for
each text how far its links are the usual ones.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.bpe import load_description
from ledgerfold.llm.packing import ByteEncoder
from ledgerfold.llm.tables import kept, read

PART_BYTES = 1024  # a longer text is cut at the next place where tokens of both end, and its parts move side by side
TEXT_BYTES = 1 << 21  # aligned at once
SHARED_PAIRS = 500_000  # at most so many pairs of ids go to every task, the most frequent ones; the others are joined
RATED_LINKS = 1 << 20
_BYTE = re.compile("<0x([0-9A-F]{2})>")
_aligners: dict[tuple[str, bytes], "Aligner"] = {}


@dataclass
class Aligned:
    """Alignment of consecutive texts; bounds have one entry more than texts."""

    bounds_a: np.ndarray
    bounds_b: np.ndarray
    link_bounds: np.ndarray
    group_bounds: np.ndarray
    links: tuple[np.ndarray, np.ndarray]  # places in the ids
    last_a: np.ndarray  # whether each token is the last of its group
    last_b: np.ndarray


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (a, b) between tokens with common bytes, in text order, and which of them end a group.

    ``ends_a`` and ``ends_b`` are where tokens end, ``starts`` the places where parts
    begin; tokens of both must end there and at the end of the last part.
    """
    a, b = np.searchsorted(ends_a, starts, "right"), np.searchsorted(ends_b, starts, "right")
    stop = np.append(a[1:], len(ends_a))
    found = []
    while len(a):
        left, right = ends_a[a], ends_b[b]
        found.append((a, b, left == right))
        a, b = a + (left <= right), b + (right <= left)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    a, b, cut = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))
    place = np.full(len(ends_a) + len(ends_b), -1)
    place[a + b] = np.arange(len(a))  # each step raises the sum of both pointers
    order = place[place >= 0]
    return a[order], b[order], cut[order]


def aligned(ends_a: np.ndarray, ends_b: np.ndarray, text_ends: np.ndarray) -> Aligned:
    """Align texts that lie one after the other; both tokenizers' tokens end at each of ``text_ends``."""
    marked = np.zeros(int(text_ends[-1]) + 1 if len(text_ends) else 1, bool)
    marked[ends_a] = True
    shared = ends_b[marked[ends_b]]
    apart = shared[np.searchsorted(shared, np.arange(PART_BYTES, len(marked) - 1, PART_BYTES))]
    starts = np.unique(np.concatenate([[0], text_ends, apart]))[:-1] if len(ends_a) else np.zeros(0, np.int64)
    a, b, cut = lockstep(ends_a, ends_b, starts)
    bounds = [np.append(0, np.searchsorted(x, text_ends, "right")) for x in (ends_a, ends_b)]
    last_a, last_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    last_a[a[cut]] = last_b[b[cut]] = True
    groups = np.append(0, np.cumsum(last_a))
    return Aligned(*bounds, np.searchsorted(a, bounds[0]), groups[bounds[0]], (a, b), last_a, last_b)


class Aligner:
    """Two tokenizers, and everything about their tokens that alignment needs."""

    def __init__(self, description: str, model: bytes) -> None:
        self.first, self.second = ByteEncoder(description), sentencepiece.SentencePieceProcessor(model_proto=model)
        names = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        pieces = [bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(s)) else s.replace("▁", " ").encode() for s in names]
        self.pieces = pieces
        self.lengths = (np.zeros(max(self.first.ranks.values()) + 1, np.int64), np.array(list(map(len, pieces))))
        for s, i in self.first.ranks.items():
            self.lengths[0][i] = len(s)
        self.pair_type = np.int32 if len(self.lengths[0]) * len(pieces) < 1 << 31 else np.int64
        self.marked = tuple([np.array([f"{i}{mark}" for i in range(len(x))], object) for mark in marks] for x, marks in zip(self.lengths, (",|", ",;")))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a blank and the text by both; none if the second changes the text. The first never does."""
        if text:
            ids = self.second.encode(text, return_type="numpy", num_threads=1)  # adds the blank itself
            if b"".join(map(self.pieces.__getitem__, ids.tolist())) == b" " + text.encode():
                return np.array(self.first.encode_plain(" " + text), np.int64), ids.astype(np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def rows(self, texts: list[str]) -> list[tuple]:
        """For each text: numbers of tokens, groups and links, a digest of the groups, and the pair of ids of every link."""
        both = [self.encode(text) for text in texts]
        ids = [np.concatenate(x) for x in zip(*both)]
        ends = [np.cumsum(length[x]) for length, x in zip(self.lengths, ids)]
        found = aligned(*ends, np.cumsum([int(self.lengths[0][a].sum()) for a, _ in both]))
        pairs = ids[0][found.links[0]] * len(self.pieces) + ids[1][found.links[1]]
        pairs = pairs.astype(self.pair_type)
        words = self._written(ids, found)
        out = []
        bounds = (found.bounds_a, found.bounds_b, found.group_bounds, found.link_bounds)
        for n in range(len(texts)):
            (a, a_end), (b, b_end), (g, g_end), (k, k_end) = ((x[n], x[n + 1]) for x in bounds)
            groups = "".join(words[a + b : a_end + b_end])[:-1]
            out.append((a_end - a, b_end - b, g_end - g, k_end - k, hashlib.sha256(groups.encode()).hexdigest() if groups else "", pairs[k:k_end]))
        return out

    def _written(self, ids: list[np.ndarray], found: Aligned) -> np.ndarray:
        """All ids in decimal with their separators: each group's first ids, then its second ones."""
        ends_a, ends_b = np.flatnonzero(found.last_a) + 1, np.flatnonzero(found.last_b) + 1
        words = np.empty(len(ids[0]) + len(ids[1]), object)
        for x, last, before, (within, final) in (
            (ids[0], found.last_a, np.append(0, ends_b), self.marked[0]),
            (ids[1], found.last_b, ends_a, self.marked[1]),
        ):
            group = np.cumsum(last) - last
            words[np.arange(len(x)) + before[group]] = np.where(last, final[x], within[x])
        return words


def aligner(description: str, model: bytes) -> Aligner:
    """The aligner of two tokenizers, built once in each Python process."""
    if (description, model) not in _aligners:
        _aligners[description, model] = Aligner(description, model)
    return _aligners[description, model]


def alignments(docs: DataFrame, description: str, model: bytes) -> DataFrame:
    """(row, doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs) of every text; ``row`` is unique.

    ``pairs`` numbers the pair of ids of each link. Texts that are null or empty, or
    that a tokenizer does not keep as they are, have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast((description, model))
    pair_type = aligner(description, model).pair_type
    kind = "int" if pair_type is np.int32 else "long"

    columns = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    counts = ("n_a", "n_b", "n_groups", "n_links")
    schema = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, {' long, '.join(counts)} long, groups_sha256 string, pairs array<{kind}>"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*shared.value)
        for batch in batches:
            first, size = 0, 0
            for last, length in enumerate(pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist(), 1):
                size += length
                if size < TEXT_BYTES and last < len(batch):
                    continue
                part = batch.slice(first, last - first)
                *numbers, groups, pairs = zip(*own.rows([t or "" for t in part["text"].to_pylist()]))
                bounds = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                found = [pa.array(np.array(c, np.int64)) for c in numbers] + [pa.array(groups, pa.string()), pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(pairs)))]
                yield pa.record_batch([part["row"], part["doc_id"], *found], ["row", "doc_id", *counts, "groups_sha256", "pairs"])
                first, size = last, 0

    return columns.mapInArrow(align, schema)


def rated_pairs(links: DataFrame, second_ids: int) -> DataFrame:
    """(pair, links, best) of each pair of ids: its links in the collection, and whether no other pair of its second id has more."""
    pairs = kept(links.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("links")), "pairs")
    second = F.pmod("pair", F.lit(second_ids))
    most = pairs.groupBy(second.alias("second")).agg(F.max("links").alias("most"))
    rated = pairs.withColumn("second", second).join(most, "second")
    return kept(rated.select("pair", "links", (F.col("links") == F.col("most")).alias("best")), "rated-pairs")


def frequent_pairs(rated: DataFrame, limit: int) -> tuple[np.ndarray, ...]:
    """Columns of the most frequent pairs, by ascending pair: all from some power of two on, ``limit`` at most."""
    sizes = dict(rated.groupBy(F.length(F.bin("links")).alias("digits")).count().collect())
    least = 64
    while least and sum(n for digits, n in sizes.items() if digits >= least - 1) <= limit:
        least -= 1
    table = rated.where(F.length(F.bin("links")) >= least).toArrow()
    order = np.argsort(table["pair"].to_numpy())
    return tuple(table[name].to_numpy()[order] for name in ("pair", "links", "best"))


def agreement(docs: DataFrame, description: str, model: bytes, shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """How each text of ``docs`` (doc_id, text) is cut by a byte-level and by a sentencepiece tokenizer.

    Returns for every row doc_id, n_a, n_b, n_groups, n_links, n_best (links whose
    pair of ids is the most frequent one of its second id, ties included), count_sum
    (links of the same pair in the collection, over all links) and groups_sha256.
    A row without tokens has zeros and ''. Rows that share a doc_id count each.
    """
    links = kept(alignments(docs, description, model), "alignments")
    rated = rated_pairs(links, sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size())
    shared = docs.sparkSession.sparkContext.broadcast(frequent_pairs(rated, shared_pairs))

    kept_columns = [c for c in links.columns if c != "pairs"]
    schema = ", ".join(f"{c} {links.schema[c].dataType.simpleString()}" for c in kept_columns)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = shared.value
        for batch in batches:
            bounds = batch["pairs"].offsets.to_numpy()
            first = 0
            while first < len(batch):  # a few texts at a time, as a batch may hold millions of links
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + RATED_LINKS, "right")) - 1)
                own, ends = batch["pairs"].values[bounds[first] : bounds[last]].to_numpy(), bounds[first : last + 1] - bounds[first]
                place = np.searchsorted(known, own)
                hit = known[np.minimum(place, len(known) - 1)] == own if len(known) else np.zeros(len(own), bool)
                sums = []
                for values in (best, count):
                    rated = np.zeros(len(own) + 1, np.int64)
                    rated[1:][hit] = values[place[hit]]
                    sums.append(pa.array(np.diff(np.cumsum(rated)[ends])))
                missed = pa.array(np.append(0, np.cumsum(~hit))[ends], pa.int32())
                others = pa.ListArray.from_arrays(missed, pa.array(own[~hit], batch["pairs"].type.value_type))
                part = batch.slice(first, last - first)
                yield pa.record_batch([*(part[c] for c in kept_columns), *sums, others], [*kept_columns, "n_best", "count_sum", "others"])
                first = last

    part = links.mapInArrow(rate, f"{schema}, n_best long, count_sum long, others {links.schema['pairs'].dataType.simpleString()}")
    part = kept(part, "rated-alignments")
    rare = part.select("row", F.explode("others").alias("pair")).join(rated, "pair").groupBy("row")
    rare = rare.agg(F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("links").alias("more_links"))
    whole = part.join(rare, "row", "left")
    return whole.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_links", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def run_tokenizer_agreement(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of a 50,000-token byte-level and a 32,000-piece vocabulary on every document."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return agreement(read(spark, folder, "documents"), load_description(os.path.join(tokenizer_dir, "byte_bpe_50k.json")), model)
