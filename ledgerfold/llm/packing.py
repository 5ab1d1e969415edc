"""Packing tokenized documents into training sequences of even attention cost.

Attention inside a document costs a linear and a quadratic part, so sequences
of equal length may take very different times. Documents are dealt in
descending order to the sequence of lowest cost that has room; what fits
nowhere whole is cut to fill the gaps. A batch ends with one part-filled
sequence, which is laid out in lengths that are powers of two and need no
padding.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgerfold.llm.bpe import byte_letters, load_description
from ledgerfold.llm.tables import read

SEQUENCE_TOKENS = 2048
BATCH_TOKENS = 4_000_000
CACHED_UNITS = 500_000
LONG_UNIT = 10_000  # from which blanks are encoded apart
LINEAR_COST, QUADRATIC_COST = 1.0, 1.0 / 1024  # equal at 1,024 tokens
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

#: GPT-2's split pattern, and what the pattern counts as white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACES = "\t-\r \x85\xa0  -     　"
_ASCII_UNITS = re.compile(r"[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")
_UNITS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
_BLANKS = re.compile(f"[{SPACES}]*")
_LONG_BLANKS = re.compile(f"[{SPACES}]{{{LONG_UNIT},}}")
_encoders: dict[str, "ByteEncoder"] = {}


class ByteEncoder:
    """Ids of a byte-level vocabulary whose ids follow its merge ranks.

    No token runs on from text into the white space after it, so a text is
    encoded in units of white space with the text that follows, and frequent
    units are remembered.
    """

    def __init__(self, description: str) -> None:
        parts = json.loads(description)
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        ranks = {bytes(byte_of[x] for x in s): i for s, i in parts["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ranks = {s: i for s, i in ranks.items() if i not in special.values()}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.ranks = ranks
        self.units: dict[str, bytes] = {}

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        """Encodes a whole text as one piece; built only for texts with long runs of blanks."""
        return tiktoken.Encoding("unsplit", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={})

    def _unit(self, unit: str) -> list[int]:
        blanks = _BLANKS.match(unit).end() if len(unit) >= LONG_UNIT else 0
        if blanks < LONG_UNIT:
            return self.encoding.encode(unit, allowed_special="all")
        # The split pattern would keep every blank on its stack. It makes one piece of all blanks but the last before a text.
        first = blanks if blanks == len(unit) else blanks - 1
        return self.unsplit.encode_ordinary(unit[:first]) + self.encoding.encode(unit[first:], allowed_special="all")

    def encode_plain(self, text: str) -> list[int]:
        """The text's ids, with the strings of special tokens taken as plain text."""
        ids, start = [], 0
        for blanks in _LONG_BLANKS.finditer(text) if len(text) >= LONG_UNIT else ():
            last = blanks.end() - (blanks.end() < len(text))  # as in _unit
            ids += self.encoding.encode_ordinary(text[start : blanks.start()]) + self.unsplit.encode_ordinary(text[blanks.start() : last])
            start = last
        return ids + self.encoding.encode_ordinary(text[start:])

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        units, out = self.units, []
        for unit in (_ASCII_UNITS if text.isascii() else _UNITS).findall(text):
            ids = units.get(unit)
            if ids is None:
                ids = np.array(self._unit(unit), "<u4").tobytes()
                if len(unit) <= 40:
                    if len(units) >= CACHED_UNITS:
                        units.clear()
                    units[unit] = ids
            out.append(ids)
        return b"".join(out)


def encoder(description: str) -> ByteEncoder:
    """The encoder of a description, built once in each Python process."""
    if description not in _encoders:
        _encoders[description] = ByteEncoder(description)
    return _encoders[description]


def cost(tokens: int) -> float:
    return LINEAR_COST * tokens + QUADRATIC_COST * tokens * tokens


def pack(lengths: list[int], size: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of at most ``size`` tokens as lists of (document, start, length), covering every token once.

    All sequences are full but for those of the last remainder, whose lengths are
    powers of two.
    """
    sequences: list[list[tuple[int, int, int]]] = []
    rests: list[tuple[int, int, int]] = []
    for doc, tokens in enumerate(lengths):
        whole = tokens // size * size
        sequences += [[(doc, start, size)] for start in range(0, whole, size)]
        if tokens > whole:
            rests.append((doc, whole, tokens - whole))
    rests.sort(key=lambda r: (-r[2], r[0]))
    count, over = divmod(sum(r[2] for r in rests), size)
    open_: list[list[tuple[int, int, int]]] = [[] for _ in range(count)]
    room = [size] * count
    queue = [(0.0, i) for i in range(count)]
    waiting: list[tuple[int, float, int]] = []  # sequences too full for the documents so far, most room first
    left = []
    for doc, start, tokens in rests:  # ever shorter, so those that wait find room again
        while waiting and -waiting[0][0] >= tokens:
            heapq.heappush(queue, heapq.heappop(waiting)[1:])
        while queue and room[queue[0][1]] < tokens:
            spent, i = heapq.heappop(queue)
            heapq.heappush(waiting, (-room[i], spent, i))
        if queue:
            spent, i = heapq.heappop(queue)
            open_[i].append((doc, start, tokens))
            room[i] -= tokens
            if room[i]:
                heapq.heappush(queue, (spent + cost(tokens), i))
        else:
            left.append((doc, start, tokens))
    gaps = [(open_[i], room[i]) for i in range(count) if room[i]]
    while over:  # the last remainder, in falling powers of two
        part = 1 << over.bit_length() - 1
        open_.append([])
        gaps.append((open_[-1], part))
        over -= part
    gaps.reverse()
    for doc, start, tokens in left:
        while tokens:
            sequence, free = gaps.pop()
            taken = min(free, tokens)
            sequence.append((doc, start, taken))
            start, tokens = start + taken, tokens - taken
            if free > taken:
                gaps.append((sequence, free - taken))
    return sequences + open_


def packed_documents(docs: DataFrame, description: str, end_id: int = 1, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where every token of every document goes: one row per piece of a document.

    Each task packs the documents it reads, in batches of about four million
    tokens, so nothing is shuffled and memory is bounded. A null or empty text has
    only ``end_id``; repeated rows are packed as often as they occur. ``offset``
    runs without gaps in each sequence, ``ids_crc32`` is over the piece's ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(description)
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sequence_id = encoder(shared.value), TaskContext.get().partitionId() << 40

        def flush(ids: list[int], tokens: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
            rows = []
            sequences = pack([len(t) // 4 for t in tokens], size)
            for n, sequence in enumerate(sequences, first):
                offset = 0
                for doc, start, length in sequence:
                    crc = zlib.crc32(memoryview(tokens[doc])[4 * start : 4 * (start + length)])
                    rows.append((ids[doc], start, length, crc, len(tokens[doc]) // 4, n, offset))
                    offset += length
            names = [part.split()[0] for part in PIECES.split(", ")]
            columns = zip(*rows) if rows else [[]] * len(names)
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names), first + len(sequences)

        ids: list[int] = []
        tokens: list[bytes] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                tokens.append(own.encode(text.as_py() or "") + end)
                held += len(tokens[-1]) // 4
                if held >= BATCH_TOKENS:
                    out, sequence_id = flush(ids, tokens, sequence_id)
                    yield out
                    ids, tokens, held = [], [], 0
        if ids:
            yield flush(ids, tokens, sequence_id)[0]

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pieces, PIECES)


def run_packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_documents(read(spark, folder, "documents"), load_description(path))
