"""Byte-pair encoding and decoding with an existing word-end vocabulary.

Merges are taken from a priority queue ordered by rank, over a doubly linked
list of symbols; entries whose symbols have meanwhile merged are skipped. Long
words therefore cost n log n. Decoding joins the vocabulary strings.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.tables import read

CACHED_CHUNKS = 400_000
_codecs: dict[str, "WordCodec"] = {}


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def merged(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """``symbols`` after every possible merge, lowest rank first and leftmost among equals."""
    n, found = len(symbols), merges.get
    following, preceding = list(range(1, n + 1)), list(range(-1, n - 1))
    queue = [(m[0], i, *pair, m[1]) for i, pair in enumerate(zip(symbols, symbols[1:])) if (m := found(pair))]
    heapq.heapify(queue)
    while queue:
        _, i, left, right, joined = heapq.heappop(queue)
        j = following[i]
        if symbols[i] != left or j == n or symbols[j] != right:
            continue  # stale: one side has merged since
        symbols[i], symbols[j] = joined, -1
        k, h = following[j], preceding[i]
        following[i] = k
        if k < n:
            preceding[k] = i
            if m := found((joined, symbols[k])):
                heapq.heappush(queue, (m[0], i, joined, symbols[k], m[1]))
        if h >= 0 and (m := found((symbols[h], joined))):
            heapq.heappush(queue, (m[0], h, symbols[h], joined, m[1]))
    return [s for s in symbols if s >= 0]


class WordCodec:
    """Encoder and decoder of one tokenizer description (JSON text).

    The description's text rules are: NFC, lower case, words by its split
    pattern, bytes as letters, and a suffix on each word's last letter. Its added
    tokens are found in the raw text first.
    """

    def __init__(self, description: str) -> None:
        parts = json.loads(description)
        model = parts["model"]
        vocabulary: dict[str, int] = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        letters = byte_letters()
        self.inner = [vocabulary[x] for x in letters]
        self.last = [vocabulary[x + suffix] for x in letters]
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        names = {i: s for s, i in [*vocabulary.items(), *self.added.items()]}
        self.strings = np.array([names.get(i, "") for i in range(max(names) + 1)], object)
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        split = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.chunks: dict[str, bytes] = {}
        self.known: dict[str, list[int]] = {}

    def _word(self, word: str) -> list[int]:
        ids = self.known.get(word)
        if ids is None:
            data = word.encode()
            ids = merged([self.inner[b] for b in data[:-1]] + [self.last[data[-1]]], self.merges)
            if len(self.known) >= CACHED_CHUNKS:
                self.known.clear()
            self.known[word] = ids
        return ids

    def _plain(self, text: str) -> list[int]:
        if text.isascii():
            lower = text.lower()
        else:
            lower = "".join(map(str.lower, unicodedata.normalize("NFC", text)))  # each letter for itself
        return [i for word in self.words.findall(lower) for i in self._word(word)]

    def _chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for part in self.special.split(chunk) if self.special and "<" in chunk else [chunk]:
            ids += [self.added[part]] if part in self.added else self._plain(part)
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers. Blanks never lie inside a token, so chunks between them are kept."""
        chunks, out = self.chunks, []
        for chunk in text.split(" "):
            ids = chunks.get(chunk)
            if ids is None:
                ids = self._chunk(chunk)
                if len(chunk) <= 40:
                    if len(chunks) >= CACHED_CHUNKS:
                        chunks.clear()
                    chunks[chunk] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.strings[ids])


def codec(description: str) -> WordCodec:
    """The codec of a description, built once in each Python process."""
    if description not in _codecs:
        _codecs[description] = WordCodec(description)
    return _codecs[description]


def id_lists(encoded: list[bytes]) -> pa.Array:
    """32-bit ids of each text as an Arrow list column."""
    bounds = np.cumsum([0, *(len(x) // 4 for x in encoded)])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def load_description(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, description: str) -> DataFrame:
    """(doc_id, ids) of every row; a null or empty text has an empty list."""
    shared = docs.sparkSession.sparkContext.broadcast(description)

    @F.arrow_udf("array<int>")
    def ids(text: pa.Array) -> pa.Array:
        own = codec(shared.value)
        return id_lists([own.encode(t.as_py() or "") for t in text])

    return docs.select("doc_id", ids("text").alias("ids"))


def decode_ids(encoded: DataFrame, description: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded text in column ``decoded``."""
    shared = encoded.sparkSession.sparkContext.broadcast(description)

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        own, values, bounds = codec(shared.value), ids.values.to_numpy(), ids.offsets.to_numpy()
        return pa.array([own.decode(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.string())

    return encoded.select("doc_id", "ids", decoded("ids").alias("decoded"))


def run_encoding_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document, to compare runs and tokenizers."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    description = load_description(path)
    out = decode_ids(encode_texts(read(spark, folder, "documents"), description), description)
    return out.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
