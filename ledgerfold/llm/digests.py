"""Fingerprints of documents from their most improbable byte windows.

Every window of 16 bytes is ranked by how rare its entropy is among all windows of
the collection. A window that ranks best in enough of the neighbourhoods around it
becomes a feature. Features are inserted into a chain of Bloom filters, in text
order; some features end a filter, so chains fall back into step after an edit. Two
fingerprints are compared by the bits that their filters share beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.shingles import mix, slices

WINDOW = 16  # bytes in a window, and windows in a neighbourhood; a multiple of 8
LEAST_NEIGHBOURHOODS = 4  # in which a feature must rank best
LEVELS = 1024  # of entropy, from one repeated byte to all different ones
PLAIN_LEVEL = LEVELS // 3  # windows under it are runs and rules, used only where a text has nothing else
FILTER_BITS, BITS_PER_FEATURE = 2048, 5
ENDING_FEATURES, MOST_FEATURES = 96, 192  # one feature in 96 ends a filter, and so does the 192nd
PART_BYTES = 1 << 22
_U = np.uint64
_NONE = np.iinfo(np.int64).max
_COUNTS = np.arange(WINDOW + 1)
_TERMS = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * (1 << 20)).astype(np.int64)  # of the entropy, in whole numbers
_MORE = np.diff(_TERMS)


def padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with room for one window between them, and where each begins."""
    starts = offsets + WINDOW * np.arange(len(offsets))
    out = np.zeros(starts[-1] + WINDOW, np.uint8)
    out[np.arange(len(data)) + np.repeat(starts[:-1] - offsets[:-1], np.diff(offsets))] = data
    return out, starts


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of the window that starts at each byte, from 0 to ``LEVELS`` - 1.

    A window's entropy follows from the one before: one byte leaves, one comes. Only
    their numbers of equal bytes inside the window matter.
    """
    size = len(data)
    earlier, later = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
    for gap in range(1, WINDOW):
        same = data[gap:] == data[:-gap]
        earlier[gap:] += same
        later[:-gap] += same
    terms = np.empty(size - WINDOW + 1, np.int64)
    terms[0] = _TERMS[np.bincount(data[:WINDOW])].sum()
    terms[1:] = _MORE[earlier[WINDOW:]] - _MORE[later[:-WINDOW]]
    np.cumsum(terms, out=terms)
    return ((_TERMS[-1] - terms) * (LEVELS - 1) // _TERMS[-1]).astype(np.int32)


def level_counts(texts: pa.Array) -> np.ndarray:
    """How many windows of all texts have each level of entropy."""
    counts = np.zeros(LEVELS, np.int64)
    for data, offsets in slices(texts):
        data, starts = padded(data, offsets)
        whole = inside(len(data), starts[:-1], starts[:-1] + np.maximum(np.diff(offsets) - WINDOW + 1, 0))
        levels = entropy_levels(data)
        counts += np.bincount(levels[whole[: len(levels)]], minlength=LEVELS)
    return counts


def inside(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie between a start and its end; the stretches must not meet."""
    steps = np.zeros(size + 1, np.int8)
    long = ends > starts
    steps[starts[long]] = 1
    steps[ends[long]] = -1
    return np.cumsum(steps[:-1], dtype=np.int8) > 0


def rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """Rank of each level, 0 for the rarest; plain levels come last, the plainest at the end."""
    level = np.arange(LEVELS)
    plain = level < PLAIN_LEVEL
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((-level, np.where(plain, 0, counts), plain))] = level
    return ranks


def feature_places(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Where features begin in ``padded`` texts. A text shorter than a window has one, the whole text."""
    levels = entropy_levels(data)
    key = np.full(len(data), LEVELS, np.int64)  # windows that reach beyond their text come last
    whole = inside(len(data), starts, ends - WINDOW + 1)[: len(levels)]
    key[: len(levels)][whole] = ranks[levels[whole]]
    key = (key << 40) + np.arange(len(data))
    key[~inside(len(data), starts, ends)] = _NONE
    step = 1
    while step < WINDOW:  # at each place, the best window of the neighbourhood that ends there
        key[step:] = np.minimum(key[step:], key[:-step])
        step *= 2
    best = key[key != _NONE] & ((1 << 40) - 1)
    first = np.flatnonzero(np.append(True, best[1:] != best[:-1])) if len(best) else np.zeros(0, np.int64)
    return best[first[np.diff(np.append(first, len(best))) >= LEAST_NEIGHBOURHOODS]]


def text_features(texts: pa.Array, ranks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the features of consecutive texts in text order, and where each text's begin."""
    for data, offsets in slices(texts):
        data, starts = padded(data, offsets)
        ends = starts[:-1] + np.diff(offsets)
        if len(offsets) > 2 or len(data) <= PART_BYTES:
            places = feature_places(data, starts[:-1], ends, ranks)
        else:  # one very long text, in parts that overlap by all that a feature depends on
            places = []
            for first in range(0, ends[0], PART_BYTES):
                low, high = max(0, first - WINDOW), min(ends[0], first + PART_BYTES + 2 * WINDOW)
                found = low + feature_places(data[low : high + WINDOW], np.array([0]), np.array([high - low]), ranks)
                places.append(found[(found >= first) & (found < first + PART_BYTES)])
            places = np.concatenate(places)
        words = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[places].view(_U)
        total = np.zeros(len(places), _U)
        for column in words.T:
            total = mix(total ^ column)
        yield total, np.searchsorted(places, starts)


def filter_chains(texts: pa.Array, ranks: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's Bloom filters, one per row, as bytes; none for an empty or null text."""
    for hashes, bounds in text_features(texts, ranks):
        size = len(hashes)
        begins = np.zeros(size + 1, bool)
        begins[1:] = mix(hashes) % _U(ENDING_FEATURES) == 0
        begins[bounds] = True
        run = np.flatnonzero(begins[:-1])
        place = np.arange(size) - np.repeat(run, np.diff(np.append(run, size)))
        opens = place % MOST_FEATURES == 0
        number = np.cumsum(opens) - 1
        bits = np.zeros((int(opens.sum()), FILTER_BITS), bool)
        for i in range(BITS_PER_FEATURE):
            bits[number, (hashes >> _U(11 * i)).astype(np.int64) % FILTER_BITS] = True
        filters = np.packbits(bits, axis=1)
        cuts = np.append(0, np.cumsum(opens))[bounds]
        yield from (filters[a:b] for a, b in zip(cuts[:-1], cuts[1:]))


def shared_bits(a: np.ndarray, b: np.ndarray) -> float:
    """Likeness of two chains of filters, from 0 to 1.

    Two filters share between as many bits as chance lets them and all bits of the
    fuller one. Every filter is matched with the most similar one of the other
    chain, and counts by its bits; the chain that is matched worse decides.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    ones_a, ones_b = (np.bitwise_count(x).sum(1).astype(np.float32) for x in (a, b))
    right = np.unpackbits(b, axis=1).astype(np.float32).T
    best_a, best_b = [], np.zeros(len(b), np.float32)
    for first in range(0, len(a), 512):
        own = ones_a[first : first + 512, None]
        common = np.unpackbits(a[first : first + 512], axis=1).astype(np.float32) @ right
        chance, most = own * ones_b / FILTER_BITS, np.maximum(own, ones_b)
        alike = np.where(common == most, 1, np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1))
        best_a.append(alike.max(1))
        best_b = np.maximum(best_b, alike.max(0))
    return float(min(np.concatenate(best_a) @ ones_a / ones_a.sum(), best_b @ ones_b / ones_b.sum()))


def window_ranks(docs: DataFrame) -> np.ndarray:
    """Ranks of entropy levels by their rarity among all windows of the texts in ``docs``."""

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum((level_counts(batch.column(0)) for batch in batches), np.zeros(LEVELS, np.int64))
        yield pa.record_batch([pa.array(np.arange(LEVELS)), pa.array(counts)], ["level", "windows"])

    counts = np.zeros(LEVELS, np.int64)
    for level, windows in docs.select("text").mapInArrow(levels, "level long, windows long").groupBy("level").sum("windows").collect():
        counts[level] = windows
    return rarity_ranks(counts)


def fingerprint(text: Column, ranks: np.ndarray) -> Column:
    """A whole text's fingerprint: its filters in base64. Equal texts have equal ones; null and empty texts have ''."""

    @F.arrow_udf("string")
    def printed(text: pa.Array) -> pa.Array:
        return pa.array([base64.b64encode(x.tobytes()).decode() for x in filter_chains(text, ranks)], pa.string())

    return printed(text)


def printed_and_compared(columns: Sequence[pa.Array], ranks: np.ndarray) -> tuple[list[pa.Array], list[pa.Array]]:
    """``fingerprint`` of every text of some equally long columns, and the ``likeness`` of each later column to the first.

    A text that stands in several places is fingerprinted once. All fingerprints are in
    memory at the same time, so callers pass a few rows after the other.
    """
    texts = pa.concat_arrays([c.cast(pa.large_string()).fill_null("") for c in columns]).dictionary_encode()
    chains = list(filter_chains(texts.dictionary, ranks))
    prints = pa.array([base64.b64encode(x.tobytes()).decode() for x in chains], pa.string())
    own, *others = places = texts.indices.to_numpy().reshape(len(columns), -1)
    alike = [pa.array([shared_bits(chains[a], chains[b]) for a, b in zip(own, other)], pa.float64()) for other in others]
    return [prints.take(pa.array(p)) for p in places], alike


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; two of empty texts are equal, and a null counts as one of them."""

    @F.arrow_udf("double")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        chains = [[np.frombuffer(base64.b64decode(x.as_py() or ""), np.uint8).reshape(-1, FILTER_BITS // 8) for x in side] for side in (left, right)]
        return pa.array([shared_bits(a, b) for a, b in zip(*chains)], pa.float64())

    return alike(left, right)
