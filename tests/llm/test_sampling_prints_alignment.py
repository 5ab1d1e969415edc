"""Resampling, fingerprints and tokenizer alignment on small rows, against the plain rule. All texts are made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerfold.llm import alignment, digests, packing, resampling
from ledgerfold.llm.bpe import byte_letters, load_description

ODD = [None, "", " ", "  \n ", "one", "One\tONE one", "<|endoftext|> it's  " + "x" * 5000, "Straße Σας　ÉTÉ é \x00!", "a  b\n\n c", "with ▁ inside", "12-34_ab"]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    """Further columns clash with names that operators use inside."""
    rows = [(i, t, "x", 1.5, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, features string, score double, row int")


def prose(seed, count, words=60):
    pick = random.Random(seed)
    return [" ".join(f"{pick.choice('bcdfg')}{pick.choice('aeiou')}{pick.randint(0, 400)}" for _ in range(pick.randint(1, words))) for _ in range(count)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_follows_the_rule(spark, longest):
    texts, target = [*prose(1, 300), *ODD], [*prose(2, 20), None, "One two"]

    def features(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        runs = [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run) % 500 for run in runs]

    own = [features(t) for t in texts]
    source, wanted = (collections.Counter(b for _, f in side for b in f) for side in (own, map(features, target)))
    whole, all_wanted = sum(source.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (whole + 500) / ((source[b] + 1) * (all_wanted + 500)))) for b in range(500)]
    rows = []
    for i, (_, f) in enumerate(own):
        noise = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None])
    entitled = sorted((r for r, (words, _) in zip(rows, own) if words >= 5), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(entitled[: 20 * len(entitled) // 100], 1):
        row[4] = rank
    got = resampling.resampled(documents(spark, texts), documents(spark, target), 20, 5, 7, longest, 500).orderBy("doc_id").collect()
    assert [list(r) for r in got] == rows


def test_resampling_without_rows(spark):
    docs = documents(spark, ["a b c", None])
    assert resampling.resampled(docs.where("false"), docs).count() == 0
    assert [r.rank for r in resampling.resampled(docs, docs.where("false"), 100, 1).orderBy("doc_id").collect()] == [1, None]


def test_entropy_of_every_window():
    data = np.frombuffer(("aaaaaaaaaaaaaaaaaaaaaaaab" + prose(3, 1)[0]).encode(), np.uint8)
    for i, level in enumerate(digests.entropy_levels(data)):
        shares = np.unique(data[i : i + digests.WINDOW], return_counts=True)[1] / digests.WINDOW
        assert level == pytest.approx(-(shares * np.log2(shares)).sum() / math.log2(digests.WINDOW) * (digests.LEVELS - 1), abs=1)


def test_fingerprints_tell_copies_edits_and_others_apart(spark):
    texts = prose(4, 60, 400)
    edited = [t[: len(t) // 2] + o[: len(t) // 2] for t, o in zip(texts, texts[1:] + texts[:1])]
    rows = [(i, t, t, e, o) for i, (t, e, o) in enumerate(zip([*texts, *ODD], [*edited, *ODD], [*texts[1:], texts[0], *ODD]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy string, edited string, other string")
    ranks = digests.window_ranks(docs)
    prints = docs.select("doc_id", F.length("text").alias("size"), *(digests.fingerprint(F.col(c), ranks).alias(c) for c in docs.columns[1:]))
    got = prints.select("doc_id", "size", "text", "copy", *(digests.likeness(F.col("text"), F.col(c)).alias("to_" + c) for c in ("copy", "edited", "other"))).collect()
    assert all(r.text == r.copy and r.to_copy == 1 for r in got)
    long = [r for r in got if r.doc_id < 60 and r.size > 300]
    assert len(long) > 40 and all(0.2 < r.to_edited < 0.8 and r.to_other < 0.2 for r in long)
    assert {r.text for r in got if not r.size} == {""}
    assert digests.window_ranks(docs.where("false")).tolist() == digests.rarity_ranks(np.zeros(digests.LEVELS, np.int64)).tolist()


def test_comparing_texts_equals_comparing_their_fingerprints(spark):
    texts = [*prose(7, 30), *ODD]
    columns = [texts, texts[1:] + texts[:1], texts[::-1]]
    docs = spark.createDataFrame(list(zip(*columns)), "text string, next string, far string").coalesce(1)
    ranks = digests.window_ranks(docs)
    prints = docs.select(*(digests.fingerprint(F.col(c), ranks).alias(c) for c in docs.columns))
    want = prints.select("*", *(digests.likeness(F.col("text"), F.col(c)) for c in ("next", "far"))).collect()
    got, alike = digests.printed_and_compared([pa.array(c, pa.string()) for c in columns], ranks)
    assert list(zip(*(x.to_pylist() for x in [*got, *alike]))) == [tuple(r) for r in want]


def test_fingerprints_do_not_depend_on_neighbours_or_parts(monkeypatch):
    texts = [*prose(5, 40), *ODD, "".join(prose(6, 300))]
    ranks = digests.rarity_ranks(digests.level_counts(pa.array(texts)))
    together = [x.tobytes() for x in digests.filter_chains(pa.array(texts), ranks)]
    monkeypatch.setattr(digests, "PART_BYTES", 1000)
    assert together == [next(digests.filter_chains(pa.array([t], pa.string()), ranks)).tobytes() for t in texts]


def plain_agreement(texts):
    """Every column of the alignment by two pointers in each text."""
    first = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}

    def of_piece(name):
        byte = re.fullmatch("<0x(..)>", name)
        return bytes([int(byte[1], 16)]) if byte else name.replace("▁", " ").encode()

    count, found = collections.Counter(), []
    for text in texts:
        whole = b" " + (text or "").encode()
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        bytes_a, bytes_b = [bytes(byte_of[x] for x in first.id_to_token(i)) for i in a], [of_piece(second.id_to_piece(i)) for i in b]
        links, groups, i, j, end_a, end_b = [], [([], [])], 0, 0, 0, 0
        if text and b"".join(bytes_a) == whole == b"".join(bytes_b):
            ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]), np.cumsum([len(x) for x in bytes_b])
            while i < len(a):
                links.append((a[i], b[j]))
                end_a, end_b = ends_a[i], ends_b[j]
                if end_a <= end_b:
                    groups[-1][0].append(a[i])
                    i += 1
                if end_b <= end_a:
                    groups[-1][1].append(b[j])
                    j += 1
                if end_a == end_b:
                    groups.append(([], []))
        count.update(links)
        found.append((i, j, links, groups[:-1]))
    most = collections.Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    for i, j, links, groups in found:
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        yield i, j, len(groups), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), digest


@pytest.mark.parametrize("shared_pairs", [0, 30, 500_000])
def test_alignment_equals_two_pointers(spark, shared_pairs):
    texts = [*prose(7, 30), *ODD, *ODD, "the cat's  internationally été " * 200]
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    found = alignment.agreement(documents(spark, texts), load_description(tokenizer_path("byte_bpe_50k.json")), model, shared_pairs)
    assert [tuple(r)[1:] for r in found.orderBy("doc_id").collect()] == list(plain_agreement(texts))
    assert alignment.agreement(documents(spark, []), load_description(tokenizer_path("byte_bpe_50k.json")), model).count() == 0


@pytest.mark.parametrize("text", [" " * 1_000_000 + "b", "a" + "\n" * 1_000_000, "\n" * 30_000 + "\tb <|endoftext|>", " \n" * 20_000 + "x  y" + " " * 10_000])
def test_long_runs_of_blanks_are_encoded_like_the_library(text):
    path = tokenizer_path("byte_bpe_50k.json")
    theirs, ours = Tokenizer.from_file(path), packing.ByteEncoder(load_description(path))
    assert np.frombuffer(ours.encode(text), "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids
    theirs.encode_special_tokens = True
    assert ours.encode_plain(text) == theirs.encode(text, add_special_tokens=False).ids
