"""Text operators on small rows, against the plain rule or another implementation. All texts are made up for the tests."""

import itertools
import json
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerfold.llm import bpe, language, lattice, lines, minhash, packing, toxicity
from ledgerfold.llm.components import components

ODD = [None, "", "  \n ", "one", "One\tONE one", "<|endoftext|> it's  " + "x" * 5000, "Straße Σας　ÉTÉ é \x1c!", "a  b\n\n c"]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts, **columns):
    """One row per text; further columns may clash with names that operators use inside."""
    rows = [(i, t, "kept", *(v[i] for v in columns.values())) for i, t in enumerate(texts)]
    kinds = "".join(f", {c} string" for c in columns)
    return spark.createDataFrame(rows, f"doc_id long, text string, row string{kinds}")


def test_encoding_matches_the_tokenizers_library_and_decodes(spark):
    path = tokenizer_path("word_bpe_49k.json")
    theirs, ours = Tokenizer.from_file(path), bpe.load_description(path)
    got = bpe.decode_ids(bpe.encode_texts(documents(spark, ODD), ours), ours).orderBy("doc_id").collect()
    for text, row in zip(ODD, got, strict=True):
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == theirs.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("lengths", [[], [1], [2048], [5000, 3, 700], [random.Random(1).randint(1, 4000) for _ in range(300)]])
def test_packing_places_every_token_once_without_padding(lengths):
    placed = {}
    for sequence in packing.pack(lengths, 2048):
        size = sum(length for _, _, length in sequence)
        assert size == 2048 or size & (size - 1) == 0
        for doc, start, length in sequence:
            placed.setdefault(doc, []).append((start, length))
    for doc, tokens in enumerate(lengths):
        ends = [0, *itertools.accumulate(length for _, length in sorted(placed[doc]))]
        assert [start for start, _ in sorted(placed[doc])] == ends[:-1] and ends[-1] == tokens


def test_packing_cuts_nothing_that_fits_whole():
    lengths = [1500] * 10 + [680] * 210 + [500] * 10 + [1] * 1040  # 70 cheaper sequences have no room for the 500s
    sequences = packing.pack(lengths, 2048)
    assert len(sequences) == 80 and sum(map(len, sequences)) == len(lengths)


def test_packed_documents_count_tokens_like_the_library(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    theirs = Tokenizer.from_file(path)
    got = packing.packed_documents(documents(spark, ODD), bpe.load_description(path)).select("doc_id", "doc_tokens").distinct().collect()
    assert dict(got) == {i: len(theirs.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(ODD)}
    assert packing.packed_documents(documents(spark, []), bpe.load_description(path)).count() == 0


def brute_groups(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return [min(i for i, h in enumerate(group) if h == g) for g in group], [len(s) for s in sets]


def edited_copies(seed=3):
    """Chains of copies, each with some words of the one before replaced."""
    words, texts = random.Random(seed), []
    for family in range(12):
        text = [f"w{words.randint(0, 400)}" for _ in range(words.choice([3, 40, 200]))]
        for _ in range(words.choice([1, 5, 25])):
            texts.append(" ".join(text))
            for _ in range(words.randint(0, max(1, len(text) // 25))):
                text[words.randrange(len(text))] = f"v{words.randint(0, 9999)}"
    return [*texts, *ODD, *ODD]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, size):
    texts = edited_copies()
    docs = documents(spark, texts).withColumn("row", F.col("doc_id"))
    got = minhash.near_duplicates(docs, size, 80).orderBy("doc_id").collect()
    groups, sizes = brute_groups(texts, size, 80)
    assert [r.component_id for r in got] == groups
    assert [r.n_shingles for r in got] == sizes


def test_one_of_each_keeps_columns_and_first_rows(spark):
    docs = documents(spark, ["a b c d e f", "A b c d e f", None, None, "other words here"])
    out = minhash.one_of_each(docs)
    assert out.columns == docs.columns
    assert sorted(r.doc_id for r in out.collect()) == [0, 2, 3, 4]
    assert minhash.one_of_each(docs.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert dict(components(edges).collect()) == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_shared_lines_go_from_all_but_the_first_document(spark):
    notice, short = "Licensed under a made-up licence.", "Menu"
    texts = [f"own text number {i}\n  {notice}\n{short}" for i in range(12)] + [notice, None, "", f"only here\n{notice} "]
    docs = documents(spark, texts, source=[f"site{min(i, 13)}" for i in range(16)])
    got = {r.doc_id: r for r in lines.without_shared_lines(docs, removed="gone").collect()}
    assert got[0].text == texts[0]
    assert all(got[i].text == f"own text number {i}" and got[i].gone == 2 for i in range(1, 12))
    assert (got[12].text, got[13].text, got[14].text, got[15].text) == ("", None, "", "only here")
    assert sorted(r.doc_id for r in lines.without_shared_lines(docs, keep_emptied=False).collect()) == [*range(12), 13, 14, 15]
    few = lines.without_shared_lines(docs.where("doc_id < 9"))  # under ten sites
    assert sorted(r.text for r in few.collect()) == sorted(texts[:9])


def test_short_shared_lines_go_only_next_to_others(spark):
    texts = [f"Yes.\nown text number {i}\nHome\nAbout\n\nYes.\nlast words of {i}" for i in range(12)]
    got = lines.without_shared_lines(documents(spark, texts, source=[f"site{i}" for i in range(12)])).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], *(f"Yes.\nown text number {i}\n\nYes.\nlast words of {i}" for i in range(1, 12))]


def test_exact_counts_decide_near_the_threshold(spark):
    rows = [(site, str(site), line) for line, sites in ((1, 99), (2, 100), (3, 300)) for site in range(sites) for _ in range(2)]
    found = lines.shared_lines(spark.createDataFrame(rows, "row long, site string, line long"), 100)
    assert sorted(r.line for r in found.collect()) == [2, 3]


def test_languages_of_unseen_texts(spark):
    words = {"aa": "banana bandana cabana havana", "zz": "fizz buzz jazz pizza", "öö": "über grün schön für"}
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choices(words[k].split(), k=20)), k) for i, k in enumerate(list(words) * 60)]
    docs = spark.createDataFrame([*rows, (None, None, None), (900, "12 !?", "aa"), (901, "", None)], "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id % 4 != 2"))
    out = docs.select("doc_id", "lang", language.language_of(F.col("text"), model, spark).alias("f")).where("doc_id % 4 = 2 and doc_id < 900").collect()
    assert all(r.f.lang == r.lang and 0.5 < r.f.score <= 1 for r in out)
    assert language.known_language(docs, model).count() == len(rows)
    assert language.fit(docs.where("false")) is None


def test_confidence_does_not_depend_on_the_sample(spark):
    texts = [("tara lara", "aa", 1800), ("tara lara", "zz", 200), ("fizz buzz", "zz", 200)]
    rows = [(text, lang) for text, lang, count in texts for _ in range(count)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    for size in (5000, 400):  # all rows, and a quarter of those in aa
        found = docs.limit(1).select(language.language_of(F.lit("tara lara"), language.fit(docs, size), spark).alias("f")).first().f
        assert found.lang == "aa" and found.score == pytest.approx(0.9, abs=0.04)


def test_toxicity_does_not_depend_on_the_sample(spark):
    texts = [("what a fool you are", 1, 300), ("what a fool you are", 0, 700), ("the cat sat on a mat", 0, 2000)]
    rows = [(text, toxic) for text, toxic, count in texts for _ in range(count)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    for size in (5000, 300):  # all rows, and a ninth of the clean ones
        score = toxicity.fit(docs, size).score(pa.array([texts[0][0]]))[0]
        assert score == pytest.approx(0.3, abs=0.04)


def test_toxicity_of_unseen_texts(spark):
    pick = random.Random(6)
    rows = []
    for i in range(600):
        text = pick.choices("the cat sat on a mat with some other animals today".split(), k=30)
        if i % 5 == 0:  # insults, one of them unknown to the built-in list and one disguised
            text[3:6] = ["you", pick.choice(["zorblax", "ST0pid", "idiot"]), "zorblaxes"]
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame([*rows, (700, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.where("doc_id % 3 != 1"))
    scores = docs.select("doc_id", "toxic", toxicity.toxicity_of(F.col("text"), model, spark).alias("s")).collect()
    assert all((r.s >= 0.7) == bool(r.toxic) for r in scores if r.doc_id % 3 == 1)
    assert all(0 <= r.s <= 1 for r in scores)
    assert toxicity.fit(docs.where("toxic = 0")) is None


def test_lattice_sums_all_segmentations(spark):
    pieces = lattice.vocabulary(tokenizer_path("piece_bpe_32k.model"))
    chance = {s: 10**p for s, p in zip(pieces.strings, pieces.log10p)}
    words = [b"", b"the", b"internationally", "été".encode(), b"\x00\xff", b"aaaaaaaaaaaaaaaaaaaa"]
    for word, score in zip(words, lattice.word_scores(words, pieces)):
        text, total = b" " + word, [1.0]
        for end in range(1, len(text) + 1):
            total.append(sum(total[i] * chance.get(text[i:end], 0) for i in range(end)))
        assert 10**score == pytest.approx(total[-1])


def test_text_scores_follow_the_counts(spark):
    texts = ["a b a", "a c", None, "", "b new"]
    docs = documents(spark, texts).withColumn("training", F.col("doc_id") < 4)
    got = {r.doc_id: r for r in lattice.text_scores(docs, lattice.vocabulary(tokenizer_path("piece_bpe_32k.model"))).collect()}
    tokens, whole = 9, 9 + 0.1 * 5  # five words and four ends; a, b, c and the end are distinct
    assert [(got[i].n_tokens, got[i].n_known, got[i].train_tokens) for i in range(5)] == [(4, 4, tokens), (3, 3, tokens), (1, 1, tokens), (1, 1, tokens), (3, 2, tokens)]
    assert 10 ** got[4].base_score == pytest.approx(1.1 / whole * 0.1 / whole * 4.1 / whole)
    assert got[4].score < got[3].score < 0


def test_description_of_added_tokens_is_read_from_the_file():
    description = json.loads(bpe.load_description(tokenizer_path("word_bpe_49k.json")))
    assert set(bpe.codec(json.dumps(description)).added) == {t["content"] for t in description["added_tokens"]}


def test_rows_keep_their_numbers_when_files_are_split_anew(spark, tmp_path):
    texts = [f"w{i // 2} a{i // 2} b{i // 2} c{i // 2} d{i // 2} own{i // 2}\nA shared line of some length" for i in range(4000)]
    docs = documents(spark, texts).withColumn("source", F.col("doc_id").cast("string"))
    docs.repartition(3, "doc_id").write.option("parquet.block.size", 4096).parquet(str(tmp_path / "docs"))
    before = {k: spark.conf.get(k, None) for k in ("spark.sql.files.openCostInBytes", "spark.sql.leafNodeDefaultParallelism")}
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", 2)
        stored = spark.read.parquet(str(tmp_path / "docs"))
        once, cleaned = minhash.one_of_each(stored), lines.without_shared_lines(stored)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", 37)
        assert len({r.text for r in once.collect()}) == once.count() == 2000
        assert sum("shared" in r.text for r in cleaned.collect()) == 1
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_near_duplicates_of_blank_texts_only(spark):
    got = minhash.near_duplicates(documents(spark, [None, "", None]).withColumn("row", F.col("doc_id")))
    assert [(r.component_id, r.n_shingles) for r in got.orderBy("doc_id").collect()] == [(0, 0), (1, 0), (2, 0)]


def test_toxicity_learns_the_same_from_documents_and_their_labels(spark):
    pick = random.Random(8)
    texts = [" ".join(["you fool"] * (i % 4 == 0) + pick.choices("the cat sat on a mat".split(), k=12)) for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (400, None), (None, "you fool")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(401)] + [(0, 0), (999, 1), (5, None)], "doc_id long, toxic int")
    joined = docs.join(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")
    sample = pa.array(texts[:2])
    for size in (5000, 60):
        scores = toxicity.fit_documents(docs, labels, size).score(sample)
        assert scores == pytest.approx(toxicity.fit(joined, size).score(sample), abs=0.1) and scores[0] > 0.7 > scores[1]
    assert toxicity.fit_documents(docs, labels.where("toxic = 0")) is None
