"""Vector searches and web archives on small rows, against brute force and an exact round trip."""

import io
import struct
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from ledgerfold.llm import hilbert, pivots, warc

ODD = [(None, [1.0, 2.0, 3.0, 4.0]), (900, None), (950, [1.0, None, 0.0, 0.0]), (1000, [float("nan")] * 4), (1050, [float("inf"), 0.0, 0.0, 0.0]), (1100, [1.0] * 5)]


def vectors(spark, rows=400, seed=1):
    """Random whole vectors, some of them repeated, with unusable rows and a repeated row."""
    x = np.random.default_rng(seed).integers(-9, 10, (rows, 4)).astype(float)
    x[50:90] = x[40]
    data = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    return x, spark.createDataFrame([*data, data[3], *ODD], "vec_id long, embedding array<double>")


def test_largest_products_are_exact(spark):
    x, table = vectors(spark)
    got = pivots.largest_products(table, table.where("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, len(x), 20):
        others = sorted((-(x[i] @ x[q]), i) for i in range(len(x)) if i != q)[:7]
        want += [(q, rank, i, int(-s)) for rank, (s, i) in enumerate(others, 1)]
    assert [tuple(r) for r in got] == want


def test_bounds_spare_most_of_clustered_vectors():
    x = np.random.default_rng(2).normal(size=(4000, 3)) + np.repeat(np.eye(3) * 500, [10, 1990, 2000], 0)
    longest = float((x * x).sum(1).max())
    points = pivots.lifted(x, longest)
    pivot = points[[0, 5, 2000, 3999]]
    query = x[3]
    near = pivots.distances(np.append(query, 0.0)[None], pivot)[0]
    numbers, products, seen = pivots.best_products(query, near, x, pivots.distances(points, pivot), np.arange(len(x)), 5, longest)
    assert numbers.tolist() == np.argsort(-(x @ query))[:5].tolist() and seen < len(x) / 2


@pytest.mark.parametrize("exact", [np.float64, np.int64])
def test_many_queries_share_each_group_of_vectors(exact):
    x = np.random.default_rng(3).integers(-9, 10, (1500, 4)).astype(float)
    x[700:760] = x[5]
    longest = float((x * x).sum(1).max())
    points, ids = pivots.lifted(x, longest), np.random.default_rng(4).permutation(1500)
    near, table = pivots.distances(np.column_stack([x[:90], np.zeros(90)]), points[:8]), pivots.distances(points, points[:8])
    numbers, products, _ = pivots.all_best_products(x[:90].astype(exact), near, x.astype(exact), table, ids, 7, longest)
    want = [np.lexsort((ids, -(x @ query)))[:7] for query in x[:90]]
    assert numbers.tolist() == [w.tolist() for w in want] and (products == [x[w] @ query for w, query in zip(want, x)]).all()
    few = pivots.all_best_products(x[:90].astype(exact), near, x[:3].astype(exact), table[:3], ids[:3], 7, longest)[0]
    assert (few[:, 3:] == -1).all() and (np.sort(few[:, :3]) == [0, 1, 2]).all()


def test_hilbert_neighbours_find_nearly_all(spark):
    x, table = vectors(spark, 1500)
    got = {}
    for r in hilbert.neighbours(table, table.where("vec_id % 50 = 0"), 5).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    unit = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    hits = 0
    for q, found in got.items():
        cosines = unit @ unit[q]
        cosines[q] = -2
        assert len(found) == 5 and q not in found
        assert all(score == pytest.approx(cosines[i], abs=1e-12) for i, score in found.items())
        hits += sum(score >= np.sort(cosines)[-5] - 1e-9 for score in found.values())
    assert hits >= 0.9 * 5 * len(got)


def test_hilbert_keys_visit_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    ordered = cells[np.argsort(hilbert.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(ordered, axis=0)).sum(1) == 1).all()


def test_searches_of_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert pivots.largest_products(empty, empty, 3).count() == 0
    assert hilbert.neighbours(empty, empty, 3).count() == 0


def test_archives_return_what_was_written(spark, tmp_path):
    pages = [(5, "http://a.example/x y", b"<p>hi</p>"), (3, None, b"<p>hi</p>"), (7, "b", None), (8, "c", b""), (9, "d", b"\r\n\r\nWARC/1.1\r\n" * 50), (9, "d", b"z" * 300_000), (None, "e", b"<p>hi</p>")]
    table = spark.createDataFrame(pages, "page_id long, uri string, payload binary")
    records = warc.with_revisits(table).selectExpr("concat('urn:', coalesce(string(page_id), 'none')) record_id", "uri", "payload", "concat('urn:', first) refers_to")
    paths = warc.write_archives(records, tmp_path.as_uri(), archive_bytes=200)
    got = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.read_archives(paths, range_bytes=100).collect())
    first = {b"<p>hi</p>": 3, b"": 7}
    want = []
    for page_id, _, payload in pages:
        payload, name = payload or b"", f"urn:{'none' if page_id is None else page_id}"
        leader = first.get(payload, page_id)
        again = leader != page_id
        want.append((name, "revisit" if again else "response", f"urn:{leader}" if again else None, len(payload), warc.digest_of(payload)))
    assert sorted(want, key=str) == sorted(got, key=str)


def test_zip64_directories_are_understood():
    """The wide fields of a small archive, as a writer of archives over 4 GB sets them."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("a", b"first")
        archive.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
    data = buffer.getvalue()
    end = data.rfind(b"PK\5\6")
    count, size, start = struct.unpack_from("<HII", data, end + 10)
    wide = struct.pack("<4sQHHIIQQQQ", b"PK\6\6", 44, 45, 45, 0, 0, count, count, size, start)
    place = struct.pack("<4sIQI", b"PK\6\7", 0, end, 1)
    last = struct.pack("<4sHHHHIIH", b"PK\5\6", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    file = pa.PythonFile(io.BytesIO(data[:end] + wide + place + last), "r")
    assert {k: file.read_at(n, at) for k, (at, n) in warc.stored_members(file).items()} == {"a": b"first"}
