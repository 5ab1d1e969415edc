"""Web archives packed in ZIP files: writing them, and reading them by ranges.

Each archive is a ZIP file with two stored (uncompressed) members: the records,
every one compressed for itself, and an index with their places. A reader parses
the ZIP directory, finds both members, and then reads any range of records
straight from the archive; nothing is extracted. ZIP64 fields are understood, so
archives may exceed 4 GB.
"""

from __future__ import annotations

import base64
import hashlib
import json
import math
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.tables import kept, read
from ledgerfold.session import ensure_checkpoint_dir, join_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 4 << 20
TASK_RANGES = 16
DATE = "1970-01-01T00:00:00Z"  # for records without a known time of capture
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")

RECORD = "record_id string, uri string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str = DATE) -> bytes:
    """One WARC record: a response with its payload or, with ``refers_to``, a revisit without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", uri) if uri else None,
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[str, str | None, str, str | None, str, int, bytes | None]:
    """The columns of ``RECORD``; a response's digest and size are computed from its payload, a revisit's are as written."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    refers_to = fields.get("WARC-Refers-To")
    name, uri, kind = fields["WARC-Record-ID"].strip("<>"), fields.get("WARC-Target-URI"), fields["WARC-Type"]
    if kind == "response":
        return name, uri, kind, None, digest_of(payload), len(payload), payload
    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
    return name, uri, kind, refers_to and refers_to.strip("<>"), fields["WARC-Payload-Digest"].removeprefix("sha1:"), size, None


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``records`` (record_id, uri, payload, refers_to) as archives in ``folder``, a path or URI that all executors share.

    Returns their paths. Each task writes its rows to files of its own, under names
    that no other attempt uses; only those of attempts that succeed are returned. A
    null payload counts as empty.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in zip(*batch.columns))
        row = next(rows, None)
        while row is not None:
            name = f"{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(f"{root}/{name}", compression=None) as file, zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as archive:
                place, index = 0, []
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and place < archive_bytes:
                        record_id, uri, payload, refers_to = (x.as_py() for x in row)
                        squeeze = zlib.compressobj(4, wbits=31)
                        data = squeeze.compress(record_bytes(record_id, uri, payload or b"", refers_to)) + squeeze.flush()
                        member.write(data)
                        index.append(json.dumps({"id": record_id, "offset": place, "length": len(data)}))
                        place += len(data)
                        row = next(rows, None)
                with archive.open(INDEX, "w", force_zip64=True) as member:
                    member.write("\n".join(index).encode())
            yield pa.record_batch([pa.array([join_path(folder, name)])], ["path"])

    return kept(records.select("record_id", "uri", "payload", "refers_to").mapInArrow(write, "path string"), "archives")


def _fields(extra: bytes) -> Iterator[tuple[int, bytes]]:
    while len(extra) >= 4:
        kind, size = struct.unpack_from("<HH", extra)
        yield kind, extra[4 : 4 + size]
        extra = extra[4 + size :]


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Place and size of the data of every stored member of a ZIP file, from its central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and its longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    number, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":  # ZIP64: its end record says where the directory is
        at = struct.unpack_from("<Q", tail, end - 12)[0]
        number, length, start = struct.unpack_from("<QQQ", file.read_at(56, at), 32)
    directory, members, at = file.read_at(length, start), {}, 0
    for _ in range(number):
        method, packed, full, name_size, extra_size, comment_size, place = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + name_size].decode()
        wide = next((v for k, v in _fields(directory[at + 46 + name_size : at + 46 + name_size + extra_size]) if k == 1), b"")
        values = iter(struct.unpack(f"<{len(wide) // 8}Q", wide[: len(wide) // 8 * 8]))
        full, packed, place = (next(values) if x == 0xFFFFFFFF else x for x in (full, packed, place))
        if method == 0:
            local = struct.unpack_from("<HH", file.read_at(30, place), 26)
            members[name] = place + 30 + sum(local), packed
        at += 46 + name_size + extra_size + comment_size
    return members


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the archives in column ``path``, in the columns of ``RECORD``.

    Indexes are read first and cut into ranges of about ``range_bytes``, which Spark
    spreads over the executors. An archive without both stored members is an error.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    members = stored_members(file)
                    data, (at, size) = members[RECORDS][0], members[INDEX]
                    places = [(x["offset"], x["offset"] + x["length"]) for x in map(json.loads, file.read_at(size, at).splitlines())]
                cuts: list[list[int]] = []
                for start, end in places:
                    if not cuts or end - cuts[-1][0] > range_bytes:
                        cuts.append([start, end])
                    cuts[-1][1] = end
                columns = [[path] * len(cuts), [data + a for a, _ in cuts], [data + b for _, b in cuts]]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["path", "start", "end"])

    names = [part.split()[0] for part in RECORD.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    data = file.read_at(end - start, start)
                rows = []
                while data:
                    unpack = zlib.decompressobj(wbits=31)
                    rows.append(parse_record(unpack.decompress(data)))
                    data = unpack.unused_data
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    spread = kept(archives.select("path").mapInArrow(ranges, "path string, start long, end long"), "archive-ranges")
    # A fixed number of tasks: the rows are so short that Spark would read all ranges in one.
    tasks = max(archives.sparkSession.sparkContext.defaultParallelism, math.ceil(spread.count() / TASK_RANGES))
    return spread.repartition(tasks).mapInArrow(records, RECORD)


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, uri, payload) with ``first``: the smallest page_id of the same payload, if that is another page.

    Payloads under ``least_bytes`` and null ids never count as repeated.
    """
    payload = F.coalesce("payload", F.lit("").cast("binary"))
    keyed = pages.withColumn("digest", F.when(F.length(payload) >= least_bytes, F.sha1(payload)))
    groups = keyed.where("digest is not null").groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
    groups = kept(groups.where("pages > 1 and first is not null").drop("pages"), "repeated-payloads")
    first = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    return keyed.join(groups, "digest", "left").select("page_id", "uri", "payload", first.alias("first"))


def run_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, repeated payloads as revisits, and list the records that are read back."""
    pages = read(spark, folder, "pages").select("page_id", F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"))
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    records = with_revisits(pages).select(F.coalesce(name("page_id"), F.lit("urn:page:")).alias("record_id"), "uri", "payload", name("first").alias("refers_to"))
    target = join_path(ensure_checkpoint_dir(spark), f"pages-{uuid.uuid4().hex}")
    spark.createDataFrame([], "path string").write.parquet(target)  # makes the folder, wherever it is
    number = lambda column: F.regexp_extract(column, r"(-?\d+)$", 1).try_cast("long")
    return read_archives(write_archives(records, target)).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
