"""WARC archives of web pages, compressed record by record with a shared Zstandard dictionary.

Web pages resemble each other, but an archive whose records can be read one by
one must compress them one by one.  A dictionary built from an archive's own
records makes up for that.  It is embedded in a skippable frame at the start
of the file, so each ``.warc.zst`` can be read on its own.  A page whose payload
another page has too is a ``revisit`` record without payload.

Tasks write whole archives under a temporary name and then rename them, so a
task that runs again leaves one copy of each.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of records in one archive, before compression.
ARCHIVE_BYTES = 32 << 20
#: Bytes of records, spread over the archive, that a dictionary is built from, and its size.
SAMPLE_BYTES, DICTIONARY_BYTES = 4 << 20, 64 << 10
LEVEL = 6

#: Magic numbers: a skippable frame that holds a WARC dictionary, and a Zstandard frame.
_DICTIONARY_FRAME, _FRAME = (0x184D2A5D).to_bytes(4, "little"), (0xFD2FB528).to_bytes(4, "little")
#: Header fields of our own: the page's id and payload size, and the id of the page that a revisit refers to.
_PAGE, _SIZE, _REFERS = "X-Page-ID", "X-Payload-Length", "X-Refers-To-Page-ID"


def _record_id(page: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}:{digest}')}>"


def record(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit has no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(page, digest)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"{_SIZE}: {len(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        # Characters that would end the field or be trimmed from it are written as references.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%\x7f-\xa0  ]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url))
    if page is not None:
        head.append(f"{_PAGE}: {page}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_record_id(refers_to, digest)}"]
        if refers_to is not None:
            head.append(f"{_REFERS}: {refers_to}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def compress(records: list[bytes]) -> bytes:
    """An archive: the dictionary's frame, then a frame for each record."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    samples = records[::step]
    out, dictionary = [], None
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 10), samples, k=256, d=8)
    except zstandard.ZstdError:
        pass  # too few or too short records to build a dictionary from; they are compressed without one
    if dictionary:
        raw = dictionary.as_bytes()
        out += [_DICTIONARY_FRAME, len(raw).to_bytes(4, "little"), raw]
        dictionary.precompute_compress(level=LEVEL)
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
    return b"".join([*out, *map(compressor.compress, records)])


def _frame_end(data: memoryview, at: int) -> int:
    """Where the frame at ``at`` ends: after its header, its blocks and its checksum."""
    checksum = 4 if data[at + 4] & 4 else 0
    at += zstandard.frame_header_size(data[at : at + 18])
    while True:
        head = int.from_bytes(data[at : at + 3], "little")
        at += 3 + (1 if head >> 1 & 3 == 1 else head >> 3)  # a block of one repeated byte stores that byte
        if head & 1:
            return at + checksum


def decompress(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one by one."""
    data, at, dictionary = memoryview(archive), 0, None
    if data[:4] == _DICTIONARY_FRAME:
        at = 8 + int.from_bytes(data[4:8], "little")
        raw = bytes(data[8:at])
        if raw[:4] == _FRAME:  # other writers may compress the dictionary itself
            raw = zstandard.ZstdDecompressor().decompress(raw)
        dictionary = zstandard.ZstdCompressionDict(raw)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(data):
        end = _frame_end(data, at)
        yield reader.decompress(data[at:end])
        at = end


def _write(folder: str, name: str, data: bytes) -> str:
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    temporary = f"{path}/_{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(temporary, compression=None) as file:
        file.write(data)
    system.move(temporary, f"{path}/{name}")
    return name


def _archived(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    part, held, size, n = TaskContext.get().partitionId(), [], 0, 0

    def flush() -> pa.RecordBatch:
        name = _write(folder, f"pages-{part:05d}-{n:05d}.warc.zst", compress(held))
        return pa.RecordBatch.from_pydict({"archive": [name], "n_records": pa.array([len(held)], pa.int64())})

    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("page", "url", "html", "sha1", "refers_to", "revisit"))):
            page, url, html, sha1, refers_to, revisit = (x.as_py() for x in row)
            digest = base64.b32encode(bytes.fromhex(sha1)).decode()
            held.append(record(page, url, html, digest, refers_to, revisit, date))
            size += len(held[-1])
            if size >= ARCHIVE_BYTES:
                yield flush()
                held, size, n = [], 0, n + 1
    if held:
        yield flush()


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write every page as a record into archives in ``folder``; returns ``archive`` and ``n_records``.

    The plan is lazy: archives are written when the result is read.  Of pages
    with equal payloads of at least ``min_revisit_bytes`` the one with the
    greatest id is a response and the others revisit it; rows that repeat its
    id are responses too.  A NULL payload is written as an empty one, a NULL id
    or url is left out.  ``folder`` must be shared by all executors, and on a
    file system that pyarrow can open.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html")).withColumn(
        "sha1", F.sha1("html")
    )
    copied = (
        rows.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("sha1", "first", F.lit(True).alias("copied"))
    )
    records = rows.join(copied, "sha1", "left").select(
        F.col("id").cast("string").alias("page"),
        "url",
        "html",
        "sha1",
        F.col("first").cast("string").alias("refers_to"),
        (F.coalesce("copied", F.lit(False)) & ~F.col("id").eqNullSafe(F.col("first"))).alias("revisit"),
    )
    return records.mapInArrow(lambda batches: _archived(batches, folder, date), "archive string, n_records bigint")


def _parsed(batches: Iterator[pa.RecordBatch], with_payload: bool) -> Iterator[pa.RecordBatch]:
    names = ["page", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for data in decompress(content.as_py()):
                head, _, body = data.partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                length = int(fields[_SIZE])
                if fields["WARC-Type"] == "response":
                    read = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    if read != digest or len(payload) != length:
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                else:
                    payload = None
                url = fields.get("WARC-Target-URI")
                if url is not None and "%" in url:
                    url = re.sub(r"(?:%[0-9A-F]{2})+", lambda m: bytes.fromhex(m[0].replace("%", "")).decode(), url)
                rows.append((fields.get(_PAGE), url, fields["WARC-Type"], fields.get(_REFERS), length, digest, payload if with_payload else None))
                size += len(data) if with_payload else 200
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def read_archives(spark: SparkSession, folder: str, id_col: str = "page_id", id_type: str = "bigint", with_payload: bool = True) -> DataFrame:
    """The records of all archives in ``folder``, their payloads checked against their digests.

    Columns: the page's id, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (both of the full payload, for
    revisits too) and ``payload`` (NULL for revisits, or if not asked for).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    schema = "page string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"
    found = files.select("content").mapInArrow(lambda batches: _parsed(batches, with_payload), schema)
    return found.select(
        F.col("page").cast(id_type).alias(id_col),
        "url",
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
        "payload_bytes",
        "payload_digest",
        "payload",
    )
