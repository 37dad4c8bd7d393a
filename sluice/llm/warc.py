"""Web archives (WARC 1.1) with Zstandard compression and a dictionary of their own.

Each archive starts with a skippable frame that holds a dictionary built from its first records.
Every record is compressed by itself with that dictionary, so it can be read without the others.
Pages with the same content are stored once; the others are revisit records that refer to it.

Archives are written by Spark's text writer, which can reach any storage that Spark reaches and leaves
no half-written or repeated files when executors are lost. It puts a separator after each row; here
that is an empty skippable frame, which every Zstandard reader passes over. It also chooses the files'
names, which end in ``.txt``.
"""

from __future__ import annotations

import base64
import datetime as dt
import io
import re
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import work_root

# Dictionary frame of compressed web archives, and an empty frame that readers skip.
_DICTIONARY_MAGIC = 0x184D2A5D
_SEPARATOR = "P*M\x18\0\0\0\0"
# Contents of at least this many bytes are stored once.
LEAST_REPEATED = 1000
# Payload of an archive before compression. Archives are read as a whole, so this bounds a reader's memory.
ARCHIVE_BYTES = 128 << 20
# A dictionary is built from about so many bytes of an archive's first records, and takes at most this many.
SAMPLE_BYTES, DICTIONARY_BYTES = 4 << 20, 32 << 10
_LEVEL = 3
_ID = "urn:page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("page_id long, url string, record_type string, payload binary, payload_bytes long, "
           "payload_digest string, refers_to long")
_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("refers_to", pa.int64())])


def _record(date: str, page_id: int | None, url: str | None, payload: bytes | None, payload_bytes: int,
            sha1: bytes, refers_to: int | None) -> bytes:
    name = f"{_ID}{page_id}" if page_id is not None else uuid.uuid4().urn
    # Control characters and spaces would break the header. A page without an address gets its record's name.
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url is not None else name
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {payload_bytes}\r\n\r\n").encode() + (payload or b"")
    fields = {
        "WARC-Type": "response" if payload is not None else "revisit", "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date, "WARC-Target-URI": target,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(sha1).decode(),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if payload is None:
        fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<{_ID}{refers_to}>"}
    header = "WARC/1.1\r\n" + "".join(f"{field}: {value}\r\n" for field, value in fields.items()) + "\r\n"
    return header.encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like these; None if they are too few or too short for one."""
    size = min(DICTIONARY_BYTES, sum(map(len, records)) // 10)
    try:
        return zstandard.train_dictionary(size, records, k=1024, d=8)
    except zstandard.ZstdError:
        return None


def _frames(date: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Frames of one archive: its dictionary, then one frame for each record."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor, waiting, size = None, [], 0

        def compressed() -> pa.RecordBatch:
            nonlocal compressor
            frames = []
            if compressor is None:
                if dictionary := _dictionary(waiting):
                    content = dictionary.as_bytes()
                    frames.append(struct.pack("<II", _DICTIONARY_MAGIC, len(content)) + content)
                    dictionary.precompute_compress(_LEVEL)
                compressor = zstandard.ZstdCompressor(_LEVEL, dict_data=dictionary)
            frames += map(compressor.compress, waiting)
            return pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                waiting.append(_record(date, *row))
                size += len(waiting[-1])
                if size >= SAMPLE_BYTES:
                    yield compressed()
                    waiting, size = [], 0
        if waiting:
            yield compressed()
    return run


def write_archives(pages: DataFrame, path: str, least_repeated: int = LEAST_REPEATED,
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives into the new folder ``path``.

    The payload is ``html`` in UTF-8, empty for NULL. Of pages with the same payload of at least
    ``least_repeated`` bytes, that with the largest ``page_id`` holds it and the others refer to it.
    Repeated rows with that id and pages without an id hold their own. An archive takes about
    ``archive_bytes`` of payload or less. An empty table gives no archives.
    """
    work_root(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha2(payload, 256)).alias("content"))
    # Who holds what is decided without the payloads, which then move only once, spread by page.
    sizes = rows.select("page_id", "content", F.length("payload").alias("size")).checkpoint()
    archives = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // archive_bytes
    holders = (sizes.where(F.col("size") >= least_repeated).groupBy("content")
               .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
               .where("first < refers_to").drop("first"))
    revisits = (sizes.join(holders, "content").where("page_id < refers_to")
                .select("page_id", "content", "refers_to").distinct())
    records = rows.repartition(archives, "page_id", "content").join(revisits, ["page_id", "content"], "left").select(
        "page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
        F.length("payload").cast("long").alias("payload_bytes"), F.unhex(F.sha1("payload")).alias("sha1"), "refers_to")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (records.mapInArrow(_frames(date), "frame binary")
     .select(F.col("frame").cast("string")).write.text(path, lineSep=_SEPARATOR))


def _records(archive: bytes) -> Iterator[tuple]:
    """The records of one archive, read from its stream without holding all of them."""
    dictionary = None
    if len(archive) >= 8 and struct.unpack_from("<I", archive)[0] == _DICTIONARY_MAGIC:
        size = struct.unpack_from("<I", archive, 4)[0]
        dictionary = zstandard.ZstdCompressionDict(archive[8:8 + size])
    reader = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        io.BytesIO(archive), read_across_frames=True), 1 << 20)
    while version := reader.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record: {version[:40]!r}")
        warc = _fields(reader)
        block = io.BytesIO(reader.read(int(warc["content-length"])))
        reader.read(4)
        block.readline()
        http = _fields(block)
        name, target = warc["warc-record-id"], warc["warc-target-uri"]
        holds = warc["warc-type"] == "response"
        yield (_page_id(name), None if f"<{target}>" == name else target, warc["warc-type"],
               block.read() if holds else None, int(http["content-length"]),
               base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex(),
               _page_id(warc.get("warc-refers-to", "")))


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the blank line, by lower-case name."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _page_id(name: str) -> int | None:
    return int(name[len(_ID) + 1:-1]) if name.startswith("<" + _ID) else None


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)

    for archives in batches:
        for archive in archives.column(0):
            rows, size = [], 0
            for record in _records(archive.as_py()):
                rows.append(record)
                size += len(record[3] or b"") + 200
                if size >= SAMPLE_BYTES:
                    yield batch()
                    rows, size = [], 0
            if rows:
                yield batch()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives below ``path``.

    Columns: ``page_id``, ``url``, ``record_type`` (``response`` or ``revisit``), ``payload`` (NULL for
    revisits), ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) of the full payload, and ``refers_to``, the
    page that holds a revisit's payload.
    """
    archives = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return archives.select("content").mapInArrow(_read, _RECORD)
