"""Web archives (WARC) of pages, compressed record by record with a dictionary of their own.

Pages of one site repeat the same markup, but a record compressed by itself cannot refer to others.
Each archive therefore starts with a dictionary built from a spread of its records, in a frame that
decompressors skip, and every record is one Zstandard frame compressed with it, so single records
can still be read. A page whose payload another one shares is stored once and revisited.

Spark's text writer writes the files, so they may lie in any store it knows, and lost tasks leave no
half-written archive. It ends each row with a separator: an empty skippable frame.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import encoded, read_table
from shopfloor.session import new_output_dir

#: Payloads from this size on are stored once.
SHARED_BYTES = 1000
#: Uncompressed size at which an archive is closed.
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 64 << 10
#: Bytes of records that a dictionary is built from.
SAMPLE_BYTES = 4 << 20

_DICTIONARY_FRAME = 0x184D2A5D
_SEPARATOR = "P*M\x18\x00\x00\x00\x00"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record; a revisit of ``original`` holds the HTTP header only."""
    uri = re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", url or "")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{original}>", "WARC-Profile": _REVISIT}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    size = sum(map(len, records))
    samples = records[:: size // SAMPLE_BYTES + 1]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), samples, k=256, d=8)
    except (zstandard.ZstdError, ValueError):  # too few or too short: their text is the dictionary
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:].rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _frames(date: str):
    """Archives as rows of frames in order: the dictionary's, then one per record."""

    def close(records: list[bytes], number: int) -> pa.RecordBatch:
        dictionary = _dictionary(records)
        content = dictionary.as_bytes()
        press = zstandard.ZstdCompressor(level=6, dict_data=dictionary)
        frames = [struct.pack("<II", _DICTIONARY_FRAME, len(content)) + content, *map(press.compress, records)]
        name = f"{TaskContext.get().partitionId():06d}-{number:04d}"
        return pa.RecordBatch.from_arrays([pa.array([name] * len(frames)), pa.array(range(len(frames)), pa.int64()), pa.array(frames, pa.binary())], ["archive", "place", "frame"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size, number = [], 0, 0
        for batch in batches:
            fields = (batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "original"))
            for payload, page_id, url, digest, original in zip(encoded(batch, "html"), *fields):
                records.append(_record(page_id, url, payload, digest, original, date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield close(records, number)
                    records, size, number = [], 0, number + 1
        if records:
            yield close(records, number)

    return run


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives below ``path``.

    Of rows with equal payloads of at least ``SHARED_BYTES`` bytes, that with the largest ``page_id``
    holds the payload and the others revisit it. NULL pages have an empty payload. ``date`` is the
    capture time that the records state. An empty table writes no archive.
    """
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    shared = rows.where(F.octet_length("html") >= SHARED_BYTES).groupBy(F.col("digest").alias("same")).agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1 and holder is not null")
    original = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    placed = rows.join(shared, rows["digest"] == shared["same"], "left").select("page_id", "url", "html", "digest", original.alias("original"))
    frames = placed.mapInArrow(_frames(date), "archive string, place bigint, frame binary")
    ordered = frames.sortWithinPartitions("archive", "place").select(F.col("frame").cast("string").alias("value"), "archive")
    ordered.write.partitionBy("archive").option("lineSep", _SEPARATOR).text(path)


def _parse(content: bytes) -> Iterator[tuple]:
    """The records of one archive."""
    magic, size = struct.unpack_from("<II", content)
    if magic != _DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(memoryview(content)[8 + size :], read_across_frames=True)
    data, at = reader.read(), 0

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in data[at:body].decode().split("\r\n")[1:-2])
        end = body + int(fields["Content-Length"])
        begin = data.index(b"\r\n\r\n", body) + 4
        length = int(re.search(rb"Content-Length: (\d+)", data[body:begin])[1])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        yield page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], page(fields.get("WARC-Refers-To")), digest, length, data[begin:end]
        at = end + 4


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    for batch in batches:
        for content in batch.column("content"):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*_parse(content.as_py())), types)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, one row each.

    ``payload_digest`` is the payload's SHA-1 in hexadecimal; revisits have digest and size of the
    full payload but hold none.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").schema("path string, modificationTime timestamp, length bigint, content binary").load(path)
    return files.select("content").mapInArrow(_records, _SCHEMA)


def run_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and list their records.

    Payloads that are held are checked against their digest on the way.
    """
    path = new_output_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    records = read_archives(spark, path)
    intact = (F.col("record_type") == "revisit") | (F.sha1("payload") == F.col("payload_digest"))
    digest = F.when(intact, F.col("payload_digest")).otherwise(F.raise_error(F.concat(F.lit("damaged payload of page "), "page_id")))
    return records.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
