"""Archives: exact round trip, revisits, and reading by standard means."""

import glob
import hashlib
import random

import zstandard

from shopfloor.llm import archive

SCHEMA = "page_id bigint, url string, html string, digest string, original int"


def made_up_rows():
    rng = random.Random(7)
    pages = ["<html>" + "".join(rng.choices("<p> äbc\r\n\x00", k=rng.choice([0, 5, 900, 1200, 30000]))) for _ in range(60)]
    rows = [(i, f"http://x.example/{i} \r\nb", html, "", 1) for i, html in enumerate(pages)]
    rows += [(100 + i, None, pages[i % 7], None, None) for i in range(40)]
    return [*rows, (500, "u", None, "", 1), (501, "u", "", "", 1), (None, "u", "x" * 2000, "", 1), (600, "u", "x" * 2000, "", 1)]


def test_round_trip_with_revisits(spark, scratch, monkeypatch):
    monkeypatch.setattr(archive, "ARCHIVE_BYTES", 200_000)
    rows = made_up_rows()
    archive.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch}/a")
    got = {r.page_id: r for r in archive.read_archives(spark, f"{scratch}/a").collect()}
    assert len(got) == len(rows)
    holders = {}
    for page_id, _, html, *_ in rows:
        holders[html or ""] = max(holders.get(html or "", -1), -1 if page_id is None else page_id)
    for page_id, _, html, *_ in rows:
        payload, record = (html or "").encode(), got[page_id]
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        shared = len(payload) >= 1000 and holders[html] != page_id
        assert (record.record_type, record.refers_to) == (("revisit", holders[html]) if shared else ("response", None))
        assert bytes(record.payload) == (b"" if shared else payload)
    assert len(glob.glob(f"{scratch}/a/*/part-*")) > 1


def test_records_can_be_read_one_by_one(spark, scratch):
    archive.write_archives(spark.createDataFrame(made_up_rows(), SCHEMA).coalesce(1), f"{scratch}/a")
    (name,) = glob.glob(f"{scratch}/a/*/part-*")
    content = open(name, "rb").read()
    size = int.from_bytes(content[4:8], "little")
    decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8 : 8 + size])).decompressobj
    rest, seen = content[8 + size + 8 :], 0
    while rest:
        frame = decompress()
        assert frame.decompress(rest).startswith(b"WARC/1.1\r\n")
        rest, seen = frame.unused_data[8:], seen + 1
    assert seen == len(made_up_rows())


def test_empty_table_and_few_short_pages(spark, scratch):
    archive.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert archive.read_archives(spark, f"{scratch}/none").collect() == []
    archive.write_archives(spark.createDataFrame([(1, None, None, None, None)] * 2, SCHEMA), f"{scratch}/few")
    assert [r.record_type for r in archive.read_archives(spark, f"{scratch}/few").collect()] == ["response"] * 2
