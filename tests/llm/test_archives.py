import gzip
import hashlib
import os

from mirrorlake.llm import archives

COLUMNS = "page_id long, url string, html string, digest string, id string, block string"


def plain_rows(pages):
    """What reading an archive of (id, html) back must give."""
    data = [(i, (html or "").encode()) for i, html in pages]
    found = []
    for i, body in data:
        last = max((j for j, other in data if other == body and j is not None), default=None) if len(body) >= 1000 else None
        revisit = i is not None and last is not None and i < last
        found.append((i, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", last if revisit else None))
    return sorted(found, key=str)


def test_a_table_comes_back(spark, smallest_dir, odd_dir):
    for folder in (smallest_dir, odd_dir):
        pages = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()]
        assert sorted(map(tuple, archives.archived_pages(spark, folder).collect()), key=str) == plain_rows(pages)


def test_payloads_come_back_from_segments(spark, scratch):
    texts = [None, "", "x", "é" * 700, "é" * 700, "é" * 700, "no id " * 300, "long 😀 " * 40_000,
             "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 60, "0\r\n\r\n", "\r\n\r\nWARC/"]
    rows = [(None if t and t.startswith("no id") else i, "http://a/\r\nX: 1" if i % 2 else None, t, "d", "i", "b") for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows + rows[-1:] + rows[6:7], COLUMNS)
    archives.write_archive(pages, f"{scratch}/archive", segment_bytes=700)
    found = archives.read_responses(spark, f"{scratch}/archive").collect()
    assert len(found) == len(rows) + 2
    for r in found:
        text = texts[int(r.headers["page-id"])] if "page-id" in r.headers else texts[6]
        if r.record_type == "response":
            assert bytes(r.payload).decode() == (text or "")
        else:
            assert r.headers["refers-to-page-id"] == "5" and r.http_headers["content-length"] == "1400" and not r.payload
    numbers = [r.headers.get("warc-segment-number") for r in archives.read_records(spark, f"{scratch}/archive").collect()]
    assert numbers.count("2") == numbers.count("1") > 3


def test_incomplete_records_have_no_payload(spark, scratch):
    """An archive made up for the test: one record lacks its second segment, one states a wrong total."""

    def record(kind, name, number, block, *more):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"WARC-Segment-Number: {number}", *more, f"Content-Length: {len(block)}"]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    start = b"HTTP/1.1 200 OK\r\n\r\n"
    data = [record("continuation", "a3", 3, b"c", "WARC-Segment-Origin-ID: <a>", "WARC-Segment-Total-Length: 22"),
            record("response", "a", 1, start + b"a"), record("continuation", "a2", 2, b"b", "WARC-Segment-Origin-ID: <a>"),
            record("response", "b", 1, start), record("continuation", "b3", 3, b"c", "WARC-Segment-Origin-ID: <b>", "WARC-Segment-Total-Length: 20"),
            record("response", "c", 1, start), record("continuation", "c2", 2, b"c", "WARC-Segment-Origin-ID: <c>", "WARC-Segment-Total-Length: 21")]
    with open(os.path.join(scratch, "made-up.warc.gz"), "wb") as out:
        out.write(b"".join(map(gzip.compress, data)))
    found = {r.headers["warc-record-id"]: r.payload for r in archives.read_responses(spark, scratch).collect()}
    assert found == {"<a>": b"abc", "<b>": None, "<c>": None}


def test_empty_table(spark, scratch):
    archives.write_archive(spark.createDataFrame([], COLUMNS), f"{scratch}/none")
    assert archives.read_responses(spark, f"{scratch}/none").count() == 0
