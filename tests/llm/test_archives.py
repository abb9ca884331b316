"""Archives against an exact round trip. All pages are made up."""

import gzip
import hashlib
from glob import glob

import pytest

from snaprank.llm import archives
from snaprank.llm.archives import archive_index, http_payload, parse_archive, read_captures, write_archives

PAGES = "page_id long, url string, html string"


def made_up_pages():
    long, crlf = "<p>é😀</p>" * 9000, "a\r\n\r\nWARC/1.1\r\n0\r\n\r\n" * 90
    texts = [None, "", "short", "short", long, long, crlf, crlf, crlf, "x" * 999, "x" * 999, "x" * 1000, "x" * 1000]
    return [(i, None if i == 4 else f"http://a.example/{i}?q=ü\n", text) for i, text in enumerate(texts)]


def expected(pages):
    contents = {i: (html or "").encode() for i, _, html in pages}
    rows = []
    for i, content in contents.items():
        first = max(k for k, other in contents.items() if other == content)
        shared = len(content) >= 1000 and first != i
        rows.append((i, len(content), hashlib.sha1(content).hexdigest(),
                     "revisit" if shared else "response", first if shared else None))
    return rows


def test_index_of_the_archives_gives_back_every_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "FILE_RECORDS", 3)  # segments of one page lie in several files
    pages = made_up_pages()
    table = spark.createDataFrame(pages + pages[4:7] + [(None, "u", "no id")], PAGES)
    write_archives(table.selectExpr("*", "1 as digest", "2 as first", "3 as page"), f"{tmp_path}/a", segment_bytes=5000)
    assert sorted(map(tuple, archive_index(spark, f"{tmp_path}/a").collect())) == expected(pages)
    captures = {r.record_id.split(":")[2]: r for r in read_captures(spark, f"{tmp_path}/a").collect()}
    for i, _, html in pages:
        row = captures[str(i)]
        assert row.payload is None if row.record_type == "revisit" else row.payload == (html or "").encode()
    write_archives(table.limit(0), f"{tmp_path}/none")
    assert archive_index(spark, f"{tmp_path}/none").count() == 0


def test_records_with_missing_segments_have_no_payload(spark, tmp_path):
    write_archives(spark.createDataFrame(made_up_pages(), PAGES), f"{tmp_path}/a", segment_bytes=5000)
    kept = tmp_path / "damaged"
    kept.mkdir()
    for n, file in enumerate(glob(f"{tmp_path}/a/part-*")):
        data = gzip.open(file).read()
        lost = data.find(b"WARC-Segment-Number: 2\r\n")
        start = data.rfind(b"WARC/1.1", 0, lost)
        end = data.find(b"WARC/1.1\r\nWARC-Type: continuation", lost)
        (kept / f"{n}.warc").write_bytes(data if lost < 0 else data[:start] + data[end:])
    rows = [r for r in read_captures(spark, str(kept)).collect() if r.record_type == "response"]
    assert {r.payload is None for r in rows} == {True, False}


@pytest.mark.parametrize("block, payload", [
    (b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n3;x=1\r\nabc\r\nA\r\n0123456789\r\n0\r\n\r\n", b"abc0123456789"),
    (b"HTTP/1.1 200 OK\r\n\r\nplain\r\n\r\n", b"plain\r\n\r\n"),
])
def test_http_framing(block, payload):
    assert http_payload(block) == payload


def test_archives_of_other_writers():
    record = b"WARC/1.0\r\nwarc-type: metadata\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    parsed = list(parse_archive(gzip.compress(record) + gzip.compress(record)))
    assert parsed == [({"warc-type": "metadata", "content-length": "5"}, b"hello")] * 2
