import gzip
import hashlib
import os

import pytest

from repopulse.llm import web_archives

PAGES = "page_id long, url string, html string"


def expected(pages):
    first, out = {}, {}
    for key, html in sorted(pages.items()):
        payload = (html or "").encode()
        shared = len(payload) >= 100 and payload in first
        out[key] = (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if shared else "response",
                    first[payload] if shared else None)
        first.setdefault(payload, key)
    return out


def test_pages_come_back(spark, data_dir, workdir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").select("page_id", "url", "html")
    tricky = f"{'x' * 90}\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n0\r\n\r\nWARC/1.é\r\n\r\n"
    extra = [None, "", "short", "short", "é" * 50, "é" * 50, tricky, tricky, "long é " * 30_000, "\r\n\r\n"]
    rows = [(10**9 - i, "http://ü.net/ x\r\ny" if i else None, h) for i, h in enumerate(extra)]
    spark.createDataFrame(rows, PAGES).union(pages).write.parquet(f"{workdir}/pages.parquet")
    table = spark.read.parquet(f"{workdir}/pages.parquet")
    found = {r.page_id: tuple(r)[1:] for r in web_archives.page_archives_job(spark, workdir).collect()}
    assert found == expected({r.page_id: r.html for r in table.collect()})


def test_null_and_repeated_keys(spark, workdir):
    """Pages longer than a segment and short ones, each row of which comes back once."""
    long = "".join(f"{i} " for i in range(20_000))
    rows = [(7, "u", long), (7, "u", long), (None, "u", long + "x"), (None, "u", "short"), (None, None, None), (8, "u", long)]
    spark.createDataFrame(rows, PAGES).write.parquet(f"{workdir}/pages.parquet")
    found = web_archives.page_archives_job(spark, workdir).collect()
    digest = {h: hashlib.sha256((h or "").encode()).hexdigest() for _, _, h in rows}
    assert sorted((r.page_id or 0, r.payload_digest) for r in found) == sorted((k or 0, digest[h]) for k, _, h in rows)
    assert sorted((r.page_id, r.refers_to) for r in found if r.record_type == "revisit") == [(7, 7), (8, 7)]


def archive(folder, *records):
    os.makedirs(folder)
    with open(f"{folder}/a.warc.gz", "wb") as out:
        for one in records:  # one gzip member per record, as crawlers write them
            out.write(gzip.compress(one + web_archives.END))


def test_segments_in_any_order_and_lost_segments(spark, workdir):
    page = {"key": "7", "date": "2020-01-01T00:00:00Z", "url": "u", "digest": "d", "refers_to": None, "payload": b"abc" * 99}
    records = web_archives.page_records(page, 50)
    assert len(records) > 5
    archive(f"{workdir}/whole", *records[::-1])
    assert bytes(web_archives.read_archives(spark, f"{workdir}/whole").first().payload) == page["payload"]
    for lost in (0, 3, len(records) - 1):
        archive(f"{workdir}/lost{lost}", *records[:lost], *records[lost + 1:])
        with pytest.raises(Exception, match="Segments are missing"):
            web_archives.read_archives(spark, f"{workdir}/lost{lost}").collect()


def test_transfer_framing():
    for payload in (b"", b"x", b"0\r\n\r\n", b"y" * 10_000):
        assert web_archives.unchunked(web_archives.chunked(payload, 7)) == payload
    assert web_archives.unchunked(b"3;name=v\r\nabc\r\n0\r\nTrailer: x\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        web_archives.unchunked(b"5\r\nabc")


def test_no_pages(spark, workdir):
    web_archives.write_archives(spark.createDataFrame([], PAGES), f"{workdir}/none")
    assert web_archives.read_archives(spark, f"{workdir}/none").count() == 0
