"""Writing pages to WARC archives and putting segmented records together again.

A page's HTTP message is sent in chunks and, if it is long, split over a
response record and continuation records.  Pages with the payload of another
one are written as short revisit records that refer to it.  Reading groups
continuation records by the record they belong to, orders them by segment
number, checks the total length and undoes the chunked transfer framing.

Spark's text source does the file work.  Records end with an empty line, which
serves as line separator in writing; in reading, the version marker that
starts a record does.  Files are gzip-compressed and so read whole, by one
task each, in order; a payload that holds the marker itself is put together
again by its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.words import slices
from repopulse.operators.hot_keys import join_values
from repopulse.operators.row_numbers import numbered
from repopulse.session import scratch_dir, ship_package

LEAST_SHARED = 100  # bytes from which equal payloads are stored once
SEGMENT = 32 * 1024
CHUNK = 4096

END = b"\r\n\r\n"
VERSION = b"WARC/1."
IDENTITY = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def record(headers: dict[str, object], block: bytes) -> bytes:
    """A record without the empty line that ends it."""
    lines = [VERSION + b"1", *(f"{k}: {v}".encode() for k, v in headers.items()), b"Content-Length: %d" % len(block)]
    return b"\r\n".join(lines) + END + block


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """HTTP chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        part = body[line + 2:line + 2 + size]
        at = line + 2 + size
        if len(part) < size or body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk is cut off")
        parts.append(part)
        at += 2


def page_records(page: dict, segment: int) -> list[bytes]:
    """The records of one page; ``key`` tells the records of pages apart, and
    ``page``, the page's own key, is a header that may be missing."""
    identity = f"<{IDENTITY}{quote(page['key'], safe='')}>"
    headers = {
        "WARC-Type": "response", "WARC-Record-ID": identity, "WARC-Date": page["date"],
        "WARC-Target-URI": quote(page["url"], safe=":/?#[]@!$&'()*+,;=%~"), "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page.get("page") is not None:
        headers["Page-Key"] = quote(page["page"], safe="")
    if page["refers_to"] is not None:
        headers |= {
            "WARC-Type": "revisit", "WARC-Profile": PROFILE,
            "WARC-Refers-To": f"<{IDENTITY}{quote(page['refers_to'], safe='')}>",
        }
        return [record(headers, HTTP)]
    message = HTTP + chunked(page["payload"])
    blocks = [message[i:i + segment] for i in range(0, len(message), segment)]
    if len(blocks) == 1:
        return [record(headers, message)]
    records = [record(headers | {"WARC-Segment-Number": 1}, blocks[0])]
    for number, block in enumerate(blocks[1:], 2):
        more = {
            "WARC-Type": "continuation", "WARC-Record-ID": f"{identity[:-1]}:{number}>", "WARC-Date": page["date"],
            "WARC-Segment-Origin-ID": identity, "WARC-Segment-Number": number,
        }
        if number == len(blocks):
            more["WARC-Segment-Total-Length"] = len(message)
        records.append(record(more, block))
    return records


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
    date: str = "2020-01-01T00:00:00Z", segment: int = SEGMENT,
) -> None:
    """Write one record per page to gzip archives in ``folder``.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one
    with the smallest key holds the payload.  A null page text is an empty
    payload, a null address an empty one.  Keys may be null or repeated:
    records are identified by row numbers.
    """
    spark = pages.sparkSession
    ship_package(spark)
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = numbered(pages.select(
        F.col(key).alias("page"), F.coalesce(F.col(url), F.lit("")).alias("url"), payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"), F.length(payload).alias("size"),
    ))
    digests = rows.select("row", "page", "digest", "size")
    order = F.struct(F.col("page").isNull(), "page", "row")
    first = digests.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min(order)["row"].alias("first"))
    decided = join_values(digests.select("row", "digest"), first, "digest").select(
        "row", F.when(F.col("first") != F.col("row"), F.col("first").cast("string")).alias("refers_to")
    )
    full = rows.join(decided.hint("shuffle_hash"), "row").select(
        F.col("row").cast("string").alias("key"), F.col("page").cast("string").alias("page"),
        "url", "payload", "digest", "refers_to", F.lit(date).alias("date"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            records = [r for page in batch.to_pylist() for r in page_records(page, segment)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    full.mapInArrow(write, "record binary").select(F.col("record").cast("string")).write.option(
        "lineSep", END.decode()
    ).option("compression", "gzip").text(folder)


SEGMENTS = "origin string, type string, digest string, refers_to string, page string, number int, total long, block binary"
HEADERS = {"warc-type": "type", "warc-payload-digest": "digest", "warc-refers-to": "refers_to", "page-key": "page",
           "warc-segment-number": "number", "warc-segment-total-length": "total"}


def parse(head: bytes, block: bytes) -> dict:
    """The parts of a record that reassembly needs."""
    headers = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        headers[name.strip().lower().decode()] = value.strip().decode()
    found = {field: headers.get(name) for name, field in HEADERS.items()}
    found["origin"] = headers.get("warc-segment-origin-id", headers.get("warc-record-id"))
    found["number"] = int(found["number"]) if found["number"] else None
    found["total"] = int(found["total"]) if found["total"] else None
    return found | {"block": block}


def records_in(pieces: Iterator[tuple[str, bytes]]) -> Iterator[dict]:
    """Records from (file, piece) rows, the files' content cut at every ``VERSION``."""
    file, waiting = None, b""
    for name, piece in pieces:
        if name != file:  # nothing stands before the first record
            if waiting:
                raise ValueError(f"{file} ends inside a record")
            file = name
            continue
        data = waiting + VERSION + piece
        head, end, rest = data.partition(END)
        length = next((int(line[15:]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")), 0)
        # The marker may also stand inside a record, which then goes on.
        waiting = b"" if end and len(rest) >= length else data
        if not waiting:
            yield parse(head, rest[:length])
    if waiting:
        raise ValueError(f"{file} ends inside a record")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of gzip archives: ``(record, key, type, digest, refers_to, payload)``.

    ``record`` identifies the record, ``refers_to`` the one that holds the
    payload; ``key`` is the page's own key, null if it has none.
    Continuation records are put together with the record they continue; a
    missing segment or a wrong total length fails the job.  A revisit record
    has the payload null.  An empty folder gives no rows.
    """
    ship_package(spark)
    content = spark.read.schema("value string").option("lineSep", VERSION.decode()).text(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SEGMENTS.split(", ")]
        kinds = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]
        rows: list[dict] = []
        size = 0
        pieces = (piece for batch in slices(batches) for piece in zip(batch[0].to_pylist(), batch[1].to_pylist()))
        for found in records_in(pieces):
            rows.append(found)
            size += len(found["block"])
            if size > 1 << 22:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(list(zip(names, kinds))))
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(list(zip(names, kinds))))

    segments_dir = scratch_dir(spark, "archive-segments")
    content.select(F.input_file_name(), F.col("value").cast("binary")).mapInArrow(read, SEGMENTS).write.option("compression", "zstd").parquet(segments_dir)
    segments = spark.read.schema(SEGMENTS).parquet(segments_dir)
    whole = segments.where("number is null").withColumn("blocks", F.array("block"))
    parts = F.array_sort(F.collect_list(F.struct("number", "block")))
    joined = (
        segments.where("number is not null").groupBy("origin")
        .agg(*[F.max(c).alias(c) for c in ("digest", "refers_to", "page", "total")], parts.alias("parts"))
        .withColumn("length", F.aggregate("parts", F.lit(0).cast("long"), lambda done, part: done + F.length(part["block"])))
        .withColumn("blocks", F.when(
            (F.col("length") == F.col("total")) & (F.element_at("parts", -1)["number"] == F.size("parts")), F.col("parts.block")
        ).otherwise(F.raise_error(F.concat(F.lit("Segments are missing of "), F.col("origin")))))
        .select("origin", F.lit("response").alias("type"), "digest", "refers_to", "page", "blocks")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            payloads = []
            for kind, blocks in zip(batch["type"].to_pylist(), batch["blocks"].to_pylist()):
                head, _, body = b"".join(blocks).partition(END)
                is_chunked = b"transfer-encoding: chunked" in head.lower()
                payloads.append(None if kind == "revisit" else unchunked(body) if is_chunked else body)
            keys = [[None if v is None else unquote(v.strip("<>").removeprefix(IDENTITY)) for v in batch[c].to_pylist()]
                    for c in ("origin", "page", "refers_to")]
            digests = pa.array([d and d.removeprefix("sha256:") for d in batch["digest"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[0], pa.string()), pa.array(keys[1], pa.string()), batch["type"], digests,
                 pa.array(keys[2], pa.string()), pa.array(payloads, pa.binary())],
                names=["record", "key", "type", "digest", "refers_to", "payload"],
            )

    return whole.select(joined.columns).union(joined).mapInArrow(
        decode, "record string, key string, type string, digest string, refers_to string, payload binary"
    )


def page_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives and read back."""
    folder, found_dir = scratch_dir(spark, "archives"), scratch_dir(spark, "archived-pages")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    read_archives(spark, folder).select(
        F.col("record").cast("long").alias("record"), F.col("key").cast("long").alias("page_id"), F.col("type").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"),
        F.length("payload").cast("long").alias("own_bytes"), F.sha2("payload", 256).alias("own_digest"),
    ).write.parquet(found_dir)
    found = spark.read.parquet(found_dir)
    # A revisit has the payload of the page it refers to.
    payload = found.where("record_type = 'response'").select(
        F.col("record").alias("holder"), F.col("page_id").alias("holder_id"), F.col("own_bytes").alias("payload_bytes"), F.col("own_digest").alias("payload_digest")
    )
    return join_values(found.withColumn("holder", F.coalesce("refers_to", "record")), payload, "holder").select(
        "page_id", "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), F.col("holder_id")).alias("refers_to"),
    )
