"""WARC archives of web pages: written with one gzip member per record, read back in splits.

Writing: each task writes one archive under a name of its own and reports it only
once it is complete, so a task that is run again leaves a file that nobody reads.

Reading: an archive is cut into byte ranges, and each task scans its range for the
gzip magic number.  A match may be chance, so it counts only if the bytes there
decompress to a WARC header.  A task owns the records that start in its range, and
reads beyond its end to finish the last one; so one large archive is read by many
tasks and every record exactly once.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.session import checkpointed, join_path, shared_dir

#: Start of a gzip member that holds deflated data.
MAGIC = b"\x1f\x8b\x08"
#: Equal payloads from this size on are stored once; later records refer to the first.
REVISIT_BYTES = 1000
#: Bytes of an archive that one task scans for records.
SPLIT_BYTES = 8 << 20
#: Bytes fetched from an archive at a time, and bytes decompressed at a time.
CHUNK, FEED = 1 << 20, 1 << 14
#: Parts into which one often repeated payload's rows are dealt.
SALTS = 64

RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def warc_record(page_id, url, html: bytes, digest: str, refers_to, date: str) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http + html if refers_to is None else http
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Page-ID": "" if page_id is None else page_id,
    }
    if refers_to is not None:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": record_id(refers_to), "Refers-To-Page-ID": refers_to}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(text.encode() + block + b"\r\n\r\n") + deflate.flush()


def read_headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> dict:
    """The columns of ``RECORD`` from one decompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    head = read_headers(head)
    http, _, payload = rest[: int(head["content-length"])].partition(b"\r\n\r\n")
    number = lambda name: int(head[name]) if head.get(name) else None
    digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
    revisit = head["warc-type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {head['warc-record-id']}")
    return {"page_id": number("page-id"), "record_type": head["warc-type"], "payload_digest": digest,
            "payload_bytes": int(read_headers(http)["content-length"]) if revisit else len(payload),
            "refers_to": number("refers-to-page-id"), "url": head["warc-target-uri"],
            "payload": None if revisit else payload}


def with_revisits(pages: DataFrame) -> DataFrame:
    """page_id, url, html (bytes), digest and refers_to: the page that stores an equal payload.

    Only repeated payloads are looked up.  Their rows are dealt by payload and
    part of the page ids, so one payload in a third of all pages is no hot key.
    """
    html = F.coalesce(pages["html"].cast("binary"), F.lit(b""))
    pages = pages.select(pages["page_id"], pages["url"].cast("string").alias("url"), html.alias("html"))
    pages = pages.withColumn("digest", F.sha1("html")).withColumn(
        "salt", F.when(F.length("html") >= REVISIT_BYTES, F.pmod(F.xxhash64("page_id"), F.lit(SALTS))))
    stored = (pages.where("salt is not null").groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first", F.explode(
                  F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt")))
    return pages.join(stored, ["digest", "salt"], "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder``; return path and bytes of each archive.

    NULL html is an empty payload.  No rows give no archives.
    """
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, size, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out = out or store.open_output_stream(path, compression=None)
                size += out.write(record := warc_record(*row, date)) or len(record)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    spark = pages.sparkSession
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(where)
    return checkpointed(with_revisits(pages).mapInArrow(write, "path string, bytes long"))


def records_in(file, start: int, end: int) -> Iterator[bytes]:
    """The decompressed records whose gzip members start in [start, end); a record without its end raises an error."""
    file.seek(start)
    data, base, at = b"", start, 0  # data[0] is byte base of the file

    while True:
        at = data.find(MAGIC, at)
        if at < 0:  # the last bytes may be the start of a magic number
            cut = max(0, len(data) - len(MAGIC) + 1)
            more = file.read(CHUNK) if base + cut < end else b""
            if not more:
                return
            data, base, at = data[cut:] + more, base + cut, 0
            continue
        if base + at >= end:
            return
        inflate, record, fed = zlib.decompressobj(31), bytearray(), at
        try:
            while not inflate.eof:
                if fed == len(data):
                    data += (more := file.read(CHUNK))
                    if not more:
                        if record.startswith(b"WARC/"):
                            raise EOFError(f"the archive ends within the record at byte {base + at}")
                        break
                record += inflate.decompress(data[fed : fed + FEED])
                fed = min(len(data), fed + FEED)
                if not record.startswith(b"WARC/"[: len(record)]):
                    break
        except zlib.error:
            record.clear()
        if inflate.eof and record.startswith(b"WARC/"):
            yield bytes(record)
            at = fed - len(inflate.unused_data)
        else:
            at += 1


def read_archives(archives: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of ``archives`` (path, bytes), with the columns of ``RECORD``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        names = [field.split()[0] for field in RECORD.split(", ")]
        types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]] for f in RECORD.split(", ")]

        def batch(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types, strict=True)], names)

        for ranges in batches:
            for path, size, start in zip(*(c.to_pylist() for c in ranges.columns), strict=True):
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for record in records_in(file, start, min(size, start + split_bytes)):
                        rows.append(parse_record(record))
                        held += len(record)
                        if held > 4 << 20:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)

    ranges = archives.where("bytes > 0").select("path", "bytes", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    # With their number given, the ranges stay apart; they are tiny rows, which Spark would otherwise put into one task.
    number = archives.where("bytes > 0").agg(F.sum(F.ceil(F.col("bytes") / F.lit(split_bytes)))).first()[0] or 1
    return ranges.repartition(int(number), "path", "start").mapInArrow(read, RECORD)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and list the records read back."""
    folder = join_path(shared_dir(spark), "archives", uuid.uuid4().hex)
    archives = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
