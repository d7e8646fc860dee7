"""Web pages as WARC records in ZIP archives, and reading them back by ranges.

Each archive holds two stored members: ``archive/data.warc.gz``, in which every record
is compressed by itself, and ``indexes/index.cdxj``, with a line for each record that
says where it is.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.files import create_file, open_file, written_once
from tally.llm.zip_archive import ZipArchive
from tally.sources.workdir import new_work_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page: int | None) -> str:
    return f"urn:page:{'' if page is None else page}"


def _page(name: str) -> int | None:
    number = name.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def warc_record(page: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One record. With an ``original``, a revisit of it that leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    fields = [
        ("WARC-Type", "response" if original is None else "revisit"),
        ("WARC-Record-ID", f"<{_name(page)}>"),
        ("WARC-Date", date),
        # White space and control characters can't stand in a header.
        ("WARC-Target-URI", quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~")),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if original is not None:
        fields += [("WARC-Refers-To", f"<{_name(original)}>"), ("WARC-Profile", _SAME_PAYLOAD)]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's headers, its HTTP headers and its payload."""

    def headers(text: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])

    head, _, rest = record.partition(b"\r\n\r\n")
    fields = headers(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, headers(http), payload


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, archive, data, lines, at = None, None, None, [], 0
        for batch in batches:
            for page, url, html, original in zip(*batch.columns, strict=True):
                if archive is None:
                    path, sink = create_file(folder, ".wacz")
                    archive = zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED)
                    data = archive.open(zipfile.ZipInfo(DATA), "w", force_zip64=True)
                payload = bytes(html.as_buffer()) if html.is_valid else b""
                record = warc_record(page.as_py(), url.as_py(), payload, original.as_py(), date)
                packed = gzip.compress(record, 4, mtime=0)
                data.write(packed)
                lines.append(json.dumps({"page": page.as_py(), "offset": at, "length": len(packed)}))
                at += len(packed)
        if archive is not None:
            data.close()
            archive.writestr(zipfile.ZipInfo(INDEX), "\n".join(lines))
            archive.close()
            sink.close()
            yield pa.record_batch([pa.array([path]), pa.array([len(lines)], pa.int64())], names=["file", "records"])

    return run


def write_warc_archives(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 0,
    date: str = "2000-01-01T00:00:00Z",
) -> DataFrame:
    """Writes a record for each page. Returns a row per archive: ``file`` and ``records``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest
    id becomes a response and the others revisits of it, without the payload. Null
    payloads are empty. A page without an id is a response. ``date`` is the date of
    all records, as the pages have none.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html")
    ).withColumn("digest", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    originals = (
        rows.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("n"))
    )
    repeated = originals.where("n > 1").drop("n")
    revisit = F.when(F.col("page") < F.col("original"), F.col("original"))
    joined = rows.join(repeated, "digest", "left").select("page", "url", "html", revisit.alias("original"))
    folder = new_work_dir(pages.sparkSession, "warc")
    return written_once(joined.mapInArrow(_write(folder, date), "file string, records long"), "warc-files")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = ["page", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    for batch in batches:
        for file in batch.column(0).to_pylist():
            with open_file(file) as source:
                archive, rows = ZipArchive(source), []
                begin = archive.begin(DATA)
                for line in archive.read(INDEX).splitlines():
                    entry = json.loads(line)
                    fields, http, payload = parse_record(
                        gzip.decompress(source.read_at(entry["length"], begin + entry["offset"]))
                    )
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    kind = fields["WARC-Type"]
                    if kind == "response" and (len(payload) != int(http["Content-Length"]) or payload_digest(payload) != digest):
                        raise ValueError(f"the payload of {fields['WARC-Record-ID']} in {file} is damaged")
                    refers = fields.get("WARC-Refers-To")
                    rows.append((_page(fields["WARC-Record-ID"]), int(http["Content-Length"]), digest, kind, refers and _page(refers)))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def read_warc_archives(archives: DataFrame) -> DataFrame:
    """A row per record: page id, payload size and digest, type, and the page it revisits.

    Payloads are checked against their digests.
    """
    return archives.select("file").repartition(max(1, archives.count())).mapInArrow(
        _read, "page long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all ``pages`` to WARC archives and lists the records read back from them."""
    return read_warc_archives(write_warc_archives(spark.read.parquet(f"{root}/pages.parquet"))).withColumnRenamed("page", "page_id")
