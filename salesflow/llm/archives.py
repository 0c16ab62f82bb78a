"""Legacy ARC archives converted to WARC, written and read back.

An ARC record is a header line and as many bytes as it declares. Version 1 lines have five fields,
version 2 lines ten. Each becomes a WARC record with an identifier, a timestamp, a type and digests
made from it. Of equal payloads the first is kept as a response; later ones only refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a header line by version; the last one is always the length.
ARC_FIELDS = {
    1: ("url", "ip", "date", "type", "length"),
    2: ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
# Payloads below this many bytes are always written in full.
LEAST_SHARED = 100
RECORDS_PER_FILE = 5_000
_END = "\r\n\r\n"
_PLACE = "<urn:archive-record:"


@dataclass
class ArcRecord:
    url: str
    ip: str
    date: str
    type: str
    content: bytes


def read_arc(data: bytes) -> Iterator[ArcRecord]:
    """Records of an ARC file or of a part of one that begins at a header line.

    The line that opens a file (``filedesc:``) gives no record. A line with another number of
    fields, or a length that runs past the end, is an error: what follows cannot be trusted.
    """
    at = 0
    while at < len(data):
        if data[at:at + 1] in (b"\n", b"\r"):  # between records
            at += 1
            continue
        end = data.find(b"\n", at)
        fields = data[at:end if end >= 0 else len(data)].decode("utf-8", "replace").split(" ")
        names = next((n for n in ARC_FIELDS.values() if len(n) == len(fields)), None)
        if end < 0 or names is None or not fields[-1].strip().isdigit():
            raise ValueError(f"not an ARC header line at byte {at}: {fields[:2]}")
        own = dict(zip(names, fields))
        at = end + 1 + int(own["length"])
        if at > len(data):
            raise ValueError(f"an ARC record declares {own['length']} bytes, past the end of the data")
        if not own["url"].startswith("filedesc:"):
            yield ArcRecord(own["url"], own["ip"], own["date"], own["type"], data[end + 1:at])


def _parsed(archives: DataFrame) -> DataFrame:
    """One row per record: ``place``, url, ip, timestamp, http (its protocol header), payload."""
    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for place, data in zip(frame["place"], frame["arc"]):
                for record in read_arc(bytes(data)):
                    cut = record.content.find(b"\r\n\r\n") + 4 if record.content.startswith(b"HTTP/") else 0
                    d = record.date.ljust(14, "0")
                    rows.append((place, record.url, record.ip, f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
                                 record.content[:max(cut, 0)], record.content[max(cut, 0):]))
            yield pd.DataFrame(rows, columns=["place", "url", "ip", "timestamp", "http", "payload"])
    return archives.select(F.col("place").cast("long"), "arc").where("place is not null and arc is not null").mapInPandas(
        parse, "place long, url string, ip string, timestamp string, http binary, payload binary")


def _name(place: Column) -> Column:
    return F.concat(F.lit(_PLACE), place.cast("string"), F.lit(">"))


def to_warc(archives: DataFrame) -> DataFrame:
    """``(place, record)``: a WARC record, as bytes, for each ARC record.

    ``archives`` has ``place``, a number that orders the records and names them, and ``arc``,
    the bytes of one record with its header line. Rows without bytes or place give none.
    """
    records = _parsed(archives).withColumn("digest", F.sha2("payload", 256)).withColumn(
        "size", F.octet_length("payload").cast("long"))
    first = records.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first")
    told = records.join(first, "digest", "left")
    revisit = F.coalesce((F.col("first") < F.col("place")) & (F.col("size") >= LEAST_SHARED), F.lit(False))
    web = F.octet_length("http") > 0
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    revisit_lines = F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
        _name(F.col("first")), F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").when(web, "response").otherwise("resource"),
        F.lit("\r\nWARC-Record-ID: "), _name(F.col("place")), F.lit("\r\nWARC-Date: "), F.col("timestamp"),
        F.lit("\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-IP-Address: "), F.col("ip"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit("\r\nWARC-Block-Digest: sha256:"), F.sha2(block, 256),
        F.lit("\r\nX-Payload-Length: "), F.col("size").cast("string"), F.lit("\r\n"),
        F.when(revisit, revisit_lines).otherwise(""),
        F.lit("Content-Type: "), F.when(web, "application/http; msgtype=response").otherwise("application/octet-stream"),
        F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(_END))
    return told.select("place", F.concat(F.encode(header, "UTF-8"), block).alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write WARC records as gzip files of at most ``RECORDS_PER_FILE`` records each."""
    # The text writer puts out the bytes as they are, and the end of a record after each.
    records.select(F.col("record").cast("string")).write.option("lineSep", _END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not a WARC record at byte {at}")
        header = dict(re.split(r":\s*", line, maxsplit=1) for line in lines[1:])
        start = end + 4
        at = start + int(header["Content-Length"])
        yield header, data[start:at]
        at += 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``(place, url, record_type, refers_to, payload_bytes, payload_digest, payload)``.

    Digests are computed from the bytes read and compared with the header. A revisit has no
    payload of its own; its digest and length are those of the record it refers to.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                rows = []
                for header, block in _read_records(gzip.decompress(content)):
                    kind, told = header["WARC-Type"], header["WARC-Payload-Digest"].removeprefix("sha256:")
                    payload, size = None, int(header["X-Payload-Length"])
                    if kind != "revisit":
                        payload = block[block.find(b"\r\n\r\n") + 4:] if kind == "response" else block
                        if (size, told) != (len(payload), hashlib.sha256(payload).hexdigest()):
                            raise ValueError(f"damaged record {header['WARC-Record-ID']}")
                    place, refers = (int(x[len(_PLACE):-1]) if x else None
                                     for x in (header["WARC-Record-ID"], header.get("WARC-Refers-To")))
                    rows.append((place, header["WARC-Target-URI"], kind, refers, size, told, payload))
                    if len(rows) == 1_000:
                        yield _rows(rows)
                        rows = []
                yield _rows(rows)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(read, "place long, url string, record_type string, refers_to long, payload_bytes long, "
                                   "payload_digest string, payload binary")


def _rows(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["place", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])
    return out.astype({"refers_to": "Int64"})
