"""Legacy ARC web archives converted to WARC, and reading of WARC archives.

An ARC file starts with a record about itself whose body names the format's
version. The version tells which fields the header line of every record has;
the last one is the length of the content that follows. WARC wants more than
ARC knows, so identifiers, dates, types and digests are derived from the
record: the same archive always converts to the same WARC records.

Archives are read with Spark's binary reader, one row for each file, and
unpacked as a stream inside the task. They may be plain or gzip files. WARC
archives are written as text whose line ends are those that close a record.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from listenlab.llm.common import saved

# Fields of a record's header line by the format's version.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "content_type", "length"],
    "2": ["url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"],
}
ARC_COLUMNS = "archive string, position long, url string, ip string, date string, content_type string, http_header binary, payload binary, problem string"
WARC_COLUMNS = "archive string, headers map<string,string>, http_header binary, payload binary"
RECORD_END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Shorter payloads are stored again rather than referred to.
LEAST_REVISIT = 100
# Content that a task gathers before it passes records on.
BATCH_BYTES = 8_000_000


def _split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its closing empty line, and the payload; all is payload where there is no header."""
    end = content.find(b"\r\n\r\n") + 4
    return (content[:end], content[end:]) if content.startswith(b"HTTP/") and end > 3 else (b"", content)


def arc_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Records of one archive.

    ``problem`` tells of content shorter than declared (``truncated``) and of a
    line that is no header (``header``). What follows such a line can't be
    found, so it is the last record.
    """
    fields, position = ARC_FIELDS["1"], 0
    while line := stream.readline():
        if line.strip():
            # Stray spaces in an address belong to it: all other fields are single words.
            values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
            found = dict(zip(fields, values))
            if len(values) < len(fields) or not (found["length"].isascii() and found["length"].isdigit()):
                yield {"position": position, "problem": "header", "payload": line}
                return
            content = stream.read(int(found["length"]))
            if position == 0 and found["url"].startswith("filedesc:"):
                # The archive's own record has version 1 fields in archives of either version.
                fields = ARC_FIELDS.get(content[:1].decode("latin-1"), fields)
            header, payload = _split_http(content)
            short = len(content) < int(found["length"])
            yield {name: found[name] for name in ("url", "ip", "date", "content_type")} | {
                "position": position, "http_header": header, "payload": payload, "problem": "truncated" if short else None}
            position += 1


def warc_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Records of one archive; header names in lower case."""
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            headers = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip().lower()] = value.strip()
            header, payload = _split_http(stream.read(int(headers["content-length"])))
            yield {"headers": list(headers.items()), "http_header": header, "payload": payload}


def _read(spark: SparkSession, path: str, records: Callable[[io.BufferedIOBase], Iterator[dict]], columns: str) -> DataFrame:
    names = [c.split()[0] for c in columns.split(", ")]
    kinds = {"position": pa.int64(), "http_header": pa.binary(), "payload": pa.binary(), "headers": pa.map_(pa.string(), pa.string())}

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({n: pa.array([r.get(n) for r in rows], kinds.get(n, pa.string())) for n in names})

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                raw = io.BytesIO(content.as_buffer())
                stream = gzip.GzipFile(fileobj=raw) if raw.getbuffer()[:2] == b"\x1f\x8b" else raw
                rows, size = [], 0
                for record in records(io.BufferedReader(stream)):
                    rows.append({"archive": path.as_py().rsplit("/", 1)[-1]} | record)
                    size += len(record["payload"])
                    if size > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, columns)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC archives in a folder, each archive's own first."""
    return _read(spark, path, arc_records, ARC_COLUMNS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC archives in a folder, with their headers as a map."""
    return _read(spark, path, warc_records, WARC_COLUMNS)


def record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), key.cast("string"), F.lit(">"))


def to_warc(records: DataFrame, key: str = "key") -> DataFrame:
    """One column ``record`` with the WARC record of every ARC record.

    Captures become ``response`` records, other content ``resource`` and an
    archive's own record ``warcinfo``. Of responses with the same payload of
    ``LEAST_REVISIT`` bytes or more, that of the lowest ``key`` keeps it; the
    others become ``revisit`` records that refer to it. ``key`` must tell
    records apart; those without one are named by archive and position and keep
    their payload. Records with a ``problem`` are left out: look for them in
    the input. No records give no rows.
    """
    names = [c.split()[0] for c in ARC_COLUMNS.split(", ")]
    records = records.select(*names, F.col(key).alias("_key"))
    key = "_key"
    own = F.coalesce(F.col(key).cast("string"), F.concat_ws("/", "archive", "position"))
    sound = records.where("problem is null").withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.length("payload"))
    captured = F.length("http_header") > 0
    # Payloads are only read for their digests here; the archives are unpacked again to write them.
    prints = saved(sound.where(captured & F.col(key).isNotNull() & (F.col("size") >= LEAST_REVISIT)).select(F.col(key).alias("later"), "digest"))
    firsts = prints.groupBy("digest").agg(F.min("later").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    again = saved(prints.join(firsts, "digest").where("later > first").select("later", "first"))

    rows = sound.join(again, F.col(key) == F.col("later"), "left")
    revisit = F.col("first").isNotNull()
    kind = (F.when(revisit, "revisit").when(captured, "response")
            .when(F.col("url").startswith("filedesc:"), "warcinfo").otherwise("resource"))
    # ARC dates have 14 digits; what older ones lack is filled up with the start of that period.
    date = F.concat("date", F.expr("substring('00000101000000', length(date) + 1)"))
    date = F.regexp_replace(date, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    block = F.when(revisit, F.col("http_header")).otherwise(F.concat("http_header", "payload"))
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id(own),
        "WARC-Date": date,
        "WARC-Target-URI": F.when(kind != "warcinfo", F.col("url")),
        "WARC-Filename": F.when(kind == "warcinfo", F.col("archive")),
        "WARC-IP-Address": F.when(captured & (F.col("ip") != "0.0.0.0"), F.col("ip")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "Payload-Length": F.col("size"),
        "WARC-Profile": F.when(revisit, SAME_PAYLOAD),
        "WARC-Refers-To": record_id(F.col("first")),
        "Content-Type": F.when(captured, "application/http; msgtype=response").otherwise(F.col("content_type")),
        "Content-Length": F.length(block),
    }
    # A field without a value is left out.
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields.items()))
    return rows.select(F.concat(F.concat(lines, F.lit("\r\n\r\n")).cast("binary"), block).alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write the ``record`` column as gzip WARC archives into the new folder ``path``."""
    (records.select(F.col("record").cast("string")).write
     .option("lineSep", RECORD_END).option("compression", "gzip").text(path))
