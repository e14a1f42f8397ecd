"""Writing crawled pages as WARC archives and reading captures back.

A capture is a request, a response (or a revisit, where an equal payload is
stored already) and a metadata record. The last two name the response they
belong to in their concurrent-to field.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.rows import as_bytes, numbered, stored

#: Captures in one archive file.
CAPTURES_PER_FILE = 2000
#: Bytes of payload that a reading task passes on at once.
_PASS_ON = 4 << 20

RECORD = ("type string, id string, concurrent_to string, refers_to string, uri string, date string, "
          "digest string, length long, fields map<string,string>, payload binary")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, as archives write it."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are four digits of base 32.
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, fields: dict[str, Column], block: Column) -> Column:
    """One record without its closing blank lines; null fields are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat_ws("\r\n", F.lit(f"WARC/1.1\r\nWARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id), *lines,
                       F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0, date: str | None = None) -> None:
    """Write each page as a capture to gzipped archive files in the new folder ``path``.

    The payload is the page in UTF-8; null is empty. Of pages with equal
    payloads of at least ``least_bytes`` bytes, the one with the largest id (null ids
    count as larger) is stored and the others become revisits. Repeated rows are captures of
    their own. A null address is left out. Other columns are ignored.
    """
    rows = numbered(pages, id_col, html_col, url=url_col).withColumn("text", F.coalesce("text", F.lit("")))
    payload = F.encode("text", "UTF-8")
    slim = stored(rows.select("row", base32_sha1(payload).alias("digest"), F.octet_length("text").cast("long").alias("length")), "payloads")
    last = stored(slim.where(F.col("length") >= least_bytes).groupBy("digest").agg(F.max("row").alias("stored"), F.count("*").alias("n")).where("n > 1"), "repeated-payloads")
    again = slim.join(last, "digest", "left").select("row", "digest", "length", F.when(F.col("row") < F.col("stored"), F.col("stored")).alias("stored"))

    def name(kind: str, row: str) -> Column:
        digest = F.md5(F.concat(F.lit(f"{kind}:"), F.col(row).cast("string")))
        return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")

    main = name("response", "row")
    common = {
        "WARC-Date": F.lit(date) if date else F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
    }
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("length").cast("string"), F.lit("\r\n\r\n"))
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"), "Content-Type": F.lit("application/http;msgtype=response")}
    revisit = {"WARC-Refers-To": name("response", "stored"), "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")}
    beside = {**common, "WARC-Concurrent-To": main}
    capture = F.concat_ws(
        "\r\n\r\n",
        _record("request", name("request", "row"), {**beside, "Content-Type": F.lit("application/http;msgtype=request")}, F.concat(F.lit("GET "), F.coalesce(common["WARC-Target-URI"], F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))),
        F.when(F.col("stored").isNull(), _record("response", main, {**common, **digest}, F.concat(http, "text")))
        .otherwise(_record("revisit", main, {**common, **digest, **revisit}, http)),
        _record("metadata", name("metadata", "row"), {**beside, "Content-Type": F.lit("application/warc-fields")},
                F.concat_ws("", F.concat(F.lit("page-id: "), F.col("doc_id").cast("string"), F.lit("\r\n")))))
    rows.join(again, "row").select(capture.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip") \
        .option("maxRecordsPerFile", CAPTURES_PER_FILE).text(path)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n") if b":" in line)
    return {k.decode().lower(): v.strip().decode() for k, _, v in pairs}


def parse_archive(file: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive, in the columns of ``RECORD``."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = []
        while (line := file.readline()) not in (b"\r\n", b""):
            head.append(line)
        warc = _fields(b"".join(head))
        block = file.read(int(warc["content-length"]))
        fields, payload = {}, None
        length = len(block)
        if warc.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            fields = _fields(http.partition(b"\r\n")[2])
            length = int(fields.get("content-length", len(payload)))
        elif warc.get("content-type") == "application/warc-fields":
            fields = _fields(block)
        yield {
            "type": warc["warc-type"], "id": warc["warc-record-id"], "concurrent_to": warc.get("warc-concurrent-to"),
            "refers_to": warc.get("warc-refers-to"), "uri": warc.get("warc-target-uri"), "date": warc.get("warc-date"),
            "digest": warc.get("warc-payload-digest", "").removeprefix("sha1:") or None, "length": length,
            "fields": list(fields.items()), "payload": payload,
        }


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text = pa.string()
    schema = pa.schema([("type", text), ("id", text), ("concurrent_to", text), ("refers_to", text), ("uri", text), ("date", text),
                        ("digest", text), ("length", pa.int64()), ("fields", pa.map_(text, text)), ("payload", pa.binary())])
    for batch in batches:
        for content in as_bytes(batch.column("content")):
            ready, size = [], 0
            for record in parse_archive(gzip.open(io.BytesIO(content))):
                ready.append(record)
                size += len(record["payload"] or b"")
                if size > _PASS_ON:
                    yield pa.RecordBatch.from_pylist(ready, schema)
                    ready, size = [], 0
            yield pa.RecordBatch.from_pylist(ready, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped archives under ``path``."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: its ``id`` and the nested ``request``, ``response`` (or revisit) and ``metadata``.

    Records meet through their concurrent-to identifiers. A part that is
    missing is null; of repeated parts one is kept. Drop ``payload`` from the
    records first where it is not needed, so that it is not shuffled.
    """
    whole = F.struct(*(c for c in records.columns if c != "concurrent_to"))
    part = lambda *types: F.first(F.when(F.col("type").isin(*types), whole), ignorenulls=True)
    return records.groupBy(F.coalesce("concurrent_to", "id").alias("id")) \
        .agg(part("request").alias("request"), part("response", "revisit").alias("response"), part("metadata").alias("metadata"))
