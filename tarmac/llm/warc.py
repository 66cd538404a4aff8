"""WARC archives in which equal payloads are stored once.

Headers are grouped by payload digest: of equal payloads one stays a response, the
others become revisit records that refer to it.  Payloads themselves are never
grouped, so a page served at very many addresses costs no more than any other.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import filled, sized, stored, table
from tarmac.session import work_path

# A task reads a file whole, so files stay near this size.  Smaller records are written by the thousand.
FILE_BYTES = 256 << 20
RECORDS_PER_FILE = 2_000
LARGE_BYTES = FILE_BYTES // RECORDS_PER_FILE
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
          "payload_bytes long, refers_to string, payload binary")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32, 32 characters."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_urn(key: Column) -> Column:
    """A record's id: a UUID of version 8 that holds the 64-bit number ``key``."""
    digits = F.lpad(F.lower(F.hex(key)), 16, "0")
    return F.concat(F.lit("urn:uuid:00000000-"), F.substring(digits, 1, 4), F.lit("-8000-8000-"),
                    F.substring(digits, 5, 12))


def record_key(urn: Column) -> Column:
    """The number that :func:`record_urn` put into a record's id."""
    return F.conv(F.concat(F.substring(urn, 19, 4), F.substring(urn, 34, 12)), 16, -10).cast("long")


def revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Which records repeat another's payload: (record_id, refers_to).

    ``headers`` has record_id, payload_digest and payload_bytes.  Of records with an
    equal digest and length that one with the largest id is the original.  Payloads
    under ``least_bytes`` are never revisits.
    """
    same = ["payload_digest", "payload_bytes"]
    long_enough = headers.where(F.col("payload_bytes") >= least_bytes)
    originals = long_enough.groupBy(*same).agg(F.max("record_id").alias("refers_to"), F.count("*").alias("n"))
    return (long_enough.join(originals.where("n > 1").drop("n"), same)
            .where("record_id != refers_to").select("record_id", "refers_to"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, key: str = "page_id", url: str = "url",
                   html: str = "html") -> None:
    """Write every page as a WARC 1.1 record under ``path``, repeated payloads as revisits.

    ``key`` must be a unique whole number.  A null payload is empty; a null url leaves the
    target out.  Line breaks in an url are dropped, as a header is one line.  An empty table
    gives an archive without records.
    """
    records = pages.select(F.col(key).cast("long").alias("record_id"),
                           F.regexp_replace(F.col(url), r"[\r\n]", "").alias("target_uri"), filled(html).alias("payload"))
    records = records.withColumns({"payload_digest": base32_sha1(F.col("payload")),
                                   "payload_bytes": F.octet_length("payload").cast("long")})
    known = stored(revisits(records.drop("payload"), least_bytes), "revisits")
    records = records.join(sized(known), "record_id", "left")

    again = F.col("refers_to").isNotNull()
    named = lambda key: F.concat(F.lit("<"), record_urn(F.col(key)), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), line("Content-Type", F.lit("text/html; charset=utf-8")),
                    line("Content-Length", F.col("payload_bytes").cast("string")), F.lit("\r\n"))
    body = F.when(again, F.lit("")).otherwise(F.col("payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", named("record_id")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                         "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.col("target_uri")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.coalesce(line("WARC-Refers-To", named("refers_to")), F.lit("")),
        F.when(again, line("WARC-Profile", F.lit(REVISIT_PROFILE))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")),
        F.lit("\r\n"), http, body)

    def write(some: DataFrame, most: int) -> None:
        (some.select(record).write.mode("append").option("lineSep", "\r\n\r\n")  # what ends every record
         .option("maxRecordsPerFile", most).text(path))

    largest = records.agg(F.max("payload_bytes")).first()[0] or 0
    write(records.where(F.col("payload_bytes") < LARGE_BYTES) if largest >= LARGE_BYTES else records, RECORDS_PER_FILE)
    if largest >= LARGE_BYTES:
        write(records.where(F.col("payload_bytes") >= LARGE_BYTES), max(1, FILE_BYTES // largest))


def read_header(stream: BinaryIO) -> dict[str, str]:
    """Header fields up to the next empty line, by their lower-case names; continued lines are joined."""
    fields, name = {}, None
    while (line := stream.readline()).strip():
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of one archive, plain or compressed, each found by the length that its header states.

    Payloads are what the server sent for a response, the whole content for other records, and None for revisits.
    """
    stream = gzip.open(io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        header = read_header(stream)
        content = stream.read(int(header["content-length"]))
        kind, payload, size = header["warc-type"], content, len(content)
        if header.get("content-type", "").startswith("application/http"):
            inner = io.BytesIO(content)
            inner.readline()
            http = read_header(inner)
            payload = content[inner.tell():]
            size = int(http.get("content-length", len(payload))) if kind == "revisit" else len(payload)
        yield (header["warc-record-id"].strip("<>"), kind, header.get("warc-target-uri"), header.get("warc-date"),
               header.get("warc-payload-digest", "").removeprefix("sha1:") or None, size,
               header.get("warc-refers-to", "").strip("<>") or None, None if kind == "revisit" else payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, from whichever crawler; revisits have no payload of their own."""
    names = [field.split()[0] for field in RECORD.split(", ")]

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for data in frame["content"]:
                yield pd.DataFrame(parse_archive(data), columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD)


def with_payloads(records: DataFrame) -> DataFrame:
    """``records`` with every revisit's payload filled in from a response of the same payload digest.

    A revisit whose response lies in none of the archives keeps a null payload.
    """
    originals = (records.where("record_type = 'response' and payload_digest is not null")
                 .groupBy("payload_digest").agg(F.min_by("payload", "record_id").alias("original")))
    again = F.when(F.col("record_type") == "revisit", F.col("payload_digest"))
    return (records.withColumn("__again", again)
            .join(originals.withColumnRenamed("payload_digest", "__again"), "__again", "left")
            .withColumn("payload", F.coalesce("payload", "original")).drop("original", "__again"))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and list what the archives hold."""
    archives = work_path(spark, "archives", unique=True)
    write_archives(table(spark, path, "pages"), archives)
    return read_archives(spark, archives).select(
        record_key(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        record_key(F.col("refers_to")).alias("refers_to"))
