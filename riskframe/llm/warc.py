"""Web captures as WARC archives, and back as one nested row per capture.

A capture is three records: the request, the response and a metadata record. The request and the
metadata name the response they belong to (WARC-Concurrent-To). A payload that was captured before
is not stored again: a revisit record takes the response's place and names the response that holds
it. Each record is a gzip member of its own, as archives usually are.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.storage import open_store

FILE_SCHEMA = "file string, captures long"
RECORD_SCHEMA = ("record_id string, kind string, concurrent_to string, refers_to string, target_uri string, "
                 "date string, payload_digest string, headers string, payload binary")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20


def record(kind: str, record_id: str, date: str, block: bytes, content_type: str, **more: str | None) -> bytes:
    """One WARC record as a gzip member. Names in ``more`` have _ for -; line ends in values go."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              **{k.replace("_", "-"): " ".join(v.split()) for k, v in more.items() if v is not None},
              "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def members(source) -> Iterator[bytes]:
    """The gzip members of an open file, one at a time."""
    rest = b""
    while rest := rest or source.read(CHUNK):
        unpack, parts = zlib.decompressobj(31), []
        while True:
            parts.append(unpack.decompress(rest))
            if unpack.eof:
                rest = unpack.unused_data
                break
            if not (rest := source.read(CHUNK)):
                raise ValueError("the archive ends inside a record")
        yield b"".join(parts)


def parse_record(data: bytes) -> dict:
    """A record's columns. A response whose payload does not fit its digest raises ValueError."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    block, kind = rest[:int(fields["Content-Length"])], fields["WARC-Type"]
    headers, _, payload = block.partition(b"\r\n\r\n") if kind in ("request", "response", "revisit") else (block, b"", b"")
    digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
    if kind == "response" and digest and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not fit its digest")
    strip = lambda name: fields[name].strip("<>") if name in fields else None
    return {"record_id": strip("WARC-Record-ID"), "kind": kind, "concurrent_to": strip("WARC-Concurrent-To"),
            "refers_to": strip("WARC-Refers-To"), "target_uri": fields.get("WARC-Target-URI"), "date": fields["WARC-Date"],
            "payload_digest": digest, "headers": headers.decode(errors="replace"), "payload": payload if kind == "response" else None}


def with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Pages (``id``, ``url``, ``html``) with ``digest``, ``size``, ``record_id`` and ``refers_to``.

    Of equal payloads of at least ``min_bytes`` bytes the one with the largest id is stored. Rows
    that repeat an id are numbered, and of those with an equal payload the first is stored.
    """
    # Reading the ids alone is cheap, and without repeated ones the pages need no shuffle to be numbered.
    unique = pages.groupBy("id").count().where("count > 1").isEmpty()
    number = F.lit(1) if unique else F.row_number().over(Window.partitionBy("id").orderBy("digest", "url"))
    numbered = (pages.withColumn("digest", F.sha1("html")).withColumn("size", F.octet_length("html"))
                .withColumn("n", number)
                .withColumn("record_id", F.concat(F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("none")),
                                                  F.lit(":"), F.col("n").cast("string"))))
    stored = (numbered.where(F.col("size") >= min_bytes).groupBy("digest")
              .agg(F.max_by("record_id", F.struct("id", -F.col("n"))).alias("stored"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    return (numbered.join(stored, "digest", "left")
            .withColumn("refers_to", F.when(F.col("stored") != F.col("record_id"), F.col("stored"))).drop("stored", "n"))


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", revisit_min_bytes: int = 1000,
                   id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write every page's capture to gzipped WARC files in ``folder``; returns the list of files.

    Null html counts as empty and a null url as none. The list is saved in the folder's ``files``
    table once all files are complete; what a lost or repeated task leaves behind is not listed.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, out, n = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if out is None:
                store, path = open_store(folder)
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            for page in batch.itertuples():
                url = page.url if isinstance(page.url, str) else None
                refers_to = page.refers_to if isinstance(page.refers_to, str) else None
                common = {"WARC_Target_URI": url}
                payload = page.html.encode()
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                out.write(record("request", f"{page.record_id}:request", date, b"GET / HTTP/1.1\r\n\r\n",
                                 "application/http; msgtype=request", WARC_Concurrent_To=f"<{page.record_id}>", **common))
                digest = {"WARC_Payload_Digest": f"sha1:{page.digest}"}
                if refers_to:
                    out.write(record("revisit", page.record_id, date, http, "application/http; msgtype=response",
                                     WARC_Refers_To=f"<{refers_to}>", WARC_Profile=REVISIT_PROFILE, **digest, **common))
                else:
                    out.write(record("response", page.record_id, date, http + payload, "application/http; msgtype=response", **digest, **common))
                out.write(record("metadata", f"{page.record_id}:metadata", date, f"payload-bytes: {len(payload)}\r\n".encode(),
                                 "application/warc-fields", WARC_Concurrent_To=f"<{page.record_id}>", **common))
                n += 1
        if out:
            out.close()
            yield pd.DataFrame({"file": [name], "captures": [n]})

    rows = with_revisits(pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                                      F.coalesce(F.col(html_column), F.lit("")).alias("html")), revisit_min_bytes)
    (rows.select("record_id", "refers_to", "url", "html", "digest").mapInPandas(write, FILE_SCHEMA)
     .write.parquet(f"{folder}/files"))
    return pages.sparkSession.read.schema(FILE_SCHEMA).parquet(f"{folder}/files")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per WARC record of the folder's listed files."""
    files = spark.read.schema(FILE_SCHEMA).parquet(f"{folder}/files")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        for batch in batches:
            for name in batch["file"]:
                rows, size = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                    for data in members(source):
                        rows.append(parse_record(data))
                        size += len(data)
                        if size > 8 * CHUNK:
                            yield pd.DataFrame(rows)
                            rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    return files.repartition(max(1, files.count())).mapInPandas(read, RECORD_SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response``, ``request`` and ``metadata``, the latter two null if missing.

    Requests and metadata join the response or revisit that they are concurrent to. Several of them
    for one response give several rows; records that belong to no response are left out.
    """
    row = F.struct(*[F.col(c) for c in records.columns])
    responses = records.where("kind in ('response', 'revisit')").select(F.col("record_id").alias("capture_id"), row.alias("response"))
    for kind in ("request", "metadata"):
        part = records.where(F.col("kind") == kind).select(F.col("concurrent_to").alias("capture_id"), row.alias(kind))
        responses = responses.join(part, "capture_id", "left")
    return responses
