"""Token ids of documents in binary files with random access.

A file is a row of independent zstandard frames, one for each document, in ascending order of
document id. A frame holds the document's token ids as little-endian unsigned 32-bit integers,
the end id included, and ends with zstandard's own checksum. Behind the documents come two frames
that decompressors skip:

* the document ids, as zstandard-compressed little-endian signed 64-bit integers;
* the seek table of the public zstandard seekable format, with each frame's compressed size,
  size and XXH64 checksum.

So any zstandard tool can unpack a file into one stream of ids, and a reader that wants a few
documents reads the tail and decompresses only their frames. Null ids are stored as the smallest
64-bit integer.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.pieces import as_bytes, read_tokenizer, text_blocks, worker_encoder
from riskframe.llm.storage import fresh_folder, open_store

SKIPPABLE_IDS, SKIPPABLE_SEEK, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
NULL_ID = -(1 << 63)
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
FILE_SCHEMA = "part int, file string, n_documents long, n_ids long"


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to an open binary file; ``close`` writes the tail."""

    def __init__(self, out, level: int = 3):
        self.out, self.pack = out, zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.ids, self.entries, self.n_ids = [], [], 0

    def add(self, doc_id: int | None, data: bytes) -> None:
        frame = self.pack.compress(data)
        self.out.write(frame)
        self.ids.append(NULL_ID if doc_id is None else doc_id)
        self.entries.append((len(frame), len(data), checksum(data)))
        self.n_ids += len(data) // 4

    def close(self) -> None:
        ids = self.pack.compress(np.array(self.ids, "<i8").tobytes())
        self.out.write(struct.pack("<II", SKIPPABLE_IDS, len(ids)) + ids)
        table = np.array([*self.entries, (len(ids) + 8, 0, checksum(b""))], ENTRY).tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE_SEEK, len(table) + 9) + table)
        self.out.write(struct.pack("<IBI", len(self.entries) + 1, 0x80, SEEKABLE_MAGIC))
        self.out.close()


class TokenFileReader:
    """Reads single documents of a token file that can seek."""

    def __init__(self, source, size: int):
        self.source, self.unpack = source, zstandard.ZstdDecompressor()
        source.seek(size - 9)
        frames, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC or flags != 0x80:
            raise ValueError("not a seekable token file with checksums")
        source.seek(size - 9 - frames * ENTRY.itemsize)
        self.table = np.frombuffer(source.read(frames * ENTRY.itemsize), ENTRY)
        self.at = np.concatenate([[0], np.cumsum(self.table["packed"].astype(np.int64))])
        source.seek(int(self.at[frames - 1]) + 8)
        self.ids = np.frombuffer(self.unpack.decompress(source.read(int(self.table["packed"][-1]) - 8)), "<i8")
        #: Token ids of this file before each document.
        self.starts = np.concatenate([[0], np.cumsum(self.table["size"][:-1].astype(np.int64) // 4)])

    def read(self, n: int) -> bytes:
        """The ids of the file's n-th document; raises if they do not fit their checksum."""
        self.source.seek(int(self.at[n]))
        data = self.unpack.decompress(self.source.read(int(self.table["packed"][n])))
        if checksum(data) != self.table["check"][n]:
            raise ValueError(f"document {n} does not fit its checksum")
        return data


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = 0,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and write token files to ``folder``; returns the list of files.

    Documents are sorted by id, null first, and repeated ids by text; ``part`` numbers the files in
    that order. Null and empty texts hold the end id alone. Ids must be integers. The list is saved
    in the folder's ``files`` table once every file is complete, and only listed files count: what
    a lost or repeated task leaves behind is never read.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    end = as_bytes([end_id])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer = worker_encoder(tokenizer.value, counts=False), None
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}.ids.zst"
        for batch in batches:
            if writer is None:
                store, path = open_store(folder)
                store.create_dir(path, recursive=True)
                writer = TokenFileWriter(store.open_output_stream(f"{path}/{name}", compression=None))
            for doc_id, is_null, text in zip(batch["id"], batch["is_null"], batch["text"]):
                ids = [encoder.encode(block) for block in text_blocks(text)]
                writer.add(None if is_null else int(doc_id), b"".join([*ids, end]))
        if writer:
            writer.close()
            yield pd.DataFrame({"part": [part], "file": [name], "n_documents": [len(writer.ids)], "n_ids": [writer.n_ids]})

    ordered = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(0)).alias("id"),
                               F.col(id_column).isNull().alias("is_null"),
                               F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    ordered = (ordered.repartitionByRange(F.desc("is_null"), "id")
               .sortWithinPartitions(F.desc("is_null"), "id", "text"))
    ordered.mapInPandas(write, FILE_SCHEMA).write.parquet(f"{folder}/files")
    return spark.read.schema(FILE_SCHEMA).parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str, wanted: Sequence[int] | None = None) -> DataFrame:
    """Documents of a folder of token files: ``doc_id``, ``start``, ``n_tokens``, ``ids`` (bytes).

    ``start`` counts the ids of all documents before it. ``wanted`` picks documents by id; frames
    of others are not decompressed.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(f"{folder}/files")
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.withColumn("before", F.coalesce(before, F.lit(0)))
    picked = None if wanted is None else np.array(sorted(wanted), np.int64)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        for batch in batches:
            for name, before in zip(batch["file"], batch["before"]):
                size = store.get_file_info(f"{path}/{name}").size
                with store.open_input_file(f"{path}/{name}") as source:
                    reader = TokenFileReader(source, size)
                    places = np.arange(len(reader.ids)) if picked is None else np.flatnonzero(np.isin(reader.ids, picked))
                    for some in np.array_split(places, max(1, len(places) // 500)):
                        data = [reader.read(n) for n in some]
                        yield pd.DataFrame({
                            "doc_id": pd.array(reader.ids[some], "Int64").copy(), "start": before + reader.starts[some],
                            "n_tokens": [len(d) // 4 for d in data], "ids": data,
                            "ids_crc32": [zlib.crc32(d) for d in data]})

    rows = (files.repartition(max(1, files.count())).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids binary, ids_crc32 long"))
    return rows.withColumn("doc_id", F.when(F.col("doc_id") != NULL_ID, F.col("doc_id")))


def token_documents(documents: DataFrame, tokenizer_path: str | None = None, end_id: int = 0,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write token files to a fresh shared folder and return what they hold, read back."""
    folder = fresh_folder(documents.sparkSession, "token-files")
    write_token_files(documents, folder, tokenizer_path, end_id, id_column, text_column)
    return read_token_files(documents.sparkSession, folder)
