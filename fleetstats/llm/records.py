"""Token ids in binary record files, with an index of offsets for shuffled reads.

A file is a run of records. A record is the length of its data (8 bytes), a
masked checksum of that length (4 bytes), the data, and a masked checksum of
the data (4 bytes), all little-endian. The data is one byte, the width of an id
in bytes, and then the ids. Checksums are CRC-32, rotated right by 15 bits with
0xa282ead8 added, so that data which itself holds checksums stays safe.

Files carry unique names and count only when the index names them; a task that
runs again leaves an unnamed file behind and no double records.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from fleetstats.llm.common import new_folder, stored
from fleetstats.llm.tokens import default_tokenizer, text_slices, tokenizer_of

END_ID = 1
HEAD, TAIL = struct.Struct("<QI"), struct.Struct("<I")


def masked(data: bytes) -> int:
    """The checksum of ``data`` as records store it."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """``data`` as one record."""
    length = struct.pack("<Q", len(data))
    return b"".join((length, TAIL.pack(masked(length)), data, TAIL.pack(masked(data))))


def unframe(record: bytes) -> bytes:
    """The data of one record; raises ValueError if the record is damaged or incomplete."""
    if len(record) < HEAD.size + TAIL.size:
        raise ValueError("a record is cut off")
    length, check = HEAD.unpack_from(record)
    data = record[HEAD.size : -TAIL.size]
    if check != masked(record[:8]) or length != len(data) or TAIL.unpack(record[-TAIL.size :])[0] != masked(data):
        raise ValueError("a record's length or checksum is wrong")
    return data


def write_records(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Writes the ids of ``docs`` (doc_id, text) to files in ``folder``, in order of doc_id, and returns the index.

    The index has a row per document: doc_id, file, offset and size of its record, n_tokens and
    ``place``, the ids before it in the file. A NULL or empty text is ``end_id`` alone. Repeated
    rows give repeated records.
    """
    tokenizer_file = tokenizer_file or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, store, out = tokenizer_of(tokenizer_file), None, None
        width, offset, place = bytes([np.dtype(tokenizer.width).itemsize]), 0, 0
        for batch in batches:
            for rows in text_slices(batch, "text"):
                if out is None:
                    name = f"{uuid.uuid4().hex}.records"
                    store, path = fs.FileSystem.from_uri(folder)
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{name}")
                ids, counts = tokenizer.encode(rows.column("text"), end_id)
                ends = np.cumsum(counts)
                records = [frame(width + ids[e - n : e].tobytes()) for e, n in zip(ends, counts, strict=True)]
                out.write(b"".join(records))
                sizes = np.fromiter(map(len, records), "i8", len(records))
                starts = offset + np.cumsum(sizes) - sizes
                places = place + ends - counts
                offset, place = int(starts[-1] + sizes[-1]), int(place + ends[-1])
                values = [rows.column("doc_id"), pa.array([name] * len(sizes)), starts, sizes, counts, places]
                yield pa.RecordBatch.from_arrays(
                    list(map(pa.array, values)), ["doc_id", "file", "offset", "size", "n_tokens", "place"]
                )
        if out is not None:
            out.close()

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = f"doc_id {kind}, file string, offset bigint, size bigint, n_tokens bigint, place bigint"
    return stored(ordered.mapInArrow(write, schema), "record-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The rows of ``index``, in any order or selection, with the checked ids of their records (``ids``, 4 bytes each)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                found = []
                for file, offset, size in zip(*(rows.column(c).to_pylist() for c in ("file", "offset", "size")), strict=True):
                    if file != name:
                        name, source = file, store.open_input_file(f"{path}/{file}")
                    data = unframe(source.read_at(size, offset))
                    found.append(np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.binary())], [*rows.schema.names, "ids"])

    return index.mapInArrow(read, StructType([*index.schema.fields, StructField("ids", BinaryType())]))


def document_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the whole corpus as records, reads the files back and gives each document's place and checksum."""
    folder = new_folder(spark, "token-records")
    index = write_records(spark.read.parquet(f"{source_dir}/documents.parquet"), folder)
    # One row per file.
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("least"))
    before = Window.orderBy("least").rowsBetween(Window.unboundedPreceding, -1)
    shifts = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shift"))
    read = read_records(index, folder).select(
        "doc_id", "file", "place", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    return read.join(F.broadcast(shifts), "file").select(
        "doc_id", (F.col("shift") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )
