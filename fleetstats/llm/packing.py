"""Packing of tokenized documents into training sequences of several lengths.

Documents are routed to the shortest context size that holds them; longer ones
go to the longest. The documents of a size are laid end to end and cut at its
multiples. A gap at the end of a longer size is filled from the next shorter
one, so only the very last sequence of the corpus can fall short. Sequences of
each size are dealt out over training steps in turn, which gives all steps
nearly the same number of sequences of every size.

Texts are tokenized once and stored. Every task reports its tokens per size,
and these few sums place every document, so documents are never shuffled.
Every piece carries its ids: those of a sequence's pieces, by offset, are the sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstats.llm.common import stored
from fleetstats.llm.tokens import binary_rows, default_tokenizer, text_slices, tokenizer_of

CONTEXT_SIZES = (512, 1024, 2048, 4096)
END_ID = 2
STEP_TOKENS = 1 << 20


def tokenized(docs: DataFrame, tokenizer_file: str, sizes: Sequence[int], end_id: int) -> DataFrame:
    """Stored ids of every row of ``docs`` (doc_id, text), with its context size and its place among its task's rows."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = tokenizer_of(tokenizer_file), TaskContext.get().partitionId()
        limits, used = np.array(sizes), np.zeros(len(sizes), "i8")
        for batch in batches:
            for rows in text_slices(batch, "text"):
                ids, counts = tokenizer.encode(rows.column("text"), end_id)
                tier = np.minimum(np.searchsorted(limits, counts), len(sizes) - 1)
                place = np.empty(len(counts), "i8")
                for k in range(len(sizes)):
                    mine = tier == k
                    ends = used[k] + np.cumsum(counts[mine])
                    place[mine] = ends - counts[mine]
                    used[k] = ends[-1] if len(ends) else used[k]
                values = [rows.column("doc_id"), tier.astype("i4"), np.full(len(tier), part, "i4"), place, counts]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, values), binary_rows(ids, counts)], ["doc_id", "tier", "part", "place", "n", "ids"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, tier int, part int, place bigint, n bigint, ids binary"
    return stored(docs.select("doc_id", "text").mapInArrow(encode, schema), "token-ids")


def pack(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sizes: Sequence[int] = CONTEXT_SIZES,
    end_id: int = END_ID,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """One row per piece of a document: where it starts there, its length, checksum and ids, and its place in a sequence.

    Every document ends with ``end_id``; a NULL or empty text is that id alone. Rows that
    repeat a document are packed like any others. ``context_size`` is the length
    that the piece's sequence is meant for and ``step`` the training step it is dealt to.
    """
    sizes = sorted(sizes)
    tokenizer_file = tokenizer_file or default_tokenizer()
    ids = tokenized(docs, tokenizer_file, sizes, end_id)
    width = tokenizer_of(tokenizer_file).width
    sums = ids.groupBy("tier", "part").agg(F.sum("n").alias("total"))
    totals = {r["tier"]: r["total"] for r in sums.groupBy("tier").agg(F.sum("total").alias("total")).collect()}

    # Of each size, longest first: where its documents start, where its sequences start and their first number.
    begins, opens, numbers = np.zeros(len(sizes), "i8"), np.zeros(len(sizes), "i8"), np.zeros(len(sizes), "i8")
    filled = opened = number = 0
    for k in reversed(range(len(sizes))):
        begins[k], opens[k], numbers[k] = filled, opened, number
        filled += totals.get(k, 0)
        count = max(0, -(-(filled - opened) // sizes[k]))
        opened, number = opened + count * sizes[k], number + count
    steps = max(1, -(-filled // step_tokens))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = opens[::-1]
        for docs in (part for batch in batches for part in text_slices(batch, "ids")):
            rows: list[tuple] = []
            owners: list[int] = []
            texts: list[np.ndarray] = []
            columns = [docs.column(c) for c in ("tier", "first", "n", "ids")]
            for i, (tier, first, n, data) in enumerate(zip(*columns, strict=True)):
                at, left = int(begins[tier.as_py()]) + first.as_py(), n.as_py()
                values, start = np.frombuffer(data.as_py(), width).astype("<u4"), 0
                texts.append(values)
                while left:
                    k = len(starts) - int(np.searchsorted(starts, at, side="right"))
                    index, offset = divmod(at - int(opens[k]), sizes[k])
                    length = min(left, sizes[k] - offset)
                    check = zlib.crc32(values[start : start + length])
                    owners.append(i)
                    rows.append((start, length, check, n.as_py(), int(numbers[k]) + index, offset, sizes[k], index % steps))
                    at, start, left = at + length, start + length, left - length
            found = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
            # Pieces follow each other without gaps, so their lengths cut the ids of all texts.
            ends = np.cumsum([0, *(r[1] for r in rows)]).astype("i4")
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(texts).astype("i4")))
            yield pa.RecordBatch.from_arrays([docs.column("doc_id").take(pa.array(owners)), *found, ids], [*names, "ids"])

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context_size", "step"]
    before = Window.partitionBy("tier").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One small row for each task that tokenized and each size.
    shifts = sums.select("tier", "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shift"))
    placed = ids.join(F.broadcast(shifts), ["tier", "part"]).select(
        "doc_id", "tier", (F.col("shift") + F.col("place")).alias("first"), "n", "ids"
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(cut, f"doc_id {kind}, " + ", ".join(f"{c} bigint" for c in names[1:]) + ", ids array<int>")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of the corpus lies in sequences of at most 4096 tokens, with checksums in place of the ids."""
    return pack(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("ids")
