"""Removal of long repeated byte strings, found with run-length compressed indexes.

Any ``length`` consecutive bytes contain the smallest hash of their 32-byte
strings at the same place wherever they occur. These anchors split the search:
equal strings always meet at the same anchor. Stretches around anchors that
occur once are left out. The other stretches are gathered by anchor, equal ones
once, and each gathering is indexed by its Burrows-Wheeler transform. Match
lengths are measured only at the ends of its runs; in between they fall by one
from byte to byte, so streaming over the text gives the longest match at every
byte, and matches of ``length`` or more are marked.

An anchor with too many stretches for one index, such as that of a passage many
documents quote, is never gathered: hashes of the strings around it are counted.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.common import stored
from fleetstats.llm.tokens import text_slices

LENGTH = 400
ANCHOR = 32
# Text per group of anchors, and the text that one index holds; an anchor's stretches are never divided.
GROUP_BYTES = 16 << 20
INDEX_BYTES = 1 << 20
# Most different stretches of an anchor that are indexed together; an index takes some 80 times their text of up to 3 MB.
ANCHOR_STRETCHES = 4096


def anchored_stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of texts laid end to end: place, hash, and the first and last start of a string of ``length`` bytes it stands for."""
    width = length - ANCHOR + 1
    none = np.zeros(0, "i8")
    if len(data) < length:
        return none, none, none, none
    hashes = data.astype("u4") + np.uint32(1)
    step = 1
    while step < ANCHOR:
        hashes = (hashes[:-step] * np.uint32(0x9E3779B1) + hashes[step:]) * np.uint32(0x85EBCA6B)
        hashes ^= hashes >> np.uint32(15)
        step *= 2
    least = (hashes.astype("u8") << np.uint64(32)) | np.arange(len(hashes), dtype="u8")
    step = 1
    while step * 2 <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[: len(least) - (width - step)], least[width - step :])
    starts = np.arange(len(least))
    own = np.searchsorted(ends, starts, side="right")
    starts = starts[starts + length <= ends[np.minimum(own, len(ends) - 1)]]
    if not len(starts):
        return none, none, none, none
    place = (least[starts] & np.uint64(0xFFFFFFFF)).astype("i8")
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.append(first[1:], len(place)) - 1
    return place[first], hashes[place[first]].astype("i8"), starts[first], starts[last]


def _sides(buffer: memoryview, place: int, start: int, end: int, length: int) -> list[int]:
    """Hashes of the text left and right of an anchor; strings of ``length`` bytes that agree share one side at least."""
    left, right = (length - ANCHOR) // 2, length - (length - ANCHOR) // 2
    found = []
    if place - left >= start:
        found.append(xxhash.xxh3_64_intdigest(buffer[place - left : place + ANCHOR], 1) - (1 << 63))
    if place + right <= end:
        found.append(xxhash.xxh3_64_intdigest(buffer[place : place + right], 2) - (1 << 63))
    return found


def _texts(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a batch end to end, and where each ends."""
    texts = pc.fill_null(rows.column("text"), "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype("i8")
    return np.frombuffer("".join(texts.to_pylist()).encode(), "u1"), np.cumsum(sizes)


def _anchors(rows: pa.RecordBatch, length: int) -> Iterator[tuple[int, int, int, int, int, memoryview, list[int]]]:
    """Each anchor of a batch: row, hash, first and last start within the slice, start of the text, bytes, side hashes."""
    data, ends = _texts(rows)
    buffer = memoryview(data)
    place, hashes, first, last = anchored_stretches(data, ends, length)
    own = np.searchsorted(ends, first, side="right")
    begins = np.concatenate([[0], ends[:-1]])
    for p, h, a, b, row in zip(place.tolist(), hashes.tolist(), first.tolist(), last.tolist(), own.tolist(), strict=True):
        yield row, h, a, b, int(begins[row]), buffer, _sides(buffer, p, int(begins[row]), int(ends[row]), length)


def _match_at(a: np.ndarray, b: np.ndarray, keys: np.ndarray, symbols: np.ndarray, left: np.ndarray) -> np.ndarray:
    """How many bytes the texts at ``a`` and ``b`` share, at most up to their ends; ``keys`` packs seven bytes at every place."""
    most = np.minimum(left[a], left[b])
    found = np.zeros(len(a), "i8")
    active = np.arange(len(a))
    while len(active):
        at = found[active]
        active = active[(at + 7 <= most[active]) & (keys[np.minimum(a[active] + at, len(keys) - 1)] == keys[np.minimum(b[active] + at, len(keys) - 1)])]
        found[active] += 7
    active = np.arange(len(a))
    for _ in range(7):
        at = found[active]
        active = active[at < most[active]]
        at = found[active]
        active = active[symbols[a[active] + at] == symbols[b[active] + at]]
        found[active] += 1
    return found


def longest_matches(texts: list[bytes]) -> np.ndarray:
    """For every byte of the texts laid end to end, the length of the longest string from there that also starts elsewhere.

    Strings stay within their text. Built on the runs of the texts' Burrows-Wheeler transform.
    """
    sizes = np.array([len(t) for t in texts])
    n = int(sizes.sum())
    symbols = np.frombuffer(b"".join(texts), "u1").astype("i8") + 1
    places = np.arange(n)
    left = np.repeat(np.cumsum(sizes), sizes) - places
    keys = np.zeros(n, "i8")
    for k in range(7):
        keys = (keys << 9) | np.where(k < left, symbols[np.minimum(places + k, n - 1)], 0)
    rank, reach, value = None, 7, keys
    while True:  # sorts suffixes by twice as many bytes in each round
        order = np.argsort(value, kind="stable")
        ranked = value[order]
        new = np.concatenate([[1], ranked[1:] != ranked[:-1]])
        rank = np.empty(n, "i8")
        rank[order] = np.cumsum(new)
        if new.all() or reach >= sizes.max():
            break
        value = rank * (n + 1) + np.where(reach < left, rank[np.minimum(places + reach, n - 1)], 0)
        reach *= 2
    before = np.where(order > 0, symbols[order - 1], 0)
    before[left[order] == np.repeat(sizes, sizes)[order]] = 0  # a text's first byte follows nothing
    ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0))
    a, b = order[ends], order[ends + 1]
    match = _match_at(a, b, keys, symbols, left)
    sampled = np.zeros(n, "i8")
    np.maximum.at(sampled, a, match)
    np.maximum.at(sampled, b, match)
    return np.maximum.accumulate(sampled + places) - places


def _ranges(marked: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Bytes covered by strings of ``length`` that start at the sorted places ``marked``, as ranges."""
    if not len(marked):
        return []
    cut = np.flatnonzero(np.diff(marked) > length)
    return list(zip(marked[np.append(0, cut + 1)].tolist(), (marked[np.append(cut, len(marked) - 1)] + length).tolist(), strict=True))


def _repeats(length: int):
    def mark(table: pa.Table) -> pa.Table:
        """The repeated byte ranges of each distinct stretch of a group of anchors."""
        rows = sorted(zip(*(table[c].to_pylist() for c in ("anchor", "digest", "stretch", "copies")), strict=True), key=lambda r: r[0])
        digests, starts, ends = [], [], []
        met = Counter(r[0] for r in rows)
        # A stretch alone at its anchor has no other text to match: all of it repeats if it has copies, else nothing.
        for _, digest, stretch, copies in (r for r in rows if met[r[0]] == 1 and r[3] > 1):
            digests.append(digest)
            starts.append(0)
            ends.append(len(stretch))
        rows = [r for r in rows if met[r[0]] > 1]
        k = 0
        while k < len(rows):
            stop, size = k, 0
            while stop < len(rows) and (size < INDEX_BYTES or rows[stop][0] == rows[stop - 1][0]):
                size += len(rows[stop][2])
                stop += 1
            texts = [r[2] for r in rows[k:stop]]
            matches = longest_matches(texts) >= length
            at = 0
            for (_, digest, stretch, copies), text in zip(rows[k:stop], texts, strict=True):
                found = [(0, len(text))] if copies > 1 else _ranges(np.flatnonzero(matches[at : at + len(text)]), length)
                for a, b in found:
                    digests.append(digest)
                    starts.append(a)
                    ends.append(b)
                at += len(stretch)
            k = stop
        return pa.table(
            [pa.array(digests, pa.binary()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["digest", "from", "to"]
        )

    return mark


def _strings(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every string of ``length`` bytes in each stretch: the stretch's digest, the place and a 128-bit hash."""
        for batch in batches:
            for part in text_slices(batch, "stretch", 1 << 20):
                owners, places, hashes = [], [], []
                for row, stretch in enumerate(part.column("stretch")):
                    buffer = memoryview(stretch.as_py())
                    count = len(buffer) - length + 1
                    owners += [row] * count
                    places += range(count)
                    hashes += [xxhash.xxh3_128_digest(buffer[k : k + length]) for k in range(count)]
                digests = part.column("digest").take(pa.array(owners, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [digests, pa.array(places, pa.int64()), pa.array(hashes, pa.binary())], ["digest", "place", "string"]
                )

    return cut


def _counted_repeats(distinct: DataFrame, length: int) -> DataFrame:
    """The rows that ``_repeats`` gives for distinct stretches, found by counting strings instead of an index."""
    distinct = stored(distinct, "crowded-stretches")
    strings = distinct.where("copies = 1").select("digest", "stretch").mapInArrow(_strings(length), "digest binary, place bigint, string binary")
    every = distinct.select("digest", "stretch").mapInArrow(_strings(length), "digest binary, place bigint, string binary")
    twice = every.groupBy("string").agg(F.count("*").alias("c")).where("c > 1").select("string")
    places = strings.join(twice, "string").groupBy("digest").agg(F.sort_array(F.collect_list("place")).alias("places"))

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (digest, start, end)
                for digest, marked in zip(batch.column("digest").to_pylist(), batch.column("places"), strict=True)
                for start, end in _ranges(marked.values.to_numpy(), length)
            ]
            if found:
                digests, starts, ends = zip(*found, strict=True)
                values = [pa.array(digests, pa.binary()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())]
                yield pa.RecordBatch.from_arrays(values, ["digest", "from", "to"])

    copied = distinct.where("copies > 1").select("digest", F.lit(0).cast("long").alias("from"), F.length("stretch").cast("long").alias("to"))
    return places.mapInArrow(join_up, "digest binary, from bigint, to bigint").unionByName(copied)


# Two hashes of a row's id and text tell rows apart, with or without an id of their own; only equal rows share them.
KEY = ["key", "tag"]


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), F.xxhash64("text", "doc_id").alias("tag"), "doc_id", "text")


def _key_of(rows: pa.RecordBatch, owners: list[int] | tuple[int, ...]) -> list[pa.Array]:
    """The keys of the given rows, which may repeat."""
    at = pa.array(owners, pa.int64())
    return [rows.column(k).take(at) for k in KEY]


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row with repeated text: its ``key`` and ``tag``, and ``ranges``, array of (start, end) in bytes, which may overlap.

    ``docs`` holds ``key``, ``tag`` and ``text``. A byte is repeated when a string of ``length`` bytes that
    covers it also starts elsewhere, in the same text or another.
    """
    rows = docs.select(*KEY, "text").where(F.octet_length("text") >= length)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 2 << 20):
                owners, keys = [], []
                for row, _, _, _, _, _, found in _anchors(part, length):
                    owners += [row] * len(found)
                    keys += found
                yield pa.RecordBatch.from_arrays([*_key_of(part, owners), pa.array(keys, pa.int64())], [*KEY, "side"])

    every = stored(rows.mapInArrow(sides, "key bigint, tag bigint, side bigint"), "anchor-sides")
    twice = every.groupBy("side").agg(F.count("*").alias("c")).where("c > 1").select("side")
    candidates = every.join(twice, "side").groupBy(*KEY).agg(F.collect_set("side").alias("sides"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*KEY, "start", "anchor", "digest", "stretch"]
        for batch in batches:
            for part in text_slices(batch, "text", 2 << 20):
                shared = [set(x.as_py()) for x in part.column("sides")]
                found = []
                for row, anchor, first, last, begin, buffer, keys in _anchors(part, length):
                    if not shared[row].isdisjoint(keys):
                        text = bytes(buffer[first : last + length])
                        found.append((row, first - begin, anchor, hashlib.blake2b(text, digest_size=16).digest(), text))
                if found:
                    owners, start, anchor, digest, text = zip(*found, strict=True)
                    values = [pa.array(start, pa.int64()), pa.array(anchor, pa.int64()), pa.array(digest, pa.binary())]
                    yield pa.RecordBatch.from_arrays([*_key_of(part, owners), *values, pa.array(text, pa.binary())], names)

    met = stored(
        rows.join(candidates, KEY).mapInArrow(
            stretches, "key bigint, tag bigint, start bigint, anchor bigint, digest binary, stretch binary"
        ),
        "stretches",
    )
    sizes = met.select("anchor", "digest").distinct().groupBy("anchor").agg(F.count("*").alias("c"))
    crowded = stored(sizes.where(F.col("c") > ANCHOR_STRETCHES).select("anchor"), "crowded-anchors")
    any_crowded = bool(crowded.take(1))

    def distinct(stretches: DataFrame) -> DataFrame:
        return stretches.groupBy("digest").agg(
            F.count("*").alias("copies"), F.first("anchor").alias("anchor"), F.first("stretch").alias("stretch")
        )

    marked = (
        distinct(met.join(crowded, "anchor", "left_anti") if any_crowded else met)
        .groupBy(F.pmod("anchor", F.lit(16 + size // GROUP_BYTES)).alias("group"))
        .applyInArrow(_repeats(length), "digest binary, from bigint, to bigint")
    )
    if any_crowded:
        marked = marked.unionByName(_counted_repeats(distinct(met.join(crowded, "anchor", "left_semi")), length))
    return (
        met.select(*KEY, "start", "digest")
        .join(marked, "digest")
        .groupBy(*KEY)
        .agg(F.collect_set(F.struct((F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"))).alias("ranges"))
    )


def merged(ranges: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted ranges with touching and overlapping ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_bytes, n_removed, n_spans and ``kept``, the bytes that are left.

    All copies of a repeated string go. What is left may cut a character in two, so it is binary; NULL is empty.
    Ids may repeat or be NULL. A text is held whole by the task that reads it, however long.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = _keyed(docs)
    found = repeated_ranges(keyed, length)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for text, ranges in zip(part.column("text"), part.column("ranges"), strict=True):
                    data, gone = (text.as_py() or "").encode(), merged(ranges.as_py())
                    stops = [0, *(x for r in gone for x in r), len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(stops[::2], stops[1::2], strict=True))
                    rows.append((len(data), len(data) - len(kept), len(gone), kept))
                values = [pa.array(x) for x in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *values], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (
        keyed.join(found, KEY, "left")
        .mapInArrow(remove, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 400 bytes, and a digest of the rest."""
    left = without_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
