"""Exact join of near-duplicate texts on the Jaccard similarity of their word n-grams.

The order of all n-grams (by hash) is cut into fragments. A fragment receives
the matching segment of every text, so it alone can count in how many texts its
n-grams occur. The partial counts return to the texts, and their sums settle
which texts can have a partner at all: a text needs a partner that shares at
least one of its rarest n-grams, so many that the others cannot reach the
threshold. Texts that meet this way form families. Within a family, each fragment
of the order counts the overlaps of the pairs on its own, and a second
aggregation sums the partial counts of every pair.

No text is compared outside its family, equal sets are compared once, and
a family too large for one task is compared in blocks. Counts travel as one table
per pair of blocks and fragment, never as a row per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from fleetstats.llm.common import stored
from fleetstats.llm.components import components
from fleetstats.llm.tokens import binary_rows, text_slices

WIDTH, MIN_PERCENT = 4, 85
# Text per fragment of the n-gram order, which sets how many fragments there are.
FRAGMENT_BYTES = 24 << 20
# Texts of a family that one task compares with as many others.
BLOCK = 1000
# Fragments in which the overlaps of a family's pairs are counted.
PAIR_FRAGMENTS = 8
# N-grams whose overlaps are counted at once within a block.
COLUMNS = 4096
_MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct word n-grams of every text as sorted 64-bit hashes; a shorter text is one n-gram, an empty one none."""
    clean = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = pc.ascii_split_whitespace(clean)
    coded = words.flatten().dictionary_encode()
    known = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), object), categorize=False)
    hashes = known[coded.indices.to_numpy(zero_copy_only=False)] if len(known) else np.zeros(0, "u8")
    bounds = np.asarray(words.offsets) - words.offsets[0].as_py()
    filled = pc.binary_length(clean).to_numpy(zero_copy_only=False) > 0
    grams = np.full(max(0, len(hashes) - width + 1), width, "u8")
    for k in range(width):
        grams = (grams ^ hashes[k : k + len(grams)]) * _MIX
        grams ^= grams >> np.uint64(29)
    found = []
    for start, end, any_word in zip(bounds[:-1], bounds[1:], filled, strict=True):
        if not any_word:
            found.append(grams[:0])
        elif end - start < width:
            found.append(np.frombuffer(hashlib.blake2b(hashes[start:end].tobytes(), digest_size=8).digest(), "u8"))
        else:
            found.append(np.unique(grams[start : end - width + 1]))
    return found


def needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Common n-grams that a set of this size needs with any partner."""
    return -(-size * percent // 100)


def _segments(docs: DataFrame, width: int, fragments: int) -> DataFrame:
    """For each run of rows (``slice``) and fragment that holds any of its n-grams: these with the row that has each.

    One fragment, another from slice to slice, also has the rows' heads.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch, "text"):
                sets = ngram_sets(rows.column("text"), width)
                sizes = np.fromiter(map(len, sets), "i8", len(sets))
                keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                grams, owners = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype="u4"), sizes)
                # the top 32 bits name the fragment
                fragment = ((grams >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
                order = np.argsort(fragment, kind="stable")
                counts = np.bincount(fragment.astype("i8"), minlength=fragments)
                head = pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes), pa.array(keys)], ["doc_id", "n", "key"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, head.schema) as writer:
                    writer.write_batch(head)
                heads = [None] * fragments
                heads[(part + number) % fragments] = sink.getvalue().to_pybytes()
                segments = pa.RecordBatch.from_arrays(
                    [
                        pa.array([(part << 32) + number] * fragments, pa.int64()),
                        pa.array(np.arange(fragments, dtype="i4")),
                        binary_rows(grams[order], counts),
                        binary_rows(owners[order], counts),
                        pa.array(heads, pa.binary()),
                    ],
                    ["slice", "fragment", "grams", "owners", "head"],
                )
                yield segments.filter(pa.array((counts > 0) | np.array([h is not None for h in heads])))
                number += 1

    return docs.select("doc_id", "text").mapInArrow(cut, "slice bigint, fragment int, grams binary, owners binary, head binary")


def _shared(table: pa.Table) -> pa.Table:
    """A fragment's segments with only the n-grams that two or more texts hold, and the number of these texts."""
    grams = [np.frombuffer(g.as_py(), "u8") for g in table["grams"]]
    sizes = np.fromiter(map(len, grams), "i8", len(grams))
    flat = np.concatenate(grams)
    order = np.argsort(flat)
    ranked = flat[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(flat) else np.zeros(0, "i8")
    runs = np.diff(np.append(starts, len(flat)))
    texts = np.empty(len(flat), "u4")
    texts[order] = np.repeat(runs, runs)
    keep = texts > 1
    owners = np.frombuffer(b"".join(o.as_py() for o in table["owners"]), "u4")
    ends = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], np.cumsum(sizes)])]
    parts = [binary_rows(x[keep], np.diff(ends)) for x in (flat, owners, texts)]
    return pa.table([table["slice"], *parts, table["head"]], ["slice", "grams", "owners", "texts", "head"])


def _rarest(percent: int):
    def assemble(table: pa.Table) -> pa.Table:
        """The texts of a slice; those that can have a partner come with their shared n-grams and the rarest of them."""
        grams, owners, texts = (
            np.frombuffer(b"".join(x.as_py() for x in table[c]), t) for c, t in (("grams", "u8"), ("owners", "u4"), ("texts", "u4"))
        )
        head = pa.ipc.open_stream(next(h.as_py() for h in table["head"] if h.is_valid)).read_all()
        sizes = head["n"].to_numpy()
        order = np.lexsort((grams, texts, owners))
        grams, bounds = grams[order], np.searchsorted(owners[order], np.arange(len(sizes) + 1))
        rare, sets = [], []
        for n, start, end in zip(sizes, bounds[:-1], bounds[1:], strict=True):
            # n-grams held by no other text come first in the order and bring no partner
            first = (n - needed(n, percent) + 1) - (n - (end - start))
            fits = n > 0 and first > 0
            rare.append(grams[start : start + first].view("i8") if fits else None)
            sets.append(np.sort(grams[start:end]).tobytes() if fits else None)
        return pa.table(
            [head["doc_id"], head["n"], head["key"], pa.array(rare, pa.list_(pa.int64())), pa.array(sets, pa.binary())],
            ["doc_id", "n", "key", "rare", "grams"],
        )

    return assemble


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each left with each right set."""
    sides = []
    for sets in (left, right):
        flat = np.concatenate(sets)
        sides.append((flat, np.repeat(np.arange(len(sets)), [len(s) for s in sets])))
    common = np.intersect1d(sides[0][0], sides[1][0])
    total = np.zeros((len(left), len(right)), "f4")
    places = []
    for flat, owner in sides:
        at = np.searchsorted(common, flat)
        found = (at < len(common)) & (common[np.minimum(at, len(common) - 1)] == flat) if len(common) else np.zeros(len(flat), bool)
        order = np.argsort(at[found], kind="stable")
        places.append((at[found][order], owner[found][order]))
    for start in range(0, len(common), COLUMNS):
        width = min(COLUMNS, len(common) - start)
        marks = []
        for (at, owner), sets in zip(places, (left, right), strict=True):
            a, b = np.searchsorted(at, (start, start + width))
            mark = np.zeros((len(sets), width), "f4")
            mark[owner[a:b], at[a:b] - start] = 1
            marks.append(mark)
        total += marks[0] @ marks[1].T
    return total.astype("i8")


def _roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row that each row is connected with."""
    root = np.full(len(linked), -1)
    for k in range(len(linked)):
        if root[k] < 0:
            new = np.zeros(len(linked), bool)
            new[k] = True
            while new.any():
                root[new] = k
                new = linked[new].any(axis=0) & (root < 0)
    return root


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a family's texts once per fragment that holds any of their n-grams, with these alone."""
    edges = (np.arange(1, PAIR_FRAGMENTS, dtype="u8") << np.uint64(32)) // np.uint64(PAIR_FRAGMENTS) << np.uint64(32)
    for batch in batches:
        for rows in text_slices(batch, "grams"):
            owners, fragments, segments = [], [], []
            for row, grams in enumerate(rows.column("grams")):
                for fragment, segment in enumerate(np.split(held := np.frombuffer(grams.as_py(), "u8"), np.searchsorted(held, edges))):
                    if len(segment):
                        owners.append(row)
                        fragments.append(fragment)
                        segments.append(segment.tobytes())
            found = rows.take(pa.array(owners, pa.int64()))
            found = found.set_column(found.schema.get_field_index("grams"), "grams", pa.array(segments, pa.binary()))
            yield found.append_column("fragment", pa.array(fragments, pa.int32()))


_PAIR = ["group", "family", "left", "right"]


def _partial_overlaps(table: pa.Table) -> pa.Table:
    """For each pair of blocks, a table of how many n-grams of one fragment their texts have in common, by the texts' places."""
    frame = table.to_pandas()
    found = []
    for pair, rows in frame.groupby(_PAIR, sort=False):
        sets, places, blocks = [np.frombuffer(g, "u8") for g in rows["grams"]], rows["place"].to_numpy(), rows["block"].to_numpy()
        a, b = np.flatnonzero(blocks == pair[2]), np.flatnonzero(blocks == pair[3])
        if len(a) and len(b):
            counts = np.zeros((places[a].max() + 1, places[b].max() + 1), "i8")
            counts[np.ix_(places[a], places[b])] = overlaps([sets[i] for i in a], [sets[i] for i in b])
            counts = counts.astype(np.min_scalar_type(counts.max()))
            found.append((*pair, counts.shape[1], counts.itemsize, counts.tobytes()))
    columns = zip(*found, strict=True) if found else [[]] * 7
    types = [table.schema.field(c).type for c in _PAIR] + [pa.int32(), pa.int32(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*_PAIR, "width", "bytes", "counts"])


def _links(percent: int):
    def compare(heads: pa.Table, partial: pa.Table) -> pa.Table:
        """Each text's number of links within the group, and the smallest text it is connected with there."""
        counts: dict[tuple, list[np.ndarray]] = {}
        for *pair, width, size, data in zip(*(partial[c].to_pylist() for c in [*_PAIR[1:], "width", "bytes", "counts"]), strict=True):
            counts.setdefault(tuple(pair), []).append(np.frombuffer(data, f"u{size}").reshape(-1, width))
        out = []
        for pair, rows in heads.to_pandas().sort_values("rep").groupby(_PAIR[1:], sort=False):
            n, reps, places = (rows[c].to_numpy() for c in ("n", "rep", "place"))
            a, b = (np.flatnonzero(rows["block"].to_numpy() == block) for block in pair[1:])
            common = np.zeros((places[a].max(initial=0) + 1, places[b].max(initial=0) + 1), "i8")
            for part in counts.get(pair, []):
                common[: part.shape[0], : part.shape[1]] += part
            common = common[np.ix_(places[a], places[b])]
            linked = np.zeros((len(n), len(n)), bool)
            linked[np.ix_(a, b)] = common * 100 >= percent * (n[a][:, None] + n[b][None, :] - common)
            linked |= linked.T
            np.fill_diagonal(linked, False)
            out.append(pd.DataFrame({"rep": reps, "links": linked.sum(axis=0), "root": reps[_roots(linked)]}))
        return pa.Table.from_pandas(pd.concat(out), preserve_index=False)

    return compare


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = MIN_PERCENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``n_shingles``, ``component_id`` and ``n_links``.

    Texts link when ``percent`` or more of the n-grams that either holds are common to both.
    ``component_id`` is the smallest doc_id that links lead to, the text's own included, and
    ``n_links`` counts the different sets a text's set links with. Texts with equal sets are one
    component. Empty and NULL texts link with nothing. ``docs`` should come from storage, as
    a task that runs again must meet the same rows in the same order.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = _segments(docs, width, 16 + size // FRAGMENT_BYTES)
    counted = segments.groupBy("fragment").applyInArrow(
        _shared, "slice bigint, grams binary, owners binary, texts binary, head binary"
    )
    texts = counted.groupBy("slice").applyInArrow(
        _rarest(percent), f"doc_id {kind}, n bigint, key binary, rare array<bigint>, grams binary"
    )
    texts = stored(texts, "ngram-sets")

    sets = texts.where("rare IS NOT NULL").groupBy("key").agg(
        F.min("doc_id").alias("rep"), F.first("n").alias("n"), F.first("rare").alias("rare"), F.first("grams").alias("grams")
    )
    sets = stored(sets, "distinct-sets")
    meeting = sets.select("rep", F.explode("rare").alias("gram"))
    least = meeting.groupBy("gram").agg(F.min("rep").alias("least"), F.count("*").alias("c")).where("c > 1")
    met = meeting.join(least, "gram").where("rep != least").select(F.col("rep").alias("a"), F.col("least").alias("b"))
    families = components(met.distinct())

    # A family of more than BLOCK sets is split at random into blocks, and each pair of blocks is a group of its own.
    counts = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (
        families.join(counts, "component")
        .join(sets.select(F.col("rep").alias("node"), "n", "grams"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("place", F.row_number().over(Window.partitionBy("component", "block").orderBy("node")) - 1)
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = members.select("*", other.alias("other")).select(
        F.col("component").alias("family"),
        F.least("block", "other").alias("left"),
        F.greatest("block", "other").alias("right"),
        "block",
        "place",
        F.col("node").alias("rep"),
        "n",
        "grams",
        # many small families share a group; a pair of blocks has its own
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(16 + size // FRAGMENT_BYTES)))
        .otherwise(F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")))
        .alias("group"),
    )
    pairs = stored(pairs, "family-texts")
    segments = pairs.drop("rep", "n")
    segments = segments.mapInArrow(_cut, StructType([*segments.schema.fields, StructField("fragment", IntegerType())]))
    partial = segments.groupBy("group", "fragment").applyInArrow(
        _partial_overlaps, f"group bigint, family {kind}, left int, right int, width int, bytes int, counts binary"
    )
    compared = stored(
        pairs.drop("grams").groupBy("group").cogroup(partial.groupBy("group")).applyInArrow(
            _links(percent), f"rep {kind}, links bigint, root {kind}"
        ),
        "links",
    )
    links = compared.groupBy("rep").agg(F.sum("links").alias("links"))
    joined = components(compared.where("rep != root").select(F.col("rep").alias("a"), F.col("root").alias("b")))
    found = (
        sets.select("key", "rep")
        .join(links, "rep", "left")
        .join(joined.withColumnRenamed("node", "rep"), "rep", "left")
        .select("key", F.coalesce("component", "rep").alias("component"), "links")
    )
    return texts.select("doc_id", "n", "key").join(found, "key", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the document of smallest doc_id from each group of near duplicates.

    Documents without an id stay, and so do all rows of an id that any of its rows keeps.
    """
    own = F.col("doc_id") == F.col("component_id")
    gone = near_duplicates(docs, width, percent).groupBy("doc_id").agg(F.bool_or(own).alias("stays")).where("NOT stays")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate component of every document of the corpus."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
