"""Rows that look much like an anchor's positives but carry another label.

The search is exact. Rows are dealt by falling length into buckets, which are
files on shared storage. A bucket keeps, for every coordinate, its rows sorted by
that coordinate's share of their length. The tasks that hold the anchors read one
bucket after the other. Once an anchor knows what score a row must reach, rows of
a bucket must lie within a certain angle of the anchor, which leaves a range of
values for each coordinate. The rows within the ranges of the anchor's largest
coordinates are its candidates, and only their products are computed. An anchor
whose ranges leave much of a bucket is multiplied with all of it, together with
others of that kind, as this costs less than picking rows.

The longest rows come first, so that thresholds rise early and whole buckets of
short rows can be skipped.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.common import new_folder, stored
from fleetstats.llm.neighbours import is_finite, vector_rows

BUCKET_ROWS = 16_384
ANCHOR_BLOCK = 256
# An anchor's largest coordinates, whose ranges are intersected.
FOCUS = 5
# The part of a bucket up to which picking rows costs less than multiplying all of them.
PICKED_SHARE = 1 / 16
# Products of doubles are exact up to here.
LARGEST_SCORE = 1 << 53


@dataclass
class Bucket:
    """Rows of similar length: whole-number vectors, ids, labels, and for each coordinate the rows in its order."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    order: np.ndarray

    def __post_init__(self) -> None:
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.shares = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.sorted = np.take_along_axis(self.shares.T, self.order.astype("i8"), 1)

    def ranges(self, shares: np.ndarray, focus: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The feasible values of each anchor's focus coordinates for rows whose cosine with it is ``least`` or more."""
        to_axis = np.arccos(np.clip(np.take_along_axis(shares, focus, 1), -1, 1))
        angle = np.arccos(np.clip(least, -1, 1))[:, None]
        low, high = np.cos(np.minimum(to_axis + angle, np.pi)), np.cos(np.maximum(to_axis - angle, 0))
        return low - 1e-9, high + 1e-9

    def matches(self, anchors: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Anchor, row and score of all pairs that reach the anchor's score ``least``, each anchor's pairs together."""
        lengths = np.linalg.norm(anchors, axis=1)
        bound = lengths * self.lengths.max()
        if bound.max(initial=0) >= LARGEST_SCORE:
            raise ValueError("vectors are too long for exact scores")
        shares = anchors / np.maximum(lengths, 1e-300)[:, None]
        focus = np.argsort(-np.abs(shares), axis=1, kind="stable")[:, :FOCUS]
        # Zero and negative scores say nothing about the angle.
        low, high = self.ranges(shares, focus, np.where(least > 0, least / np.maximum(bound, 1e-300), -1))
        first, last = np.empty(focus.shape, "i8"), np.empty(focus.shape, "i8")
        for k in np.unique(focus):
            here = focus == k
            first[here] = np.searchsorted(self.sorted[k], low[here], "left")
            last[here] = np.searchsorted(self.sorted[k], high[here], "right")
        sizes = last - first
        reachable = (least <= bound * (1 + 1e-9)) & (sizes.min(axis=1) > 0)
        picked = sizes.min(axis=1) < len(self.ids) * PICKED_SHARE
        for a in np.nonzero(reachable & picked)[0]:
            k = int(sizes[a].argmin())
            rows = self.order[focus[a, k], first[a, k] : last[a, k]].astype("i8")
            near = self.shares[rows[:, None], focus[a]]
            rows = rows[((near >= low[a]) & (near <= high[a])).all(axis=1)]
            scores = self.vectors[rows] @ anchors[a]
            reached = scores >= least[a]
            yield np.full(reached.sum(), a), rows[reached], scores[reached]
        whole = np.nonzero(reachable & ~picked)[0]
        if len(whole):
            scores = anchors[whole] @ self.vectors.T
            a, rows = np.nonzero(scores >= least[whole, None])
            yield whole[a], rows, scores[a, rows]


def write_buckets(rows: DataFrame, folder: str) -> DataFrame:
    """Writes ``rows`` (id, label, vector of whole numbers) as buckets and returns each one's file, vector size and length.

    Files carry unique names and count only when the result names them, so a task can run again.
    """

    def save(size: int, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(vectors / np.maximum(lengths, 1e-300)[:, None], axis=0, kind="stable").T
        small = np.abs(vectors).max(initial=0) < 1 << 15
        data = io.BytesIO()
        np.savez(data, vectors=vectors.astype("i2" if small else "f8"), ids=ids, labels=labels, order=order.astype("u2"))
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.bucket"
        with store.open_output_stream(f"{path}/{name}") as out:
            out.write(data.getbuffer())
        return pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([size], "i4"), pa.array([float(lengths.max())])], ["file", "size", "length"]
        )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []
        held, held_size = 0, None
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            cuts = [0, *(np.nonzero(np.diff(sizes))[0] + 1), len(sizes)]
            for start, stop in zip(cuts, cuts[1:], strict=False):
                if start == stop:
                    continue
                if waiting and held_size != sizes[start]:
                    yield save(held_size, *map(np.concatenate, zip(*waiting, strict=True)))
                    waiting, held = [], 0
                held_size = int(sizes[start])
                while start < stop:
                    some = batch.slice(start, min(stop - start, BUCKET_ROWS - held))
                    waiting.append((some.column("id").to_numpy(), some.column("label").to_numpy(), vector_rows(some.column("vector"))))
                    held, start = held + len(some), start + len(some)
                    if held == BUCKET_ROWS:
                        yield save(held_size, *map(np.concatenate, zip(*waiting, strict=True)))
                        waiting, held = [], 0
        if waiting:
            yield save(held_size, *map(np.concatenate, zip(*waiting, strict=True)))

    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    dealt = rows.select("id", "label", "vector", F.size("vector").alias("size"), square.alias("square"))
    # The id splits rows of equal length.
    by = ["size", F.desc("square"), "id"]
    ordered = dealt.repartitionByRange(*by).sortWithinPartitions(*by)
    return stored(ordered.mapInArrow(write, "file string, size int, length double"), "length-buckets")


class Found:
    """The best rows of each anchor so far: flat arrays ordered by anchor, falling score and id."""

    def __init__(self) -> None:
        self.anchor, self.ids, self.scores = np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0, "f8")

    def add(self, anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        anchor, ids, scores = (
            np.concatenate(pair) for pair in ((self.anchor, anchor), (self.ids, ids), (self.scores, scores))
        )
        order = np.lexsort((ids, -scores, anchor))
        anchor, ids, scores = anchor[order], ids[order], scores[order]
        new = np.ones(len(ids), bool)
        new[1:] = (np.diff(anchor) != 0) | (np.diff(ids) != 0) | (np.diff(scores) != 0)
        self.anchor, self.ids, self.scores = anchor[new], ids[new], scores[new]

    def first(self, k: int, fits: np.ndarray | None = None) -> np.ndarray:
        """Places of each anchor's first ``k`` rows, or of those that fit."""
        at = np.arange(len(self.anchor)) if fits is None else np.nonzero(fits)[0]
        owner = self.anchor[at]
        start = np.searchsorted(owner, owner, "left")
        return at[np.arange(len(at)) - start < k]

    def keep(self, places: np.ndarray) -> None:
        self.anchor, self.ids, self.scores = self.anchor[places], self.ids[places], self.scores[places]


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and positive the best rows of other labels that score between two shares of the positive's score.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Vector components
    are multiplied by ``scale`` and rounded down, and a score is the inner product with the anchor. An anchor's
    positives are the ``positives`` best other rows of its label, and each gets up to ``negatives`` rows. Ties go to
    the smaller id. Rows without an id or label, and vectors that are NULL, empty or hold a NULL or
    non-finite component, take no part. Vectors of different sizes are not compared. Repeated rows count once. The job
    fails if components are so large that scores exceed 2^53.
    """

    def whole(df: DataFrame) -> DataFrame:
        vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
        named = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & is_finite(F.col(vector_col))
        return df.where(named).select(
            F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), vector.alias("vector")
        )

    folder = new_folder(rows.sparkSession, "length-buckets")
    # One row per bucket.
    files = write_buckets(whole(rows), folder).orderBy(F.desc("length"), "file").collect()

    def buckets(size: int) -> Iterator[Bucket]:
        store, path = fs.FileSystem.from_uri(folder)
        for row in files:
            if row["size"] == size:
                with store.open_input_file(f"{path}/{row['file']}") as source, np.load(io.BytesIO(source.read())) as data:
                    yield Bucket(data["vectors"].astype("f8"), data["ids"], data["labels"], data["order"])

    def best_positives(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Found:
        best, least = Found(), np.full(len(ids), -np.inf)
        for bucket in buckets(vectors.shape[1]):
            for b in range(0, len(ids), ANCHOR_BLOCK):
                for anchor, row, scores in bucket.matches(vectors[b : b + ANCHOR_BLOCK], least[b : b + ANCHOR_BLOCK]):
                    anchor = anchor + b
                    fits = (bucket.labels[row] == labels[anchor]) & (bucket.ids[row] != ids[anchor])
                    best.add(anchor[fits], bucket.ids[row[fits]], scores[fits])
                    best.keep(best.first(positives))
            full = np.bincount(best.anchor, minlength=len(ids)) == positives
            last = np.searchsorted(best.anchor, np.arange(len(ids)), "right") - 1
            least[full] = best.scores[last[full]]
        return best

    def mine(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        best = best_positives(ids, labels, vectors)
        place = np.arange(len(best.anchor)) - np.searchsorted(best.anchor, best.anchor, "left")
        # A row per anchor and a column per positive; without one, no score fits.
        score, positive = np.full((len(ids), positives), -1.0), np.zeros((len(ids), positives), "i8")
        score[best.anchor, place], positive[best.anchor, place] = best.scores, best.ids
        lowest = np.where(score >= 0, np.ceil(score * low_percent / 100), np.inf)
        found = Found()
        for bucket in buckets(vectors.shape[1]):
            for b in range(0, len(ids), ANCHOR_BLOCK):
                least = lowest[b : b + ANCHOR_BLOCK].min(axis=1)
                for anchor, row, scores in bucket.matches(vectors[b : b + ANCHOR_BLOCK], least):
                    anchor = anchor + b
                    fits = bucket.labels[row] != labels[anchor]
                    found.add(anchor[fits], bucket.ids[row[fits]], scores[fits])
                    found.keep(np.unique(np.concatenate([windowed(found, score, k) for k in range(positives)])))
            for k in range(positives):
                at = windowed(found, score, k)
                full = np.bincount(found.anchor[at], minlength=len(ids)) == negatives
                last = np.searchsorted(found.anchor[at], np.arange(len(ids)), "right") - 1
                lowest[full, k] = found.scores[at[last[full]]]
        parts = []
        for k in range(positives):
            at = windowed(found, score, k)
            anchor = found.anchor[at]
            rank = np.arange(len(at)) - np.searchsorted(anchor, anchor, "left") + 1
            parts.append((ids[anchor], positive[anchor, k], rank, found.ids[at], score[anchor, k], found.scores[at]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype("i8")) for x in zip(*parts, strict=True)], names)

    def windowed(found: Found, score: np.ndarray, k: int) -> np.ndarray:
        """Places of the best rows that fit the window of each anchor's positive ``k``."""
        limit = score[found.anchor, k]
        scores = 100 * found.scores
        return found.first(negatives, (limit >= 0) & (low_percent * limit <= scores) & (scores <= high_percent * limit))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, ...]]] = {}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                some = batch.filter(pa.array(sizes == size))
                waiting.setdefault(size, []).append(
                    (some.column("id").to_numpy(), some.column("label").to_numpy(), vector_rows(some.column("vector")))
                )
                if sum(len(x[0]) for x in waiting[size]) >= BUCKET_ROWS:
                    yield mine(*map(np.concatenate, zip(*waiting.pop(size), strict=True)))
        for held in waiting.values():
            yield mine(*map(np.concatenate, zip(*held, strict=True)))

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    schema = ", ".join(f"{n} {'int' if n == 'rank' else 'bigint'}" for n in names)
    asked = whole(anchors).select("id", "label", "vector", F.size("vector").alias("size"))
    found = asked.mapInArrow(search, schema.replace("rank int", "rank bigint"))
    return found.withColumn("rank", F.col("rank").cast("int"))


def embedding_hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh row is taken to carry the next label, as mislabelled data would."""
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.withColumn("label", label)
    return hard_negatives(rows, rows.where(F.col("vec_id") % 50 == 0))
