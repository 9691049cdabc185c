"""Approximate search for the vectors with the largest inner products.

The vectors are dealt over shards. A task builds one navigable small-world graph
per shard and stores it, as flat arrays, in a file on shared storage. The tasks
that hold the queries then read one graph after the other, search it, and keep
the best of all shards, so neither queries nor results are shuffled.

Copies of a vector would link only to each other, so a graph holds every
distinct vector once, with the smallest of its ids. As ties go to the smaller id,
no other copy could be among the results.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.common import new_folder, stored
from fleetstats.llm.neighbour_graph import Graph, level_queries, lifted

SHARDS = 8
ROWS_PER_SHARD = 32_768
# Queries that a task searches for at once.
QUERY_BLOCK = 16_384
# Results whose products are computed at once, in vectors.
SCORE_BLOCK = 1 << 16


def is_finite(vector: Column) -> Column:
    """True for a vector with components, none of them NULL, infinite or NaN."""
    found = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(found, F.lit(False))


def vector_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors without NULLs as the rows of an array."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), -1)


def write_graphs(
    rows: DataFrame, folder: str, copies: int, shards: int = SHARDS, rows_per_shard: int = ROWS_PER_SHARD
) -> DataFrame:
    """Builds the graphs of ``rows`` (id, vector), writes them to ``folder`` and returns each one's file and vector size.

    There are ``shards`` shards for each size of vector, or more, so that none is expected to exceed ``rows_per_shard``.
    Of equal vectors, every shard keeps the ``copies`` smallest ids. Files carry unique names and count
    only when the result names them, so a task can run again.
    """
    shards = max(shards, -(-rows.count() // rows_per_shard))

    def build(table: pa.Table) -> pa.Table:
        vectors, ids = vector_rows(table.column("vector")), table.column("id").to_numpy()
        # The same rows in the same order, whichever way they arrived.
        vectors, node = np.unique(vectors + 0.0, axis=0, return_inverse=True)
        pairs = np.unique(np.column_stack([node.ravel(), ids]), axis=0)
        sizes = np.bincount(pairs[:, 0])
        kept = np.arange(len(pairs)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < copies
        order = np.random.default_rng(0).permutation(len(vectors))
        place = np.argsort(order)
        pairs = pairs[kept]
        pairs[:, 0] = place[pairs[:, 0]]
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        vectors = vectors[order]
        graph = Graph.build(lifted(vectors))
        data = io.BytesIO()
        ends = np.cumsum(np.bincount(pairs[:, 0], minlength=len(vectors)))
        np.savez(data, vectors=vectors, ids=pairs[:, 1], ends=ends, **{f"links{k}": x for k, x in enumerate(graph.layers)})
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.graph"
        with store.open_output_stream(f"{path}/{name}") as out:
            out.write(data.getbuffer())
        return pa.table({"file": [name], "size": pa.array([vectors.shape[1]], "i4")})

    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard")
    dealt = rows.select("id", "vector", F.size("vector").alias("size"), shard)
    return stored(dealt.groupBy("size", "shard").applyInArrow(build, "file string, size int"), "graph-files")


def _scored(vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Inner products in double precision of each query with its nodes; -inf where there is no node."""
    scores = np.empty(nodes.shape)
    block = max(1, SCORE_BLOCK // max(1, nodes.shape[1]))
    for b in range(0, len(nodes), block):
        near = vectors[nodes[b : b + block]].astype("f8")
        scores[b : b + block] = (near * queries[b : b + block, None].astype("f8")).sum(axis=2)
    return np.where(nodes >= 0, scores, -np.inf)


def _best_rows(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best (score, then smaller id) rows of each query, in order, without repeats."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    first = np.ones(len(query), bool)
    first[1:] = (np.diff(query) != 0) | (np.diff(ids) != 0) | (np.diff(scores) != 0)
    query, ids, scores = query[first], ids[first], scores[first]
    sizes = np.bincount(query) if len(query) else np.zeros(0, "i8")
    kept = np.arange(len(query)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < k
    return query[kept], ids[kept], scores[kept]


def nearest(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shards: int = SHARDS,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """For each of ``queries`` the ``k`` rows with the largest inner products found: query_id, rank, vec_id, score.

    Both frames hold an integer id and a vector. Scores are exact; what may be missing is a row that the
    walk through the graphs, ``beam`` nodes wide, did not meet. Ties go to the smaller id, and a row is
    never its own result. Rows without an id, and vectors that are NULL, empty, all zeros or hold a NULL or
    non-finite component, take no part. Vectors of different sizes are not compared. Repeated rows count once;
    an id with several vectors is found, and searched for, with each. Without candidates a query has no rows.
    """
    vectors = [
        df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).where(
            F.col("id").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
        )
        for df in (rows, queries)
    ]
    folder = new_folder(rows.sparkSession, "vector-graphs")
    # A row of the result per shard.
    graphs = [(r["file"], r["size"]) for r in write_graphs(vectors[0], folder, k + 1, shards, rows_per_shard).collect()]

    def search_block(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        store, path = fs.FileSystem.from_uri(folder)
        best = np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0)
        for name, size in graphs:
            if size != vectors.shape[1]:
                continue
            with store.open_input_file(f"{path}/{name}") as source, np.load(io.BytesIO(source.read())) as data:
                arrays = dict(data)
            known, ends = arrays["vectors"], arrays["ends"]
            layers = [arrays[f"links{n}"] for n in range(len(arrays) - 3)]
            nodes = Graph(lifted(known), layers).search(level_queries(vectors), max(beam, k + 1))
            scores = _scored(known, vectors, nodes)
            order = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            nodes, scores = np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)
            query, place = np.nonzero(nodes >= 0)
            node, score = nodes[query, place], scores[query, place]
            counts = np.diff(ends, prepend=0)[node]
            # Every node stands for the ids of its copies.
            at = np.repeat(ends[node] - np.cumsum(counts), counts) + np.arange(counts.sum())
            found = np.repeat(query, counts), arrays["ids"][at], np.repeat(score, counts)
            other = found[1] != ids[found[0]]
            best = _best_rows(*(np.concatenate([old, new[other]]) for old, new in zip(best, found, strict=True)), k)
        query, found_ids, scores = best
        sizes = np.bincount(query, minlength=len(ids))
        rank = np.arange(len(query)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        values = [ids[query], rank.astype("i4"), found_ids, scores]
        return pa.RecordBatch.from_arrays(list(map(pa.array, values)), ["query_id", "rank", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def flush(size: int) -> pa.RecordBatch:
            ids, vectors = (np.concatenate(parts) for parts in zip(*waiting.pop(size), strict=True))
            return search_block(ids, vectors)

        for batch in batches:
            sizes = pc.list_value_length(batch.column("vector"))
            for size in pc.unique(sizes).to_pylist():
                some = batch.filter(pc.equal(sizes, size))
                waiting.setdefault(size, []).append((some.column("id").to_numpy(), vector_rows(some.column("vector"))))
                if sum(len(ids) for ids, _ in waiting[size]) >= QUERY_BLOCK:
                    yield flush(size)
        for size in list(waiting):
            yield flush(size)

    return vectors[1].mapInArrow(search, "query_id bigint, rank int, vec_id bigint, score double")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest(rows, rows.where(F.col("vec_id") % 20 == 0))
