"""Searches over embeddings and draws by likeness, against brute force on vectors and texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fleetstats.llm import hard_negatives, neighbour_graph, neighbours, resampling

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"
NAN = float("nan")
# Rows that no search may use, and an id that comes with two vectors of another size.
ODD = [(None, [1.0] * 8, 1), (900, None, 1), (901, [], 1), (902, [1.0] * 7 + [NAN], 1), (903, [1.0] * 7 + [None], 1), (904, [1.0] * 7 + [math.inf], 1)]


@pytest.fixture(scope="module")
def vectors(spark):
    """600 vectors of uneven lengths, a third of them copies of one, with ties and repeated rows; and a frame of them."""
    draw = np.random.default_rng(7)
    flat = draw.standard_normal((600, 8)) * draw.uniform(0.2, 2, (600, 1))
    flat[::3] = flat[0]
    rows = [(i, v.astype("f4").tolist(), int(draw.integers(4))) for i, v in enumerate(flat)]
    frame = spark.createDataFrame([(*r, "x") for r in [*rows, *rows[:30], *ODD]], SCHEMA).repartition(5)
    return rows, frame


def test_graph_finds_nearly_all_neighbours(monkeypatch):
    """Also where most nodes are added by searching the graph."""
    monkeypatch.setattr(neighbour_graph, "COMPARED", 500)
    points = neighbour_graph.lifted(np.random.default_rng(1).standard_normal((4000, 16)))
    queries = neighbour_graph.level_queries(np.random.default_rng(2).standard_normal((100, 16)))
    found = neighbour_graph.Graph.build(points).search(queries, 64)[:, :10]
    best = np.argsort(-(queries @ points.T), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) for a, b in zip(found, best, strict=True)]) >= 9


def test_nearest_rows_match_brute_force(vectors):
    rows, frame = vectors
    found: dict[int, list] = {}
    queries = frame.where("vec_id % 20 = 0 OR vec_id IS NULL OR vec_id >= 900")
    for r in neighbours.nearest(frame, queries, k=5, shards=3).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    right = 0
    for i, v, _ in rows[::20]:
        scores = [(-float(np.dot(np.array(w, "f4").astype("f8"), np.array(v, "f4").astype("f8"))), j) for j, w, _ in rows if j != i]
        best = sorted((round(s, 12), j) for s, j in scores)[:5]
        # A repeated query is answered again.
        copies = 2 if i < 30 else 1
        assert [r[0] for r in found[i]] == sorted([1, 2, 3, 4, 5] * copies)
        right += len({j for _, j, _ in found[i]} & {j for _, j in best})
        assert all(s == pytest.approx(-next(x for x, k in scores if k == j)) for _, j, s in found[i])
    assert right >= 0.95 * 5 * 30 and set(found) == set(range(0, 600, 20))


def test_search_of_few_rows_and_of_none(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0], 0, ""), (2, [2.0, 0.0], 0, ""), (3, [0.0, 0.0], 0, ""), (4, [1.0], 0, "")], SCHEMA)
    assert sorted((r.query_id, r.vec_id, r.score) for r in neighbours.nearest(frame, frame).collect()) == [(1, 2, 2.0), (2, 1, 2.0)]
    assert neighbours.nearest(frame.limit(0), frame).count() == 0 == neighbours.nearest(frame, frame.limit(0)).count()
    assert hard_negatives.hard_negatives(frame.limit(0), frame).count() == 0


@pytest.mark.parametrize("bucket", [hard_negatives.BUCKET_ROWS, 50])
def test_hard_negatives_match_brute_force(vectors, monkeypatch, bucket):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(hard_negatives, "PICKED_SHARE", 0.5)  # so that rows are picked by their coordinates too
    rows, frame = vectors
    whole = np.array([[math.floor(256 * x) for x in np.array(v, "f4").tolist()] for _, v, _ in rows])
    labels, wanted = [r[2] for r in rows], []
    for i in range(0, 600, 25):
        scores = (whole @ whole[i]).tolist()
        order = sorted(range(600), key=lambda j: (-scores[j], j))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fits = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]][:3]
            wanted += [(i, p, k + 1, j, scores[p], scores[j]) for k, j in enumerate(fits)]
    anchors = frame.where("vec_id % 25 = 0").dropDuplicates(["vec_id"])
    assert sorted(map(tuple, hard_negatives.hard_negatives(frame, anchors).collect())) == sorted(wanted)


def test_coordinate_ranges_keep_every_match():
    draw = np.random.default_rng(3)
    vectors = np.floor(draw.standard_normal((400, 6)) * 100)
    order = np.argsort(vectors / np.linalg.norm(vectors, axis=1)[:, None], axis=0, kind="stable").T
    bucket = hard_negatives.Bucket(vectors, np.arange(400), np.zeros(400), order)
    scores = vectors[:50] @ vectors.T
    least = np.sort(scores, axis=1)[:, -8]
    found = {(a, r) for anchors, rows, _ in bucket.matches(vectors[:50], least) for a, r in zip(anchors.tolist(), rows.tolist(), strict=True)}
    assert found == {(a, r) for a, r in zip(*map(np.ndarray.tolist, np.nonzero(scores >= least[:, None])), strict=True)}


def test_scores_too_large_to_be_exact_are_refused(spark):
    frame = spark.createDataFrame([(1, [1e12, 1.0], 0, ""), (2, [1e12, 1.0], 1, "")], SCHEMA)
    with pytest.raises(Exception, match="too long for exact scores"):
        hard_negatives.hard_negatives(frame, frame).collect()


def test_draws_match_a_plain_computation(corpus):
    texts = [f"Common words, again; word{i} é{i % 7}É-x" * (1 + i % 5) for i in range(120)]
    texts += ["", None, "...", "target passage " * 30, "one", "LONG text " * 200_000, texts[0]]
    target = ["A target passage.", None, "target"]
    longest = 2

    def features(text: str | None) -> tuple[int, list[int]]:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(x.encode()) % 50 for x in runs]

    own = [features(t) for t in texts]
    held, wanted = (Counter(b for _, f in side for b in f) for side in (own, map(features, target)))
    n, m = held.total() + 50, wanted.total() + 50
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * n / ((held[b] + 1) * m))) for b in range(50)]
    expected = {}
    for i, (words, f) in enumerate(own):
        luck = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        expected[i] = (words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(luck))))
    ranked = sorted((i for i, x in expected.items() if x[0] >= 6), key=lambda i: (-expected[i][3], i))
    drawn = {i: k + 1 for k, i in enumerate(ranked[: len(ranked) * 30 // 100])}

    docs = corpus(*((i, t, "s") for i, t in enumerate(texts)))
    likes = docs.limit(0).unionByName(corpus(*((i, t, "s") for i, t in enumerate(target))))
    scored = resampling.importance_scores(docs, likes, longest, 50)
    found = {r.row.doc_id: (tuple(r)[1:5], r["rank"]) for r in resampling.draw(scored, 30, 6).collect()}
    assert found == {i: (x, drawn.get(i)) for i, x in expected.items()}


def test_drawn_documents_keep_their_columns(corpus):
    docs = corpus(*((i, "some plain words " * 10, "s") for i in range(20)), (None, "no id " * 20, "s"))
    drawn = resampling.resample(docs, corpus((1, "plain words", "s")), percent=50)
    assert drawn.columns == docs.columns and drawn.count() == 10
    assert resampling.resample(docs.limit(0), docs).count() == 0 and resampling.resample(docs, docs.limit(0)).count() == 2
