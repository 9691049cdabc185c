"""Near duplicates and repeated strings against brute force on random texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from fleetstats.llm import repeated_text, similarity


def random_texts(seed: int) -> list[str | None]:
    draw = random.Random(seed)
    base = [[f"w{draw.randrange(500)}" for _ in range(draw.randrange(5, 200))] for _ in range(12)]
    texts: list[str | None] = [None, "", " ", "one", "One", "two words", "two  words"]
    for words in base:
        for _ in range(6):
            copy = list(words)
            for _ in range(draw.randrange(0, 5)):
                copy[draw.randrange(len(copy))] = f"v{draw.randrange(500)}"
            texts.append(" ".join(copy))
    return texts


def all_pairs(texts: list[str | None], width: int, percent: int) -> tuple[list[set], list[int]]:
    """The word n-grams of every text, and the first text that links lead to from it."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return sets, root


def test_components_match_all_pairs(corpus, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 3)  # so that families are compared in blocks
    texts = random_texts(1)
    sets, root = all_pairs(texts, 4, 85)
    docs = corpus(*((i, t, "s") for i, t in enumerate(texts)))
    found = similarity.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    kept = similarity.keep_one_of_each(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(all_pairs(texts, 5, 80)[1]))


def test_documents_without_an_id_are_kept(corpus):
    text = " ".join(f"w{k}" for k in range(60))
    docs = corpus((1, text, "s"), (2, text, "s"), (None, text, "s"), (None, None, "s"))
    assert sorted(str(r.doc_id) for r in similarity.keep_one_of_each(docs).collect()) == ["1", "None", "None"]


def test_empty_tables_have_no_duplicates(corpus):
    nothing = corpus((1, "x", "s")).limit(0)
    assert similarity.near_duplicates(nothing).count() == 0
    assert repeated_text.without_repeats(nothing).count() == 0


def test_a_passage_of_many_documents_is_not_gathered(corpus, monkeypatch):
    draw, gathered = random.Random(4), corpus((1, "x", "s")).sparkSession.sparkContext.accumulator(0)
    indexed = repeated_text._repeats

    def counting(length: int):
        mark = indexed(length)

        def count(table: pa.Table) -> pa.Table:
            gathered.add(table.num_rows)
            return mark(table)

        return count

    monkeypatch.setattr(repeated_text, "_repeats", counting)
    monkeypatch.setattr(repeated_text, "ANCHOR_STRETCHES", 10)
    passage = "".join(draw.choices("abcdefgh ", k=450))
    texts = ["".join(draw.choices("abcdefgh ", k=400)) + passage + "".join(draw.choices("abcdefgh ", k=400)) for _ in range(30)]
    found = repeated_text.without_repeats(corpus(*((i, t, "s") for i, t in enumerate(texts)))).collect()
    assert all(r.n_removed >= 450 for r in found) and gathered.value < 30


def test_no_fragment_receives_the_heads_of_all_texts(corpus):
    docs = corpus(*((i, f"a b c {i}", "s") for i in range(40))).repartition(4)
    heads = similarity._segments(docs, 2, 4).where("head IS NOT NULL").select("fragment").collect()
    assert len({r.fragment for r in heads}) == len(heads) > 1


def test_overlaps_are_summed_over_fragments(monkeypatch):
    monkeypatch.setattr(similarity, "COLUMNS", 2)
    sets = similarity.ngram_sets(pa.array(["a b c d e f g", "b c d e f g h", "x"]), 2)
    assert similarity.overlaps(sets, sets).tolist() == [[6, 5, 0], [5, 6, 0], [0, 0, 1]]


def test_longest_matches_match_all_pairs():
    draw = random.Random(2)
    for _ in range(60):
        texts = [bytes(draw.choices(b"abc"[: draw.randrange(1, 4)], k=draw.randrange(1, 30))) for _ in range(4)]
        suffixes = [t[i:] for t in texts for i in range(len(t))]
        want = []
        for x, a in enumerate(suffixes):
            common = [next((k for k, (p, q) in enumerate(zip(a, b)) if p != q), min(len(a), len(b))) for y, b in enumerate(suffixes) if x != y]
            want.append(max(common, default=0))
        assert repeated_text.longest_matches(texts).tolist() == want


@pytest.mark.parametrize("most", [repeated_text.ANCHOR_STRETCHES, 2, 0])
def test_removed_bytes_match_all_windows(corpus, monkeypatch, most):
    monkeypatch.setattr(repeated_text, "ANCHOR_STRETCHES", most)
    draw = random.Random(3)
    passage = "".join(draw.choices("abcdé ", k=700))

    def noise(n: int) -> str:
        return "".join(draw.choices("abcdefgh ", k=n))

    texts = [noise(90) + passage + noise(50), passage[100:600] + noise(500), passage, passage, noise(450) * 2, noise(2000), None, "", passage[:300]]
    data = [(t or "").encode() for t in texts]
    seen = Counter(x[i : i + 400] for x in data for i in range(len(x) - 399))
    for r in repeated_text.without_repeats(corpus(*((i, t, "s") for i, t in enumerate(texts)))).collect():
        x = data[r.doc_id]
        gone = {i + k for i in range(len(x) - 399) if seen[x[i : i + 400]] > 1 for k in range(400)}
        left = bytes(b for i, b in enumerate(x) if i not in gone)
        assert (r.n_bytes, r.n_removed, hashlib.sha256(r.kept).digest()) == (len(x), len(gone), hashlib.sha256(left).digest())
        assert r.n_spans == sum(i - 1 not in gone for i in gone)


def test_rows_with_a_common_id_or_none_lose_their_own_repeats(corpus):
    draw = random.Random(6)
    passage, own, other = ("".join(draw.choices("abcdefgh ", k=500)) for _ in range(3))
    docs = corpus((1, passage + own, "s"), (1, other, "s"), (None, passage, "s"), (2, "short", "s"))
    found = sorted((str(r.doc_id), r.n_bytes, r.n_removed) for r in repeated_text.without_repeats(docs).collect())
    assert found == [("1", 500, 0), ("1", 1000, 500), ("2", 5, 0), ("None", 500, 500)]
