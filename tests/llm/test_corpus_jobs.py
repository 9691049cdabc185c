"""The jobs over whole source folders: their output on the small corpus, and what the pipeline keeps of made-up documents."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetstats.llm import decontamination, packing, records, sharding
from fleetstats.llm.tokens import default_tokenizer


@pytest.fixture(scope="module")
def texts(spark, sf_small) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return {i: x.ids for i, x in zip(texts, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False), strict=True)}


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_every_document_has_a_place_in_a_shard(spark, sf_small, texts):
    slots = defaultdict(list)
    rows = sharding.shard_documents(spark, sf_small).collect()
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "key") and r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_records_follow_each_other_over_all_files(spark, sf_small, token_ids):
    start, expected = 0, {}
    for i in sorted(token_ids):
        ids = [*token_ids[i], 1]
        expected[i] = (start, len(ids), crc(ids))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in records.document_records(spark, sf_small).collect()} == expected


def test_packed_pieces_make_up_every_document(spark, sf_small, token_ids):
    pieces = defaultdict(list)
    for r in packing.packed_documents(spark, sf_small).orderBy("doc_id", "start").collect():
        pieces[r.doc_id].append(r)
    for i, ids in token_ids.items():
        ids, at = [*ids, 2], 0
        for r in pieces[i]:
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc(ids[at : at + r.length]))
            at += r.length
        assert at == len(ids)


def test_contamination_of_the_small_corpus(spark, sf_small, texts):
    def words(text: str | None) -> list[str]:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return "".join(c if c.isascii() and c.isalnum() or ord(c) > 0x7F else " " for c in lower).split(" ")

    windows = defaultdict(set)
    for item in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect():
        own = [w for w in words(item.text) if w]
        for k in range(max(1, len(own) - 12)) if own else ():
            windows[tuple(own[k : k + 13])].add(item.item_id)
    sizes = {len(w) for w in windows}
    for r in decontamination.benchmark_contamination(spark, sf_small).collect():
        own, hit, items = [w for w in words(texts[r.doc_id]) if w], set(), set()
        for size in sizes:
            for k in range(len(own) - size + 1):
                found = windows.get(tuple(own[k : k + size]))
                if found:
                    hit |= set(range(k, k + size))
                    items |= found
        assert (r.n_words, r.n_hit, r.n_items) == (len(own), len(hit), len(items))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_the_pipeline_keeps_clean_documents_and_drops_the_rest(spark, scratch, corpus):
    """Each stage has one case: a short text, a shared line, a near copy and a benchmark passage."""

    def prose(seed: int, n: int = 120) -> str:
        draw = np.random.default_rng(seed)
        return " ".join("".join(map(chr, 97 + draw.integers(0, 26, 6))) for _ in range(n)) + "."

    passage = prose(99, 20)
    rows = [(i, prose(i) + "\nA line that all of these sites show", f"site{i}") for i in range(12)]
    rows += [(20, "too short", "a"), (21, prose(3) + "\nmore of it", "b"), (22, prose(22, 60) + " " + passage, "c"), (23, prose(23), "d")]
    folder = os.path.join(scratch, "made-up-corpus")
    corpus(*rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect()
    tokens = {r.doc_id: r.doc_tokens for r in packed}
    assert set(tokens) == {*range(12), 23}
    # Only the first document has kept the shared line.
    ids = Tokenizer.from_file(default_tokenizer()).encode(prose(5), add_special_tokens=False).ids
    assert tokens[5] == len(ids) + 1
    assert [x for r in packed if r.doc_id == 5 for x in r.ids] == [*ids, 2]
