"""Sharding, token records, packing and page text."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetstats.llm import main_text, packing, records, sharding
from fleetstats.llm.tokens import default_tokenizer

TEXTS = [None, "", "A word.", "don't stop, <|endoftext|> é́ ΑΣ x y", "long " * 9000, "Some words,\nand\tmore. " * 300, "A word."]


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return [x.ids for x in tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_a_new_shard_only_takes_records_and_weights_set_shares(spark):
    keys = spark.range(20_000)
    rows = keys.select(
        sharding.shard_of(F.col("id"), [1, 1, 2]).alias("old"), sharding.shard_of(F.col("id"), [1, 1, 2, 1]).alias("new")
    ).collect()
    assert all(r.new in (r.old, 3) for r in rows)
    shares = Counter(r.old for r in rows)
    assert abs(shares[2] / 20_000 - 0.5) < 0.02 and abs(shares[0] / 20_000 - 0.25) < 0.02


def test_slots_have_no_gaps_even_for_repeated_keys(spark):
    rows = spark.range(5000).selectExpr("id % 4000 AS k", "CAST(id % 3 AS INT) AS s")
    found = defaultdict(list)
    for r in sharding.with_slots(rows, "s", "k").collect():
        found[r.s].append(r.slot)
    assert all(sorted(v) == list(range(len(v))) for v in found.values())


def test_records_round_trip_in_order(spark, corpus, scratch, token_ids):
    folder = os.path.join(scratch, "records")
    docs = corpus(*((i, t, "s") for i, t in enumerate(TEXTS)))
    index = records.write_records(docs, folder)
    read = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in records.read_records(index.orderBy(F.rand(1)), folder).collect()}
    assert read == {i: [*ids, 1] for i, ids in enumerate(token_ids)}
    assert records.write_records(docs.limit(0), folder).count() == 0


def test_damaged_records_are_refused():
    record = records.frame(b"data")
    assert records.unframe(record) == b"data"
    for bad in (record[:-1], record[:13] + b"x" + record[14:], b""):
        with pytest.raises(ValueError):
            records.unframe(bad)


def test_packing_places_every_id_once(corpus, token_ids):
    docs = corpus(*((i, t, "s") for i, t in enumerate(TEXTS)))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, ids in enumerate(token_ids):
        data, at = np.array([*ids, 2], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(data), zlib.crc32(data[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(data)
    short = 0
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        short += at < rows[0].context_size
    assert short <= 1 and sorted(sequences) == list(range(len(sequences)))
    assert packing.pack(docs.limit(0)).count() == 0


def test_packed_pieces_carry_their_ids(corpus, token_ids):
    docs = corpus(*((i, t, "s") for i, t in enumerate(TEXTS)))
    found = defaultdict(list)
    for r in packing.pack(docs, sizes=(8, 64)).orderBy("doc_id", "start").collect():
        assert len(r.ids) == r.length
        found[r.doc_id] += r.ids
    assert found == {i: [*ids, 2] for i, ids in enumerate(token_ids)}


# Made-up pages that the classifier has not seen, with the main text expected of them.
PAGES = [
    ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Start</a></nav><div class='cookie-banner'>We like"
     " cookies a lot</div><article><h1>A &amp; B</h1><p>First  line<br>goes\non.<p>Second <b>bo</b>ld.</article><div id=comments><p>Nice text,"
     " thank you for it!</p></div><footer>&copy; 2026</footer></body></html>", "A & B\n\nFirst line goes on.\n\nSecond bold."),
    ("<header>Site</header><main><h2>Title</h2><p>Text of one.</p><form>Name <input></form><p>End", "Title\n\nText of one.\n\nEnd"),
    ("", ""), (None, ""), ("<nav><a>x</a></nav>", ""),
]


def test_main_text_of_unseen_pages(spark):
    pages = spark.createDataFrame([(i, h, "old") for i, (h, _) in enumerate(PAGES)], "page_id int, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found == {i: text for i, (_, text) in enumerate(PAGES)}
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
    long = spark.createDataFrame([("<article>" + "<p>Words of a long page.</p>" * 50_000 + "</article>",)], "html string")
    assert main_text.extract_main_text(long).first().text.count("\n\n") == 49_999


def test_held_out_blocks_are_classified():
    """Each labelled page in turn is left out of the training and then classified."""
    pages = main_text.LABELLED_PAGES + main_text.PLAIN_PAGES
    right = total = 0
    for k in range(len(pages)):
        x, y = main_text.labelled_blocks(pages[:k] + pages[k + 1 :])
        tree = main_text.train_tree(x, y)
        x, y = main_text.labelled_blocks(pages[k : k + 1])
        right += sum(main_text.classify(tree, row) == label for row, label in zip(x, y, strict=True))
        total += len(y)
    assert right / total >= 0.85


def test_pages_keep_their_text_without_telling_names(sf_mid):
    """Word counts and link density must do where no element or class name marks the article or what is around it."""
    tree = main_text.train_tree(*main_text.labelled_blocks())
    pages = [p for p in pq.read_table(f"{sf_mid}/pages.parquet").column("html").to_pylist() if p]
    same = 0
    for page in pages:
        article = re.search(r"<article>(.*)</article>", page, re.S)[1]
        wanted = "\n\n".join(b.text for b in main_text.blocks_of(article))
        assert main_text.main_text(page, tree) == wanted
        plain = re.sub(r"<(/?)(?:article|nav|footer)\b[^>]*>", r"<\1div>", page)
        same += main_text.main_text(re.sub(r"<div class=[^>]*>", "<div>", plain), tree) == wanted
    assert same >= 0.9 * len(pages)
