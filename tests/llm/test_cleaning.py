"""Quality rules, decontamination, shared lines and surrogates on small made-up texts."""

from __future__ import annotations

import contextlib
import io
import re
from collections import Counter

from pyspark.sql import functions as F

from fleetstats.llm import decontamination, line_dedup, quality, surrogates

PROSE = " ".join(f"word{k} and" for k in range(60)) + "."


def brute_repeats(text: str, width: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(width)})


def test_measures_match_plain_loops(corpus):
    texts = ["", None, "a", "a a a a", "x y z x y z", "a b a b a b a", " \n\n#a b\r\n#a b\r\n", "é b c null null null null", PROSE * 3]
    docs = corpus(*((i, t, "s") for i, t in enumerate(texts)))
    for r in quality.judge(docs).select("row.doc_id", "quality.*").collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_symbols, r.n_dup_lines) == (text.count("#"), len(lines) - len(set(lines)))
        assert r.n_repeat_words == brute_repeats(text)


def test_bad_lines_go_and_documents_of_bad_lines_too(corpus):
    docs = corpus((1, f"Home | About\n{PROSE}\nAll rights reserved.", "s"), (2, "\n".join([PROSE, "a | b | c | d " * 60]), "s"), (3, None, "s"))
    kept = quality.clean_documents(docs)
    assert kept.columns == docs.columns
    assert [(r.doc_id, r.text) for r in kept.collect()] == [(1, PROSE)]
    assert quality.clean_documents(docs.limit(0)).count() == 0


def test_benchmark_windows_mark_words(spark, corpus):
    item, short = " ".join(f"t{k}" for k in range(15)), "Only Three É"
    items = spark.createDataFrame([(1, item), (2, short), (3, ""), (4, None), (1, item)], "item_id int, text string")
    docs = corpus(
        (1, f"x {item.upper()}, y", "s"), (2, "so: only-three É!", "s"), (3, "only three é", "s"), (4, None, "s"), (5, " ".join(item.split()[:12]), "s"),
        (6, f"{short} " + "w " * 100, "s"),
    )
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in decontamination.contamination(docs, items).collect()}
    assert found == {
        1: (17, 15, 1, True), 2: (4, 3, 1, True), 3: (3, 0, 0, False), 4: (0, 0, 0, False), 5: (12, 0, 0, False), 6: (103, 3, 1, False),
    }
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()) == [3, 4, 5, 6]
    cut = {r.doc_id: r.text for r in decontamination.remove_spans(docs, items).collect()}
    assert (cut[1], cut[2], cut[3], cut[4]) == ("x y", "so: ", "only three é", None)
    assert decontamination.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_many_benchmark_windows_are_joined_without_shuffling_texts(spark, corpus, monkeypatch):
    item = " ".join(f"t{k}" for k in range(15))
    items = spark.createDataFrame([(1, item), (2, "only three words"), (3, f"b {item}")], "item_id int, text string")
    docs = corpus((1, f"x {item}", "s"), (2, "only three words", "s"), (None, f"{item} y {item}", "s"), (4, "clean " * 20, "s"), (5, None, "s"))
    want = sorted(decontamination.find_hits(docs, items).collect())
    assert [len(r.spans) for r in want] and len(want) == 3
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = decontamination.find_hits(docs, items)
        assert sorted(found.collect()) == want
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            found.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue())
    starts = [columns for columns in shuffled if "at#" in columns and "hash#" in columns]
    assert starts and not any("words#" in columns for columns in starts)


def test_documents_without_an_id_are_searched_too(spark, corpus):
    # The address is made up.
    item = " ".join(f"t{k}" for k in range(15))
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    docs = corpus((None, item, "s"), (None, "clean", "s"), (None, "to a.1@x.example.com", "s"), (7, item, "s"), (7, "other", "s"))
    found = decontamination.contamination(docs, items).collect()
    assert sorted((r.n_words, r.n_hit, r.contaminated) for r in found) == [(1, 0, False)] * 2 + [(6, 0, False)] + [(15, 15, True)] * 2
    assert sorted(r.text for r in decontamination.drop_contaminated(docs, items).collect()) == ["clean", "other", "to a.1@x.example.com"]
    assert sorted(r.text for r in decontamination.remove_spans(docs, items).collect())[:2] == ["", ""]
    new = {r.text: r.n_entities for r in surrogates.replace_entities(docs, "key").select("row.text", "n_entities").collect()}
    assert new.pop("clean") == new.pop("other") == new.pop(item) == 0
    assert list(new.values()) == [1] and "a.1@" not in next(iter(new))


def test_lines_of_many_sites_stay_in_one_document(corpus):
    rows = [(i, f"own line {i}\nshared by ten\n", f"site{i % 10}") for i in range(30)]
    rows += [(100 + i, "shared by nine\nmore", f"site{i}") for i in range(9)] + [(200, "shared by ten", "site1"), (201, None, None)]
    docs = corpus(*rows)
    found = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()}
    assert found[0] == "own line 0\nshared by ten\n" and found[1] == "own line 1\n"
    assert found[100] == "shared by nine\nmore" and 200 not in found and found[201] is None


def test_surrogates_keep_kind_and_identity(corpus):
    # Addresses, numbers and names here are made up.
    texts = [
        "Mail a.1@mail1.example.com or call +1 (212) 555-0100, from 10.0.0.1.",
        "a.1@mail1.example.com again; card 1234567812345678",
        "Mrs. Anna Schmidt met Mr. Schmidt.",
        None,
        "nothing here",
    ]
    found = surrogates.replace_entities(corpus(*((i, t, "s") for i, t in enumerate(texts))), "key")
    new = {r.doc_id: (r.text, r.n_entities) for r in found.select("row.*", "n_entities").collect()}
    mail = re.search(r"[a-z]\.\d@[a-z]{4}\d\.[a-z]{7}\.com", new[0][0])[0]
    assert mail in new[1][0] and "example" not in mail
    assert re.fullmatch(r"Mail \S+ or call \+1 \(\d{3}\) \d{3}-\d{4}, from \d+\.\d+\.\d+\.\d+\.", new[0][0])
    assert re.fullmatch(r"Mrs\. \w+na (\w+) met Mr\. \1\.", new[2][0]) and "Schmidt" not in new[2][0]
    assert new[3] == (None, 0) and new[4] == ("nothing here", 0)


def test_entities_without_digits_are_replaced(corpus):
    # The address and the secret are made up.
    secret = "abcdefab" * 4
    docs = corpus((1, "Write to jane.doe@example.com", "s"), (2, f"token {secret}", "s"))
    found = surrogates.replace_entities(docs, "key").select("row.*", "n_entities").collect()
    new = {r.doc_id: (r.text, r.n_entities) for r in found}
    assert new[1][1] == new[2][1] == 1 and "jane.doe" not in new[1][0] and secret not in new[2][0]
    assert re.fullmatch(r"Write to [a-z]{4}\.[a-z]{3}@[a-z]{7}\.com", new[1][0])


def test_names_read_the_same_with_and_without_title(corpus, monkeypatch):
    monkeypatch.setitem(surrogates.SYLLABLES, "Latin", ["ba", "be"])  # few names, so that many collide
    # All names are made up.
    others = [f"Mr. Q{a}{b}" for a in "abcde" for b in "abcde"]
    texts = [
        "Mrs. Anna Schmidt came. Schmidt said: Anna's bread. The End",
        "Prof. Dr. Schmidt and Dr. J. Weber-Schmidt wrote to Ümit.k@x.example.com",
        "Schmidt without a title",
        ", ".join(others),
    ]
    found = surrogates.replace_entities(corpus(*((i, t, "s") for i, t in enumerate(texts))), "key")
    new = {r.doc_id: (r.text, r.n_entities) for r in found.select("row.*", "n_entities").collect()}
    first = re.fullmatch(r"Mrs\. (\w+na) (\w+) came\. \2 said: \1's bread\. The End", new[0][0])
    assert first and new[0][1] == 4 and first[2] != "Schmidt"
    assert re.fullmatch(rf"Prof\. Dr\. {first[2]} and Dr\. J\. \w+-{first[2]} wrote to Ü\S+@[a-z]\.[a-z]{{7}}\.com", new[1][0])
    assert "mit.k@" not in new[1][0] and new[2] == (texts[2], 0)
    assert len(set(new[3][0].split(", "))) == len(others)


def test_surrogates_stay_distinct_in_a_crowded_format(spark):
    names = spark.range(100).select(F.format_string("%02d@x.example.com", "id").alias("entity"))
    found = surrogates.assign(names, "key").collect()
    assert len({r.surrogate for r in found}) == 100 and not {r.surrogate for r in found} & {r.entity for r in found}


def test_surrogate_names_grow_when_short_ones_run_out(spark, monkeypatch):
    monkeypatch.setitem(surrogates.SYLLABLES, "Latin", ["ba", "be"])  # sixteen names of four syllables
    names = spark.range(40).select(F.concat(F.lit("Mr. Q"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("entity"))
    assert len({r.surrogate for r in surrogates.assign(names, "key").collect()}) == 40


def test_rows_only_lose_their_own_shared_lines(corpus):
    """Two rows share an id, and two have none; each is cleaned by what it holds itself."""
    rows = [(i, f"shared by ten\nown line {i}", f"site{i}") for i in range(10)]
    rows += [(5, "precious text\nshared by ten", "site1"), (None, "shared by ten\nno id", "site2"), (None, "nor this", "site3")]
    rows += [(20, "long text\n" * 100_000 + "shared by ten", "site4"), (21, None, "site5"), (22, "", "site5")]
    cleaned = line_dedup.remove_shared_lines(corpus(*rows)).collect()
    found = Counter((r.row.doc_id, r.row.text) for r in cleaned if r.row.doc_id not in (20, 21, 22))
    wanted = Counter((i, text if i == 0 else "\n".join(x for x in text.split("\n") if x != "shared by ten")) for i, text, _ in rows[:-3])
    assert found == wanted
    kept = {r.row.doc_id: (r.row.text, r.n_removed) for r in cleaned}
    assert kept[20] == ("long text\n" * 99_999 + "long text", 1) and kept[21] == (None, 0) and kept[22] == ("", 0)
    assert line_dedup.dedup_lines(corpus(*rows).limit(0)).count() == 0


def test_less_common_forms_of_personal_data_are_replaced(corpus):
    # All addresses, numbers and names here are made up.
    private = ["anna@schmidt-family.de", "schmidt-family", "030 1234567", "555-0100", "2001:db8::8a2e:370:7334", "fe80:0:0:0:1:2:3:4", "Schmidt", "SCHMIDT"]
    docs = corpus(
        (1, "Write to anna@schmidt-family.de or tom@schmidt-family.de, call 030 1234567 or 555-0100.", "s"),
        (2, "From 2001:db8::8a2e:370:7334 and fe80:0:0:0:1:2:3:4 at 10:30:45, by std::vector and a::b.", "s"),
        (3, "Mr. Schmidt signed. SCHMIDT, in capitals. Schmidt again. The years 2020-2021, pages 12-345.", "s"),
    )
    new = {r.doc_id: r.text for r in surrogates.replace_entities(docs, "key").select("row.*").collect()}
    assert not any(p in text for p in private for text in new.values())
    domains = re.findall(r"@(\S+\.de)", new[1])
    assert len(domains) == 2 and domains[0] == domains[1] and re.search(r"call \d{3} \d{7} or \d{3}-\d{4}\.$", new[1])
    assert new[2].endswith("at 10:30:45, by std::vector and a::b.")
    name, capitals, again = re.fullmatch(r"Mr\. (\w+) signed\. (\w+), in capitals\. (\w+) again\. The years 2020-2021, pages 12-345\.", new[3]).groups()
    assert name == again and capitals == name.upper()


def test_surrogates_do_not_run_out(spark):
    """All numbers of two digits are taken, so none is left of that format."""
    numbers = spark.range(100).select(F.format_string("%02d", "id").alias("entity"))
    found = [r.surrogate for r in surrogates.assign(numbers, "key", F.lit("number")).collect()]
    assert len(set(found)) == 100 and all(len(x) > 2 for x in found)


def test_furniture_lines_of_all_languages_fail(spark):
    bad = [
        "Home | News", "Startseite", "» Über uns", "ZURÜCK", "Accueil > Sport", "À PROPOS", "Lire la suite »", "Inicio", "Leer más...",
        "© 2026 Alle Rechte vorbehalten.", "Nous utilisons des cookies pour vous servir.", "Consulte la Política de Privacidad", "Licensed under CC BY",
    ]
    good = ["Home is where we met.", "Weiter ging es nach Ulm.", "Accueilli par tous, il parla.", "El inicio fue lento.", "We use words."]
    lines = spark.createDataFrame([(x,) for x in bad + good], "line string")
    assert [r[0] for r in lines.where(quality.line_fails(F.col("line"))).collect()] == bad
