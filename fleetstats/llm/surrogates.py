"""Replacement of personal data by surrogates of the same kind and format.

Detected entities are listed once for the whole corpus. Each receives a
surrogate drawn from a keyed hash of itself, so the same entity reads the same
everywhere. Surrogates that would be shared by two entities, or that are
themselves an entity of the corpus, are drawn anew. A name is found by its
title, and each of its words is an entity of its own: it is replaced wherever
the document repeats it, with or without a title and also in capitals. Mail
domains are replaced too, each by one of its own. Everything runs as SQL
functions, aggregations and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.common import bind, row_key, stored

FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа|Κυρία"
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|г-н|Κύριος"
OTHER_TITLES = "Dr|Prof|Professor|Doctor"
_TITLE = rf"(?:{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES})(?!\p{{L}})\.?"
# A word of a name, after initials or a prefix as in O'Brien.
_PART = r"(?:\p{Lu}\. ?)*+(?:\p{Lu}['’])?\p{Lu}\p{L}+"
TITLED_NAME = rf"(?<!\p{{L}}){_TITLE}(?: {_TITLE})*+ {_PART}(?:[ -]{_PART}){{0,3}}"
# A capitalised word that does not begin an e-mail address.
NAME_WORD = r"(?<!\p{L})\p{Lu}\p{L}++(?![A-Za-z0-9._%+-]*+@)"
# Entities by kind, except names. No pattern may hold a capturing group.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "address": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    # Eight groups, or fewer with two colons for the zeros left out; a digit tells them from names in source code.
    "long address": r"(?<![0-9A-Za-z:.])(?=[A-Fa-f:]*+[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![0-9A-Za-z:])",
    "phone": r"\+[0-9]{1,3} ?\([0-9]{2,4}\) ?[0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9])|\+[0-9]{1,3}(?:[ -]?[0-9]{2,4}){3}(?![0-9])"
    r"|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])"
    # Local numbers: an area code that starts with 0, or seven digits in two groups.
    r"|(?<![0-9A-Za-z+.,-])(?:0[0-9]{1,4}[ /-][0-9]{5,8}|[0-9]{3}-[0-9]{4})(?![0-9A-Za-z-])",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}(?![0-9A-Za-z])",
    "number": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9])",
}
ANY_ENTITY = "|".join(PATTERNS.values())
ENTITY_OR_WORD = f"{ANY_ENTITY}|{NAME_WORD}"
# Syllables of invented names, by script.
SYLLABLES = {
    "Latin": "ba be da do fa fi ga ka ke la le li ma mi na no pa ra re ro sa se ta ti".split(),
    "Cyrillic": "ба бе да до фа фи га ка ке ла ле ли ма ми на но па ра ре ро са се та ти".split(),
    "Greek": "βα βε δα δο φα φι γα κα κε λα λε λι μα μι να νο πα ρα ρε ρο σα σε τα τι".split(),
}
FEMALE_ENDS = {"Latin": "na", "Cyrillic": "на", "Greek": "να"}
MALE_ENDS = {"Latin": "n", "Cyrillic": "н", "Greek": "ς"}


def kind_of(entity: Column) -> Column:
    """The kind of a detected entity; what no pattern fits is a word of a name."""
    kind = F.lit("name")
    for name in reversed(PATTERNS):
        kind = F.when(entity.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def _byte(digest: Column, k: Column) -> Column:
    """A number from 0 to 255 drawn from a hexadecimal digest at place ``k``."""
    return F.conv(F.substr(digest, k % 62 + 1, F.lit(2)), 16, 10).cast("int")


def _letters(value: Column, digest: Column) -> Column:
    """Digits become digits and ASCII letters become letters of their case; all else stays."""

    def one(c: Column, k: Column) -> Column:
        draw = _byte(digest, k)
        return (
            F.when(c.rlike("[0-9]"), (draw % 10).cast("string"))
            .when(c.rlike("[a-z]"), F.char(draw % 26 + 97))
            .when(c.rlike("[A-Z]"), F.char(draw % 26 + 65))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _name(word: Column, kind: Column, digest: Column, attempt: int) -> Column:
    """An invented name in the script of ``word`` and, for a given name, of its gender."""

    def spell(script: str) -> Column:
        table = F.array(*map(F.lit, SYLLABLES[script]))
        # A corpus can hold more names than there are of four syllables, so later attempts take longer ones.
        length = min(31, 4 + attempt // 3)
        parts = [F.get(table, _byte(digest, F.lit(2 * i)) % len(SYLLABLES[script])) for i in range(length)]
        end = F.when(kind == "female name", FEMALE_ENDS[script]).when(kind == "male name", MALE_ENDS[script]).otherwise("")
        return F.initcap(F.concat(*parts, end))

    new = F.when(word.rlike(r"\p{IsCyrillic}"), spell("Cyrillic")).when(word.rlike(r"\p{IsGreek}"), spell("Greek"))
    return new.otherwise(spell("Latin"))


def surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """The surrogate that ``key`` gives an entity in a numbered attempt."""
    digest = F.sha2(F.concat_ws("\x00", F.lit(key), F.lit(str(attempt)), value), 256)

    def draw(d: Column) -> Column:
        old_domain = F.substring_index(value, "@", -1)
        # Mailboxes of one domain stay together, and its last part stays.
        drawn = bind(F.sha2(F.concat_ws("\x00", F.lit(key), F.lit("domain"), F.lower(old_domain)), 256), lambda x: _letters(old_domain, x))
        last = F.char_length(F.substring_index(old_domain, ".", -1)) + 1
        domain = F.concat(F.lit("@"), F.substr(drawn, F.lit(1), F.char_length(drawn) - last), F.right(old_domain, last))
        country = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ (-])|", 0)
        octets = [(_byte(d, F.lit(4 * k)) % 254 + 1).cast("string") for k in range(4)]
        hexadecimal = F.substr(d, F.lit(1), F.char_length(value))
        # A short format has few surrogates, so after some attempts they grow.
        mailbox = F.concat(
            _letters(F.substring_index(value, "@", 1), d), F.substr(d, F.lit(1), F.lit(attempt if attempt > 2 else 0))
        )
        more = [(_byte(d, F.lit(3 * k)) % 10).cast("string") for k in range(attempt - 5)]
        return (
            F.when(kind == "email", F.concat(mailbox, domain))
            .when(kind == "address", F.concat_ws(".", *octets))
            .when(kind == "long address", _letters(F.translate(value, "abcdefABCDEF", "0" * 12), d))
            .when(kind == "phone", F.concat(country, _letters(F.substr(value, F.char_length(country) + 1), d), *more))
            .when(kind == "secret", F.when(value.rlike("[A-F]"), F.upper(hexadecimal)).otherwise(hexadecimal))
            .when(kind == "account", F.concat(F.substr(value, F.lit(1), F.lit(2)), _letters(F.substr(value, F.lit(3)), d)))
            .when(kind.endswith("name"), _name(value, kind, d, attempt))
            .otherwise(F.concat(_letters(value, d), *more))
        )

    return bind(digest, draw)


def plain_case(word: Column) -> Column:
    """A word of a name in the spelling that stands for all of its cases."""
    return F.initcap(F.lower(word))


def name_words(docs: DataFrame, text: Column) -> DataFrame:
    """The words of all titled names by document: ``id``, ``word`` and its ``kind``, which a given name's title tells."""
    titled = docs.select("id", F.explode(F.regexp_extract_all(text, F.lit(TITLED_NAME), F.lit(0))).alias("name"))
    bare = F.regexp_replace("name", rf"^{_TITLE}(?: {_TITLE})*+ ", "")
    words = titled.select("id", "name", F.posexplode(F.regexp_extract_all(bare, F.lit(r"\p{Lu}\p{L}+"), F.lit(0))).alias("k", "word"), bare.alias("bare"))
    given = (F.col("k") == 0) & F.col("bare").contains(" ")
    return words.select(
        "id",
        plain_case(F.col("word")).alias("word"),
        F.when(given & F.col("name").rlike(rf"(?<!\p{{L}})(?:{FEMALE_TITLES})(?!\p{{L}})"), "female name")
        .when(given & F.col("name").rlike(rf"(?<!\p{{L}})(?:{MALE_TITLES})(?!\p{{L}})"), "male name")
        .alias("kind"),
    )


def assign(entities: DataFrame, key: str, kind: Column | None = None) -> DataFrame:
    """A surrogate for every distinct ``entity``: different ones for different entities, none an entity itself.

    Entities that lose a collision draw again, until none is left.
    """
    kind = kind_of(F.col("entity")) if kind is None else kind
    known = stored(entities.select("entity", kind.alias("kind")), "entities")
    waiting, done, attempt = known, None, 0
    while True:
        drawn = waiting.select("entity", "kind", surrogate(F.col("kind"), F.col("entity"), key, attempt).alias("surrogate"))
        taken = known.select(F.col("entity").alias("surrogate"))
        if done is not None:
            taken = taken.union(done.select("surrogate"))
        free = drawn.join(taken, "surrogate", "left_anti")
        won = stored(free.groupBy("surrogate").agg(F.min("entity").alias("entity")).select("entity", "surrogate"), "surrogates")
        done = won if done is None else done.union(won)
        waiting = stored(waiting.join(won, "entity", "left_anti"), "entities")
        if not waiting.take(1):
            return done
        attempt += 1


def replace_entities(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with surrogates in its text, beside ``n_entities``.

    ``key`` is secret: without it surrogates cannot be traced back by trial. NULL and empty texts
    stay as they are. Each word of a name counts as an entity. Ids may be NULL or repeat.
    """

    def by_names(text: Column, body: Callable[[str], Column]) -> Column:
        """``body`` for the pattern that cuts a text: capitalised words matter only beside a titled name."""
        return F.when(text.rlike(TITLED_NAME), body(ENTITY_OR_WORD)).otherwise(body(ANY_ENTITY))

    text = F.col(text_col)
    keyed = docs.select(row_key(id_col, text_col).alias("id"), text)
    pieces = by_names(text, lambda pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    found = stored(keyed.select("id", F.posexplode(pieces).alias("at", "entity")).distinct(), "found-entities")
    names = stored(name_words(keyed, text).distinct(), "name-words")

    # A word that is a given name of both genders, or of neither, gets a name without a gender.
    kinds = names.groupBy("word").agg(
        F.when(F.count_distinct("kind") == 1, F.max("kind")).otherwise("name").alias("kind")
    )
    is_word = kind_of(F.col("entity")) == "name"
    others = found.where(~is_word).select("entity").distinct().select("entity", kind_of(F.col("entity")).alias("kind"))
    table = assign(others.union(kinds), key, F.col("kind"))
    own = names.select(F.col("id").alias("name_id"), "word").distinct()
    capitals = is_word & (F.col("entity") == F.upper("entity"))
    written = found.select(
        "id", "at", "entity", is_word.alias("is_word"), capitals.alias("capitals"),
        F.when(is_word, plain_case(F.col("entity"))).otherwise(F.col("entity")).alias("spelling"),
    )
    # A very frequent entity is spread by the planner's handling of skewed joins.
    new = (
        written.join(own, (F.col("id") == F.col("name_id")) & F.col("is_word") & (F.col("spelling") == F.col("word")), "left")
        .withColumn("replaced", ~F.col("is_word") | F.col("word").isNotNull())
        .join(table.withColumnRenamed("entity", "spelling"), "spelling", "left")
        .withColumn("surrogate", F.when(F.col("capitals"), F.upper("surrogate")).otherwise(F.col("surrogate")))
        .withColumn("surrogate", F.when(F.col("replaced"), F.col("surrogate")).otherwise(F.col("entity")))
        .groupBy(F.col("id").alias("new_id"))
        .agg(F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias("new"), F.count_if("replaced").alias("n_entities"))
    )
    rows = docs.select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("id"))
    joined = rows.join(new, F.col("id") == F.col("new_id"), "left")
    text = F.col("row")[text_col]

    def follow(gap: Column, k: Column) -> Column:
        return F.concat(gap, F.coalesce(F.get(F.col("new"), k)["surrogate"], F.lit("")))

    gaps = by_names(text, lambda pattern: F.split(text, pattern))
    clean = F.when(F.col("new").isNull(), text).otherwise(F.array_join(F.transform(gaps, follow), ""))
    return joined.select(F.col("row").withField(text_col, clean).alias("row"), F.coalesce("n_entities", F.lit(0)).alias("n_entities"))


def documents_with_surrogates(spark: SparkSession, source_dir: str, key: str = "fleetstats") -> DataFrame:
    """The whole corpus with personal data replaced; give a secret ``key`` for texts that leave the house."""
    replaced = replace_entities(spark.read.parquet(f"{source_dir}/documents.parquet"), key)
    return replaced.select("row.doc_id", "n_entities", "row.text")
