"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.sinks.warehouse import ensure_checkpoint_dir

# White space is the space, tab, line feed, vertical tab, form feed and carriage return.
_SPACE_RUN = r"[\x20\x09-\x0D]+"
# Everything in ASCII except digits and lower-case letters separates words; all of Unicode beyond ASCII belongs to them.
_NOT_WORD_RUN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart by id and text, so that rows without an id have a key too; only equal rows share one."""
    return F.concat_ws("\x00", F.col(id_col).cast("string"), F.sha2(F.col(text_col), 256))


def spaced_words(text: Column) -> Column:
    """The words of a text between runs of white space; none for an empty text."""
    return F.array_remove(F.split(text, _SPACE_RUN), "")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def plain_words(text: Column) -> Column:
    """Lower-cased words without ASCII punctuation; none for an empty text."""
    return F.array_remove(F.split(ascii_lower(text), _NOT_WORD_RUN), "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of a text belong to ``characters``, the inside of a regular expression's bracket."""
    return F.char_length(F.regexp_replace(text, f"[^{characters}]+", ""))


def has_word(text: Column) -> Column:
    """True when a text holds more than white space."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``df`` that fit a condition on costly columns.

    The planner would move a plain filter below these columns and compute them again within it,
    for functions over arrays once per element. It never moves one past a row number.
    """
    numbered = df.select("*", F.monotonically_increasing_id().alias("_place"))
    return numbered.where(condition & (F.col("_place") >= 0)).drop("_place")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a new folder in the storage that the driver and all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to shared storage and read back, so that a lost executor costs no earlier work."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
