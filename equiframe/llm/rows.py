"""Helpers shared by the text operators: words, row keys and fixed-size filters."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiframe.session import materialize

SPACE = r"[\x20\x09-\x0D]"
# A run of white space that is not already one single space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
# Everything that separates words once A-Z are lower-cased: ASCII other than digits and letters.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def plain_words(text: Column) -> Column:
    """The lower-cased words of a whole text: runs of digits, letters a-z and non-ASCII characters."""
    return F.array_remove(F.split(lower_ascii(text), WORD_GAP), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often or deep ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns that an operator is about to add, so that equal names never clash."""
    return df.drop(*names)


def row_keys(row_id: Column, text: Column) -> list[Column]:
    """Two 64-bit hashes that name a row by its id and text; never null, equal only for repeated rows."""
    return [F.xxhash64(F.lit(1), row_id, text).alias("key_a"), F.xxhash64(F.lit(2), text, row_id).alias("key_b")]


def whole_rows(docs: DataFrame, row_id: str, text: str) -> DataFrame:
    """``doc, key_a, key_b``: each row as one struct beside its keys, so no column of its own can clash with a helper's."""
    return docs.select(F.struct(*docs.columns).alias("doc"), *row_keys(F.col(row_id), F.col(text)))


def keep_slots(df: DataFrame, keys: DataFrame, key: Column, bits: int = 26) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in ``keys.key``, without shuffling ``df``.

    Both sides hold 64-bit hashes. The keys set bits in a map of ``2 ** bits``
    slots, which is broadcast as at most ``2 ** (bits - 6)`` rows of 64 slots
    (one million rows by default), however many keys there are. A fuller map
    lets more strangers through, never fewer members, so callers must follow
    with an exact comparison.
    """
    slot = F.shiftrightunsigned(F.col("key"), 64 - bits)
    words = keys.select(F.shiftright(slot, 6).alias("_slot_word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("_bit"))
    words = words.groupBy("_slot_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_slot_mask"))
    probe = F.shiftrightunsigned(key, 64 - bits)
    marked = df.withColumns({"_slot_word": F.shiftright(probe, 6), "_slot_bit": probe.bitwiseAND(F.lit(63)).cast("int")})
    found = marked.join(F.broadcast(words), "_slot_word")
    return found.where(F.expr("shiftrightunsigned(_slot_mask, _slot_bit) & 1L = 1L")).drop("_slot_word", "_slot_mask", "_slot_bit")


def repeated_rows(df: DataFrame, key: str, wanted: Column | None = None) -> DataFrame:
    """Rows of the written table ``df`` whose ``key`` occurs more than once; only ``wanted`` ones, if given.

    A key that holds over a thousandth of all rows would crowd one task of a
    join by key. There are fewer than a thousand such keys at any size, so they
    are broadcast and their rows stay in place.
    """
    counts = materialize(df.groupBy(key).agg(F.count("*").alias("seen")).where("seen > 1"), f"repeated-{key}")
    heavy = F.col("seen") > df.count() / 1000
    rows = df if wanted is None else df.where(wanted)
    marked = rows.join(F.broadcast(counts.where(heavy).select(key, F.lit(True).alias("_heavy"))), key, "left")
    light = marked.where("_heavy is null").join(counts.where(~heavy), key, "left_semi")
    return marked.where("_heavy").unionByName(light).drop("_heavy")


def drop_rows(docs: DataFrame, dropped: DataFrame, repeated: DataFrame, row_id: str, text: str) -> DataFrame:
    """``docs`` without the rows named in ``dropped``, and with one row of each named in ``repeated``.

    Both tables hold ``key_a`` and ``key_b`` from :func:`row_keys`.
    """
    keys = ["key_a", "key_b"]
    left = whole_rows(docs, row_id, text).join(dropped, keys, "left_anti")
    if not repeated.isEmpty():
        once = left.join(repeated, keys, "left_semi").dropDuplicates(keys)
        left = left.join(repeated, keys, "left_anti").unionByName(once)
    return left.select("doc.*")
