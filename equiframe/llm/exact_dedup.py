"""Exact deduplication: compressed fingerprints are exchanged first, and only suspects' texts are moved and compared."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiframe.llm.rows import UNEVEN_SPACE, drop_rows, keep_slots, row_keys
from equiframe.session import materialize

# Fingerprints in one message, about. Chunks and owners are equal in number, so both grow with the root of the rows.
PRINTS_PER_MESSAGE = 1000


def even_spaces(text: Column) -> Column:
    """Every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def golomb_encode(values: np.ndarray) -> bytes:
    """Code sorted distinct unsigned 64-bit integers by their gaps.

    The divisor is a power of two near the mean gap: each gap is stored as its
    quotient in unary and its remainder in binary. Both parts are bit streams
    of their own, behind a header with the count and the remainder's width.
    """
    n = len(values)
    if not n:
        return b""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(int(values[-1]) // n, 1).bit_length() - 1
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1)
    unary = np.zeros(int(ends[-1]), dtype=np.uint8)
    unary[ends - 1] = 1
    remainders = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    header = np.array([n, width, len(unary)], dtype="<u4").tobytes()
    return header + np.packbits(unary).tobytes() + np.packbits(remainders.astype(np.uint8).ravel()).tobytes()


def golomb_decode(coded: bytes) -> np.ndarray:
    """The inverse of :func:`golomb_encode`."""
    if not coded:
        return np.zeros(0, dtype=np.uint64)
    n, width, length = (int(x) for x in np.frombuffer(coded, dtype="<u4", count=3))
    split = 12 + (length + 7) // 8
    unary = np.unpackbits(np.frombuffer(coded[12:split], dtype=np.uint8), count=length)
    quotients = (np.diff(np.flatnonzero(unary), prepend=-1) - 1).astype(np.uint64)
    bits = np.unpackbits(np.frombuffer(coded[split:], dtype=np.uint8), count=n * width).reshape(n, width)
    remainders = (bits.astype(np.uint64) << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((quotients << np.uint64(width)) + remainders, dtype=np.uint64)


def _distinct(prints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints, read as unsigned, and how often each occurs."""
    return np.unique(prints.to_numpy(dtype=np.int64).view(np.uint64), return_counts=True)


def find_suspects(prints: DataFrame) -> DataFrame:
    """Fingerprints that occur more than once, from a written table ``row, fingerprint``.

    Rows are dealt into chunks, and the range of fingerprints is shared out
    among as many owners. Each chunk sends every owner one sorted, Golomb-coded
    list of its distinct fingerprints in that owner's range. The owner answers
    with a bitmap: one bit for each entry of the list, set where another chunk
    sent the same. However many copies a text has, a chunk sends it once.
    """
    owners = max(1, round((prints.count() / PRINTS_PER_MESSAGE) ** 0.5))
    bounds = np.array([(k << 64) // owners for k in range(1, owners)], dtype=np.uint64)

    def split(values: np.ndarray) -> list[np.ndarray]:
        return np.split(values, np.searchsorted(values, bounds))

    def send(chunk: pd.DataFrame) -> pd.DataFrame:
        parts = split(_distinct(chunk["fingerprint"])[0])
        sent = pd.DataFrame({"owner": range(owners), "chunk": int(chunk["chunk"].iloc[0]), "coded": [golomb_encode(p) for p in parts]})
        return sent[sent["coded"].map(len) > 0]

    def answer(lists: pd.DataFrame) -> pd.DataFrame:
        decoded = [golomb_decode(x) for x in lists["coded"]]
        values, counts = np.unique(np.concatenate(decoded), return_counts=True)
        shared = values[counts > 1]
        bitmaps = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in decoded]
        return pd.DataFrame({"chunk": lists["chunk"], "owner": lists["owner"], "bitmap": bitmaps})

    def mark(chunk: pd.DataFrame, bitmaps: pd.DataFrame) -> pd.DataFrame:
        values, counts = _distinct(chunk["fingerprint"])
        answers = dict(zip(bitmaps["owner"], bitmaps["bitmap"], strict=True))
        bits = [np.unpackbits(np.frombuffer(answers.get(k, b""), dtype=np.uint8), count=len(p)) for k, p in enumerate(split(values))]
        return pd.DataFrame({"key": values[(counts > 1) | (np.concatenate(bits) == 1)].view(np.int64)})

    dealt = prints.select(F.pmod(F.xxhash64("row"), F.lit(owners)).cast("int").alias("chunk"), "fingerprint")
    lists = dealt.groupBy("chunk").applyInPandas(send, "owner int, chunk int, coded binary")
    bitmaps = lists.groupBy("owner").applyInPandas(answer, "chunk int, owner int, bitmap binary")
    return dealt.groupBy("chunk").cogroup(bitmaps.groupBy("chunk")).applyInPandas(mark, "key long").distinct()


def find_copies(docs: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``keep_id, group_size, kept, text_sha256`` and the row keys.

    Texts are equal when they are identical after every run of white space
    became one space; null counts as empty. Of equal texts the row with the
    smallest id stays (a null id comes last); of rows repeated in full exactly
    one stays. Only texts whose fingerprint occurs more than once are shuffled.
    Copies of one text are merged before that shuffle, and grouping by the text
    itself compares every byte. An empty table gives an empty result.
    """
    even = even_spaces(F.col(text))
    prints = docs.select(
        F.col(row_id).alias("id"), F.monotonically_increasing_id().alias("row"), F.xxhash64(even).alias("fingerprint"),
        F.sha2(even, 256).alias("text_sha256"), *row_keys(F.col(row_id), F.col(text)))
    prints = materialize(prints, "text-fingerprints")
    suspects = materialize(find_suspects(prints), "suspect-fingerprints")

    texts = docs.select(even.alias("even_text"))
    texts = keep_slots(texts, suspects, F.xxhash64("even_text"))
    verified = texts.groupBy("even_text").agg(F.count("*").alias("group_size")).where("group_size > 1")
    verified = verified.select(F.sha2("even_text", 256).alias("text_sha256"), "group_size")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    first = prints.join(verified.select("text_sha256"), "text_sha256", "left_semi").groupBy("text_sha256").agg(F.min(order).alias("first"))
    groups = materialize(verified.join(first, "text_sha256"), "equal-texts")

    found = prints.join(groups, "text_sha256", "left")
    copied = F.col("first").isNotNull()
    return found.select(
        F.col("id").alias(row_id), F.when(copied, F.col("first.id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256", "key_a", "key_b")


def drop_copies(docs: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """The documents that stay, with their own columns."""
    found = materialize(find_copies(docs, text, row_id), "copies")
    keys = ["key_a", "key_b"]
    staying = found.where("kept and group_size > 1").select(*keys)
    going = found.where("not kept").select(*keys)
    repeated = going.join(staying, keys, "left_semi").distinct()
    return drop_rows(docs, going.join(staying, keys, "left_anti").distinct(), repeated, row_id, text)
