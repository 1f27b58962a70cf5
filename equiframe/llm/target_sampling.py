"""Draw documents so that their words are distributed like those of a target text collection."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from equiframe.llm.ordering import in_order, rank_in_order
from equiframe.session import materialize

# Lower-cases A-Z and turns every ASCII character other than digits and letters into a space.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
PIVOTS = 31


def feature_buckets(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each of its runs of 1 to ``longest`` words."""
    words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    runs = words + [b" ".join(words[i:i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), np.fromiter(map(crc32, runs), dtype=np.uint32, count=len(runs)) % buckets


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; one row per bucket and task is shuffled."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for value in batch["text"]:
                seen += np.bincount(feature_buckets(value, longest, buckets)[1], minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(seen), "seen": seen[seen > 0]})

    counted = texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, seen long")
    found = counted.groupBy("bucket").agg(F.sum("seen").alias("seen")).toPandas()
    out = np.zeros(buckets, dtype=np.int64)
    out[found["bucket"].to_numpy(dtype=np.int64)] = found["seen"]
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to its share in the documents, one added to each count."""
    n = len(documents)
    ratio = (target + 1.0) * float(documents.sum() + n) / ((documents + 1.0) * float(target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def random_boost(row_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that only depends on the id and the seed.

    The rows with the greatest sums of log weight and such a number are a
    random draw without replacement in proportion to the weights.
    """
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), row_id.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def key_at(rows: DataFrame, place: int) -> Column:
    """The ``key`` of the ``place``-th row in ascending order, by a distributed quickselect.

    Each round draws random pivot keys from the rows still in question and
    counts the rows below and at each pivot. Only pivots and counts reach the
    driver, and each round leaves about one part in ``PIVOTS`` of the rows.
    """
    kinds = rows.schema["key"].dataType
    key = F.col("key")

    def literal(values: Row) -> Column:
        return F.struct(*[F.lit(v).cast(kind.dataType).alias(kind.name) for v, kind in zip(values, kinds, strict=True)])

    left, before, turn = rows.select("key"), 0, 0
    while True:
        pivots = [r.key for r in left.orderBy(F.xxhash64("key", F.lit(turn))).limit(PIVOTS).select("key").collect()]
        counts = left.agg(*[f(literal(p)) for p in pivots for f in (lambda v: F.count_if(key < v), lambda v: F.count_if(key == v))]).first()
        ranked = sorted(zip(counts[::2], counts[1::2], range(len(pivots)), strict=True))
        start = before
        for below, equal, number in ranked:
            if start + below >= place:
                left = left.where(key < literal(pivots[number]))
                break
            if start + below + equal >= place:
                return literal(pivots[number])
            before = start + below + equal
            lowest = number
        if before > start:
            left = left.where(key > literal(pivots[lowest]))
        turn += 1


def rank_for_target(docs: DataFrame, target: DataFrame, text: str = "text", row_id: str = "doc_id", percent: int = 10,
                    least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024, whole: bool = False) -> DataFrame:
    """One row per document: its id, ``n_features, weight, score, rank``, and ``document``, the row itself, if ``whole``.

    Features are all runs of 1 to ``longest`` words, hashed into ``buckets``.
    The weight of a document is the mean gain of its features, 0 without any,
    where a gain tells how much more frequent a bucket is in ``target``. The
    score adds a random number fixed by id and ``seed``. Of the documents with at
    least ``least_words`` words, ``percent`` % are drawn, the highest scores first
    and ties by the smaller id, null last; the others have a null rank. Null
    texts have no words. Repeated rows are drawn on their own. Tables without
    rows give an empty result or count as no features.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            n_words, found = feature_buckets(value, longest, buckets)
            rows.append((n_words, len(found), int(gains[found].sum()) // max(len(found), 1)))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    own = F.col(row_id)
    carried = [F.struct("*").alias("document")] if whole else []
    weighed = docs.select(*carried, own.alias("id"), random_boost(own, seed).alias("boost"), weigh(text).alias("w"))
    scored = weighed.select(*["document"][:whole], "id", "w.*", (F.col("w.weight") + F.col("boost")).alias("score"))
    # The row number sets repeated rows apart, so every key is unique.
    key = F.struct((-F.col("score")).alias("down"), F.col("id").isNull().alias("unnamed"), "id", "n_features",
                   F.monotonically_increasing_id().alias("row"))
    scored = materialize(scored.withColumn("key", key), "target-scores")

    able = scored.where(F.col("n_words") >= least_words)
    wanted = able.count() * percent // 100
    columns = [F.col("id").alias(row_id), "n_features", "weight", "score", "rank", *["document"][:whole]]
    unranked = scored.withColumn("rank", F.lit(None).cast("long"))
    if not wanted:
        return unranked.select(*columns)
    drawn = (F.col("n_words") >= least_words) & (F.col("key") <= key_at(able, wanted))
    ranked = rank_in_order(in_order(scored.where(drawn), F.col("key"), name="target-draw"))
    return ranked.select(*columns).unionByName(unranked.where(~drawn).select(*columns))


def draw_for_target(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents with their own columns; ``options`` as in :func:`rank_for_target`."""
    return rank_for_target(docs, target, whole=True, **options).where("rank is not null").select("document.*")
