"""Passages that repeat across documents, by sparse suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiframe.llm.hashing import coded_texts, run_hashes, word_hashes
from equiframe.llm.rows import repeated_rows, keep_slots, row_keys
from equiframe.session import materialize

ANCHOR_WORDS = 8


def minimiser_positions(runs: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest hash in any ``width`` consecutive ones; they depend on the content alone."""
    if len(runs) < width:
        return np.zeros(0, dtype=np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(runs, width)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each pair of rows; 0 marks the end of a text."""
    equal = (a == b) & (a != 0)
    return np.where(equal.all(axis=1), a.shape[1], equal.argmin(axis=1))


def _context(words: np.ndarray, at: np.ndarray, span: int) -> np.ndarray:
    """32-bit hashes of the ``span`` words from each position on, 0 beyond the end."""
    short = np.concatenate([(words >> np.uint64(32)).astype(">u4") | 1, np.zeros(span, ">u4")]).astype(">u4")
    return short[at[:, None] + np.arange(span)]


def _hidden_repeats(suffixes: DataFrame, reached: DataFrame, least_words: int) -> DataFrame:
    """``row, start, end`` of repeats whose two copies never are neighbours, because others match longer on one side.

    A suffix may hide one if its longest matches on both sides would make a
    passage together, but no neighbour matches as far on both. Where an anchor has
    such a suffix, every window of ``least_words`` words within reach is hashed.
    Windows that occur again are kept, but for those inside a match found before.
    """
    whole = reached.where(F.col("right") + F.col("left") >= least_words)
    hidden = whole.where("found_right < right or found_left < left").select(F.xxhash64("anchor").alias("key"))
    near = keep_slots(whole, hidden, F.xxhash64("anchor")).drop("anchor")
    near = materialize(near, "hidden-anchors")
    cut = keep_slots(suffixes, near.select(F.xxhash64("row", "place").alias("key")), F.xxhash64("row", "place"))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            after, before = (np.frombuffer(b"".join(batch[c]), dtype=">u4").reshape(len(batch), -1) for c in ("after", "before"))
            around = np.hstack([before[:, ::-1], after]).astype(np.uint64)
            prints = run_hashes(around.ravel(), least_words).view(np.int64)
            offsets = np.arange(least_words + 1)
            inside = (offsets >= least_words - batch["left"].to_numpy()[:, None]) & (offsets <= batch["right"].to_numpy()[:, None])
            new = (offsets < least_words - batch["found_left"].to_numpy()[:, None]) | (offsets > batch["found_right"].to_numpy()[:, None])
            suffix, offset = np.nonzero(inside)
            yield pd.DataFrame({
                "row": batch["row"].to_numpy()[suffix], "start": batch["place"].to_numpy()[suffix] - least_words + offset,
                "print": prints[suffix * 2 * least_words + offset], "new": new[suffix, offset]})

    found = cut.join(near, ["row", "place"]).drop("anchor").mapInPandas(windows, "row long, start int, print long, new boolean")
    found = materialize(found.groupBy("row", "start", "print").agg(F.min("new").alias("new")), "hidden-windows")
    return repeated_rows(found, "print", F.col("new")).select("row", "start", (F.col("start") + least_words).alias("end"))


def find_repeats(docs: DataFrame, text: str = "text", row_id: str = "doc_id", least_words: int = 50) -> DataFrame:
    """``start, words`` (in words, from 0) of every passage of ``least_words`` or more that occurs again.

    Suffixes are kept where the hash of eight words is the smallest of its
    surroundings, so any two copies of a passage keep the same ones, and at
    least one. Anchors that occur once are dropped before any text moves. The
    rest are sorted across the cluster by the words that follow, and once more by
    the words before; neighbours are compared, also where one task's range ends
    and the next begins, and matches extended to both sides. Copies that are no
    neighbours in either order, as others match longer on one side, are found by
    the hashes of whole windows around their anchors. Overlapping matches of a
    document are joined. One row per passage and occurrence, the
    first one included. Words are separated by white space and A-Z lower-cased.
    Null, empty and short texts have no passages; of rows repeated in full each
    gives its passages.
    """
    width = least_words - ANCHOR_WORDS + 1
    keys = ["key_a", "key_b"]
    rows = docs.select(*row_keys(F.col(row_id), F.col(text)), F.monotonically_increasing_id().alias("row"), F.col(row_id).alias("id"), F.col(text).alias("text"))

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            coded, powers = coded_texts(batch["text"])
            found = [run_hashes(word_hashes(x, powers), ANCHOR_WORDS) for x in coded]
            places = [minimiser_positions(x, width) for x in found]
            counts = [len(p) for p in places]
            own = batch.drop(columns="text")
            out = own.loc[own.index.repeat(counts)].reset_index(drop=True)
            anchor = np.concatenate([x[p] for x, p in zip(found, places, strict=True)] or [np.zeros(0, np.uint64)])
            yield out.assign(anchor=anchor.view(np.int64), place=np.concatenate([*places, np.zeros(0, np.int64)]))

    kind = docs.schema[row_id].dataType.simpleString()
    placed = rows.mapInPandas(anchors, f"key_a long, key_b long, row long, id {kind}, anchor long, place int")
    placed = materialize(placed, "suffix-anchors")
    shared = materialize(repeated_rows(placed, "anchor").select(*keys, "row", "id", "anchor", "place"), "shared-anchors")

    wanted = shared.groupBy("row", "id", *keys).agg(F.collect_list(F.struct("place", "anchor")).alias("places"))
    texts = keep_slots(rows.select(*keys, "text"), shared.select(F.col("key_a").alias("key")), F.col("key_a")).dropDuplicates(keys)

    suffix = "row long, place int, anchor long, after binary, before binary"

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            coded, powers = coded_texts(batch["text"])
            for row, data, places in zip(batch["row"], coded, batch["places"], strict=True):
                words, at = word_hashes(data, powers), np.array([p["place"] for p in places])
                after, before = _context(words, at, least_words), _context(words[::-1], len(words) - at, least_words)
                yield pd.DataFrame({
                    "row": row, "place": at, "anchor": [p["anchor"] for p in places],
                    "after": [x.tobytes() for x in after], "before": [x.tobytes() for x in before]})

    cut = texts.join(wanted, keys).select("row", "text", "places").mapInPandas(suffixes, suffix)
    cut = materialize(cut, "suffixes")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How far each suffix matches its neighbours, then the range's first and last one, with neighbours elsewhere."""
        first = last = None
        for batch in batches:
            if last is None:
                first = batch.head(1)
            else:
                batch = pd.concat([last, batch], ignore_index=True)
            last = batch.tail(1)
            sides = [np.frombuffer(b"".join(batch[c]), dtype=">u4").reshape(len(batch), -1) for c in ("after", "before")]
            anchor = batch["anchor"].to_numpy()
            right, left = (np.where(anchor[1:] == anchor[:-1], _common(x[1:], x[:-1]), 0) for x in sides)
            found = right + left >= least_words
            pairs = {"right": right, "left": left, "found_right": right * found, "found_left": left * found}
            best = {name: np.maximum(np.append(x, 0), np.append(0, x)) for name, x in pairs.items()}
            out = batch[["row", "place", "anchor"]].assign(**best)
            yield out[out["right"] > 0].reindex(columns=columns)
        if last is not None:
            yield pd.concat([first, last]).drop_duplicates(["row", "place"]).reindex(columns=columns)

    reach = ["right", "left", "found_right", "found_left"]
    schema = ", ".join([suffix, *(f"{name} int" for name in reach)])
    columns = [field.split()[0] for field in schema.split(", ")]

    def matches(*sides: str) -> DataFrame:
        order = ("anchor", *sides, "row", "place")
        ranges = cut.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(compare, schema)
        ranges = materialize(ranges, "neighbour-matches")
        # Two rows for each range, so one task holds them all.
        edges = ranges.where("right is null").select("row", "place", "anchor", "after", "before")
        edges = edges.coalesce(1).sortWithinPartitions(*order).mapInPandas(compare, schema)
        return ranges.unionByName(edges).where("right is not null").select("row", "place", "anchor", *reach)

    both = matches("after", "before").unionByName(matches("before", "after"))
    reached = materialize(both.groupBy("row", "place", "anchor").agg(*(F.max(name).alias(name) for name in reach)), "repeat-matches")
    spans = reached.where("found_right + found_left > 0").selectExpr("row", "place - found_left as start", "place + found_right as end")
    spans = materialize(spans.unionByName(_hidden_repeats(cut, reached, least_words)), "repeat-spans")
    along = Window.partitionBy("row").orderBy("start", "end")
    end = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.coalesce(F.col("start") > end, F.lit(True)).cast("int"))
    spans = spans.withColumn("passage", F.sum("new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    spans = spans.groupBy("row", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    names = wanted.select("row", F.col("id").alias(row_id))
    return spans.join(names, "row").select(row_id, "start", (F.col("end") - F.col("start")).alias("words"))
