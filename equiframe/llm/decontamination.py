"""Find and remove benchmark passages in training text by exact windows of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiframe.llm.rows import drop_rows, keep_slots, let, plain_words, row_keys, whole_rows
from equiframe.session import materialize
from equiframe.sources.tables import broadcast_small

# A-Z belong to words before lower-casing.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def piece_hashes(words: Column, lengths: list[int]) -> Column:
    """Hashes of the pieces of a text by which windows of the given lengths are noticed.

    Any window holds a whole piece, half as long, that starts at a multiple of
    the piece's length. So a text is settled by a fraction of its runs.
    """
    def pieces(size: int) -> Column:
        starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1, F.lit(size)))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.xxhash64(F.slice(words, i, F.lit(size))))

    sizes = sorted({(length + 1) // 2 for length in lengths})
    return F.concat(F.array().cast("array<bigint>"), *[pieces(size) for size in sizes])


def benchmark_windows(items: DataFrame, text: str, item_id: str, length: int) -> DataFrame:
    """Distinct ``item_id, window, length`` of all items; a shorter item is one window, one without words has none."""
    whole = items.select(F.col(item_id).alias("item_id"), plain_words(F.col(text)).alias("words"))
    whole = whole.where(F.size("words") > 0)
    words = F.col("words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
    cut = F.transform(starts, lambda i: F.slice(words, i, F.lit(length)))
    windows = whole.select("item_id", F.explode(cut).alias("window"))
    return windows.select("item_id", F.array_join("window", " ").alias("window"), F.size("window").alias("length")).distinct()


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", row_id: str = "doc_id",
                  item_text: str = "text", item_id: str = "item_id", length: int = 10) -> DataFrame:
    """One row per document: its id, ``n_words``, ``hit_words`` (positions from 0), ``item_ids`` and row keys.

    A word is hit when it lies in an occurrence of any benchmark window. Each
    text is cut into words once, as a whole. A broadcast set of hashed pieces,
    of bounded size however large the benchmark is, picks the texts that can
    hold a window. Only their windows are listed, pass a second such set and are
    then compared word for word with the benchmark. Null and empty texts have no
    words and no hits, repeated rows and repeated items each count, and an empty
    benchmark hits nothing.
    """
    windows = materialize(benchmark_windows(items, item_text, item_id, length), "benchmark-windows")
    # At most as many values as a window has words.
    lengths = sorted(row["length"] for row in windows.select("length").distinct().collect())
    keys = row_keys(F.col(row_id), F.col(text))
    split = docs.select(F.col(row_id).alias("id"), *keys, plain_words(F.col(text)).alias("words"))
    split = split.select("id", "key_a", "key_b", F.size("words").alias("n_words"), piece_hashes(F.col("words"), lengths).alias("pieces"))
    split = materialize(split, "text-pieces")

    inside = F.sequence(F.lit(1), F.floor(F.col("length") / 2).cast("int") + 1)
    parts = F.transform(inside, lambda i: F.xxhash64(F.slice(F.split("window", " "), i, F.floor((F.col("length") + 1) / 2).cast("int"))))
    known = windows.select(F.explode(parts).alias("key")).distinct()
    noticed = keep_slots(split.select("key_a", F.explode("pieces").alias("piece")), known, F.col("piece"))
    noticed = materialize(noticed.select(F.col("key_a").alias("key")).distinct(), "texts-with-pieces")

    rows = keep_slots(docs.select(*keys, F.col(text).alias("text")), noticed, F.col("key_a")).dropDuplicates(["key_a", "key_b"])
    rows = rows.select("key_a", "key_b", plain_words(F.col("text")).alias("words"))

    def windows_of(size: int) -> Column:
        starts = F.when(F.size("words") >= size, F.sequence(F.lit(1), F.size("words") - size + 1))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.struct(
            (i - 1).alias("start"), F.lit(size).alias("length"), F.array_join(F.slice("words", i, F.lit(size)), " ").alias("window")))

    nothing = F.array().cast("array<struct<start:int,length:int,window:string>>")
    spots = rows.select("key_a", "key_b", F.explode(F.concat(nothing, *[windows_of(size) for size in lengths])).alias("spot"))
    spots = keep_slots(spots.select("key_a", "key_b", "spot.*"), windows.select(F.xxhash64("window").alias("key")), F.xxhash64("window"))
    hits = spots.join(broadcast_small(windows.select("window", "item_id")), "window")
    spans = F.transform(F.collect_set(F.struct("start", "length")), lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))
    hits = hits.groupBy("key_a", "key_b").agg(F.array_sort(F.array_distinct(F.flatten(spans))).alias("hit_words"), F.collect_set("item_id").alias("item_ids"))
    out = split.drop("pieces").join(hits, ["key_a", "key_b"], "left")
    return out.select(
        F.col("id").alias(row_id), "n_words", F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"), "key_a", "key_b")


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", row_id: str = "doc_id", length: int = 10) -> DataFrame:
    """The documents without any benchmark passage, with their own columns."""
    found = find_passages(docs, items, text, row_id, length=length).where(F.size("hit_words") > 0)
    found = materialize(found.select("key_a", "key_b").distinct(), "contaminated")
    return drop_rows(docs, found, found.limit(0), row_id, text)


def cut_passages(docs: DataFrame, items: DataFrame, text: str = "text", row_id: str = "doc_id", length: int = 10) -> DataFrame:
    """All documents, with every hit word and the gap behind it cut out of the text; other columns stay."""
    found = find_passages(docs, items, text, row_id, length=length).where(F.size("hit_words") > 0)
    found = materialize(found.select("key_a", "key_b", "hit_words").dropDuplicates(["key_a", "key_b"]), "passages")
    keyed = whole_rows(docs, row_id, text).join(found, ["key_a", "key_b"], "left")
    whole = F.col("doc")[text]
    words, gaps = F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), F.split(whole, WORD)

    def rest(parts: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(parts["words"]) - 1), F.col("hit_words"))
        return F.concat(parts["gaps"][0], F.array_join(F.transform(stay, lambda i: F.concat(parts["words"][i], parts["gaps"][i + 1])), ""))

    cut = F.when(F.col("hit_words").isNull(), whole).otherwise(let(F.struct(words.alias("words"), gaps.alias("gaps")), rest))
    return keyed.select(*[cut.alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])
