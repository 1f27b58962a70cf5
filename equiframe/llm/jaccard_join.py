"""Documents that share nearly all their runs of words, found exactly by signature trees.

The space of run hashes is cut into more parts than two similar sets may differ
in runs, so in one part at least they hold the same runs. A tree is built for
the sets that agree in a part. They become bitmaps; a tree node holds the
bitmaps of its sets combined by OR, and their sizes. Pairs of nodes are followed
from the root down, and dropped where even the greatest possible overlap is too
small. Full sets decide about the pairs that are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiframe.llm.components import connected_components
from equiframe.llm.hashing import mix
from equiframe.llm.near_dedup import shingle_sets
from equiframe.llm.rows import keep_slots, row_keys
from equiframe.session import materialize

FANOUT = 16
SETS_PER_TREE = 4096
BYTES_AT_ONCE = 1 << 24
# Bits for each run of a set, and the most bits of a bitmap. Fewer bits let more pairs through to the full comparison.
BITS_PER_RUN, MOST_BITS = 8, 1 << 15
TREE = ["size_range", "part", "cell"]


def bitmap_bytes(size_range: int, bits_per_run: int) -> int:
    return max(64, min(MOST_BITS, bits_per_run << size_range)) // 8


def bitmap(runs: np.ndarray, percent: int, bits_per_run: int) -> bytes:
    """One bit for each run at the place that its hash names, as long as the highest size range of the set asks for."""
    bits = np.zeros(bitmap_bytes((len(runs) * 100 // percent).bit_length(), bits_per_run) * 8, dtype=bool)
    bits[runs & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def bitmap_rows(bitmaps: pd.Series, size: int) -> np.ndarray:
    """Bitmaps as rows of ``size`` bytes in 64-bit words; longer ones are folded, which keeps each run's bit."""
    whole = [np.frombuffer(bits, dtype=np.uint64) for bits in bitmaps]
    return np.stack([np.bitwise_or.reduce(bits.reshape(-1, size // 8), axis=0) for bits in whole])


def size_ranges(most: int, percent: int) -> list[int]:
    """The first set size of each range, until one is above ``most``; similar sets are in the same range or in neighbours."""
    starts = [1]
    while starts[-1] <= most:
        starts.append(starts[-1] * 100 // percent + 1)
    return starts


def part_hashes(runs: np.ndarray, size_range: int, largest: int, percent: int) -> np.ndarray:
    """One hash for the runs that a set holds in each part of the hash space.

    If the smaller of two similar sets has at most ``largest`` runs, they differ
    in fewer runs than there are parts, so one of these hashes is the same. There
    are none where only equal sets are similar.
    """
    parts = (100 - percent) * largest // percent + 1
    if parts == 1:
        return np.zeros(0, dtype=np.int64)
    inner = np.searchsorted(runs, np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(runs, dtype=np.uint64)])
    held = np.diff(sums[np.concatenate([[0], inner, [len(runs)]])])
    return mix(held ^ mix(np.arange(parts, dtype=np.uint64) + np.uint64(size_range << 32))).view(np.int64)


def sign_sets(docs: DataFrame, text: str, row_id: str, length: int, percent: int) -> DataFrame:
    """``id, key_a, key_b, n_runs, node, size_range, parts, guest_parts``: equal sets share the node, empty ones have none.

    ``parts`` are the hashes by which a set meets others of its size range, and larger
    ones. ``guest_parts`` are those by which it meets the sets of the range below.
    """
    kind = docs.schema[row_id].dataType.simpleString()

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(shingle_sets(batch.pop("text"), length))
            counts = np.array([len(runs) for runs in sets], dtype=np.int64)
            starts = size_ranges(counts.max(initial=0), percent)
            ranges = np.searchsorted(starts, counts, side="right") - 1
            own, guest = ([part_hashes(runs, r - below, starts[r - below + 1] - 1, percent) if r >= below else None
                           for runs, r in zip(sets, ranges.tolist(), strict=True)] for below in (0, 1))
            nodes = [blake2b(runs.tobytes(), digest_size=16).digest() if len(runs) else None for runs in sets]
            yield batch.assign(n_runs=counts, node=nodes, size_range=ranges, parts=own, guest_parts=guest)

    rows = docs.select(F.col(row_id).alias("id"), *row_keys(F.col(row_id), F.col(text)), F.col(text).alias("text"))
    return rows.mapInPandas(sign, f"id {kind}, key_a long, key_b long, n_runs long, node binary, size_range int, parts array<long>, guest_parts array<long>")


def tree_members(nodes: DataFrame) -> DataFrame:
    """``size_range, part, sets, guest, node, n_runs``: which sets meet in which tree, and how many.

    A set is a guest in the trees of the size range below its own. Parts in which
    the same sets agree give one tree.
    """
    own = nodes.select("node", "n_runs", "size_range", F.lit(False).alias("guest"), F.explode("parts").alias("part"))
    guests = nodes.select("node", "n_runs", F.col("size_range") - 1, F.lit(True), F.explode("guest_parts"))
    entries = own.union(guests)
    # Most parts are like those of no other set. They go first, without moving the others.
    several = (F.count("*") > 1) & ~F.min("guest")
    shared = materialize(entries.groupBy("part").agg(several.alias("several")).where("several").select(F.col("part").alias("key")), "shared-parts")
    entries = materialize(keep_slots(entries, shared, F.col("part")), "possible-members")
    trees = entries.groupBy("size_range", "part").agg(
        F.count("*").alias("sets"), F.bit_xor(F.xxhash64("node")).alias("a"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("b"), several.alias("several"))
    trees = trees.where("several").groupBy("size_range", "sets", "a", "b").agg(F.min("part").alias("part"))
    return entries.join(trees.select("size_range", "part", "sets"), ["size_range", "part"])


def deal_cells(members: DataFrame) -> DataFrame:
    """``members`` with ``cell, side, whole``, by which a tree with too many sets is dealt into shares.

    Each pair of shares is a cell (``whole`` if it pairs a share with itself).
    """
    shares = F.ceil(F.col("sets") / SETS_PER_TREE).cast("int")
    dealt = members.withColumn("shares", shares).withColumn("side", F.pmod(F.xxhash64("node"), "shares").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    cell = F.least("side", "other") * F.col("shares") + F.greatest("side", "other")
    return dealt.withColumns({"cell": cell, "whole": F.col("side") == F.col("other")}).drop("sets", "shares", "other")


class SignatureForest:
    """The trees of one chunk of rows, level by level; level 0 holds the sets themselves."""

    def __init__(self, tree: np.ndarray, sizes: np.ndarray, bits: np.ndarray, percent: int):
        self.percent = percent
        spare = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, sizes, sizes, spare)]
        self.children: list[tuple[np.ndarray, np.ndarray]] = []
        while len(self.levels) == 1 or len(np.unique(tree)) < len(tree):
            begins = np.flatnonzero(np.diff(tree, prepend=-1))
            place = np.arange(len(tree)) - np.repeat(begins, np.diff(begins, append=len(tree)))
            starts = np.flatnonzero(place % FANOUT == 0)
            self.children.append((starts, np.diff(starts, append=len(tree))))
            bits, least, most, spare = self.levels[-1]
            self.levels.append((np.bitwise_or.reduceat(bits, starts), np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts), np.maximum.reduceat(spare, starts)))
            tree = tree[starts]

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether two nodes may hold sets that are similar enough.

        A set has no more runs in common with another than there are shared
        bits, plus those of its runs that have no bit for themselves.
        """
        bits, least, most, spare = self.levels[level]
        if level:
            shared = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64)
            overlap = np.minimum(np.minimum(most[a], shared + spare[a]), np.minimum(most[b], shared + spare[b]))
        else:
            # Each bit that only one of two sets has is a run that the other lacks.
            overlap = np.minimum(most[a] - np.bitwise_count(bits[a] & ~bits[b]).sum(axis=1, dtype=np.int64),
                                 most[b] - np.bitwise_count(bits[b] & ~bits[a]).sum(axis=1, dtype=np.int64))
        return (100 + self.percent) * overlap >= self.percent * (least[a] + least[b])

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of different sets that may be similar enough, a bounded number at a time."""
        roots = np.arange(len(self.levels[-1][1]))
        waiting = [(len(self.levels) - 1, roots, roots)]
        while waiting:
            level, a, b = waiting.pop()
            starts, counts = self.children[level - 1]
            below = counts[a] * counts[b]
            if below.sum() * self.levels[0][0][0].nbytes > BYTES_AT_ONCE and len(a) > 1:
                half = len(a) // 2
                waiting += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
                continue
            pair = np.repeat(np.arange(len(a)), below)
            number = np.arange(len(pair)) - np.repeat(np.cumsum(below) - below, below)
            x, y = starts[a][pair] + number // counts[b][pair], starts[b][pair] + number % counts[b][pair]
            kept = x <= y if level > 1 else x < y
            x, y = x[kept], y[kept]
            kept = self.possible(level - 1, x, y)
            if level > 1:
                waiting.append((level - 1, x[kept], y[kept]))
            else:
                yield x[kept], y[kept]


def likely_pairs(rows: pd.DataFrame, percent: int, every: bool) -> pd.DataFrame:
    """Pairs ``a, b`` from different components in whole trees that may be similar enough.

    Unless ``every`` pair is wanted, those are passed over that would link what
    other pairs link already, in case they are confirmed. A row without a pair
    names each tree where that happened.
    """
    bits = bitmap_rows(rows["bits"], rows["bits"].map(len).min())
    tree = rows.groupby(TREE, sort=False).ngroup().to_numpy()
    # Similar sets mostly have the same lowest bits, so they become neighbours.
    low = bits & (~bits + np.uint64(1))
    order = np.lexsort((low[:, -1], low[:, 0], tree))
    rows, bits, tree = rows.iloc[order], bits[order], tree[order]
    sizes, side, whole, guest, node = (rows[c].to_numpy() for c in ("n_runs", "side", "whole", "guest", "node"))
    root = pd.factorize(rows["root"])[0]
    linked = root.copy()
    found, passed = [], np.zeros(len(rows), dtype=bool)
    for a, b in SignatureForest(tree, sizes, bits, percent).pairs():
        wanted = (root[a] != root[b]) & ~(guest[a] & guest[b]) & ((side[a] != side[b]) | whole[a])
        a, b = a[wanted], b[wanted]
        if not every:
            chosen = linked[a] != linked[b]
            passed[a[~chosen]] = True
            a, b = a[chosen], b[chosen]
            chosen = np.zeros(len(a), dtype=bool)
            for ends in (linked[a], linked[b]):
                chosen[np.unique(ends, return_index=True)[1]] = True
            passed[a[~chosen]] = True
            a, b = a[chosen], b[chosen]
            for x, y in zip(a, b, strict=True):
                if linked[x] != linked[y]:
                    linked[linked == linked[y]] = linked[x]
        found.append(pd.DataFrame({"a": node[a], "b": node[b], "size_range": 0, "part": 0}))
    return pd.concat([*found, rows.loc[passed, ["size_range", "part"]].drop_duplicates().assign(a=None, b=None)])


def search_trees(rows: DataFrame, percent: int, every: bool) -> DataFrame:
    """:func:`likely_pairs` of all trees; each task reads whole trees one after another."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (held[TREE] == held[TREE].iloc[-1]).all(axis=1)
            if len(held) >= SETS_PER_TREE and not last.all():
                for _, whole_trees in held[~last].groupby("size_range"):
                    yield likely_pairs(whole_trees, percent, every)
                held = held[last]
        if held is not None:
            for _, whole_trees in held.groupby("size_range"):
                yield likely_pairs(whole_trees, percent, every)

    return rows.repartition(*TREE).sortWithinPartitions(*TREE).mapInPandas(search, "a binary, b binary, size_range int, part long")


def confirmed_links(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            second = batch.drop_duplicates("b")
            sets = dict(zip(second["b"], shingle_sets(second["text_b"], length), strict=True))
            similar = []
            for x, b in zip(shingle_sets(batch["text_a"], length), batch["b"], strict=True):
                both = len(np.intersect1d(x, sets[b], assume_unique=True))
                similar.append(100 * both >= percent * (len(x) + len(sets[b]) - both))
            yield batch.loc[similar, ["a", "b"]]

    name = F.xxhash64("node")
    texts = keep_slots(texts, pairs.select(F.explode(F.array("a", "b")).alias("node")).select(name.alias("key")), name)
    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return materialize(both.mapInPandas(compare, "a binary, b binary"), "similar-sets")


def smallest_ids(placed: DataFrame) -> DataFrame:
    """``placed`` (``id, root`` and more) with ``component_id``, the smallest id of each root.

    Roots with over a thousandth of all rows are few, so they are broadcast and their rows stay in place.
    """
    groups = materialize(placed.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"), F.count("*").alias("rows")), "component-ids")
    large = F.col("rows") > placed.count() / 1000
    marked = placed.join(F.broadcast(groups.where(large)), "root", "left")
    others = marked.where("rows is null").drop("component_id", "rows").join(groups.where(~large), "root", "left")
    return marked.where("rows is not null").unionByName(others).drop("rows")


def find_similar_sets(docs: DataFrame, text: str = "text", row_id: str = "doc_id", length: int = 3, percent: int = 90) -> DataFrame:
    """One row per document: its id, ``n_runs`` and ``component_id``.

    A document's set holds its distinct runs of ``length`` words, or all its words
    as one run if there are fewer. Documents are linked if their sets share at
    least ``percent`` % of their union, for 50 % or more. The component id is the smallest id
    reachable over links, the document's own included. Documents with equal
    sets act as one, so copies cost no pairs. Null and blank texts have no runs
    and are linked with nothing. An empty table gives an empty result.
    """
    signed = materialize(sign_sets(docs, text, row_id, length, percent), "run-sets")
    about = ["n_runs", "size_range", "parts", "guest_parts"]
    nodes = signed.where("node is not null").groupBy("node").agg(F.min(F.struct("key_a", "key_b")).alias("key"), *[F.first(c).alias(c) for c in about])
    nodes = materialize(nodes.select("node", "key.*", *about), "distinct-run-sets")
    members = materialize(tree_members(nodes), "tree-members")

    wanted = materialize(members.select("node").distinct().join(nodes.select("node", "key_a", "key_b"), "node"), "sets-to-compare")
    rows = docs.select(*row_keys(F.col(row_id), F.col(text)), F.col(text).alias("text"))
    texts = keep_slots(rows, wanted.select(F.col("key_a").alias("key")), F.col("key_a")).join(wanted, ["key_a", "key_b"])
    texts = materialize(texts.select("node", "text").dropDuplicates(["node"]), "texts-to-compare")

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(bits=[bitmap(runs, percent, BITS_PER_RUN) for runs in shingle_sets(batch.pop("text"), length)])

    bitmaps = materialize(texts.mapInPandas(draw, "node binary, bits binary"), "bitmaps")
    tree = ["size_range", "part"]

    def search(some: DataFrame, every: bool = False) -> tuple[DataFrame, DataFrame]:
        """Links between components in the trees of ``some``, and the trees where pairs were passed over."""
        found = materialize(search_trees(deal_cells(some).join(bitmaps, "node"), percent, every), "likely-pairs")
        pairs = materialize(found.where("a is not null").select("a", "b").distinct(), "distinct-pairs")
        return confirmed_links(pairs, texts, length, percent), found.where("a is null").select(*tree).distinct()

    def undecided(some: DataFrame, roots: DataFrame) -> DataFrame:
        """The members of those trees that still hold several components."""
        placed = materialize(some.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "placed-members")
        mixed = placed.groupBy(*tree).agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
        return materialize(placed.join(mixed, tree, "left_semi").drop("least", "most"), "undecided-members")

    # Similar sets mostly agree in many parts. First each set is looked for only in its largest tree, so a group gets few links.
    largest = members.groupBy("node").agg(F.max(F.struct("sets", *tree)).alias("tree")).select("node", "tree.size_range", "tree.part")
    links, _ = search(members.join(largest, ["node", *tree], "left_semi").withColumn("root", F.col("node")))
    roots = connected_components(links)
    left = undecided(members, roots)

    # All trees together link most of what is left. Only then does every pair count, where some were passed over.
    more, passed = search(left)
    links = links.unionByName(more)
    roots = connected_components(links)
    left = undecided(left.drop("root").join(passed, tree, "left_semi"), roots)
    more, _ = search(left, every=True)
    if not more.isEmpty():
        roots = connected_components(links.unionByName(more))

    placed = signed.select("id", "n_runs", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    return smallest_ids(placed).select(F.col("id").alias(row_id), "n_runs", F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
