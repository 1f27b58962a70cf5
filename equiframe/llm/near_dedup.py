"""Near-duplicate documents: HyperMinHash signatures propose pairs, full shingle sets decide."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiframe.llm.components import connected_components
from equiframe.llm.hashing import BASE, coded_texts, mix, run_hashes, word_hashes
from equiframe.llm.rows import drop_rows, keep_slots, row_keys
from equiframe.session import materialize

# 40 bands of 6 registers: two sets of similarity 0.8 share no band once in 200,000 pairs, 0.85 once in 100 million.
BANDS, BAND_REGISTERS = 40, 6
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
# Chance that registers with different minima look equal: equal leading zeros (a third) and mantissa.
ACCIDENT = 2.0 ** -MANTISSA_BITS / 3
# Five standard deviations of the similarity that REGISTERS registers estimate at 0.8.
SLACK = 5 * (0.8 * 0.2 / REGISTERS) ** 0.5

_RANDOM = np.random.default_rng(20_231)
_BAND_FACTORS = _RANDOM.integers(0, 2**64, BAND_REGISTERS, dtype=np.uint64) | np.uint64(1)
_STAND_INS = _RANDOM.random((REGISTERS, REGISTERS))


def shingle_sets(texts: pd.Series, length: int) -> Iterator[np.ndarray]:
    """:func:`shingle_set` of every text, with shared tables."""
    coded, powers = coded_texts(texts)
    return (shingle_set(data, length, powers) for data in coded)


def shingle_set(coded: bytes, length: int, powers: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``length`` words of a lower-cased UTF-8 text.

    Words are separated by white space. A text with fewer words is one run; a
    text without words has none.
    """
    words = word_hashes(coded, powers)
    if not len(words):
        return words
    length = min(length, len(words))
    return np.unique(run_hashes(words, length))


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash: each bucket keeps the leading zeros and first mantissa bits of its smallest hash.

    An empty bucket repeats the bucket that it ranks first among those in use.
    All sets share the ranks, so small sets agree as often as their similarity says.
    """
    buckets = ((shingles >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    keyed = np.sort((buckets << np.uint64(56)) | (mix(shingles + np.uint64(1)) >> np.uint64(8)))
    bucket = (keyed >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    used, minima = bucket[first], keyed[first] & np.uint64((1 << 56) - 1)
    # frexp reads both parts off a float: value = fraction * 2 ** exponent with a fraction from 0.5 to 1.
    fraction, exponent = np.frexp(minima.astype(np.float64))
    compact = ((56 - exponent) << MANTISSA_BITS | ((fraction * 2 - 1) * 2**MANTISSA_BITS).astype(np.int64)).astype(np.uint16)
    out = np.zeros(REGISTERS, dtype=np.uint16)
    out[used] = compact
    empty = np.setdiff1d(np.arange(REGISTERS), used, assume_unique=True)
    out[empty] = compact[_STAND_INS[empty][:, used].argmin(axis=1)]
    return out


def estimated_similarity(a: bytes, b: bytes) -> float:
    """Jaccard similarity by the share of equal registers, less what accidents add."""
    equal = np.count_nonzero(np.frombuffer(a, dtype=np.uint16) == np.frombuffer(b, dtype=np.uint16)) / REGISTERS
    return (equal - ACCIDENT) / (1 - ACCIDENT)


def sign_documents(docs: DataFrame, text: str, row_id: str, length: int) -> DataFrame:
    """``id, key_a, key_b, n_shingles, node, registers``; equal shingle sets share the node, empty ones have none."""
    kind = docs.schema[row_id].dataType.simpleString()

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, nodes, signatures = [], [], []
            for shingles in shingle_sets(batch.pop("text"), length):
                counts.append(len(shingles))
                nodes.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(registers(shingles).tobytes() if len(shingles) else None)
            yield batch.assign(n_shingles=counts, node=nodes, registers=signatures)

    rows = docs.select(F.col(row_id).alias("id"), *row_keys(F.col(row_id), F.col(text)), F.col(text).alias("text"))
    return rows.mapInPandas(sign, f"id {kind}, key_a long, key_b long, n_shingles long, node binary, registers binary")


def band_buckets(nodes: DataFrame) -> DataFrame:
    """``bucket, node, fame``: each node once per band, in buckets of two nodes or more.

    ``fame`` sums the sizes of a node's buckets. It is highest for the text that
    a group of copies derives from, because each copy shares most bands with it.
    """
    def band(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.stack([np.frombuffer(x, dtype=np.uint16) for x in batch["registers"]]).astype(np.uint64)
            sums = (values.reshape(-1, BANDS, BAND_REGISTERS) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)
            hashes = mix(sums + np.arange(BANDS, dtype=np.uint64) * np.uint64(BASE))
            yield pd.DataFrame({"node": np.repeat(batch["node"].to_numpy(), BANDS), "bucket": hashes.view(np.int64).ravel()})

    rows = materialize(nodes.select("node", "registers").mapInPandas(band, "node binary, bucket long"), "bands")
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    rows = materialize(rows.join(shared, "bucket"), "shared-bands")
    return rows.join(rows.groupBy("node").agg(F.sum("size").alias("fame")), "node").select("bucket", "node", "fame")


def hub_pairs(buckets: DataFrame) -> DataFrame:
    """``a, b``: every node of a bucket with the bucket's most famous node, never all pairs."""
    hubs = buckets.groupBy("bucket").agg(F.max(F.struct("fame", "node")).alias("hub"))
    pairs = buckets.join(hubs, "bucket").where(F.col("node") != F.col("hub.node"))
    return pairs.select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct()


def undecided_nodes(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """``node, root`` of the nodes that share a bucket with another component."""
    placed = buckets.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
    return placed.join(mixed, "bucket", "left_semi").select("node", "root").distinct()


def rare_run_pairs(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """``a, b``: all pairs of nodes from different components that can reach the threshold, by an exact prefix filter.

    ``texts`` holds ``node, root, text``. The shingles of every set are put in
    one order: those of a single component first, then by how many nodes hold
    them. The first shingle that two sets share must leave enough of both sets
    behind it for the overlap that the threshold asks for. So only the rare ends
    of the sets are joined, and frequent shingles meet only where nothing rarer
    sets the texts apart.
    """
    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(shingle_sets(batch.pop("text"), length))
            counts = [len(x) for x in sets]
            out = batch.loc[batch.index.repeat(counts)]
            yield out.assign(total=np.repeat(counts, counts), shingle=np.concatenate(sets).view(np.int64))

    held = texts.select("node", "root", "text").mapInPandas(shingles, "node binary, root binary, total int, shingle long")
    held = materialize(held, "undecided-shingles")
    spread = held.groupBy("shingle").agg(F.count("*").alias("seen"), F.min("root").alias("least"), F.max("root").alias("most"))
    spread = spread.where("least != most").select("shingle", "seen")
    common = held.join(spread, "shingle").groupBy("node", "root", "total").agg(F.array_sort(F.collect_list(F.struct("seen", "shingle"))).alias("common"))
    # An overlap is never smaller than the threshold's share of either set.
    room = F.size("common") - F.ceil(F.col("total") * percent / 100) + 1
    ends = common.where(room > 0).select("node", "root", "total", F.size("common").alias("size"), F.posexplode(F.slice("common", 1, room.cast("int"))))
    ends = materialize(ends.select("node", "root", "total", (F.col("size") - F.col("pos")).alias("rest"), F.col("col.shingle").alias("shingle")), "rare-shingles")
    a, b = (ends.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "root", "total", "rest")]) for side in "ab")
    enough = (100 + percent) * F.least("rest_a", "rest_b") >= percent * (F.col("total_a") + F.col("total_b"))
    pairs = a.join(b, "shingle").where((F.col("root_a") < F.col("root_b")) & enough)
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def similar_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose signatures allow the threshold, which full sets then decide."""
    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("registers").alias(f"registers_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def find_near_copies(docs: DataFrame, text: str = "text", row_id: str = "doc_id", length: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles, component_id, stays`` and the row keys.

    Documents are linked when their sets of ``length``-word runs have a Jaccard
    similarity of at least ``percent`` / 100, measured on the full sets; the
    component id is the smallest id reachable over links. ``stays`` marks
    exactly one row of each component, the one with the smallest id. Documents
    with equal sets act as one node from the start, so copies cost no pairs.
    Null and blank texts are linked with nothing. An empty table gives an empty
    result.

    Each node is first compared with one hub per bucket, which links most
    copies. Nodes whose buckets then still hold several components are joined
    exactly, see :func:`rare_run_pairs`, so groups that a single pair links are
    found too.
    """
    signed = materialize(sign_documents(docs, text, row_id, length), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min(F.struct("key_a", "key_b")).alias("key"), F.first("registers").alias("registers"))
    nodes = materialize(nodes.select("node", "key.*", "registers"), "distinct-sets")
    buckets = materialize(band_buckets(nodes), "buckets")
    rows = docs.select(*row_keys(F.col(row_id), F.col(text)), F.col(text).alias("text"))

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hubs = batch.drop_duplicates("b")
            hub_sets = dict(zip(hubs["b"], shingle_sets(hubs["text_b"], length), strict=True))
            linked = []
            for x, b in zip(shingle_sets(batch["text_a"], length), batch["b"], strict=True):
                y = hub_sets[b]
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[linked, ["a", "b"]]

    def likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            close = [estimated_similarity(a, b) >= percent / 100 - SLACK for a, b in zip(batch["registers_a"], batch["registers_b"], strict=True)]
            yield batch.loc[close, ["a", "b"]]

    def texts_of(chosen: DataFrame) -> DataFrame:
        wanted = materialize(chosen.join(nodes.drop("registers"), "node"), "texts-to-compare")
        texts = keep_slots(rows, wanted.select(F.col("key_a").alias("key")), F.col("key_a")).join(wanted, ["key_a", "key_b"])
        return materialize(texts.drop("key_a", "key_b").dropDuplicates(["node"]), "compared-texts")

    def likely_pairs(pairs: DataFrame) -> DataFrame:
        return materialize(similar_pairs(pairs, nodes).mapInPandas(likely, "a binary, b binary"), "likely-pairs")

    def verified_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        both = both.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        return materialize(both.mapInPandas(decide, "a binary, b binary"), "near-links")

    pairs = likely_pairs(hub_pairs(buckets))
    links = verified_links(pairs, texts_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()))
    roots = connected_components(links)
    texts = texts_of(undecided_nodes(buckets, roots))
    new = verified_links(likely_pairs(rare_run_pairs(texts, length, percent)), texts)
    if not new.isEmpty():
        roots = connected_components(links.unionByName(new))

    placed = signed.drop("registers").join(roots, "node", "left")
    placed = placed.withColumn("root", F.coalesce("root", "node"))
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key_a", "key_b")
    groups = placed.where("root is not null").groupBy("root").agg(F.min(order).alias("first"))
    found = placed.join(groups, "root", "left")
    first = F.coalesce("first", order)
    stays = (first["key_a"] == F.col("key_a")) & (first["key_b"] == F.col("key_b"))
    return found.select(F.col("id").alias(row_id), "n_shingles", first["id"].alias("component_id"), stays.alias("stays"), "key_a", "key_b")


def drop_near_copies(docs: DataFrame, text: str = "text", row_id: str = "doc_id", length: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one row of each component left, with their own columns."""
    found = materialize(find_near_copies(docs, text, row_id, length, percent), "near-copies")
    keys = ["key_a", "key_b"]
    repeated = found.where("stays and n_shingles > 0").groupBy(*keys).count().where("count > 1").select(*keys)
    return drop_rows(docs, found.where("not stays").select(*keys).distinct(), repeated, row_id, text)
