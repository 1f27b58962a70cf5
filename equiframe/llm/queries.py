"""Ready-made runs of the text operators over the tables of one folder, one function ``(spark, root)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe.llm import (
    decontamination, exact_dedup, html_extraction, jaccard_join, license_scan, mixing, near_dedup, pii_surrogates, quality,
    suffix_dedup, target_sampling)
from equiframe.session import materialize
from equiframe.sources.tables import read_table


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For each document the copy of it that stays, how many equal texts there are, and its digest."""
    return exact_dedup.find_copies(read_table(spark, root, "documents")).drop("key_a", "key_b")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents; a third of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return quality.score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"), held_out)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = read_table(spark, root, "documents")
    keyed = mixing.with_order(docs, "text", "doc_id", "source", seed=17).select("doc_id", "source", "size", "order_key")
    keyed = materialize(keyed, "mix-documents")
    mixed = mixing.apply_mix(keyed, mixing.plan_mix(keyed))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """For each document how many of its words lie in benchmark passages, and of which items."""
    found = decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least 80% of their four-word runs."""
    found = near_dedup.find_near_copies(read_table(spark, root, "documents"), length=4)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in each document, with the places of the phrases."""
    found = license_scan.scan_licenses(read_table(spark, root, "documents"))
    phrases = F.filter("matches", lambda m: m["phrase"])
    places = F.flatten(F.transform(phrases, lambda m: m["places"]))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    found = html_extraction.extract_main_text(read_table(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once, at each place where they stand."""
    return suffix_dedup.find_repeats(read_table(spark, root, "documents"))


def private_data_replaced(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced; the key is a setting, with a fixed one for trials."""
    key = spark.conf.get("equiframe.surrogate.key", "trial")
    return pii_surrogates.replace_entities(read_table(spark, root, "documents"), key)


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its weight by likeness to the benchmark's words, and its rank if it is drawn."""
    return target_sampling.rank_for_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least 90% of their three-word runs."""
    return jaccard_join.find_similar_sets(read_table(spark, root, "documents")).withColumnRenamed("n_runs", "n_shingles")
