"""Find licence notices: an exact set-similarity join between blocks of text and licence templates."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe.llm.rows import plain_words
from equiframe.session import materialize
from equiframe.sources.tables import broadcast_small

# A block holds BLOCK_WORDS words and starts every half block, so a run of up to half a block is whole in some block.
BLOCK_WORDS = 64
STEP = BLOCK_WORDS // 2


@dataclass(frozen=True)
class Template:
    """A licence text in plain lower-case words.

    A phrase must stand word for word. Of a notice, a block must hold at least
    the given share of the distinct words, and all words of ``telling``: those
    that set the licence apart from others with nearly the same notice.
    """

    label: str
    text: str
    share: float = 1.0
    phrase: bool = False
    telling: tuple[str, ...] = ()


PHRASES = (
    Template("mit", "under the mit license", phrase=True),
    Template("apache-2", "apache license version 2", phrase=True),
    Template("cc-by-nc", "cc by nc", phrase=True),
)
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", 0.8),
    Template("apache-2", "licensed under the apache license version 2 0", 0.8, telling=("apache", "2")),
    Template("gpl-3", "licensed under the gnu general public license version 3", 0.8, telling=("gnu", "general", "3")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 0.8),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", 0.8, telling=("noncommercial",)),
)


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def template_index(spark: SparkSession, templates: tuple[Template, ...], order: list[str]) -> DataFrame:
    """Prefix index: one row for each template and each word of its prefix.

    A block that holds ``need`` of a template's ``size`` words must hold one of
    the first ``size - need + 1``, counted from the rarest word of the corpus.
    """
    rank, rows = {word: k for k, word in enumerate(order)}, []
    for number, template in enumerate(templates):
        words = sorted(set(template.text.split()), key=rank.__getitem__)
        need = ceil(template.share * len(words) - 1e-9)
        rows += [(number, template.label, template.phrase, template.text.split(), words, list(template.telling), need, place, words[place]) for place in range(len(words) - need + 1)]
    return spark.createDataFrame(rows, "template int, label string, phrase boolean, wording array<string>, words array<string>, telling array<string>, need int, place int, token string")


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``n_words`` and ``matches``.

    ``matches`` lists ``label, phrase, share, places``: each template met in each
    block, the share of its words found there and, for phrases, the positions
    (from 0) at which they start. Blocks cover the whole text. No match is
    missed: texts that lack too many words of every template are set aside, the
    other texts' blocks meet the prefix index, the length and positional filters
    drop pairs that cannot reach the share, and the rest is counted in full.
    Null and empty texts have no words; repeated rows each get their matches.
    """
    if any(len(t.text.split()) > STEP for t in templates):
        raise ValueError(f"templates may have at most {STEP} words")
    vocabulary = sorted({word for t in templates for word in t.text.split()})

    def could_hold(present: Column) -> Column:
        checks = [F.size(F.array_intersect(_strings(sorted(set(t.text.split()))), present)) >= ceil(t.share * len(set(t.text.split())) - 1e-9) for t in templates]
        return F.array_contains(F.array(*checks), True)

    split = docs.select(F.col(row_id).alias("id"), F.monotonically_increasing_id().alias("row"), plain_words(F.col(text)).alias("words"))
    split = split.select("id", "row", F.size("words").alias("n_words"), "words", F.array_intersect(_strings(vocabulary), "words").alias("present"))
    staged = materialize(split.withColumn("words", F.when(could_hold(F.col("present")), F.col("words"))), "licence-words")

    seen = {r["word"]: r["count"] for r in staged.select(F.explode("present").alias("word")).groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda word: (seen.get(word, 0), word))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STEP))
    blocks = staged.where("words is not null").select("row", F.explode(F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice("words", s + 1, BLOCK_WORDS).alias("block")))).alias("b"))
    blocks = blocks.select("row", "b.*", F.array_intersect(_strings(order), "b.block").alias("held"))
    tokens = blocks.select("row", "start", "block", "held", F.posexplode("held").alias("at", "token"))

    pairs = tokens.join(broadcast_small(template_index(docs.sparkSession, templates, order)), "token")
    left = 1 + F.least(F.size("words") - F.col("place") - 1, F.size("held") - F.col("at") - 1)
    pairs = pairs.where((F.size("held") >= F.col("need")) & (left >= F.col("need")) & (F.size(F.array_except("telling", "held")) == 0)).withColumn("common", F.array_intersect("words", "held"))
    # A block meets a template once, at the rarest word that both hold.
    pairs = pairs.where((F.col("common")[0] == F.col("token")) & (F.size("common") >= F.col("need")))
    own = F.filter(F.sequence(F.lit(0), F.lit(STEP - 1)), lambda i: F.slice("block", i + 1, F.size("wording")) == F.col("wording"))
    places = F.when(F.col("phrase"), F.transform(own, lambda i: F.col("start") + i)).otherwise(F.array().cast("array<int>"))
    found = pairs.select("row", F.struct("label", "phrase", (F.size("common") / F.size("words")).alias("share"), places.alias("places")).alias("match"))
    found = found.where("not match.phrase or size(match.places) > 0").groupBy("row").agg(F.collect_list("match").alias("matches"))
    out = staged.select("id", "row", "n_words").join(found, "row", "left")
    return out.select(F.col("id").alias(row_id), "n_words", F.coalesce("matches", F.array()).alias("matches"))
