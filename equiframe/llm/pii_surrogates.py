"""Replace personal data by keyed stand-ins of the same kind, script and format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiframe.llm.rows import let, row_keys, whole_rows
from equiframe.session import materialize

# Kinds of data that their form gives away. The first pattern that fits a place wins.
PATTERNS = {
    "email": r"[A-Za-z0-9_%+\-]++(?:\.[A-Za-z0-9_%+\-]+)*@(?:[A-Za-z0-9\-]+\.)+[A-Za-z]{2,}",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])",
    "phone": r"\+[0-9]{1,3}[ \-.]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ \-.]?[0-9]{2,4}){2,4}(?![0-9])",
    "national phone": r"\([0-9]{2,5}\) ?[0-9]{3,4}[ \-]?[0-9]{3,4}(?![0-9])",
    "address": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9.])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ \-]?[0-9]{4}){3}(?![0-9])",
}
# Forms of address that show a person's gender, in the languages covered.
TITLES = {
    "woman": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Госпожа"),
    "man": ("Mr", "Herr", "Monsieur", "Señor", "Господин"),
}
NAME_WORD = r"(?<!\p{L})\p{Lu}\p{Ll}+(?!\p{L})"
TITLED = {kind: rf"(?<!\p{{L}})(?:{'|'.join(titles)})\.?(?: (?:Dr|Prof)\.?)*" for kind, titles in TITLES.items()}
FORMS = "|".join(PATTERNS.values())
PEOPLE = "|".join(rf"{title}(?: \p{{Lu}}\.)*(?:[ \-]\p{{Lu}}\p{{Ll}}+){{1,3}}" for title in TITLED.values())
# Country codes of one and two digits; all others have three. A trunk zero is written or not, as the format has it.
DIALLED_FIRST = r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}))?[ \-.]?\(?0?"
# Domains that tell nothing about a person: large mail providers and names reserved for examples.
SHARED_DOMAINS = ("example.com", "example.org", "example.net", "gmail.com", "outlook.com", "hotmail.com", "yahoo.com", "icloud.com", "gmx.de", "web.de", "mail.ru")
KEPT_DOMAIN = r"(?:(?:^|(?<=\.))(?:" + "|".join(d.replace(".", r"\.") for d in SHARED_DOMAINS) + r")|[^.]+)$"
# Sixteen syllables by script, and endings by script and gender; names are put together from them.
SYLLABLES = {
    "latin": "ba,de,fi,go,ha,ke,li,mo,na,pe,ri,so,ta,ve,wi,zu".split(","),
    "cyrillic": "ба,ве,ги,до,за,ке,ли,мо,на,пе,ри,со,та,фе,хи,шу".split(","),
}
NAME_ENDS = {
    ("latin", "woman"): "lina", ("latin", "man"): "bert", ("cyrillic", "woman"): "рова", ("cyrillic", "man"): "ров",
}
# After this many taken stand-ins, the next ones may be longer than the original, so that free ones never run out.
SAME_LENGTH_ATTEMPTS = 4


def people_named(text: Column) -> Column:
    """``name, kind`` of every name word that follows a title, in order."""
    def words(mention: Column) -> Column:
        kind = F.when(mention.rlike("^" + TITLED["woman"] + "(?= )"), "woman").otherwise("man")
        names = F.regexp_replace(mention, "^(?:" + "|".join(TITLED.values()) + ")(?= )", "")
        return F.transform(F.regexp_extract_all(names, F.lit(NAME_WORD), F.lit(0)), lambda w: F.struct(F.lower(w).alias("name"), kind.alias("kind")))

    titled = F.lit(False)
    for title in [t for titles in TITLES.values() for t in titles]:
        titled = titled | text.contains(title)
    found = F.when(titled, F.regexp_extract_all(text, F.lit(PEOPLE), F.lit(0))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.flatten(F.transform(found, words)))


def entity(mention: Column, people: Column) -> Column:
    """``kind, name`` of what a mention stands for, the same for every way to write it; null for ordinary words.

    Numbers are named by their digits, phone numbers without country code and
    trunk zero, so the national and the international form are one entity.
    """
    person = F.get(F.filter(people, lambda p: p["name"] == F.lower(mention)), F.lit(0))
    kind = (F.when(mention.contains("@"), "email").when(mention.rlike(r"^[+(]"), "phone").when(mention.rlike("^[0-9A-Fa-f]{32}"), "secret")
            .when(mention.contains("."), "address").when(mention.rlike("^[0-9]"), "card").otherwise(person["kind"]))
    name = (F.when(kind == "phone", F.regexp_replace(F.regexp_replace(mention, DIALLED_FIRST, ""), "[^0-9]", ""))
            .when(kind == "card", F.regexp_replace(mention, "[^0-9]", "")).otherwise(F.lower(mention)))
    return F.when(kind.isNotNull(), F.struct(kind.alias("kind"), name.alias("name")))


def stand_in(kind: Column, name: Column, attempt: Column, key: str) -> Column:
    """The name that replaces an entity's: a function of the secret key, the entity and the attempt alone.

    Digits become digits and letters letters. Parts of network addresses stay
    below 200. E-mail addresses keep their top-level or shared domain, and all
    addresses of a private domain get the same new one. People get a made-up
    name in their script whose ending fits their gender.
    """
    def digits(stream: Column) -> Column:
        return F.translate(stream, "abcdef", "072583")

    def spell(word: Column, stream: Column) -> Column:
        letters = F.translate(stream, "0123456789abcdef", "abcdefghiklmnprs")
        return F.array_join(F.transform(F.split(word, ""), lambda c, i: (
            F.when(c.rlike("[0-9]"), F.substring(digits(stream), i % 64 + 1, F.lit(1)))
            .when(c.rlike("[a-z]"), F.substring(letters, i % 64 + 1, F.lit(1))).otherwise(c))), "")

    longer = attempt >= SAME_LENGTH_ATTEMPTS

    def write(stream: Column) -> Column:
        def octet(old: Column, i: Column) -> Column:
            drawn = F.substring(digits(stream), i * 3 + 1, F.lit(3))
            return (F.when(longer | (F.length(old) == 3), F.concat(F.lit("1"), F.substring(drawn, 2, 2)))
                    .when(F.length(old) == 2, F.concat(F.translate(F.substring(drawn, 1, 1), "0", "9"), F.substring(drawn, 2, 1)))
                    .otherwise(F.substring(drawn, 1, 1)))

        domain = F.substring_index(name, "@", -1)
        private = F.regexp_replace(domain, KEPT_DOMAIN, "")
        own = F.concat(spell(F.substring_index(name, "@", 1), stream), F.when(longer, spell(F.repeat(F.lit("x"), attempt), F.reverse(stream))).otherwise(F.lit("")))
        email = F.concat(own, F.lit("@"), spell(private, F.sha2(F.concat_ws("|", F.lit(key), F.lit("domain"), private), 256)),
                         F.regexp_extract(domain, KEPT_DOMAIN, 0))

        def person(script: str) -> Column:
            table = F.array(*[F.lit(s) for s in SYLLABLES[script]])
            drawn = F.transform(F.sequence(F.lit(1), attempt + 3), lambda i: F.element_at(table, F.conv(F.substring(stream, i, F.lit(1)), 16, 10).cast("int") + 1))
            return F.concat(F.array_join(drawn, ""), F.when(kind == "woman", NAME_ENDS[script, "woman"]).otherwise(NAME_ENDS[script, "man"]))

        return (F.when(kind == "email", email).when(kind == "secret", F.substring(stream, F.lit(1), F.length(name)))
                .when(kind == "address", F.array_join(F.transform(F.split(name, r"\."), octet), "."))
                .when(kind.isin("phone", "card"), F.substring(digits(stream), F.lit(1), F.length(name)))
                .when(name.rlike(r"\p{IsCyrillic}"), person("cyrillic")).otherwise(person("latin")))

    return let(F.sha2(F.concat_ws("|", F.lit(key), kind, name, attempt.cast("string")), 256), write)


def dress(kind: Column, mention: Column, new: Column) -> Column:
    """A stand-in written as the mention is: with its punctuation, country code and capitals."""
    head = F.when(kind == "phone", F.regexp_extract(mention, DIALLED_FIRST, 0)).otherwise(F.lit(""))
    gaps = F.split(F.substring(mention, F.length(head) + 1, F.length(mention)), "[0-9]")
    number = F.concat(head, F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.substring(new, i + 1, F.lit(1)))), ""))
    cased = F.array_join(F.transform(F.split(new, ""), lambda c, i: F.when(F.substring(mention, i + 1, F.lit(1)).rlike("[A-Z]"), F.upper(c)).otherwise(c)), "")
    return (F.when(kind.isin("phone", "card"), number).when(kind.isin("woman", "man"), F.initcap(new))
            .when(mention == F.lower(mention), new).when(kind == "secret", F.upper(new)).otherwise(cased))


def choose_attempts(entities: DataFrame, key: str) -> DataFrame:
    """``kind, name, attempt`` of the entities whose first stand-in is taken; all others use attempt 0.

    ``entities`` has one row for each ``kind, name``. A stand-in is taken when it
    names a real entity or another entity got it first. Those that lose try
    again until all stand-ins differ.
    """
    names = entities.select("kind", F.col("name").alias("taken"))
    settled, waiting, attempt = None, entities, 0
    while True:
        tried = waiting.withColumn("taken", stand_in(F.col("kind"), F.col("name"), F.lit(attempt), key))
        tried = materialize(tried, "surrogates")
        firsts = tried.groupBy("kind", "taken").agg(F.min("name").alias("name")).join(names, ["kind", "taken"], "left_anti")
        won = materialize(tried.join(firsts, ["kind", "taken", "name"], "left_semi").withColumn("attempt", F.lit(attempt)), "settled-surrogates")
        waiting = materialize(tried.join(won, ["kind", "name"], "left_anti").drop("taken"), "waiting-entities")
        settled = won if settled is None else settled.unionByName(won)
        if waiting.isEmpty():
            return settled.where("attempt > 0").select("kind", "name", "attempt")
        names, attempt = names.unionByName(won.select("kind", "taken")), attempt + 1


def with_entities(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``people``, ``mentions`` in order and what each stands for in ``entities``.

    Where a text names people, each of its capitalised words is a mention, so
    names are also met without their title; ordinary words stand for nothing.
    """
    possible = text.rlike("[0-9@]")
    forms = F.when(possible, F.regexp_extract_all(text, F.lit(FORMS), F.lit(0))).otherwise(F.array().cast("array<string>"))
    found = rows.withColumn("people", people_named(text))
    found = found.withColumn("mentions", F.when(F.size("people") > 0, F.regexp_extract_all(text, F.lit(f"{FORMS}|{NAME_WORD}"), F.lit(0))).otherwise(forms))
    return found.withColumn("entities", F.transform("mentions", lambda m: entity(m, F.col("people"))))


def replace_entities(docs: DataFrame, key: str, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """All documents with stand-ins in ``text`` and the number of replaced mentions in ``n_entities``; other columns stay.

    An entity gets the same stand-in wherever and however it is written, and
    different entities of a kind get different ones. People are known by a title
    before their name; their name words are then replaced throughout that text.
    A stand-in is a function of the entity, so texts stay in place. Only the few
    entities whose first stand-in was taken are looked up. Null texts stay null,
    with no entities.
    """
    keys = ["key_a", "key_b"]
    rows = docs.select(*row_keys(F.col(row_id), F.col(text)), F.col(text).alias("text"))
    found = with_entities(rows, F.col("text")).select(*keys, F.explode(F.array_distinct("entities")).alias("entity"))
    found = materialize(found.where("entity is not null").select(*keys, "entity.*"), "entities")
    retried = choose_attempts(found.select("kind", "name").distinct(), key)
    retried = found.join(retried, ["kind", "name"]).groupBy(*keys).agg(F.collect_set(F.struct("kind", "name", "attempt")).alias("retried"))
    retried = materialize(retried, "retried-entities")

    whole = F.col("doc")[text]
    marked = with_entities(whole_rows(docs, row_id, text).join(retried, keys, "left"), whole)
    gaps = F.when(F.size("people") > 0, F.split(whole, f"{FORMS}|{NAME_WORD}")).otherwise(F.split(whole, FORMS))

    def replaced(mention: Column, it: Column) -> Column:
        again = F.get(F.filter("retried", lambda r: (r["kind"] == it["kind"]) & (r["name"] == it["name"])), F.lit(0))
        return F.when(it.isNull(), mention).otherwise(dress(it["kind"], mention, stand_in(it["kind"], it["name"], F.coalesce(again["attempt"], F.lit(0)), key)))

    def rewrite(between: Column) -> Column:
        new = F.transform("mentions", lambda m, i: F.concat(replaced(m, F.col("entities")[i]), between[i + 1]))
        return F.concat(between[0], F.array_join(new, ""))

    marked = marked.withColumn("n_entities", F.size(F.filter("entities", lambda e: e.isNotNull())))
    out = F.when(F.col("n_entities") > 0, let(gaps, rewrite)).otherwise(whole)
    return marked.select(*[out.alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns if c != "n_entities"], "n_entities")
