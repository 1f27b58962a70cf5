"""The text operators against brute force, on small made-up rows with nulls, repeats and clashing columns."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from equiframe.llm import (
    decontamination, exact_dedup, fixity, html_extraction, license_scan, mixing, near_dedup, pii_surrogates, quality, suffix_dedup)
from equiframe.llm.components import connected_components

# Columns named like the operators' own results must do no harm.
SCHEMA = "doc_id long, text string, source string, size string, row string, key string, count string"


def prose(seed: int, words: int) -> str:
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def table(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source, "x", "y", "z", "w") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    base = prose(1, 120)
    changed = base.split()
    changed[60] = "other"
    return [(1, base), (2, base.replace(" ", "\n ", 3)), (3, " ".join(changed)), (4, None), (5, ""), (6, ""), (7, "one"), (7, "one"),
            (8, prose(2, 60) + " " + " ".join(base.split()[:55])), (9, prose(3, 30_000)), (None, "Two  words"), (11, prose(4, 80))]


@pytest.mark.parametrize("operator", [
    exact_dedup.find_copies, exact_dedup.drop_copies, near_dedup.find_near_copies, near_dedup.drop_near_copies, suffix_dedup.find_repeats,
    license_scan.scan_licenses, mixing.mix_sources, lambda d: pii_surrogates.replace_entities(d, "k")])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(table(spark, [(1, "a")]).limit(0)).count() == 0


def test_exact_copies(spark, odd_texts):
    groups = {}
    for i, text in odd_texts:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(i)
    found = exact_dedup.find_copies(table(spark, odd_texts)).collect()
    want = Counter((i, min(ids, key=lambda x: (x is None, x)), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.drop_copies(table(spark, odd_texts))
    assert kept.columns == table(spark, odd_texts).columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(min(ids, key=lambda x: (x is None, x)) for ids in groups.values())


@pytest.mark.parametrize("count", [0, 1, 2, 1000])
def test_golomb_codes_round_trip(count):
    values = np.unique(np.random.default_rng(count).integers(0, 2**64, count, dtype=np.uint64))
    assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(values)) == values).all()


def test_near_copies(spark, odd_texts):
    found = {(r.doc_id, r.component_id) for r in near_dedup.find_near_copies(table(spark, odd_texts)).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 9), (None, None), (11, 11)}
    kept = near_dedup.drop_near_copies(table(spark, odd_texts))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 9, 11]


def test_links_do_not_depend_on_the_choice_of_hubs(spark, odd_texts, monkeypatch):
    hub_pairs = near_dedup.hub_pairs
    monkeypatch.setattr(near_dedup, "hub_pairs", lambda buckets: hub_pairs(buckets).limit(0))
    found = {(r.doc_id, r.component_id) for r in near_dedup.find_near_copies(table(spark, odd_texts)).where("doc_id < 4").collect()}
    assert found == {(1, 1), (2, 1), (3, 1)}


def test_similarity_estimates_follow_true_similarity():
    rng = np.random.default_rng(5)
    for size in (10, 100, 5000):
        union = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        a, b = union[: int(0.9 * size)], union[int(0.1 * size):]
        estimate = near_dedup.estimated_similarity(near_dedup.registers(a).tobytes(), near_dedup.registers(b).tobytes())
        assert abs(estimate - 0.8) < near_dedup.SLACK + 0.1 * (size == 10)


def test_components_of_a_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 140)}


def test_repeated_passages(spark, odd_texts):
    covered = {}
    for r in suffix_dedup.find_repeats(table(spark, odd_texts)).collect():
        covered.setdefault(r.doc_id, set()).update(range(r.start, r.start + r.words))
    assert covered == {1: set(range(120)), 2: set(range(120)), 3: set(range(60)) | set(range(61, 120)), 8: set(range(60, 115))}


def repeated_words(texts: dict[int, str], length: int) -> set[tuple[int, int]]:
    """Every word that lies in a window of ``length`` words with a second occurrence, by comparing all windows."""
    places = defaultdict(list)
    for key, text in texts.items():
        words = text.split()
        for start in range(len(words) - length + 1):
            places[tuple(words[start:start + length])].append((key, start))
    return {(key, start + i) for found in places.values() if len(found) > 1 for key, start in found for i in range(length)}


def test_passages_hidden_by_longer_matches_are_found(spark):
    rng = random.Random(11)
    passage = prose(900, 60).split()
    texts = {1: prose(1, 30).split() + passage + prose(2, 30).split(), 2: prose(3, 30).split() + passage + prose(4, 30).split()}
    # Many texts share more with either copy on one side of a place in the passage, but no 50 words in all.
    for i in range(48):
        start = rng.randint(0, 30)
        own = texts[1 + i % 2]
        side = own[start:start + 45] if i % 4 < 2 else own[start + 45:start + 90]
        texts[10 + i] = prose(1000 + i, rng.randint(0, 9)).split() + side + prose(2000 + i, 9).split()
    # Texts of few different pieces, so copies of every length meet.
    pieces = [prose(3000 + i, rng.randint(5, 30)).split() for i in range(12)]
    for i in range(60):
        texts[100 + i] = [w for _ in range(5) for w in rng.choice(pieces)]
    texts = {key: " ".join(words) for key, words in texts.items()}
    found = suffix_dedup.find_repeats(table(spark, list(texts.items()))).collect()
    assert {(r.doc_id, r.start + i) for r in found for i in range(r.words)} == repeated_words(texts, 50)


def test_benchmark_passages_are_found_and_cut(spark):
    item = prose(7, 14)
    docs = table(spark, [(1, f"Before. {item.upper()}! After."), (2, " ".join(item.split()[:9]) + " end"), (3, "Short ITEM."), (4, None)])
    items = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (4, "..")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.hit_words, r.item_ids) for r in decontamination.find_passages(docs, items).collect()}
    assert found == {1: (16, list(range(1, 15)), [1]), 2: (10, [], []), 3: (2, [0, 1], [2]), 4: (0, [], [])}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {2, 4}
    cut = {r.doc_id: r.text for r in decontamination.cut_passages(docs, items).collect()}
    assert cut == {1: "Before. After.", 2: docs.where("doc_id = 2").first().text, 3: "", 4: None}
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 4


def test_benchmark_hits_equal_a_comparison_of_all_windows(spark):
    rng = random.Random(21)
    # Few different words, so windows of every item length meet; made-up items of 1 to 30 words.
    items = [(k, " ".join(rng.choices("abcd", k=rng.choice([3, 7, 9, 10, 11, 30])))) for k in range(30)] + [(30, "rare"), (30, "rare"), (None, "a b c d")]
    texts = [(k, " ".join(rng.choices("abcde", k=rng.randint(0, 400)))) for k in range(60)] + [(60, "one Rare word"), (60, "one Rare word"), (61, None)]
    texts += [(70 + k, prose(k, 50) + " " + items[k][1] + " " + prose(k, 9)) for k in range(30)]
    want = Counter()
    for key, text in texts:
        words, hit, met = (text or "").lower().split(), set(), set()
        for item, wording in items:
            own = wording.split()
            size = min(10, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)}
            starts = [i for i in range(len(words) - size + 1) if tuple(words[i:i + size]) in windows]
            hit |= {i + j for i in starts for j in range(size)}
            met |= {item} if starts else set()
        want[key, len(words), tuple(sorted(hit)), tuple(sorted(met - {None}))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(table(spark, texts), benchmark).collect()
    assert Counter((r.doc_id, r.n_words, tuple(r.hit_words), tuple(sorted(r.item_ids))) for r in found) == want


def test_columns_named_like_helpers_do_no_harm(spark, odd_texts):
    names = ["doc", "key_a", "key_b", "epochs", "cut_key", "retried", "hit_words", "n_words", "id", "piece", "order_key", "known"]
    docs = table(spark, [r for r in odd_texts if r[0] != 9]).select("*", *[F.lit(f"own {name}").alias(name) for name in names])
    items = spark.createDataFrame([(1, prose(4, 80))], "item_id long, text string")
    for operator in (exact_dedup.drop_copies, near_dedup.drop_near_copies, lambda d: decontamination.drop_contaminated(d, items),
                     lambda d: decontamination.cut_passages(d, items), mixing.mix_sources, lambda d: pii_surrogates.replace_entities(d, "k")):
        out = operator(docs)
        assert out.columns[:5] == docs.columns[:5] or "taken" in out.columns
        assert {tuple(r) for r in out.select(*names).collect()} == {tuple(f"own {name}" for name in names)}


def test_license_phrases_and_notices(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    texts = [(1, "x " * 100 + "under the\nMIT License, under the mit license"), (2, notice), (3, "the license under mit"), (4, None), (5, "CC BY-NC")]
    found = {r.doc_id: r.matches for r in license_scan.scan_licenses(table(spark, texts)).collect()}
    assert sorted(p for m in found[1] if m.phrase for p in m.places) == [100, 104]
    assert {m.label for m in found[2]} == {"gpl-3"} and {m.label for m in found[5]} == {"cc-by-nc"}
    assert found[3] == [] and found[4] == []


def test_notices_of_similar_licenses_are_told_apart(spark):
    notices = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": set(),
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": {"cc-by-nc"},
        "Licensed under the GNU General Public License, version 2.0": set(),
        "Licensed under the GNU General Public License, version 3.0": {"gpl-3"},
        "Licensed under the Mozilla Public License, version 2.0": set(),
        "Licensed under the Apache License, Version 2.0": {"apache-2"}}
    found = {r.doc_id: {m.label for m in r.matches} for r in license_scan.scan_licenses(table(spark, list(enumerate(notices)))).collect()}
    assert found == dict(enumerate(notices.values()))


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(3)
    docs = table(spark, [(i, prose(i, rng.randint(0, 40))) for i in range(600)], "a")
    docs = docs.union(table(spark, [(i, prose(i, 20)) for i in range(600, 620)], "b")).union(table(spark, [(620, None)], None))
    rows = mixing.mix_sources(docs).collect()
    for source in ("a", "b"):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 20
        assert own[0].source_size == sum(r.size for r in own) and max(r.copies for r in own) <= 3
    assert next(r for r in rows if r.source == "b").target == 3 * 400
    assert Counter(rows) == Counter(mixing.mix_sources(docs).collect())


def test_quality_is_learnt_from_statistics(spark):
    texts = [(i, prose(i, 50) + "." if i % 2 else "### " * 10 + prose(i, 5)) for i in range(200)] + [(200, None), (201, "")]
    docs, labels = table(spark, texts), spark.createDataFrame([(i, i % 2) for i in range(100)] + [(150, None)], "doc_id long, quality int")
    rows = quality.score_quality(docs, labels).collect()
    assert len(rows) == 202 and all(r.predicted == r.doc_id % 2 for r in rows if r.doc_id < 200) and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_surrogates_keep_format_identity_and_distinctness(spark):
    # Made-up personal data.
    texts = [(i, f"Write to User{i}.x@mail.example.com or +1 (555) 010-{i:04d}, user{i}.x@mail.example.com") for i in range(40)]
    texts += [(50, None), (51, "Frau Huber met Herr Maier at 10.0.0.7"), (52, "nothing here")]
    rows = {r.doc_id: r for r in pii_surrogates.replace_entities(table(spark, texts), "secret").collect()}
    mails = [re.findall(r"\S+@\S+(?<!,)", rows[i].text) for i in range(40)]
    assert all(a.lower() == b and re.fullmatch(r"[A-Z][a-z]{3}\d+\.[a-z]@[a-z]{4}\.example\.com", a) for a, b in mails)
    assert len({b for _, b in mails}) == 40 and rows[0].n_entities == 3
    assert len({re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", rows[i].text)[0] for i in range(40)}) == 40
    assert re.fullmatch(r"Frau [A-Z][a-z]+lina met Herr [A-Z][a-z]+bert at 1?\d{2}\.\d\.\d\.\d", rows[51].text)
    assert (rows[50].text, rows[52].text, rows[52].n_entities) == (None, "nothing here", 0)


def test_one_entity_gets_one_surrogate_however_it_is_written(spark):
    # Made-up personal data.
    texts = {
        1: "+1 (555) 010-1234, +1 555 010 1234, +15550101234, (555) 010-1234",
        2: "4111 1111 1111 1111 or 4111111111111111 or 4111-1111-1111-1111",
        3: "Mrs Huber came. Ms Huber spoke, and Huber left Berlin.",
        4: "Mr John Smith and Herr Dr. Maier: Smith asked John, Maier paid.",
        5: "jane@jane-doe.com, JOE@jane-doe.com, ann@gmail.com",
        6: "+33 1 42 68 53 00 is not 3.14 or 2024-05-06",
        7: "Госпожа Иванова и Господин Петров. Иванова ушла.",
        8: "Release 10.4 of May costs 1000 2000 units, see Berlin (2020) 12-15",
        9: "0123456789abcdef0123456789abcdef 0123456789ABCDEF0123456789ABCDEF"}
    new = {r.doc_id: r.text for r in pii_surrogates.replace_entities(table(spark, list(texts.items())), "secret").collect()}
    phones = new[1].split(", ")
    assert [re.sub(r"\d", "0", p) for p in phones] == [re.sub(r"\d", "0", p) for p in texts[1].split(", ")]
    assert len({re.sub(r"^\+1|\D", "", p) for p in phones}) == 1 and "5550101234" not in re.sub(r"\D", "", new[1])
    cards = new[2].split(" or ")
    assert len({re.sub(r"\D", "", c) for c in cards}) == 1 and cards[0][4] == " " and cards[2][4] == "-" and "4111" not in new[2]
    huber = re.fullmatch(r"Mrs (\w+lina) came. Ms (\w+) spoke, and (\w+) left Berlin.", new[3]).groups()
    assert len(set(huber)) == 1
    john, smith, maier, *later = re.fullmatch(r"Mr (\w+bert) (\w+bert) and Herr Dr. (\w+bert): (\w+) asked (\w+), (\w+) paid.", new[4]).groups()
    assert later == [smith, john, maier] and len({john, smith, maier}) == 3
    jane, joe, ann = new[5].split(", ")
    assert jane.split("@")[1] == joe.split("@")[1] and re.fullmatch(r"[a-z]{4}-[a-z]{3}\.com", jane.split("@")[1]) and "jane" not in new[5]
    assert joe.split("@")[0].isupper() and ann.endswith("@gmail.com") and not ann.startswith("ann@")
    assert re.fullmatch(r"\+33 \d \d\d \d\d \d\d \d\d is not 3.14 or 2024-05-06", new[6]) and "42 68" not in new[6]
    assert re.fullmatch(r"Госпожа (\w+рова) и Господин \w+ров. \1 ушла.", new[7])
    assert new[8] == texts[8]
    small, large = new[9].split(" ")
    assert small.upper() == large and small != texts[9][:32]


def test_short_addresses_never_run_out_of_surrogates(spark):
    # Made-up one-letter addresses: all 26 letters are taken by real ones.
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = pii_surrogates.replace_entities(table(spark, [(i, f"{c}@example.com") for i, c in enumerate(letters)]), "k").collect()
    assert len({r.text for r in rows}) == 26 and not {r.text[0] for r in rows if len(r.text) == 13} & set(letters)


def test_fixity_audit_locates_damage(spark):
    rows = [(i, f"record {i}") for i in range(5000)] + [(7, "again"), (9, None)]
    # Made-up damage: one record changed, one lost, one added.
    damaged = [(i, "damaged" if i == 4321 else t) for i, t in rows if i != 17] + [(999_999, "new")]
    first, second = (spark.createDataFrame(r, "place long, body string") for r in (rows, damaged))
    found = {tuple(r) for r in fixity.audit_replicas(first, second, "place", ["body"]).collect()}
    assert found == {(4321, "changed"), (17, "missing"), (999_999, "added")}
    assert fixity.audit_replicas(first, first, "place", ["body"]).count() == 0
    # Replicas that cover different ranges, up to the ends of 64-bit offsets.
    near, far = spark.range(100).selectExpr("id as place", "'x' as body"), spark.createDataFrame([(5000, "x"), (-2**63, "y"), (2**63 - 1, "z")], "place long, body string")
    found = {tuple(r) for r in fixity.audit_replicas(near, near.limit(0).union(far), "place", ["body"]).collect()}
    assert found == {(k, "missing") for k in range(100)} | {(5000, "added"), (-2**63, "added"), (2**63 - 1, "added")}
    assert fixity.audit_replicas(first.limit(0), first.limit(0), "place", ["body"]).count() == 0


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><p>Menu</p></nav><div>Standing line</div>"
            "<div class='cookie-notice'>Accept</div><p>Tom &amp; <b>Ann&#8217;s</b>\n day {i}<p>Second<br>line</div><div id=comments>Nice!</div><footer>End</footer>")
    rows = [(i, "http://a.example/x", page.replace("{i}", str(i))) for i in range(12)] + [(20, None, None), (21, "http://b.example", "<article><p>In</p></article>Out")]
    found = {r.page_id: r.text for r in html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Tom & Ann’s day 3"
    assert found[20] == "" and found[21] == "In"


def test_statistics_of_any_text_are_finite():
    texts = pd.Series([None, "", " \n", "a", "9" * 10_000, "é!! " * 50])
    assert all(np.isfinite(quality.text_statistics(t)).all() for t in texts)
