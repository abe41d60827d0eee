"""Each text operator against a plain Python version, over small texts made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tarmac.llm import (
    decontamination,
    personal_data,
    quality_model,
    quality_rules,
    repeated_passages,
    secret_scan,
    sharding,
    simhash,
    source_mix,
    token_counts,
)
from xxhash import xxh64_intdigest

random.seed(5)
VOCABULARY = [f"w{i}" for i in range(300)]
PROSE = [" ".join(random.choices(VOCABULARY, k=random.choice([3, 40, 200]))) for _ in range(40)]
PASSAGE = " ".join(f"p{i}" for i in range(40))
ODD = [None, "", "  \n\t ", "one", "Ünïcode wörds 😀 here", "same line\nsame line\n\nsame line", "a " * 36, "x" * 30_000]
TEXTS = [*PROSE, *ODD, PROSE[0], PROSE[0], f"{PROSE[1]} {PASSAGE} end", f"start {PASSAGE}\n{PROSE[2]}"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_measures_match_plain_counts(documents):
    found = by_id(quality_rules.text_measures(documents(TEXTS)))
    for i, text in enumerate(TEXTS):
        w = words(text)
        windows = collections.Counter(zip(w, w[1:], w[2:], strict=False))
        covered = {k for j in range(len(w) - 2) if windows[tuple(w[j : j + 3])] > 1 for k in range(j, j + 3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        expected = (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert (found[i].n_words, found[i].word_chars, found[i].n_dup_lines, found[i].n_repeat_words) == expected


def test_quality_rules_reject_outliers_of_their_group_only(documents):
    clean = [" ".join(f"{chr(97 + j % 26)}{i}x{j}" for j in range(60)) for i in range(250)]
    noisy = documents([clean[0].replace(" ", "&&& ")], first_id=900)
    code = documents([x.replace(" ", "&&& ") for x in clean], first_id=1000, lang="code")
    judged = by_id(quality_rules.apply_quality_rules(documents(clean).union(noisy).union(code)))
    assert not judged[900].kept
    assert all(r.kept for i, r in judged.items() if i != 900)


def test_contamination_matches_search_for_every_window(documents, spark):
    item = " ".join(VOCABULARY[:14])
    items = [(1, item), (2, "Tiny item"), (3, None), (4, ""), (5, PASSAGE), (6, "a a a a a a a a a a a")]
    texts = [*TEXTS, f"before {item.upper()} after", "the tiny, ITEM!", " ".join(VOCABULARY[2:12]), " ".join(VOCABULARY[:9])]
    table = spark.createDataFrame(items, "item_id long, text string")
    normal = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = collections.defaultdict(set)
    for i, text in items:
        w = normal(text)
        for j in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[j : j + 10])].add(str(i))
    for block_words in (200_000, 15):
        marked = decontamination.find_benchmark_passages(documents(texts), table, block_words=block_words)
        found = by_id(marked)
        for i, text in enumerate(texts):
            w, hit, names = normal(text), set(), set()
            for size in {len(x) for x in windows}:
                for j in range(len(w) - size + 1):
                    if tuple(w[j : j + size]) in windows:
                        hit |= set(range(j, j + size))
                        names |= windows[tuple(w[j : j + size])]
            assert found[i].benchmark_words == len(w)
            assert {k for s, e in found[i].benchmark_spans for k in range(s, e)} == hit
            assert found[i].benchmark_items == sorted(names)
    cleaned = decontamination.remove_benchmark_passages(documents(texts), table)
    assert decontamination.contamination_report(cleaned, table).filter("contaminated").count() == 0
    assert by_id(cleaned)[len(PROSE) + 3].text == "one"


def test_personal_data_keeps_strict_forms_and_skips_others(documents):
    # Addresses and numbers are made up; the card number is a public test number.
    texts = ["mail é a.b@example.com, c@d.org", "at 10.0.0.1 not 999.1.2.3", "4111 1111 1111 1111", "+1 (017) 555-7713", "7" * 40, None]
    found = by_id(personal_data.personal_data_report(documents(texts)))
    assert [tuple(found[i][f"n_{k}"] for k in personal_data.KINDS) for i in range(6)] == [
        (2, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0),
    ]
    assert found[0].spans == "email:7:22,email:24:31"
    assert found[5].base_sha256 == digest("")


def test_national_phone_numbers_are_added_beside_international_ones(documents):
    # All numbers are made up for the test.
    abroad = [f"{cue} +44 20 7946 {i:04}" for i in range(100) for cue in ("call", "or", "see")]
    national = ["call (212) 555-7713", "call 212-555-7713.", "phone (415.555.2671)", "order 123-456-7890", "call 212-055-7713"]
    found = by_id(personal_data.personal_data_report(documents([*national, *abroad, *["serial 123 045 6789"] * 20])))
    assert [found[i].spans for i in range(5)] == ["phone:5:19", "phone:5:17", "phone:7:19", "", ""]
    assert all(found[i].n_phone == (i >= 5) for i in range(305))


def test_reliability_of_labelers_is_recovered():
    rng = np.random.default_rng(1)
    votes = collections.Counter()
    for real in rng.random(20_000) < 0.3:
        votes[tuple(int(real if rng.random() < right else not real) * 2 - 1 for right in (0.95, 0.8, 0.6))] += 1
    _, rates = personal_data.estimate_reliability(dict(votes))
    assert [r[1][0] for r in rates] == pytest.approx([0.95, 0.8, 0.6], abs=0.05)


def test_secrets(documents):
    # Credentials are made up for the test.
    random_string = "kJ8s9dQ2xLz0Pq7RtY5vW3bN1mC6"
    texts = [f"é Token = 'abcdef1'; {random_string}", "password: short", "a" * 40, "123e4567-e89b-12d3-a456-426614174000", None]
    found = by_id(secret_scan.secret_report(documents(texts)))
    assert found[0].spans == "assign:2:18,entropy:21:49"
    assert [found[i].spans for i in range(1, 5)] == ["", "hex:0:40", "", ""]


def test_entropy_of_sliding_windows(spark):
    text = "aaaabbbbccccddddabcdabcdabcdzzzzzzzzyxwvutsr"
    windows = [collections.Counter(text[i : i + 20]) for i in range(len(text) - 19)]
    expected = max(-sum(c / 20 * np.log2(c / 20) for c in w.values()) for w in windows)
    got = spark.range(1).select(secret_scan.highest_entropy(F.split(F.lit(text), ""))).first()[0]
    assert got == pytest.approx(expected)


def test_shards_are_balanced_gapless_and_stable(documents):
    docs = documents([f"{i} " + "x" * (i % 50) for i in range(6000)])
    rows = sharding.shard_report(docs, shards=6).collect()
    slots, loads = collections.defaultdict(list), collections.Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        loads[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) < 1.02 * min(loads.values())
    grown = by_id(sharding.assign_shards(docs, shards=7))
    assert sum(grown[r.doc_id].shard != r.shard for r in rows) < 0.4 * len(rows)


def test_section_tokens_add_up_to_the_documents():
    lengths, starts = np.array([3, 4, 2, 6]), np.array([0, 4, 9])
    assert token_counts.allocate(lengths, starts, "first").tolist() == [2, 1, 1]
    for rule in token_counts.RULES:
        assert token_counts.allocate(lengths, starts, rule).sum() == len(lengths)
    assert token_counts.allocate(np.array([5]), np.array([0, 1]), "most").tolist() == [0, 1]
    assert token_counts.allocate(np.array([5]), np.array([0, 1]), "first").tolist() == [1, 0]


def test_simhash_links_every_close_pair(spark, documents):
    rng = np.random.default_rng(3)
    base = rng.integers(-(2**63), 2**63 - 1, 50)
    near = [int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 62, (4, 2))]
    values = sorted({*map(int, base), *near})
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= 2}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    assert {tuple(r) for r in simhash.close_pairs(prints, 2).collect()} == expected
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.root for r in simhash.components(chain).collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}
    found = by_id(simhash.near_duplicates(documents(TEXTS)))
    assert found[len(PROSE) + len(ODD)].component_id == 0 and found[len(PROSE)].fingerprint == 0
    w = PROSE[3].split()
    hashes = [xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))]
    assert found[3].fingerprint % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    kept = simhash.drop_near_duplicates(documents(TEXTS).union(documents(TEXTS[:1])))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found.values()})


def test_near_duplicates_without_an_id_of_their_own_stay_if_their_texts_differ(spark):
    rows = [(None, PROSE[i]) for i in range(10)] + [(7, PROSE[i]) for i in range(8, 20)] + [(3, PROSE[19]), (None, None), (None, PROSE[0])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    alone = simhash.near_duplicates(spark.createDataFrame(list(enumerate(dict.fromkeys(t for _, t in rows))), "doc_id long, text string"))
    found = [tuple(r) for r in kept.collect()]
    assert len(found) == len({r.component_id for r in alone.collect()}) > 15
    owners = {t: i for i, t in found}
    assert (owners[PROSE[8]], owners[PROSE[19]]) == (7, 3)


def test_mix_meets_targets_and_repeats_little(documents):
    docs = documents([f"a b {i}" for i in range(900)], source="a").union(documents(["c d"] * 300, 1000, source=None)).union(documents([None], 5000, source="b"))
    rows = source_mix.mix_report(docs).collect()
    taken = collections.Counter()
    for r in rows:
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[r.target] += r.taken
    assert all(abs(taken[t] - t) <= 3 for t in taken)
    assert source_mix.route_words({("a",): 10, ("a", "b"): 10, ("b",): 10}, {"a": 15, "b": 15}) == {("a",): 10, ("a", "b"): 10, ("b",): 10}
    assert source_mix.mix_sources(docs).columns == docs.columns


@pytest.mark.parametrize("text", ["'a b ' || id", "'a b c'"], ids=["different texts", "exact copies"])
def test_mix_meets_targets_with_many_documents_of_one_id(spark, text):
    docs = spark.range(900).selectExpr("if(id % 3 = 0, id, NULL) doc_id", f"{text} text", "if(id < 600, 'a', 'b') source")
    rows = source_mix.mix_report(docs).collect()
    taken = collections.Counter()
    for r in rows:
        taken[r.target] += r.taken
    assert len(rows) == 900 and all(abs(taken[t] - t) <= 3 for t in taken)
    mixed = source_mix.mix_sources(docs)
    assert mixed.count() == sum(taken.values()) / 3
    assert sorted(map(str, mixed.collect())) == sorted(map(str, source_mix.mix_sources(docs.repartition(5)).collect()))


def test_repeated_passages_go_wherever_they_stand(documents):
    found = by_id(repeated_passages.remove_repeated_passages(documents(TEXTS)))
    windows = collections.Counter(tuple(words(t)[j : j + 35]) for t in TEXTS for j in range(len(words(t)) - 34))
    for i, text in enumerate(TEXTS):
        w = words(text)
        gone = {k for j in range(len(w) - 34) if windows[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        assert found[i].text == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_classifier_drops_unwanted_and_keeps_clean_documents(documents, spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    prose = [" ".join(random.choices(VOCABULARY, k=30)).translate(letters) for _ in range(280)]
    good, bad = prose[:200], [f"{p} !!!" for p in prose[200:]]
    docs = documents([*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, i >= len(good)) for i in range(0, len(good) + len(bad), 2)], "doc_id long, unwanted boolean")
    kept = {r.doc_id for r in quality_model.keep_wanted(docs, labels).collect()}
    assert kept == {*range(len(good)), len(good) + len(bad), len(good) + len(bad) + 1}


def test_a_rare_fault_has_markers_of_its_own(documents, spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    prose = [" ".join(random.choices(VOCABULARY, k=8)).translate(letters) for _ in range(3012)]
    texts = [*prose[:1500], *[f"{p} !!!" for p in prose[1500:3000]], *[f"{p} horrid" for p in prose[3000:]]]
    labels = spark.createDataFrame([(i, int(not 1500 <= i < 3000), int(i >= 3000)) for i in range(3012)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality_model.keep_wanted(documents(texts), quality_model.known_faults(labels)).collect()}
    assert kept == set(range(1500))


def test_empty_tables_give_empty_results(documents, spark):
    empty, items = documents(["x"]).limit(0), spark.createDataFrame([(1, "x y")], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, unwanted boolean")
    for result in (
        quality_rules.apply_quality_rules(empty),
        decontamination.contamination_report(empty, items),
        personal_data.personal_data_report(empty),
        secret_scan.secret_report(empty),
        sharding.shard_report(empty),
        simhash.near_duplicate_report(empty),
        source_mix.mix_report(empty),
        repeated_passages.repeated_passage_report(empty),
        quality_model.quality_report(empty, labels),
    ):
        assert result.count() == 0


def _keeps_columns(name):
    labels = "doc_id long, unwanted boolean"
    return {
        "rejects": lambda docs, items: quality_model.keep_wanted(docs, docs.sparkSession.createDataFrame([(1, True), (2, False), (None, None)], labels)),
        "near_duplicates": lambda docs, items: simhash.drop_near_duplicates(docs),
        "benchmark": lambda docs, items: decontamination.remove_benchmark_passages(docs, items),
        "mix": lambda docs, items: source_mix.mix_sources(docs),
        "shards": lambda docs, items: sharding.assign_shards(docs, shards=3),
        "secrets": lambda docs, items: secret_scan.find_secrets(docs),
        "passages": lambda docs, items: repeated_passages.remove_repeated_passages(docs),
    }[name]


@pytest.mark.parametrize("name", ["rejects", "near_duplicates", "benchmark", "mix", "shards", "secrets", "passages"])
def test_other_columns_of_documents_stay_whatever_their_names(documents, spark, name):
    """NULLs in every column, repeated rows, and columns called like those the operators make."""
    clashing = [
        "unwanted", "chance", "shift", "__site", "__section", "whole", "last", "pattern", "copies", "__planned", "order_key", "size",
        "shard", "cell", "n_words", "n_removed", "__part", "__raw", "fingerprint", "component_id", "node", "root",
        "benchmark_spans", "benchmark_words", "secret_spans", "__known", "__found", "item_id", "rank", "value",
    ]
    rows = [(None, None, None, None, None), (None, "a b c", None, None, 5), (7, "d e f", "en", None, None)]
    docs = documents(TEXTS).union(documents(TEXTS[:2])).union(spark.createDataFrame(rows, documents([]).schema))
    items = spark.createDataFrame([(None, PASSAGE), (2, None)], "item_id long, text string")
    plain = _keeps_columns(name)(docs, items)
    wide = _keeps_columns(name)(docs.withColumns({c: F.lit(c) for c in clashing}), items)
    assert sorted(map(str, wide.select(docs.columns).collect())) == sorted(map(str, plain.select(docs.columns).collect()))
    assert wide.select(clashing).distinct().collect() == [tuple(clashing)]
