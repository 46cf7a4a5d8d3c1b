"""Corpus operators on small tables with nulls, empty texts, repeats and clashing column names.

All texts are made up for these tests.
"""

import os
import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_boilerplate, drop_near_duplicates, keep_languages
from tessera.llm import near_duplicates as near_duplicates_module
from tessera.llm import packing, repeated_passages
from tessera.llm.decontamination import benchmark_matches
from tessera.llm.frequent_lines import LineIndex, drop_frequent_lines
from tessera.llm.language import identify_languages
from tessera.llm.licenses import TEMPLATES, find_licenses
from tessera.llm.near_duplicates import near_duplicates, partners_across_groups, rare_shingles, typical_partners
from tessera.llm.packing import WordTokenizer, best_fit, pack_sequences, tokenize_documents
from tessera.llm.quality_rules import apply_quality_rules, binomial_tail
from tessera.llm.repeated_passages import drop_repeated_passages
from tessera.llm.sharding import assign_shards, permute
from tessera.llm.site_quality import shrunken_rates, site_aware_quality, site_sums
from tessera.sources.storage import materialize

SCHEMA = "doc_id long, text string, lang string, source string, shard string, component_id int"
LABELS = "doc_id long, quality int"


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = words(300, 1)
    edited = long.split()
    edited[150] = "changed"
    texts = [None, "", " \n\t ", long, long, " ".join(edited), words(300, 2), "Shared line\n" + words(40, 3),
             " shared LINE \n" + words(40, 4), "one two", "ONE two", words(5000, 5)]
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", None, "x", 7) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, empty):
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(12)] == [0, 1, 2, 3, 3, 3, 6, 7, 8, 9, 9, 11]
    assert [got[i].n_shingles for i in (0, 1, 2, 3, 9)] == [0, 0, 0, 296, 1]
    assert near_duplicates(empty).count() == 0


def test_deeper_prefixes_find_their_own_partners(spark):
    # Documents 1, 2 and 4 share one more minhash with each other than with the most typical one, 3.
    rows = [(0, 5, (7 << 32) | 1, 1.0, 1), (0, 5, (7 << 32) | 5, 1.0, 2), (0, 5, (7 << 32) | 9, 2.0, 4),
            (0, 5, (8 << 32) | 1, 9.0, 3), (0, 6, 1, 1.0, 5)]
    found = typical_partners(spark.createDataFrame(rows, "tree int, k1 long, k2 long, typical double, doc_id long").coalesce(1))
    assert {(1, 3), (2, 3), (3, 4), (1, 4), (2, 4)} <= {tuple(r) for r in found.collect()}


def test_every_member_meets_the_most_typical_one_however_rows_are_spread(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(0, 5, 1, 9.0 if i == 700 else 1.0, i) for i in range(1000)]
    found = typical_partners(spark.createDataFrame(rows, "tree int, k1 long, k2 long, typical double, doc_id long"))
    got = {tuple(r) for r in found.collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {(min(i, 700), max(i, 700)) for i in range(1000) if i != 700}


def test_all_partners_meet_only_across_groups(spark):
    rows = [(5, 1, 8, 1), (5, 2, 8, 1), (5, 9, 8, 9), (5, 3, 8, 1), (6, 7, 8, 7), (7, 9, 8, 9), (7, 2, 8, 1), (5, 4, 80, 4)]
    docs = spark.createDataFrame(rows, "shingle long, doc_id long, n_shingles int, component long")
    found = partners_across_groups(docs.withColumn("rest", F.col("n_shingles")), 75)
    assert {tuple(r) for r in found.collect()} == {(1, 1, 9, 9), (2, 1, 9, 9), (3, 1, 9, 9)}


def test_pairs_inside_a_common_text_meet_each_other_only(spark):
    # 60 shingles in all sets, 20 more in both sets of a pair, 5 in one set only
    sets = [(i, [*range(60), *range(1000 + i // 2 * 20, 1020 + i // 2 * 20), *range(9000 + i * 5, 9005 + i * 5)]) for i in range(40)]
    whole = spark.createDataFrame(sets, "doc_id long, shingles array<long>").withColumn("component", F.col("doc_id"))
    found = partners_across_groups(rare_shingles(whole, 75), 75).select("a", "b")
    assert {tuple(r) for r in found.collect()} == {(i, i + 1) for i in range(0, 40, 2)}


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(9)
    texts = []
    for seed in range(12):  # groups of edited copies, each edited further from the one before
        text = words(120, 100 + seed).split()
        for _ in range(12):
            texts.append(" ".join(text))
            for _ in range(rng.randrange(1, 5)):
                text[rng.randrange(120)] = words(1, rng.random())
    sets = [{tuple(w[i:i + 5]) for i in range(116)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if 100 * len(x & y) >= 75 * len(x | y) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.component_id for r in sorted(got)] == group


def test_texts_with_little_in_common_go_no_further(spark, monkeypatch):
    stored = {}

    def counted(df, name):
        out = materialize(df, name)
        stored[name] = out.count()
        return out

    monkeypatch.setattr(near_duplicates_module, "materialize", counted)
    texts = [words(90, 500 + i) + " " + words(15, 1) for i in range(40)]  # a tenth of each text is common to all
    docs = spark.createDataFrame([*enumerate(texts + [texts[0] + " end"])], "doc_id long, text string")
    assert [r.doc_id for r in near_duplicates(docs).where("not kept").collect()] == [40]
    assert 2 <= stored["recurring-sets"] < 15


def test_frequent_lines(docs, empty):
    got = {r.doc_id: r for r in drop_frequent_lines(docs, 2).collect()}
    assert got[7].text == words(40, 3) and got[8].text == words(40, 4)
    assert (got[0].text, got[0].n_lines, got[0].n_dropped) == ("", 1, 0)
    assert (got[2].text, got[2].n_dropped) == (" \n\t ", 0)
    assert got[3].text == "" and got[9].text == "" and got[7].shard == "x"
    assert drop_frequent_lines(empty).count() == 0


def test_one_of_many_whole_copies_stays(spark):
    copy = words(40, 1) + "\n" + words(40, 2)
    texts = [copy] * 12 + [words(40, 1) + "\n" + words(60, 3), " \n", None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    kept = drop_near_duplicates(spark, drop_boilerplate(spark, docs, ""), "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(0, copy), (12, words(60, 3))}


@pytest.fixture
def no_small_tables(spark):
    """Joins treat every table as too large for a broadcast, as they do over a large corpus."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_texts_stay_in_place_when_near_copies_go(spark, no_small_tables):
    texts = [words(40, i % 180) for i in range(200)]
    docs = materialize(spark.createDataFrame([*enumerate(texts)][::-1], "doc_id long, text string").coalesce(1), "texts")
    kept = [r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept) == list(range(180))
    assert kept[:150] == sorted(kept[:150], reverse=True)  # a join of all texts would have dealt them out anew


def test_texts_stay_in_place_when_languages_are_told(spark, no_small_tables):
    texts = [("the cat and the dog", "en"), ("der hund und die katze", "de")] * 50 + [("die katze und der hund", None), ("12 3", "en"), (None, "de")]
    rows = [(102 - i, *t) for i, t in enumerate(texts)]
    docs = materialize(spark.createDataFrame(rows + [(None, *texts[0])], "doc_id long, text string, lang string").coalesce(1), "texts")
    assert [tuple(r) for r in keep_languages(spark, docs, "").collect()] == [*rows[:100], (2, texts[100][0], "de")]


def test_rows_with_one_id_share_their_language(spark):
    texts = [("the cat and the dog", "en"), ("der hund und die katze", "de")] * 20
    rows = [(i, *t) for i, t in enumerate(texts)] + [(0, texts[1][0], "de"), (1, None, "de"), (50, None, "en")]
    got = keep_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()
    assert sorted((r.lang, r.text or "") for r in got if r.doc_id in (0, 1, 50)) == [
        ("de", ""), ("de", texts[1][0]), ("de", texts[1][0]), ("de", texts[0][0])]


def test_line_index_finds_members_only():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64))
    index = LineIndex.build(keys, keys ^ np.uint64(5), np.arange(len(keys)) + 1)
    assert (index.document_counts(keys, keys ^ np.uint64(5)) == np.arange(len(keys)) + 1).all()
    assert not index.document_counts(keys + np.uint64(1), keys).any()


def bytes_left(docs):
    """What removal of repeated 100-byte strings leaves of each text, string by string."""
    seen, left = set(), {}
    for row in docs.orderBy("doc_id").collect():
        data = (row.text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        left[row.doc_id] = bytes(np.frombuffer(data, np.uint8)[~gone])
    return left


def test_repeated_passages_match_brute_force(docs, empty):
    got = {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    assert {i: r.kept for i, r in got.items()} == bytes_left(docs)
    assert got[4].n_removed == got[4].n_bytes and got[3].n_removed == 0
    assert drop_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("hot", [20_000, 5])
def test_phrases_in_many_surroundings_match_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(repeated_passages, "HOT_CONTEXTS", hot)
    monkeypatch.setattr(repeated_passages, "CHUNK_ROWS", 50)
    rng = random.Random(4)
    phrases = [words(40, i)[:n] for i, n in enumerate((70, 95, 99, 100, 120, 180))]
    rows = [(i, "".join(words(rng.randrange(1, 15), rng.random()) + rng.choice(phrases) for _ in range(5))) for i in range(200)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    assert {r.doc_id: r.kept for r in drop_repeated_passages(table).collect()} == bytes_left(table)


def test_benchmark_passages_count_in_any_order(spark, docs):
    text = words(300, 2).split()
    items = [(1, " ".join(text[100:130])), (2, " ".join(text[60:80] + text[10:30])), (3, words(30, 99)), (4, None), (5, "one two")]
    got = benchmark_matches(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in got} == {(6, 1, 1.0), (6, 2, 1.0), (9, 5, 1.0), (10, 5, 1.0)}


def test_shards_are_equal_and_repeatable(docs, empty):
    got = [tuple(r) for r in assign_shards(docs, ["doc_id"], 5).select("doc_id", "shard", "slot").orderBy("doc_id").collect()]
    assert got == [tuple(r) for r in assign_shards(docs.repartition(7), ["doc_id"], 5).select("doc_id", "shard", "slot").orderBy("doc_id").collect()]
    assert sorted(x[1:] for x in got) == sorted((i % 5, i // 5) for i in range(12))
    assert assign_shards(empty, ["doc_id"]).count() == 0
    for n in (1, 2, 10, 1000, 1023):
        assert sorted(permute(np.arange(n), n, 3)) == list(range(n))


def test_packing(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = WordTokenizer(path)
    for text in ("Don't <|endoftext|> STOP.", "É ñ́ İx  12,3.4 ab12 #%% '' 中文。", "\x1c \x85\xa0z", "J\u030ca H\u0331. I\u0307, \u0130\u0331",
                 "x_. _., a... b?! 'S. d'LL, 3. \u00b2; end.", "<|ENDOFTEXT|>. X<|endoftext|>."):
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    rows = pack_sequences(tokenize_documents(docs, path, 256), 256).toPandas().sort_values(["sequence_id", "offset"])
    own = rows.groupby("sequence_id").length
    assert (own.cumsum() - rows.length == rows.offset).all() and own.sum().max() <= 256
    assert own.ngroups <= -(-rows.length.sum() // 256) + 1
    assert rows[rows.doc_id == 0].length.tolist() == [1]
    assert best_fit(np.array([5, 5, 3, 7]), 10)[2].tolist() == [10, 10]
    assert pack_sequences(tokenize_documents(empty, path)).count() == 0


def test_known_words_stay_within_their_limit(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_BYTES", 40_000)
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i in range(100):
        tokenizer.encode(" ".join(f"w{i}x{j}" for j in range(10)))
        held = {**tokenizer.older, **tokenizer.words}
        assert sum(len(w) + len(ids) + packing.ENTRY_BYTES for w, ids in held.items()) < 46_000


def test_packing_needs_one_python_process_a_task(docs, monkeypatch):
    plans = []

    def stored(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(packing, "materialize", stored)
    assert packing.placed_pieces(docs).agg(F.count_distinct("doc_id")).first()[0] == 12
    assert max(plan.count("MapInArrow") for plan in plans) == 1


def test_languages(spark, empty):
    texts = [("the cat and the dog", "en"), ("der hund und die katze", "de")] * 20 + [("und die katze der hund", None), (None, "en"), ("12 3", "en")]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id int, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs, F.lit(True)).collect()}
    assert [got[i].lang_pred for i in (0, 1, 40, 41, 42)] == ["en", "de", "de", "und", "und"]
    assert got[41].rejected and not got[0].rejected and 0.5 < got[40].score <= 1
    assert identify_languages(empty, F.lit(True)).count() == 0


def test_quality_rules_and_sites(spark, docs, empty):
    labels = spark.createDataFrame([(3, 1), (6, 1), (9, 0)], LABELS)
    got = {r.doc_id: r for r in apply_quality_rules(docs, labels).collect()}
    assert got[3].kept and got[9].base_failed and got[0].n_words == 0 and not got[0].kept
    assert len(site_aware_quality(docs, labels).collect()) == 12
    assert apply_quality_rules(empty, labels).count() == 0 and site_aware_quality(empty, labels).count() == 0
    tail = spark.range(1).select(binomial_tail(F.lit(1).cast("long"), F.lit(10).cast("long"), 0.1)).first()[0]
    assert tail == pytest.approx(0.9**10 + 10 * 0.1 * 0.9**9)


def test_strata_with_few_labels_share_cutoffs(spark):
    rows = [(i, words(25, i), "de" if i % 2 else "fr") for i in range(800)] + [
        (800, words(25, 800) + " ####" * 20, "de"), (801, words(25, 801) + " ####" * 20, "it"), (802, words(25, 802), "it")]
    labels = spark.createDataFrame([(i, 1) for i in range(800)], LABELS)
    got = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()}
    assert "symbols" in got[800].failed_rules and "symbols" in got[801].failed_rules
    assert got[802].kept and all(got[i].kept for i in range(800))


def test_small_sites_follow_their_prior(spark):
    rows = [("big", 0.8 + 0.1 * (i % 2)) for i in range(100)] + [("low", 0.1 + 0.2 * (i % 2)) for i in range(100)] + [("one", 0.9)]
    sums = site_sums(spark.createDataFrame(rows, "host string, text_score double"), ["host"])
    got = {r.host: r.rate for r in shrunken_rates(sums.withColumn("prior", F.lit(0.5))).collect()}
    assert got["big"] == pytest.approx(0.85, abs=0.01) and got["low"] == pytest.approx(0.2, abs=0.01)
    assert 0.5 < got["one"] < 0.75


def test_licenses(spark, empty):
    mit = next(text for name, text in TEMPLATES if text.startswith("Permission is hereby"))
    mozilla = next(text for name, text in TEMPLATES if name == "MPL-2.0")
    texts = ["x\nreleased under the MIT  license", None, "", words(50, 1), textwrap.fill(mit, 60), "(c) 2020 Someone. All rights reserved.",
             "# " + textwrap.fill(mozilla, 70).replace("\n", "\n# "), "The tool, released under the MIT License, reads tables and writes them.",
             f"{mit}\n\n{mit}", "All rights of the software are reserved by law", "license", "...",
             words(5000, 6) + " Licensed under the MIT License."]
    got = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id", "first_word").collect()
    assert [(r.doc_id, r.license) for r in got] == [
        (0, "MIT"), (4, "MIT"), (5, "all rights reserved"), (6, "MPL-2.0"), (7, "MIT"), (8, "MIT"), (8, "MIT"), (12, "MIT")]
    assert all(r.dice == 1 for r in got) and [r.first_word for r in got[:3]] == [1, 0, 3]
    assert find_licenses(empty).count() == 0


def test_every_license_template_finds_itself(spark):
    """Whole templates amid other words, with one word in twenty replaced in long ones."""
    rows = []
    for i, (_, text) in enumerate(TEMPLATES):
        own = text.split()
        own[9::20] = ["changed"] * len(own[9::20])
        rows.append((i, f"{words(30, i)} {' '.join(own)} {words(30, i + 99)}"))
    got = {r.doc_id: r.license for r in find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {i: name for i, (name, _) in enumerate(TEMPLATES)}
