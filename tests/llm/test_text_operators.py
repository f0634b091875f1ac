"""Operators on whole texts, against brute force and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash

import corpus_pipeline
from cellwatch.llm import backoff_lm, byte_bpe, language_id, multiset_hash, quality_classifier, quality_rules, simhash
from cellwatch.llm.text_statistics import text_statistics
from tests.llm.conftest import TEXTS


def test_paragraph_order_and_updates():
    a, b, whole = (multiset_hash.fingerprint(t) for t in ("one two three", "four five six", "four five six\none two three"))
    packed = [multiset_hash.pack(v) for v in (a + b, whole, whole - b, a)]
    assert packed[0] == packed[1] and packed[2] == packed[3]
    assert np.array_equal(multiset_hash.unpack(packed[3]), a)
    assert not np.array_equal(a, b)
    assert np.array_equal(multiset_hash.fingerprint(None), multiset_hash.fingerprint(""))


def test_likeness_estimates_shared_shingles():
    """Near the exact share, for long texts of one repeated word too."""
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(3000)]
    for n, changed in ((300, 0.1), (3000, 0.4)):
        a = list(rng.choice(words, n))
        b = a[: int(n * (1 - changed))] + list(rng.choice(words, int(n * changed)))
        shingles = [Counter(zip(t, t[1:], t[2:])) for t in (a, b)]
        exact = 2 * sum((shingles[0] & shingles[1]).values()) / sum(map(Counter.total, shingles))
        assert multiset_hash.likeness(*(multiset_hash.fingerprint(" ".join(t)) for t in (a, b))) == pytest.approx(exact, abs=0.15)
    for n in (20_000, 100_000):
        edited = "a " * (2 * n // 3) + " ".join(words)
        assert multiset_hash.likeness(multiset_hash.fingerprint("a " * n), multiset_hash.fingerprint(edited)) > 0.8


def test_edits_follow_the_next_lower_id(spark, odd_docs, no_docs, folder):
    got = {r["doc_id"]: r for r in multiset_hash.fingerprint_edits(spark, folder(documents=odd_docs)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(t or "" for t in TEXTS):
        after, cut = TEXTS[i - 1] or "", len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i]["near_edited"] <= 1 and got[i]["n_chars"] == len(text)
    assert got[0]["fingerprint"] == got[1]["fingerprint"] != got[6]["fingerprint"]
    assert multiset_hash.beside_successor(no_docs).count() == 0


def test_repeated_words_match_brute_force():
    for text in ("a b c d e a b c d e f", "x " * 9, "a b c d e f g", "a b c", "p a b c d e q a b c d e p a b c d"):
        words = text.split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(5)}
        assert text_statistics(text).n_repeat_words == len(covered)


def labelled(spark, n=400):
    """Invented prose and symbol junk, with labels that say which is which."""
    rng = np.random.default_rng(0)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choice(vocabulary, 60)) + "." for _ in range(n)]
    texts = [t if i % 4 else t.replace(" ", "### ") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return docs, spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(n)], "doc_id long, quality int")


def test_rules_and_classifier_part_junk_from_prose(spark, folder):
    docs, labels = labelled(spark)
    where = folder(documents=docs, labels=labels)
    kept = {r["doc_id"] for r in quality_rules.judge_documents(spark, where).where("kept").collect()}
    assert len(kept ^ {i for i in range(400) if i % 4}) <= 8
    scored = quality_classifier.score_documents(spark, where).where("held_out").collect()
    assert scored and all(r["predicted"] == int(r["doc_id"] % 4 > 0) for r in scored)


def test_rules_join_labels_with_features_not_texts(spark):
    docs, labels = labelled(spark, 8)
    plan = quality_rules.labelled_features(docs, labels)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Join") < plan.index("ArrowEvalPython")  # the join stands above what it reads


def test_rules_reject_junk_that_only_words_show(spark):
    """Long hash strings, made up for this test; all labelled junk is of another kind."""
    junk = " ".join(f"{i:060x}" for i in range(60))
    docs, labels = labelled(spark, 1200)
    rules = quality_rules.fit_quality_rules(docs, labels)
    more = spark.createDataFrame([(junk,)], "text string").union(docs.where("doc_id % 4 > 0").select("text"))
    kept = [r["kept"] for r in more.select(quality_rules.verdict_column(rules)["kept"].alias("kept")).collect()]
    assert not kept[0] and sum(kept) >= 0.99 * (len(kept) - 1)


def test_forest_scores_match_walking_each_tree():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3))
    forest = quality_rules.IsolationForest.fit(x, x.min(axis=0), x.max(axis=0), trees=5, rows=64)
    for row, score in zip(x, forest.score(x)):
        total = 0.0
        for node in forest.roots:
            while forest.column[node] >= 0:
                node = forest.child[node] + int(row[forest.column[node]] > forest.cut[node])
            total += forest.length[node]
        assert score == pytest.approx(2 ** (-total / 5 / forest.norm))


def test_forest_counts_every_labelled_document(spark):
    """The distributed counts equal those of one array of all rows, more than any one tree needs."""
    x = np.random.default_rng(5).normal(size=(30_000, 3))
    rows = spark.createDataFrame([(r.tolist(),) for r in x], "x array<double>")
    low, high = x.min(axis=0), x.max(axis=0)
    grown = quality_rules.grow_forest(rows, len(x), (0, 2), low[[0, 2]], high[[0, 2]])
    alone = quality_rules.IsolationForest.fit(x[:, [0, 2]], low[[0, 2]], high[[0, 2]])
    for part in ("column", "cut", "child", "length"):
        assert np.array_equal(getattr(grown, part), getattr(alone, part))
    assert grown.rows_at(x[:, [0, 2]], 0).sum() == len(x) * len(grown.roots)


def test_forests_share_one_python_step(spark):
    x = np.random.default_rng(3).random((400, 2))
    rows = spark.createDataFrame([(i % 3 > 0, [float(v) for v in p]) for i, p in enumerate(x)], "good boolean, x array<double>")
    first, second = (quality_rules.IsolationForest.fit(x[:, [i]], x.min(axis=0)[[i]], x.max(axis=0)[[i]], trees=5) for i in (0, 1))
    steps = np.ceil(first.score(x[:, [0]]) * quality_rules.SCORE_STEPS) / quality_rules.SCORE_STEPS
    threshold = float(np.median(steps))
    counted = quality_rules.rows_by_score(rows, (1,), second, [((0,), first, threshold)])
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    good = np.arange(len(x)) % 3 > 0
    sums = [sum(r[name] for r in counted.collect()) for name in ("good", "bad")]
    assert sums == [(good & (steps <= threshold)).sum(), (~good & (steps <= threshold)).sum()]


def test_classifier_stage_learns_from_bad_documents_removed_before(spark, folder):
    docs, labels = labelled(spark)
    where = folder(documents=docs, labels=labels)
    junk = spark.createDataFrame([(1000, "w1### w2### w3### w4### " * 15)], docs.schema)  # junk made up for this test
    kept = corpus_pipeline.quality_classifier(spark, docs.where("doc_id % 4 > 0").union(junk), where)
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert 1000 not in ids and len(ids) > 290


def test_odd_texts_get_a_verdict(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality_rules.keep_good_documents(odd_docs, none).collect()}
    assert kept == {0, 1, 6, 10} - {10}  # the long line without spaces is a single word
    assert quality_classifier.keep_likely_good(odd_docs, none).count() == len(TEXTS)
    assert quality_rules.keep_good_documents(no_docs, none).columns == no_docs.columns


def test_isotonic_fit():
    at, value = quality_classifier.isotonic_steps(np.array([1.0, 2, 3, 4]), np.array([0.0, 1, 0, 1]))
    assert list(at) == [1, 2, 3, 4] and list(value) == [0, 0.5, 0.5, 1]


def test_language_sample_is_thinned_but_full(spark):
    """Frequent languages give exactly the rows asked for, rare ones all, repeated ids one."""
    known = spark.range(20_000).selectExpr("id AS doc_id", "if(id < 30, 'rare', 'often') AS lang")
    sample = language_id.sample_languages(known.union(known.where("doc_id < 30")), 400)
    rows = sample.collect()
    assert sorted(r["place"] for r in rows if r["known_lang"] == "rare") == list(range(1, 31))
    assert sorted(r["place"] for r in rows if r["known_lang"] == "often") == list(range(1, 401))
    assert len({r["doc_id"] for r in rows}) == 430


def test_languages(spark, odd_docs, no_docs, folder):
    words = {"aa": ["lorem", "ipsum", "dolor"], "bb": ["zwycz", "krzyk", "szept"]}
    rows = [(i, " ".join(words[lang][(i + k) % 3] for k in range(5)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*rows, (200, None, "aa"), (201, "12 34 !", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language_id.identify_languages(spark, folder(documents=docs)).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert got[200]["lang_pred"] == got[201]["lang_pred"] == "und"
    assert language_id.fit_language_model(no_docs).predict(["text"]) == [("und", 0.0, False)]


def test_a_batch_of_long_texts_takes_little_more_than_its_ids():
    """Invented text: 200 copies of 20,000 words, 4 million ids."""
    coder = byte_bpe.load_encoder(open(byte_bpe.rank_file(), "rb").read())
    text = " the river" * 10_000
    ids = coder.encode(text)
    tracemalloc.start()
    lists = byte_bpe.id_lists((text for _ in range(200)), coder)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert lists[199].as_py() == ids and lists.flatten().nbytes == 4 * 200 * len(ids)
    assert most < 1.5 * lists.flatten().nbytes


def test_bpe_equals_merging_by_rank(spark, odd_docs, no_docs, folder):
    lines = open(byte_bpe.rank_file(), "rb").read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
    reference = tiktoken.Encoding("reference", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = byte_bpe.load_encoder(lines)
    for text in [t or "" for t in TEXTS] + ["<|endoftext|> it's  \n\n  done", "aaaaaaaaab" * 50, "\u0000   x"]:
        assert coder.encode(text) == reference.encode_ordinary(text)
        assert coder.decode(coder.encode(text)) == text.encode()
    got = byte_bpe.token_digests(spark, folder(documents=odd_docs)).collect()
    assert all(r["decoded_sha256"] == hashlib.sha256((TEXTS[r["doc_id"]] or "").encode()).hexdigest() for r in got)
    assert byte_bpe.tokenize_documents(no_docs).count() == 0


def test_simhash_bits():
    for text in TEXTS[:9]:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert simhash.simhash(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4])
def test_links_within_the_radius(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    prints = []
    for _ in range(25):  # chains of fingerprints that drift by a few bits
        x = int(rng.integers(0, 2**63))
        for _ in range(6):
            prints.append(x)
            for bit in rng.choice(64, rng.integers(0, 6), replace=False):
                x ^= 1 << int(bit)
    prints = [p - 2**64 if p >= 2**63 else p for p in prints]
    group = {p: p for p in prints}

    def root(p):
        return p if group[p] == p else root(group[p])

    for a in group:
        for b in group:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits and root(a) != root(b):
                group[max(root(a), root(b))] = min(root(a), root(b))
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), max_bits)
    found = {r["node"]: r["root"] for r in simhash.connected_components(links).collect()}
    assert {p: found.get(p, p) for p in group} == {p: root(p) for p in group}


def test_one_of_each_near_duplicate_stays(odd_docs, no_docs):
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert 0 in ids and not ids & {1, 3, 4}
    assert simhash.keep_one_of_each(no_docs).count() == 0


def test_one_row_stays_without_ids_or_with_repeated_ones(spark):
    same, other, third = "one two three four", "five six seven eight", "nine ten eleven twelve"
    rows = [(None, same), (None, same), (None, other), (3, third), (3, third), (None, third), (5, third)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, same), (None, other), (3, third)], key=str)


@pytest.mark.parametrize("at_hand", [(), (0,), (20, 15)])
def test_backoff_scores_match_brute_force(spark, odd_docs, no_docs, at_hand):
    """However few words and pairs are looked up without a join."""
    got = {r["doc_id"]: r for r in backoff_lm.score_texts(odd_docs, *at_hand).collect()}
    texts = {i: (t or "").encode().lower().split() for i, t in enumerate(TEXTS)}
    words = Counter(w for t in texts.values() for w in t)
    pairs = Counter(p for t in texts.values() for p in zip(t, t[1:]))
    total = sum(words.values())
    for i, t in texts.items():
        logs = [math.log(words[w] / total) for w in t[:1]]
        logs += [math.log(pairs[p] / words[p[0]] if pairs[p] > 1 else 0.4 * words[p[1]] / total) for p in zip(t, t[1:])]
        assert got[i]["score"] == (pytest.approx(sum(logs) / len(t)) if t else None)
        assert got[i]["known_pairs"] == sum(pairs[p] > 1 for p in zip(t, t[1:]))
    assert backoff_lm.score_texts(no_docs).count() == 0
    frequent = backoff_lm.frequent_words(spark.createDataFrame([("a", 3), ("b", 2), ("c", 2), ("d", 1)], "word string, n long"), 2)
    assert [r["word"] for r in frequent.collect()] == ["a"]  # b and c are tied at the cut
