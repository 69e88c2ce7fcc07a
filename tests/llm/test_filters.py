"""Exact copies, address verdicts, benchmark passages, languages and token counts on small and odd rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from settlekit.llm import queries, sql
from settlekit.llm.exact_copies import drop_exact_copies, exact_copy_groups
from settlekit.llm.language import UNKNOWN, drop_unknown_languages, identify_languages, train_language_model
from settlekit.llm.leakage import drop_leaked_documents, find_benchmark_passages
from settlekit.llm.near_copies import drop_near_copies
from settlekit.llm.token_counts import TokenCounter, count_tokens, read_vocabulary
from settlekit.llm.url_filter import Rule, judge_urls, is_listed, listed_keys
from tests.sql_check import assert_same


def test_exact_copies(docs, no_docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()].append((doc_id, len(text or "")))
    expected = Counter()
    for digest, members in groups.items():
        named = [m for m in members if m[0] is not None] or members
        longest = max(n for _, n in members)
        best = [m for m in members if m[1] == longest]
        keep = min((m[0] for m in best if m[0] is not None), default=None)
        expected.update((m[0], keep, len(members), m[0] == keep, digest) for m in members)
        assert named
    assert Counter(map(tuple, exact_copy_groups(docs).collect())) == expected
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(r.text for r in kept.where("doc_id is not null").collect()).most_common(1)[0][1] == 1
    assert exact_copy_groups(no_docs).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_equal_sql(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    assert_same(queries.exact_copies_of_documents(spark, folder), sql.EXACT_COPIES_SQL, folder)
    assert_same(queries.url_verdicts_of_pages(spark, folder), sql.URL_VERDICTS_SQL, folder)


def test_filter_cascade_is_exact_for_every_known_key(spark):
    keys = spark.range(20000).selectExpr("concat('host', id, '.test') AS key", "id % 37 = 5 AS listed")
    levels = listed_keys(keys)
    assert len(levels) > 1
    assert keys.where(is_listed(levels, keys["key"]) != keys["listed"]).count() == 0
    assert sum(level.bits for level in levels) < 20 * 541


def test_address_rules(spark):
    urls = [None, "", "no scheme", "HTTP://A.Bad.Test", "x://bad.test/ok/1?q=://", "x://notbad.test/", "x://good.test:80/", "x://bad.test\n/a", "x://é.BAD.test#f"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] + [(None, "x://bad.test/ok", "h")], "page_id long, url string, host string")
    listed = spark.createDataFrame([("BAD.test",), (None,), ("bad.test",)], "host string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, [Rule("test", "/o", "block"), Rule("bad.test", "/ok", "allow")], listed).collect()}
    assert got == {
        None: ("bad.test", "/ok", "bad.test/ok", "allow"),
        0: ("", "", None, "allow"),
        1: ("", "", None, "allow"),
        2: ("", "", None, "allow"),
        3: ("a.bad.test", "", None, "block"),
        4: ("bad.test", "/ok/1", "bad.test/ok", "allow"),
        5: ("notbad.test", "/", None, "allow"),
        6: ("good.test:80", "/", None, "allow"),
        7: ("bad.test\n", "/a", None, "allow"),
        8: ("é.bad.test", "", None, "block"),
    }
    assert judge_urls(pages.limit(0), [], listed.limit(0)).count() == 0


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize(("window", "part_bytes"), [(3, None), (10, None), (3, 200)])
def test_benchmark_passages(spark, docs, no_docs, rows, monkeypatch, window, part_bytes):
    if part_bytes:
        monkeypatch.setattr("settlekit.llm.leakage.PART_BYTES", part_bytes)
    items = [(i, r[1][5:200]) for i, r in enumerate(rows[:40]) if r[1] and len(r[1]) > 60]
    items += [(100, "Same, TEXT!"), (101, ""), (102, None), (103, "42"), (103, "42"), (None, "naïve 中文 x1"), (104, "no such words anywhere")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        w = words_of(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[i : i + n])].add("" if item is None else str(item))
    expected = Counter()
    for doc_id, text, *_ in rows:
        w, hit, found = words_of(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        expected[doc_id, len(w), len(hit), tuple(sorted(found))] += 1
    got = find_benchmark_passages(docs, benchmark, window).collect()
    assert Counter((r.doc_id, r.n_words, sum(b - a for a, b in r.spans), tuple(r["items"])) for r in got) == expected
    clean = Counter(k[0] for k in expected.elements() if not k[2])
    assert Counter(r.doc_id for r in drop_leaked_documents(docs, benchmark, window).collect()) == clean
    assert find_benchmark_passages(no_docs, benchmark).count() == 0
    assert {len(r.spans) for r in find_benchmark_passages(docs, benchmark.limit(0)).collect()} == {0}


def test_rows_with_repeated_or_no_ids_are_dropped_by_their_own_text(spark):
    # Made-up texts; two documents share the id 1.
    a, b, leak = "one two three four five six seven", "red green blue black white brown grey", "a secret line of the test set"
    docs = spark.createDataFrame([(1, a), (2, a), (0, b), (1, b), (None, b), (None, leak), (3, leak), (3, "clean")], "doc_id long, text string")
    once = {(1, a), (0, b), (3, leak), (3, "clean")}
    for kept in (drop_exact_copies(docs), drop_near_copies(docs)):
        assert Counter(map(tuple, kept.collect())) == Counter(once)
    benchmark = spark.createDataFrame([(1, leak)], "item_id long, text string")
    assert Counter(map(tuple, drop_leaked_documents(docs, benchmark).collect())) == Counter([(1, a), (2, a), (0, b), (1, b), (None, b), (3, "clean")])


def test_languages_on_held_out_documents(spark, medium):
    got = queries.languages_of_documents(spark, medium)
    truth = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    held = got.where("held_out").join(truth, "doc_id").where("lang is not null").selectExpr("avg(cast(lang = lang_pred as int)) AS right", "count(*) AS n").first()
    assert held.n > 200 and held.right > 0.97
    assert got.where("score < 0 or score > 1 or score is null").count() == 0


def test_languages_of_odd_rows(spark, docs, no_docs, rows):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    model = train_language_model(labelled)
    assert model.languages == ["de", "en"]
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert len(got) == len({r[0] for r in rows})
    blank = [r[0] for r in rows if r[0] and not any(c.isalpha() for c in r[1] or "")]
    assert all(got[i].lang_pred == UNKNOWN and got[i].score == 0 for i in blank)
    assert not {r.doc_id for r in drop_unknown_languages(docs, model).collect()} & set(blank)
    assert identify_languages(no_docs, model).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, train_language_model(labelled.limit(0))).collect()} == {UNKNOWN}


def test_rare_languages_are_learned_beside_frequent_ones(spark, monkeypatch):
    monkeypatch.setattr("settlekit.llm.language.TRAINING_DOCS", 20)
    # Made-up texts: one language has 4000 documents, the other five.
    rows = [(i, f"the cat and the dog number {'abcdefghij'[i % 10]}", "en") for i in range(4000)] + [(9000 + i, "kissa ja koira istuvat yhdessä", "fi") for i in range(5)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["en", "fi"]
    assert np.ptp(model.weights, axis=0).min() > 1
    assert np.allclose(np.exp(model.prior), [4000 / 4005, 5 / 4005])
    texts = spark.createDataFrame([(1, "koira ja kissa"), (2, "the dog and the cat")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(texts, model).collect()} == {1: "fi", 2: "en"}


def test_documents_in_languages_without_labels_are_dropped(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text", "lang")
    # Sentences written for this test, in languages that no label names, and short texts in known ones.
    foreign = ["Все люди рождаются свободными и равными в своём достоинстве. " * 8, "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. " * 8, "Привет"]
    rows = [(-1 - i, text, None) for i, text in enumerate(foreign)] + [(-11, "The.", None), (-12, "Der die und.", None), (None, foreign[0], None)]
    kept = drop_unknown_languages(docs.union(spark.createDataFrame(rows, docs.schema)), train_language_model(docs)).select("doc_id").collect()
    assert {r.doc_id for r in kept if r.doc_id is None or r.doc_id < 0} == {-11, -12}
    assert len(kept) - 2 >= 0.995 * docs.count()


def test_token_counts_equal_the_unigram_tokenizer(docs, no_docs, rows, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    vocabulary = read_vocabulary(path)
    ties = [("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -3.0), ("ba", -2.0), ("aba", -3.0), ("▁▁", -1.0)]
    for pieces, texts in ((vocabulary, [r[1] for r in rows if r[1] and "<" not in r[1]]), (ties, ["abab", "aab ba", "a  b", "é中 aéb", "bbabaab"])):
        listed = [("<unk>", min(s for _, s in pieces)), *((f"<0x{i:02X}>", min(s for _, s in pieces)) for i in range(256)), *pieces]
        tokenizer = Tokenizer(models.Unigram(listed, unk_id=0, byte_fallback=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="never")
        counter = TokenCounter(pieces)
        for text in texts:
            assert counter.count(text) == len(tokenizer.encode(" " + text).ids), text[:80]
    got = count_tokens(docs, path).collect()
    assert Counter((r.doc_id, r.n_chars) for r in got) == Counter((r[0], len(r[1] or "")) for r in rows)
    assert all((r.n_tokens > 0) == (r.n_chars > 0) for r in got)
    assert count_tokens(no_docs, path).count() == 0
