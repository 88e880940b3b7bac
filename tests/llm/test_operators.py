"""Operators for training text against brute force, on rows made up for the test."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash

import corpus_pipeline
from tidings.llm import (attention, benchmark, chat, licenses, likelihood, lines, passages, pieces,
                         quality, simhash, toxicity)
from tidings.llm.components import connected_components

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PROSE = " ".join(f"word{i * i % 97} of thing{i % 31}" for i in range(60))
SCHEMA = "doc_id bigint, text string, lang string, key string, row string"


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, repeated rows, ties and columns whose names clash."""
    texts = [None, "", "  \n\n ", PROSE, PROSE, PROSE + " more", "a\x00b é漢🎉 <s> ▁x", "loop " * 90,
             "one\ntwo\nthree\nfour", "zero\none\ntwo\nthree\nfour\nfive", "x" * 3000 + " " + PROSE]
    rows = [(i, t, "en", "k", "r") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], (None, PROSE, None, None, None)], SCHEMA)


def test_pieces_equal_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    want = [library.encode(r.text or "", add_bos=True, add_eos=True) for r in docs.collect()]
    got = pieces.encoded_documents(docs, MODEL).collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == want
    assert [r.decoded for r in got] == [library.decode(x) for x in want]


def test_fingerprints_and_groups(docs):
    def plain(text):
        w = (text or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 4]), 42) for i in range(max(1, len(w) - 3))]
        return sum(1 << b for b in range(64) if w and 2 * sum(x >> b & 1 for x in h) > len(h))

    rows = docs.where("doc_id IS NOT NULL").collect()
    prints = {r.doc_id: plain(r.text) for r in rows}
    near = {i: {j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4} for i in prints}
    for _ in prints:
        near = {i: set().union(*(near[j] for j in near[i])) for i in near}
    got = simhash.near_duplicate_groups(docs.where("doc_id IS NOT NULL")).collect()
    assert len(got) == len(rows)
    assert all((r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], min(near[r.doc_id]))
               for r in got)


def test_one_document_without_words_stays(spark):
    rows = [(i, t, "en", "s", 0) for i, t in enumerate([PROSE, "", None, " \n", PROSE, "quite another text"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int")
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 5]


def test_crowded_buckets_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 3)
    prints = [(1 << i) - 1 for i in range(0, 60, 3)]  # a chain of three-bit steps
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "print bigint"))
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_lines(spark, docs):
    got = {r.doc_id: (r.text, r.removed_lines) for r in lines.drop_repeated_lines(docs).collect()}
    assert got[8] == ("one\ntwo\nthree\nfour", 0) and got[9] == ("zero\nfive", 4)
    assert got[0] == (None, 0) and got[1] == ("", 0) and got[2] == ("  \n\n ", 0)
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [passages.CROWDED, 1])
def test_passages(docs, monkeypatch, crowded):
    runs = passages.repeated_runs
    monkeypatch.setattr(passages, "repeated_runs", lambda p, w: runs(p, w, crowded))
    split = [(r.doc_id, (r.text or "").split()) for r in docs.collect()]
    times = Counter(tuple(w[i:i + 35]) for _, w in split for i in range(len(w) - 34))
    want = []
    for i, w in split:
        gone = {k for j in range(len(w) - 34) if times[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = [tuple(r) for r in passages.without_repeated_passages(docs).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_benchmark_leaks(spark, docs):
    item = "On the long road Anna drove 30 km in the morning and then another 50 km before the night fell."
    texts = [item, "See: " + item.replace("30", "45").replace("50", "80").replace("Anna", "Bert"),
             item.replace("50", "30"), "Nothing of the kind is said here, and 30 km is not far.", None, ""]
    leaks = benchmark.benchmark_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
        spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id, r.reworded) for r in leaks.collect()} == {(0, 7, False), (1, 7, True)}


def leaks_of(spark, item, texts):
    leaks = benchmark.benchmark_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
        spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    return {r.doc_id: r.reworded for r in leaks.collect()}


def test_names_at_sentence_starts_and_of_several_words(spark):
    item = "Tom has 5 apples. Tom gives 2 of them to his sister. How many apples are left for lunch now?"
    reworded = item.replace("Tom", "Sam").replace("5", "7")
    assert leaks_of(spark, item, ["Exercise Two\n" + item, reworded, reworded.replace("Sam", "Mary Ann Lee"),
                                  "Tom has 5 apples. They are red."]) == {0: False, 1: True, 2: True}
    short = "Where does the old river meet the sea?"
    assert leaks_of(spark, short, ["A Heading\n" + short, short[:-10]]) == {0: False}


def test_items_without_usable_windows_are_found_word_for_word(spark):
    assert leaks_of(spark, "What is 7 - 3?", ["So: what is 7 - 3? Four.", "What is 7 * 3?", "7 - 3"]) == {0: False}
    title = "The Capital Of France Is Which Large Old City"
    assert leaks_of(spark, title, ["Quiz " + title + " Paris", title[:-5]]) == {0: False}


def test_preferences(spark):
    same = [("user", "Hi"), ("assistant", "Hello <|im_end|>"), ("user", "Why?")]
    rows = [(1, s, i, *t) for s, last in (("chosen", "Because."), ("rejected", "No."))
            for i, t in enumerate([*same, ("assistant", last)])]
    turns = spark.createDataFrame(rows + rows[:1] + [(2, "chosen", 0, None, None)],
                                  "pair_id int, side string, turn int, role string, text string")
    one, two = chat.preference_examples(turns).orderBy("pair_id").collect()
    assert one.prompt.count("<|im_start|>") == 3 == one.prompt.count("<|im_end|>")
    assert [tuple(s) for s in one.rejected] == [("<|im_start|>assistant\n", False), ("No.<|im_end|>\n", True)]
    assert two.prompt == "" and two.rejected == [] and [s.learn for s in two.chosen] == [False, False]


def test_licenses(spark):
    text = ("x y\nThis work is licensed under the new GNU General Public License, version 3.\nz. "
            "All rights reserved.")
    found = licenses.license_matches(spark.createDataFrame([(1, text), (2, None), (3, "")],
                                                           "doc_id int, text string")).collect()
    assert [(r.template, r.coverage, r.first, r.last) for r in found] == [
        ("GPL-3.0 short", 1.0, 2, 15), ("all rights reserved", 1.0, 16, 19)]


@pytest.mark.parametrize("text, names", [
    ("This work is licensed under the GNU General Public License, version 2. 3 files follow.", ["GPL-2.0 short"]),
    ("This work is licensed under the GNU General Public License, version 3.0.", ["GPL-3.0 short"]),
    ("This work is licensed under the GNU General Public License, version 9.", []),
    ("This work is licensed under the GNU Lesser General Public License, version 2.1.", ["LGPL-2.1 short"]),
    ("This work is licensed under the GNU Affero General Public License v3", ["AGPL-3.0 short"]),
    ("Licensed under CC0 1.0. Licensed under CC BY-SA 3.0.", ["CC0-1.0 short", "CC-BY-SA-3.0 short"]),
    ("Released under the BSD License.", ["BSD short"]),
    ("Licensed under the Apache License 2.0", ["Apache-2.0 short"]),
    ("Use is licensed under the MIT License", ["MIT short"]),
])
def test_naming_words_must_match(text, names):
    scanner = licenses.Scanner(licenses.TEMPLATES, 0.8)
    found = licenses.words(text, lower=True)
    assert [m[0] for m in scanner.scan(found, scanner.table.of([found]))] == names


@pytest.mark.parametrize("marker", ["//", "#", " *", "--", "%%", ";;"])
def test_notices_in_code_comments(marker):
    scanner = licenses.Scanner(licenses.TEMPLATES, 0.8)
    for name, template in licenses.TEMPLATES.items():
        plain = re.sub("[<>]", "", template).split()
        lines = [[marker.strip(), *plain[i:i + 7]] for i in range(0, len(plain), 7)]
        found = licenses.words(" ".join(["x = 1", *(" ".join(line) for line in lines), marker, "y"]), lower=True)
        got = scanner.scan(found, scanner.table.of([found]))
        assert got == [(name, 1.0, 4, 3 + sum(map(len, lines)))]


def test_notices_equal_alignment_everywhere():
    """Made-up texts with changed, missing and added words: what is found by
    fingerprints is what an alignment at every word finds."""
    rng, scanner = np.random.default_rng(3), licenses.Scanner(licenses.TEMPLATES, 0.8)
    everywhere = licenses.Scanner(licenses.TEMPLATES, 0.8)
    for name in ("Apache-2.0 notice", "MIT text", "GPL-3.0 notice", "MIT short", "MPL-2.0 notice"):
        t = scanner.names.index(name)
        for _ in range(12):
            text = re.sub("[<>]", "", licenses.TEMPLATES[name]).split()
            for at in rng.integers(0, len(text), rng.integers(0, 1 + len(text) // 6)):
                text[at] = str(rng.choice(["", "other", text[at] + " added"]))
            found = licenses.words("before it " + " ".join(text) + " behind", lower=True)
            codes = np.frombuffer(b"".join(licenses._codes(found)), np.uint64)
            aligned = [licenses.align(everywhere.templates[t], codes, at) for at in range(len(codes))]
            there = any((a >= 0).mean() >= 0.8 and everywhere.named(t, a) for a in aligned)
            assert (name in [m[0] for m in scanner.scan(found, scanner.table.of([found]))]) == there


def test_toxicity_knows_unseen_endings(spark):
    rng = np.random.default_rng(0)
    clean = [" ".join(f"{a}{b}" for a, b in rng.choice(["ba", "ru", "ti", "mon", "sel"], (60, 2)))
             for _ in range(160)]
    texts = [t + (f" zorgul{i % 7}a" * 2 if i % 2 else "") for i, t in enumerate(clean)]
    model = toxicity.train(texts, [i % 2 for i in range(160)])
    df = spark.createDataFrame([(clean[0] + " zorgulish" * 2,), (clean[2],), ("",), (None,)], "text string")
    scores = [r[0] for r in df.select(toxicity.toxicity("text", model)).collect()]
    assert scores[0] >= 0.7 > scores[1] and scores[2:] == [0, 0]
    assert toxicity.train(["a"], [1]).slope == 0


def test_quality_counts(docs):
    got = {r.doc_id: r for r in quality.quality_verdicts(docs, MODEL, RANKS).collect()}
    assert got[7].n_repeat_words == 90 and got[7].base_failed and not got[7].kept
    assert got[3].kept and got[3].n_words == 180 and got[0].n_words == 0 and not got[0].kept


def test_entropy_counts_every_token():
    varied, same = np.arange(128), np.zeros(127, int)
    assert quality.token_entropy(varied) == 1
    assert quality.token_entropy(np.concatenate((varied, same))) < 0.6
    assert quality.token_entropy(np.concatenate((varied, varied, same[:1]))) > 0.98


def test_large_source_of_junk_does_not_move_the_bands(spark):
    rng = np.random.default_rng(3)
    common = "the people of this small town have always known that water comes from hills".split()
    # Junk made up for the test: rare letters, which the vocabularies cut into bytes.
    junk = [chr(c) * 2 for c in range(0x13000, 0x13200)]
    rows = [(i, " ".join(rng.choice(junk if i < 40 else common + [f"street{k}" for k in range(90)], 80)),
             "en", "hot" if i < 40 else f"site{i % 4}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = {r.doc_id for r in quality.quality_verdicts(docs, MODEL, RANKS).where("kept").collect()}
    assert kept == set(range(40, 100))


def test_likelihoods(docs):
    docs = docs.union(docs.where("doc_id = 0").selectExpr("6L", "repeat('qz', 2000)", "lang", "key", "row"))
    split = [(r.doc_id, (r.text or "").lower().split() + [""]) for r in docs.collect()]
    times = Counter(w for i, x in split if i != 6 for w in x)
    total = sum(times.values())
    got = likelihood.text_likelihoods(docs, docs.where("doc_id != 6 OR doc_id IS NULL"), MODEL).collect()
    for r, (i, x) in zip(sorted(got, key=lambda r: str(r.doc_id)), sorted(split, key=lambda x: str(x[0]))):
        want = sum(math.log10((times[w] + 1) / (total + len(times) + 1)) for w in x)
        assert (r.n_tokens, r.train_tokens) == (len(x), total) and abs(r.base_score - want) < 1e-6
        assert r.score < 0
    assert min(r.score for r in got if r.doc_id == 6) < -1000  # one long word that no text has


def test_spelled_texts_keep_their_words_in_order(monkeypatch):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = ["", " \n ", "One two\x1cthree\tone ", "\x0b É ONE", PROSE]
    monkeypatch.setattr(likelihood, "KEPT", 3)  # so that the table starts again
    table = likelihood.Spellings(MODEL)
    for group in (texts, texts[::-1]):
        spelled = likelihood.Spelled(group, table)
        want = [[*(w.decode() for w in t.encode().lower().split()), ""] for t in group]
        flat = [w for x in want for w in x]
        ids = [library.encode(w) if w else [library.eos_id()] for w in flat]
        assert spelled.ends.tolist() == np.cumsum([len(x) for x in want]).tolist()
        assert spelled.hashes[spelled.words].tolist() == [xxhash.xxh64_intdigest(w, 3) - 2**63 for w in flat]
        assert spelled.sizes.tolist() == [len(x) for x in ids]
        assert spelled.ids.tolist() == [i for x in ids for i in x]


def test_every_training_text_is_learned_from_once(spark, monkeypatch, scratch_dir):
    texts = [f"text number {i} of many" for i in range(40)] + ["one copy of many"] * 20
    real = likelihood.attention.windows

    def noted(ids, begin):
        with open(os.path.join(scratch_dir, f"{os.getpid()}"), "a") as out:
            out.write("x" * len(ids))
        return real(ids, begin)

    class Here:
        """What tasks use of the module; it notes the texts."""
        windows, initial_weights = staticmethod(noted), staticmethod(attention.initial_weights)
        Adam, gradient = attention.Adam, staticmethod(attention.gradient)

    monkeypatch.setattr(likelihood, "attention", Here)
    training = spark.createDataFrame([(t,) for t in texts], "text string")
    likelihood.train_attention(training, likelihood.Vocabulary({}, MODEL), MODEL)
    assert sum(os.path.getsize(os.path.join(scratch_dir, f)) for f in os.listdir(scratch_dir)) == 60
def test_all_words_add_up_to_one():
    """A made-up language of two ids that begin words, one that goes on with
    them, and the end, each of which may follow any other."""
    chance = {"x": 0.3, "y": 0.2, "z": 0.4, "end": 0.1}
    begins = np.log(0.6)
    total = 0.0
    for word in [["end"], *([first, *"z" * n] for first in "xy" for n in range(60))]:
        ids = word if word == ["end"] else [*word, "end"]
        sizes = np.array([len(word), 1][:1 + (word != ["end"])])
        logs = likelihood.spelled_log_probabilities(
            np.log([chance[i] for i in ids]), np.full(len(ids), begins), sizes, np.array([len(sizes)]))
        total += np.exp(logs[0])
    assert np.isclose(total, 1)


@pytest.mark.parametrize("limit, left", [(0, 0), (1, 1), (3, 1), (4, 4), (100, 5)])
def test_frequent_words_stay_within_their_bound(spark, limit, left):
    counts = spark.createDataFrame([(1, 1000), (2, 9), (3, 9), (4, 9), (5, 1)], "word bigint, n bigint")
    assert likelihood.frequent_words(counts, limit).count() == left


def test_attention_gradient():
    rng = np.random.default_rng(1)
    weights = attention.initial_weights(np.zeros(attention.CLASSES)).astype(float)
    inputs, targets = attention.windows([rng.integers(0, 50, 40)], 1)
    loss = lambda w: -attention.class_log_probabilities(w, inputs, targets % 9, np.ones(attention.CLASSES))[0][targets >= 0].mean()
    slope = attention.gradient(weights, inputs, targets % 9, targets >= 0)
    for i in np.argsort(-abs(slope))[:20]:
        step = np.zeros(len(weights))
        step[i] = 1e-4
        assert abs((loss(weights + step) - loss(weights - step)) / 2e-4 - slope[i]) < 1e-3
