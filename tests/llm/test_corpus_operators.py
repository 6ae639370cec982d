"""Corpus operators on small made-up texts: odd rows, ties, empty tables, and comparison with direct methods."""

from __future__ import annotations

import json
import os
import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from rillflow.llm import bpe, exact_dedup, line_dedup, mixing, near_dedup, ngram_model, quality, secret_scan, toxicity
from rillflow.llm.batches import hashes, words

SCHEMA = "doc_id long, text string, lang string, source string, score string, block string"
SENTENCE = "one two three four five six seven eight nine ten eleven twelve"


def docs(spark, rows):
    return spark.createDataFrame([(*r, "en", "s", "own", "own")[:6] if len(r) == 2 else r for r in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\n \n"), (4, SENTENCE), (5, SENTENCE), (5, SENTENCE), (6, "x " * 30_000), (7, "é́ ß 汉字 <|endoftext|> Don't"),
       (None, SENTENCE), (None, "a text without an id")]


@pytest.mark.parametrize("apply", [
    quality.judge, exact_dedup.assign_groups, exact_dedup.drop_copies, mixing.mix, mixing.in_mixed_order, line_dedup.drop_repeated_lines,
    near_dedup.near_duplicate_classes, near_dedup.drop_near_duplicates, ngram_model.score_held_out])
def test_odd_rows_and_empty_tables(spark, apply):
    reduces = apply in (exact_dedup.drop_copies, near_dedup.drop_near_duplicates)
    found = apply(docs(spark, ODD)).collect()
    assert len(found) < len(ODD) if reduces else len(found) == len(ODD)
    assert apply(docs(spark, [])).collect() == []


def test_encoding_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    other = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = [t for _, t in ODD] + ["".join(rng.choice("aAbcdeéinorstTh '’\n1.!ΣΟ") for _ in range(rng.randint(1, 80))) for _ in range(300)]
    encoded = bpe.encode(docs(spark, list(enumerate(texts))).select("doc_id", "text"), path)
    for row in bpe.decode(encoded, path).collect():
        ids = other.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == other.decode(ids, skip_special_tokens=False)


def test_words_are_encoded_token_by_token_as_by_merging(monkeypatch):
    # Made-up vocabularies of random merges, where the longest first token is often wrong.
    rng = random.Random(4)
    for _ in range(20):
        names, merges = [*"abc", *(x + "</w>" for x in "abc")], []
        while len(merges) < 25:
            left, right = rng.choice([x for x in names if not x.endswith("</w>")]), rng.choice(names)
            if left + right not in names:
                names.append(left + right)
                merges.append([left, right])
        own = bpe.Vocabulary(json.dumps({"added_tokens": [], "model": {
            "end_of_word_suffix": "</w>", "vocab": {x: i for i, x in enumerate(names)}, "merges": merges}}))
        for _ in range(100):
            word = "".join(rng.choices("abc", k=rng.randint(1, 12)))
            parts = [*word[:-1], word[-1] + "</w>"]
            while pairs := [(merges.index([a, b]), i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if [a, b] in merges]:
                i = min(pairs)[1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            assert [names[i] for i in own.encode_word(word)] == parts

    looked, starting = [], own.prefixes.starting
    monkeypatch.setattr(own.prefixes, "starting", lambda letters, start: looked.append(start) or starting(letters, start))
    whole = next(x for x in names[6:] if x.endswith("</w>") and own.encode_word(x[:-4]) == [names.index(x)])
    looked.clear()
    own.encode_word(whole[:-4])
    assert len(looked) <= 2  # not once for each letter


def test_single_letters_are_encoded_like_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    other, own = tokenizers.Tokenizer.from_file(path), bpe.load_vocabulary(path)
    letters = [chr(i) for i in range(1, 0x30000) if not 0xD800 <= i < 0xE000]
    ids = [e.ids for e in other.encode_batch(letters, add_special_tokens=False)]
    assert [c for c, i in zip(letters, ids) if np.frombuffer(own.encode(c), "<u4").tolist() != i] == []


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, near_dedup.drop_near_duplicates])
def test_repeated_rows_leave_one(spark, drop):
    rows = [(5, SENTENCE), (5, SENTENCE), (6, "another text"), (6, "another text"), (7, None), (None, "nameless"), (None, "nameless"), (8, "alone")]
    assert sorted((r.doc_id or 0) for r in drop(docs(spark, rows)).collect()) == [0, 5, 6, 7, 8]


def test_quality_counts():
    text = "a b c d e\na b c d e\n x\n\n x"
    assert quality.counts_of(text) == (12, 12, 0, 2, 10)
    assert quality.counts_of("#a $b|") == (2, 5, 3, 0, 0)


def test_repeated_words_equal_a_direct_count():
    rng = random.Random(6)
    for _ in range(500):
        own = [rng.randrange(4) for _ in range(rng.randrange(40))]
        windows = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        assert quality.repeated_words(np.array(own, np.uint64)) == len(covered)


def test_hash_tables_spill_and_keep_every_group():
    rows = [(f"text {i % 700}", i, 1) for i in range(5000)]
    groups = {t: (k, n) for t, k, n in exact_dedup.grouped(rows, room=5_000)}
    expected = defaultdict(lambda: (0, 0))
    for text, i, _ in rows:
        expected[text] = max(expected[text][0], i), expected[text][1] + 1
    assert groups == dict(expected)


def test_mixed_order_stays_within_one_block(spark):
    rows = [(i, "x" * 10, "en", s, "", "") for s, count, base in (("a", 500, 0), ("b", 300, 1000), ("c", 200, 2000), (None, 40, 3000)) for i in range(base, base + count)]
    shares = spark.createDataFrame([("a", 5), ("b", 3), ("c", 2)], "source string, share int")
    placed = mixing.mix(docs(spark, rows), shares, block_chars=10, part_chars=700).orderBy("slot", "place").collect()
    assert len(placed) == len(rows) and len({(r.slot) for r in placed}) == len(rows)
    seen = defaultdict(int)
    for n, row in enumerate(placed[:400], 1):
        seen[row.source] += 1
        for source, share in (("a", 5), ("b", 3), ("c", 2), (None, 1)):
            assert abs(seen[source] - n * share / 11) < 1


def test_repeated_lines(spark):
    notice = "first line\nsecond line\nthird line\nfourth line"
    rows = [(1, "own\n" + notice + "\nend"), (2, notice), (3, "a\n" + notice + "\nb\n" + notice), (4, "first line\nsecond line"), (5, "\n\n\n\n")]
    found = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.drop_repeated_lines(docs(spark, rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("", 4), 3: ("a\nb", 8), 4: (rows[3][1], 0), 5: (rows[4][1], 0)}


def test_near_duplicates_equal_direct_comparison(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = []
    for group in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(60, 200))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    sets = [set(near_dedup.shingles(t)[0].tolist()) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs(spark, rows)).collect()} == dict(enumerate(label))


def test_word_probabilities_add_up_to_one(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(30)]
    rows = [(i, " ".join(rng.choice(vocabulary[:rng.randint(2, 30)]) for _ in range(20))) for i in range(60)]
    scorer = ngram_model.Scorer(ngram_model.train(docs(spark, rows)))
    for before in ("w0", "w7"):
        total = sum(10 ** scorer.token_scores(np.concatenate([hashes(words(f"{before} {w}")), ngram_model.END]))[2][1] for w in [*vocabulary, "unseen"])
        end = scorer.token_scores(np.concatenate([hashes(words(before)), ngram_model.END]))[2][1]
        assert total + 10 ** end == pytest.approx(1, abs=1e-6)


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults: every toxic text holds one of two invented words somewhere.
    rng = random.Random(3)
    plain = [f"word{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(1200):
        text = [rng.choice(plain) for _ in range(rng.randint(5, 60))]
        if i % 3 == 0:
            text[rng.randrange(len(text))] = rng.choice(["grumbak", "zottel"])
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 3 == 0)))
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    classifier = toxicity.fit(docs(spark, rows), known)
    scored = toxicity.score(docs(spark, rows), classifier).where(toxicity.held_out()).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in scored]) > 0.95
    assert toxicity.drop_toxic(docs(spark, ODD), known.limit(0)).count() == len(ODD)


def test_secrets_and_look_alikes(spark):
    # All keys below are made up for the test.
    rng = random.Random(6)
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n)) + "7"
    made = [(f'set token = "{key(39)}" now', 1) if i % 2 else (f"see commit {key(39)} today", 0) for i in range(200)]
    findings = [(t, *next((s, len(c)) for s, c in secret_scan.candidates(t)), y) for t, y in made]
    scanner = secret_scan.fit(spark.createDataFrame(findings, "text string, start int, length int, secret int"))
    rows = [(1, f'x token = "{key(39)}" y'), (2, f"fixed in commit {key(39)}"), (3, None), (4, "nothing")]
    assert {r.doc_id: r.is_secret for r in secret_scan.scan(docs(spark, rows), scanner).collect()} == {1: True, 2: False}


def test_arrays_in_several_shards(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "SHARD_BYTES", 200)
    rows = [(i, f"{SENTENCE} w{i % 9} w{i % 7}") for i in range(40)]
    many = {r.doc_id: r.score for r in ngram_model.score_held_out(docs(spark, rows)).collect()}
    monkeypatch.setattr(ngram_model, "SHARD_BYTES", 1 << 24)
    one = {r.doc_id: r.score for r in ngram_model.score_held_out(docs(spark, rows)).collect()}
    assert many == pytest.approx(one)


def test_drifting_copies_keep_their_links(spark):
    # Made-up families: every text changes a few words of the one before, so the first and the last are far apart.
    rnd, texts = random.Random(3), []
    for _ in range(6):
        words = [f"w{rnd.randrange(5000)}" for _ in range(200)]
        for _ in range(12):
            texts.append(" ".join(words))
            for _ in range(3):
                words[rnd.randrange(200)] = f"w{rnd.randrange(5000)}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert classes == {i: i - i % 12 for i in range(len(texts))}


def test_large_buckets_keep_their_links(spark):
    # Made-up pages of one template: most are a little too different to be linked, but each of the last ones resembles one other page.
    rnd = random.Random(5)
    template = [f"t{i}" for i in range(400)]
    texts = [" ".join(template + [f"own{i}_{j}" for j in range(56)]) for i in range(120)]
    texts += [" ".join(template + [f"own{i}_{j}" for j in range(40)] + [f"new{i}_{j}" for j in range(16)]) for i in rnd.sample(range(60, 120), 30)]
    sets = [set(near_dedup.shingles(t)[0].tolist()) for t in texts]
    expected = {i: next((j for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])), i) for i in range(len(texts))}
    assert sum(i != j for i, j in expected.items()) == 30
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == expected


def test_copies_of_one_original_are_not_compared_in_pairs(spark, monkeypatch):
    # Made-up copies: each changes four other words of the original, so only the original, which comes last, resembles them all.
    rnd, compared, similar = random.Random(7), [], near_dedup._similar
    original = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(150):
        copy = list(original)
        for j in rnd.sample(range(0, 200, 5), 4):
            copy[j] = f"own{i}_{j}"
        texts.append(" ".join(copy))
    texts.append(" ".join(original))

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_similar", counted)
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0} and len(found) == len(texts)
    assert compared[-1] < len(texts)


def test_junk_does_not_set_its_own_limits(spark):
    # A made-up source in which every tenth text is junk: full of symbols, of endless words, or of repeated lines.
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9)))
    junk = [lambda: " ".join(word() + "#" * rng.randint(2, 20) for _ in range(60)), lambda: " ".join(word() * 9 for _ in range(60)),
            lambda: "\n".join(f"{word()} {word()}\nmore" for _ in range(30))]
    rows = [(i, junk[i // 10 % 3]() if i % 10 == 0 else " ".join(word() for _ in range(60))) for i in range(900)]
    kept = {r.doc_id for r in quality.judge(docs(spark, rows)).where("kept").collect()}
    assert kept == {i for i in range(900) if i % 10}


def test_texts_are_measured_once_and_odd_rows_stay(spark, capsys):
    rows = [(1, None, None, "s"), (2, "", "en", None), (3, SENTENCE, None, None), (3, SENTENCE, None, None), (None, SENTENCE, "en", "s")]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    found = sorted((r.doc_id or 0, r.n_words, r.base_failed, r.kept) for r in judged.collect())
    assert found == [(0, 12, False, True), (1, 0, True, False), (2, 0, True, False), (3, 12, False, True), (3, 12, False, True)]
    judged.explain()
    assert "MapInArrow" not in capsys.readouterr().out  # the ranges and the verdicts read the stored counts


def test_null_ids_lose_no_text(spark):
    other = "some other text of more than five words"
    rows = [(None, SENTENCE), (3, SENTENCE), (None, other), (None, other), (7, "a last text that nothing else resembles")]
    for reduce in (exact_dedup.drop_copies, near_dedup.drop_near_duplicates):
        found = sorted((r.doc_id or 0, r.text) for r in reduce(docs(spark, rows)).collect())
        assert found == [(0, other), (3, SENTENCE), (7, rows[4][1])]
    kept = sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in exact_dedup.assign_groups(docs(spark, rows)).collect())
    assert kept == [(0, 0, True), (0, 0, True), (0, 3, False), (3, 3, True), (7, 7, True)]


def test_training_order_survives_files_of_unequal_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "tokenizer_file", lambda: "")
    monkeypatch.setattr(bpe, "encode", lambda texts, _: texts.withColumnRenamed("text", "ids"))
    rows = [(i, "x" * (1 + i * i % 4000), "en", f"s{i % 3}", "", "") for i in range(600)]
    mixed = corpus_pipeline.mix_sources(spark, docs(spark, rows), "")
    expected = [r.doc_id for r in mixed.collect()]
    cuts = [0, 20, 500, 530, 600]
    for n, (start, stop) in enumerate(zip(cuts, cuts[1:])):
        spark.createDataFrame(mixed.collect()[start:stop], mixed.schema).coalesce(1).write.parquet(str(tmp_path / f"mixed/file={n}"))
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path / "mixed")), "")
    assert [r.doc_id for r in encoded.collect()] == expected
    assert {"slot", "place"} <= set(encoded.columns)


def test_assigned_values_are_candidates(spark):
    # All credentials below are made up for the test.
    values = {'password=hunter2x': "hunter2x", 'API_KEY: "QwErTyUiOpAsDfGhJk"': "QwErTyUiOpAsDfGhJk", "db_password = 'a!b@c$d.e f'": "a!b@c$d.e f",
              "pwd: ü$9.x": "ü$9.x", 'token="0123456789abcdef0123"': "0123456789abcdef0123", "token=0123456789abcdef0123": "0123456789abcdef0123",
              '{"secret": "x"}': "x", "commit 0123456789abcdef0123": "0123456789abcdef0123"}
    for text, value in values.items():
        assert list(secret_scan.candidates(f"see {text} ")) == [(4 + text.index(value), value)]
    rng = random.Random(9)
    made = [(f"password={''.join(rng.choice('abcXYZ!@$.79') for _ in range(9))} now", 1) if i % 2 else (f"password: {rng.choice(['required', 'optional'])} now", 0)
            for i in range(200)]
    findings = [(t, *next((s, len(c)) for s, c in secret_scan.candidates(t)), y) for t, y in made]
    scanner = secret_scan.fit(spark.createDataFrame(findings, "text string, start int, length int, secret int"))
    rows = [(1, "password=c!Z@7$.aX now"), (2, "password: optional now")]
    assert {r.doc_id: r.is_secret for r in secret_scan.scan(docs(spark, rows), scanner).collect()} == {1: True, 2: False}
