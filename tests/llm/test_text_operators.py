"""Operators on single texts and on mixes, against plain Python. All texts and turns are made up for the tests."""

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.llm import chat, decontamination, language, lattice_scores, licenses, mixing, quality, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (4, "word"), (None, "no id"), (5, "ünï­cödé 漢字 😀 x " * 300)]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_conversations_read_back(spark):
    texts = [r"\### a </turn>", "<|end|><|turn|>", "\\", "\\\\<", "|", "<\\|", "plain\nline", None, "", "😀$1"]
    rows = [(i, t, "user" if t % 2 == 0 else "assistant", text)
            for i, pair in enumerate(itertools.permutations(texts, 2)) for t, text in enumerate(pair)]
    rows += [(900, 0, "assistant", "a"), (901, 0, "user", "x"), (901, 1, "user", "y"), (902, 0, "system", "s"),
             (903, 0, None, "n"), (904, 1, "user", "u"), (904, 1, "user", "u")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("segments", F.lit(1))
    out = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    for conv, group in itertools.groupby(rows, key=lambda r: r[0]):
        group = [(r or "", t or "") for _, _, r, t in group]
        learned = "".join(t for r, t in group if r == "assistant")
        assert out[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in group).encode()).hexdigest()
        assert (out[conv].n_turns, out[conv].loss_chars) == (len(group), len(learned))
        assert out[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert {c: out[c].first_bad_turn for c in (0, 900, 901, 902, 903, 904)} == {0: None, 900: 0, 901: 1, 902: 1, 903: 0, 904: 1}
    assert chat.format_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_library(documents, name):
    rng = random.Random(1)
    long = "".join(rng.choice(["the ", "Überraschung", "12", "\n", "'s ", "<|endoftext|>", "zz", "漢"]) for _ in range(60_000))
    rows = [*ODD, (7, long), (8, "x" * 130_000), (9, "it's <|endoftext|>A  b")]
    tokenizer = token_counts.load_tokenizer(vocabulary(name))
    out = token_counts.token_counts(documents(rows), vocabulary(name)).collect()
    assert [(r.doc_id, r.n_bytes, r.n_tokens) for r in out] == [
        (i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]


def test_chunks_splice_at_any_size():
    tokenizer = token_counts.load_tokenizer(vocabulary("byte_bpe_50k.json"))
    rng = random.Random(2)
    for _ in range(30):
        text = "".join(rng.choice(["hello ", "aaaa", "12345", "\n\n", "é"]) for _ in range(rng.randint(1, 400)))
        whole = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert token_counts.count_in_chunks(tokenizer, text, chunk=150, overlap=10) == whole


def test_languages_of_held_out_texts(spark, documents, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = language.predict_languages(docs, held).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)
    odd = documents([(i, t, "en") for i, t in ODD] + [(6, "123 !?", None)])
    out = language.predict_languages(odd, F.lit(False)).collect()
    assert [r.lang_pred for r in out] == ["und", "und", "und", "en", "en", "en", "en", "und"]
    assert {r.lang_pred for r in language.predict_languages(odd, F.lit(True)).collect()} == {"und"}


def test_license_notices(documents):
    notice = licenses.NOTICES["Apache-2.0"][1]
    rows = [(1, "x y\nReleased under the MIT License. z"), (2, "a license under the sun"), (3, "foo " * 50 + notice.replace("may", "can")),
            (4, "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0."), *((i, t) for i, t in ODD)]
    out = licenses.license_notices(documents(rows)).collect()
    assert {(r.doc_id, r.license) for r in out} == {(1, "MIT"), (3, "Apache-2.0"), (4, "CC-BY-NC-4.0"), (4, "Apache-2.0")}
    assert next((r.first_word, r.n_words, r.coverage) for r in out if r.license == "MIT") == (2, 5, 1.0)


def test_each_notice_gives_its_own_license(documents):
    gnu = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the "
           "Free Software Foundation; either version {2} of the License, or (at your option) any later version. This {0} is "
           "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY")
    expected = [
        ("GPL-2.0", gnu.format("program", "General Public License", "2")), ("LGPL-2.1", gnu.format("library", "Lesser General Public License", "2.1")),
        ("GPL-3.0", gnu.format("program", "General Public License", "3")), ("AGPL-3.0", gnu.format("program", "Affero General Public License", "3")),
        *((name, "Copyright (c) 2020 A. Author. " + text + " and more.") for name, texts in licenses.NOTICES.items() for text in texts)]
    out = {}
    for r in licenses.license_notices(documents([(i, text) for i, (_, text) in enumerate(expected)])).collect():
        out.setdefault(r.doc_id, []).append(r.license)
    assert out == {i: [name] for i, (name, _) in enumerate(expected)}


def test_alignment_is_a_common_subsequence():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.choice("abcdefgh") for _ in range(rng.randint(0, 12))] for _ in range(2))
        pairs = licenses.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
        assert licenses.align(a, a) == [(i, i) for i in range(len(a))]


def test_benchmark_questions_with_other_values(spark, documents):
    question = "On Monday the farmer Alice sold 12 apples for 30 dollars and then Alice bought 12 pears at the market in town."
    other = question.replace("Alice", "Bob").replace("12", "99").replace("30", "7")
    rows = [(1, "Intro words. " + question + " More."), (2, other), (3, question.replace("12", "5", 1)),
            (4, "On Monday the farmer sold his car and went home to sleep all day long."), *((i + 10 if i else i, t) for i, t in ODD)]
    items = spark.createDataFrame([(7, question), (7, question), (8, "too short"), (9, None)], "item_id long, text string")
    out = {(r.doc_id, r.item_id): r.changed_slots for r in decontamination.benchmark_leaks(documents(rows), items).collect()}
    assert {k: v > 0 for k, v in out.items()} == {(1, 7): False, (2, 7): True}
    kept = decontamination.drop_leaks(documents(rows), items)
    assert kept.count() == len(rows) - 2 and kept.columns == documents([]).columns


def test_edited_questions_are_found(spark, documents, data_dir):
    questions = {r.item_id: r.text for r in spark.read.parquet(os.path.join(data_dir, "sf0.1", "benchmark.parquet")).collect() if r.text}
    short = {-1: "What is the capital of France?", -2: "Name three primes."}
    rng, rows = random.Random(3), []
    for item, text in questions.items():
        for changed in (1, 2):
            words = text.split()
            for place in rng.sample(range(len(words)), changed):
                words[place] = "zebra"
            rows.append((4 * item + changed, "Some words before. " + " ".join(words) + " and after."))
        rows.append((4 * item + 3, "Some words before. " + text.upper()))
    rows += [(-1, "They asked: what is the capital of france? Nobody knew."), (-2, "Now name three primes!"), (-3, "What is the capital of Spain?")]
    benchmark = spark.createDataFrame([*questions.items(), *short.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(documents(rows), benchmark).collect()}
    for kind, least in ((1, 0.98), (2, 0.95), (3, 1.0)):
        assert sum((4 * i + kind, i) in found for i in questions) >= least * len(questions)
    assert {f for f in found if f[1] < 0} == {(-1, -1), (-2, -2)}


def test_budgets_are_met_exactly_where_possible():
    rng = np.random.default_rng(0)
    for _ in range(60):
        sizes = np.unique(rng.integers(1, 40, rng.integers(1, 6)))
        counts = rng.integers(1, 4, len(sizes))
        budget = int(rng.integers(0, (sizes * counts).sum() + 1))
        taken = mixing.fit_budget(sizes, counts, budget)
        sums = {sum(s * k for s, k in zip(sizes, ks)) for ks in itertools.product(*(range(c + 1) for c in counts))}
        assert (0 <= taken).all() and (taken <= counts).all()
        even = (sizes * (counts * (budget / (sizes * counts).sum())).astype(int)).sum()
        assert max(even, 0) <= (sizes * taken).sum() <= budget
        if budget in sums and even == 0:
            assert (sizes * taken).sum() == budget


def test_mix_meets_its_targets(documents):
    rng = random.Random(6)
    rows = [(i, " ".join("w" * rng.randint(1, 60)), None, rng.choice(["a", "b", "b", "b", "c", None])) for i in range(400)]
    rows += [(1000 + i, "same words here", None, "b") for i in range(300)] + [(5000 + i, t, None, "z") for i, t in ODD[:3]]
    out = mixing.mix_sources(documents(rows)).collect()
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    wanted = mixing.targets(sizes, {"a": 1, "b": 2, "c": 3, "z": 1, None: 2})
    assert math.isclose(sum(wanted.values()), sum(sizes.values()))
    taken, source = Counter(), {r[0]: r[3] for r in rows}
    for r in out:
        taken[source[r.doc_id]] += r.taken
        assert r.taken == r.size * r.copies and r.copies <= 3 and math.isclose(r.target, wanted[source[r.doc_id]])
    assert all(abs(taken[s] - wanted[s]) <= 1 for s in sizes)
    again = mixing.mix_sources(documents(rows[::-1]).repartition(7)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in out)
    assert mixing.mix_sources(documents([])).count() == 0


def test_quality_counts_and_verdicts(documents):
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(400)]
    clean = [(i, " ".join(rng.choices(words, k=60)), "en", "s") for i in range(100)]
    junk = [(200, " ".join(w + "###" for w in rng.choices(words, k=60)), "en", "s"), (201, "a b c d e f g h i " * 9, "en", "s"),
            (202, "\n".join(["x y", " ", "x y", "z"]), None, None), *((i and i + 500, t, None, None) for i, t in ODD)]
    out = quality.quality_verdicts(documents(clean + junk)).collect()
    assert len(out) == len(clean + junk)
    by_id = {r.doc_id: r for r in out}
    for i, text, *_ in clean + junk:
        found = WORD.findall(text or "")
        places = {}
        for at in range(len(found) - 7):
            places.setdefault(tuple(found[at:at + 8]), []).append(at)
        repeated = {at + k for v in places.values() if len(v) > 1 for at in v for k in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = by_id[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
    assert all(by_id[i].kept for i, *_ in clean)
    assert not any(by_id[i].kept for i in (200, 201, 202))
    assert not by_id[200].base_failed and by_id[201].base_failed
    assert quality.quality_verdicts(documents([])).count() == 0


def test_likelihoods_against_all_segmentations(documents):
    path = vocabulary("piece_bpe_32k.model")
    lattice = lattice_scores.Lattice(path, {300: 5, 400: 2}, 3)

    def total(text):
        if not text:
            return 1.0
        return sum(math.exp(lattice.scores[text[:k]]) * total(text[k:]) for k in range(1, len(text) + 1) if text[:k] in lattice.scores)

    for word in ("a", "the", "banana"):
        assert math.isclose(lattice.log_probability(word), math.log(total(lattice_scores.SPACE + word)), rel_tol=1e-9)

    rows = [*ODD, (6, "The cat the CAT"), (7, "the dog")]
    out = lattice_scores.lattice_scores(documents(rows), path, F.col("doc_id") == 7).collect()
    tokens = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + ["\n"] for _, t in rows]
    counts = Counter(w for (i, _), ws in zip(rows, tokens) if i != 7 for w in ws)
    n, v = sum(counts.values()), len(counts)
    wanted = [(i, i == 7, len(ws), sum(counts[w] > 0 for w in ws), n, round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws), 6))
              for (i, _), ws in zip(rows, tokens)]
    got = [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in out]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    assert all(r.score < 0 for r in out)
    assert lattice_scores.lattice_scores(documents([]), path, F.lit(False)).count() == 0
