"""Near-duplicates and repeated passages against brute force over all pairs. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.llm import near_duplicates as near
from tickflow.llm import repeated_passages as passages
from tickflow.llm.linking import components, element_counts


def prose(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]


def edited(rng, words, edits):
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = "new" + str(rng.random())
    return words


def similarity(a, b):
    a, b = set(near.shingle_cells(a).tolist()), set(near.shingle_cells(b).tolist())
    return len(a & b) / len(a | b) if a | b else 0


def classes_by_force(texts):
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if similarity(texts[i], texts[j]) >= 0.8:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return {frozenset(i for i, x in enumerate(label) if x == k) for k in set(label)}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    out = []
    for _ in range(4):
        base = prose(rng, 150)
        out += [" ".join(edited(rng, base, rng.randint(0, 4))) for _ in range(12)]
    out += [" ".join(prose(rng, 80)) for _ in range(20)]
    return out + ["one two", "One  two!", "one three", "a b c d e f"]


def test_classes_equal_brute_force(documents, texts):
    rows = near.near_duplicates(documents(enumerate(texts))).collect()
    found = {}
    for r in rows:
        found.setdefault(r.class_id, set()).add(r.doc_id)
    assert {frozenset(v) for v in found.values()} == classes_by_force(texts)
    assert all(r.kept == (r.doc_id == min(found[r.class_id])) and r.class_size == len(found[r.class_id]) for r in rows)


def test_odd_documents_of_near_duplicates(documents):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "same text"), (4, "same text"), (5, "Same text."), (None, "alone"), (6, "x" * 200_000)]
    out = {(r.doc_id, r.class_id, r.kept) for r in near.near_duplicates(documents(rows)).collect()}
    assert out == {(1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (5, 4, False), (None, None, True), (6, 6, True)}
    kept = near.drop_near_duplicates(documents(rows))
    assert kept.columns == documents([]).columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6]
    assert near.near_duplicates(documents([])).count() == 0


@pytest.mark.parametrize("n", [3, 40, 2000])
def test_signatures_agree_with_the_similarity(n):
    rng = np.random.default_rng(n)
    shared = round(1.6 * n / 1.8)
    sets = [near.mix(rng.integers(1, 2**63, 2 * n - shared).astype(np.uint64)) for _ in range(40)]
    a, b = near.dart_signatures([s[:n] for s in sets], 168), near.dart_signatures([s[n - shared:] for s in sets], 168)
    assert abs((a == b).mean() - shared / (2 * n - shared)) < 0.02


def test_components_join_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (50, 51), (51, 50)]
    out = {r.node: r.class_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == {**{i: 0 for i in range(21)}, **{100 + i: 100 for i in range(30)}, 50: 50, 51: 50}


def test_passages_are_found_wherever_they_stand(documents):
    rng = random.Random(5)
    passage = prose(rng, 60)
    rows = [(i, " ".join(prose(rng, rng.randint(0, 90)) + passage + prose(rng, rng.randint(0, 90)))) for i in range(12)]
    line = prose(rng, 13)                       # short lines may repeat
    rows += [(100 + i, " ".join(prose(rng, 40) + line + prose(rng, 40))) for i in range(8)]
    found = passages.repeated_passages(documents(rows)).collect()
    assert {r.doc_id for r in found} == set(range(12))
    assert {r.doc_id for r in found if r.kept} == {0}
    left = {r.doc_id: r.text for r in passages.remove_repeats(documents(rows)).collect()}
    middle = " ".join(passage[20:40])
    assert [i for i, t in left.items() if middle in t] == [0]
    assert all(left[i] == t for i, t in rows if i >= 100 or i == 0)


def test_similar_paragraphs_share_a_band():
    rng = np.random.default_rng(11)
    pairs = []
    for common in (25, 26, 27):                 # of 28 shingles, that is, a similarity of 0.81 to 0.93
        both = rng.integers(0, 2 ** 63, (2000, 28), dtype=np.uint64)
        other = both.copy()
        other[:, common:] = rng.integers(0, 2 ** 63, (2000, 28 - common), dtype=np.uint64)
        keys, others = (passages.band_keys(passages.shingle_sets(shingles)) for shingles in (both, other))
        pairs.append((keys == others).any(axis=1).mean())
    assert min(pairs) > 0.995


def test_edited_paragraphs_equal_brute_force(documents):
    rng = random.Random(13)
    rows = []
    for i in range(150):                        # each passage and a copy with other words at every 33rd place
        words = prose(rng, 130)
        copy = [w if at % 33 else "new" + str(at) for at, w in enumerate(words)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(copy))]
    parts = passages.paragraphs([text for _, text in rows])
    pieces = [(rows[i][0], start, set(shingles.tolist())) for i, start, shingles in zip(
        parts.text.tolist(), (parts.place - parts.begin).tolist(), parts.shingles)]
    similar = {piece[:2] for a in pieces for b in pieces if a[0] // 2 == b[0] // 2 and a[0] != b[0]
               and len(a[2] & b[2]) >= 0.8 * len(a[2] | b[2]) for piece in (a, b)}
    found = [(r.doc_id, range(r.first_word, r.first_word + r.n_words)) for r in passages.repeated_passages(documents(rows)).collect()]
    missed = [(i, start) for i, start in similar if not any(i == j and start in r and start + 31 in r for j, r in found)]
    assert len(similar) > 200 and len(missed) <= 0.01 * len(similar)


def test_passages_are_cut_to_their_ends(documents):
    rng = random.Random(17)
    rows, parts = [], {}
    for k, size in enumerate([51, 52, 60, 71, 90, 130] * 4):
        passage = prose(rng, size)
        for i in (3 * k, 3 * k + 1, 3 * k + 2):
            parts[i] = prose(rng, rng.randint(4, 60)), passage, prose(rng, rng.randint(4, 60))
            rows.append((i, " ".join(sum(parts[i], []))))
    left = {r.doc_id: r.text for r in passages.remove_repeats(documents(rows)).collect()}
    for i, text in rows:
        before, passage, after = parts[i]
        if i % 3 == 0:
            assert left[i] == text
        else:
            assert not set(left[i].split()) & set(passage) - set(before + after)


def test_similar_paragraphs_share_a_rare_shingle(spark):
    rng = np.random.default_rng(7)
    base = rng.integers(0, 2 ** 31, 28, dtype=np.int32)
    sets = [base]
    for i in range(40):                         # up to four of 28 shingles differ, some of them in several sets
        other = base.copy()
        other[rng.choice(28, i % 5, replace=False)] = rng.integers(0, 30, i % 5, dtype=np.int32) + 30 * np.arange(i % 5)
        sets.append(other)
    table = spark.createDataFrame([(i, s.tolist()) for i, s in enumerate(sets)], "node long, shingles array<int>")
    levels = passages.frequency_levels(element_counts(table, "shingles"))
    keys = {r.node: set(r.keys) for r in table.select(
        "node", passages.rarest(levels, F.col("shingles")).alias("keys")).collect()}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(set(a.tolist()) & set(b.tolist()))
            assert common < 0.8 * (56 - common) or keys[i] & keys[j]


def test_shingles_are_counted_in_few_rows(spark):
    rng = np.random.default_rng(5)
    sets = [(i, [-7, *rng.choice(5000, 27, replace=False).tolist()]) for i in range(300)]
    table = spark.createDataFrame(sets, "node long, shingles array<int>")
    times = Counter(x for _, shingles in sets for x in shingles)
    counted = {r.element: r.sets for r in passages.shingle_counts(table).collect()}
    assert {k: min(n, 256) for k, n in counted.items()} == {k: min(n, 256) for k, n in times.items() if n > 1}
    assert passages.shingle_counts(table.limit(0)).count() == 0


def test_odd_documents_of_passages(documents):
    long = " ".join(prose(random.Random(9), 70))
    rows = [(1, None), (2, ""), (3, long), (3, long), (None, "short"), (5, "one word " * 500)]
    assert passages.repeated_passages(documents(rows)).count() == 0
    assert passages.remove_repeats(documents(rows)).count() == 6
    assert passages.remove_repeats(documents([])).count() == 0
    left = passages.remove_repeats(documents([(1, long), (2, long + " tail")])).collect()
    assert {r.doc_id for r in left} == {1, 2} and len(left[1].text.split()) < 40


def test_cutting_keeps_the_other_words():
    assert passages.cut_words(" a b\nc d  e f", [1, 2], 2) == " a e f"
    assert passages.cut_words("a b c d e f g", [0, 4], 2) == "c d g"


def test_more_ranges_do_not_make_more_blocks():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 40_000).astype(np.uint64) * np.uint64(2)
    blocks = list(passages._sorted_blocks(iter(np.split(keys, 400)), 2, 100))
    assert sum(b.num_rows for b in blocks) <= 200
    sent = np.concatenate([np.frombuffer(k.as_py(), np.uint64) for b in blocks for k in b.column("keys")])
    assert np.array_equal(np.sort(sent), np.sort(keys))
