"""Resampling towards a target, against plain Python. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tickflow.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % resampling.BUCKETS for r in runs], len(words)


def expected(rows, target, longest, percent):
    corpus = Counter(b for _, t in rows for b in features(t, longest)[0])
    wanted = Counter(b for t in target for b in features(t, longest)[0])
    size, aim = corpus.total() + resampling.BUCKETS, wanted.total() + resampling.BUCKETS
    out = []
    for doc, text in rows:
        buckets, words = features(text, longest)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * size / ((corpus[b] + 1) * aim))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        out.append([doc, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, words])
    able = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return out


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_python(documents, longest, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_BYTES", 300)
    rng = random.Random(longest)
    vocabulary = ["Alpha", "beta", "x1", "ÉTÉ", "été", "漢字", "don't", "a-b", "Z"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "?! \n"), (403, "beta " * 9_000), (404, rows[3][1]), (None, "no id")]
    target = ["alpha beta", None, "x1 x1 beta", ""]
    out = resampling.resample(documents(rows), documents(list(enumerate(target))), percent=20, longest=longest)
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(list, out.collect()), key=key) == sorted(expected(rows, target, longest, 20), key=key)


def test_equal_scores_go_to_smaller_ids_and_empty_tables_pass(documents):
    scored = documents([]).sparkSession.createDataFrame(
        [(i, 20, 0, i % 3, 20 - (i == 8)) for i in range(30)], "doc_id long, n_features long, weight long, score long, n_words long")
    ranked = {r.doc_id: r.rank for r in resampling._ranked(scored, 50).collect() if r.rank}
    assert sorted(ranked, key=ranked.get) == [2, 5, 11, 14, 17, 20, 23, 26, 29, 1, 4, 7, 10, 13]
    assert resampling.resample(documents([]), documents([])).count() == 0
    assert [r.weight for r in resampling.resample(documents([(1, "a b")]), documents([])).collect()] == [-693]
