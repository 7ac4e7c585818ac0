"""Phrase mining against counting every phrase of small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from starforge.llm import phrases


def slow_counts(rows):
    """How often each language has each tuple of 0 to 4 words."""
    counts = Counter()
    for _, text, lang, *_ in rows:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und", ()] += len(words)
            for size in range(1, 5):
                counts.update((lang or "und", tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    return counts


def slow_collocations(rows, least, top):
    f = slow_counts(rows)
    found = {}
    for (lang, p), a in f.items():
        if len(p) < 2 or a < least:
            continue
        inside = any(
            b * 100 >= a * 80 and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            for (other, q), b in f.items() if other == lang and len(q) > len(p) and b >= least
        )
        if not inside:
            cuts = [(f[lang, p[:k]], f[lang, p[k:]], k) for k in range(1, len(p))]
            score, _, left, right = min((2_000_000 * a // (l + r), k, l, r) for l, r, k in cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return {
        (lang, rank, p.decode(), -a, left, right, f[lang, ()], -score)
        for lang, best in found.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)
    }


@pytest.fixture(scope="module")
def rows(odd_texts):
    rng = random.Random(5)
    words = "alpha Beta gamma delta éa 中 x1 the of\xa0a".split(" ")
    texts = []
    for _ in range(260):
        said = rng.choices(words, weights=[5, 4, 3, 3, 2, 1, 1, 9, 2], k=rng.randint(0, 25))
        gaps = rng.choices([" ", "  ", "\t", ", ", "\n", "\x0b", "!"], weights=[30, 1, 1, 2, 1, 1, 1], k=len(said))
        texts.append("".join(w + g for w, g in zip(said, gaps)))
    texts += ["one of a kind"] * 40 + odd_texts
    return [(i, t, (None, "und", "en", "de")[i % 4], "a") for i, t in enumerate(texts)]


@pytest.mark.parametrize("shards, slots", [(1, 1 << 24), (3, 1 << 24), (4, 8)])
def test_equal_to_counting_every_phrase(spark, documents, rows, monkeypatch, shards, slots):
    monkeypatch.setattr(phrases, "SLOTS", slots)  # 8 slots: most phrases share one with others
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 3000)
    table = documents(rows).repartition(5)
    found = phrases.frequent_phrases(table, 6, shards).collect()
    want = {(lang, len(p), " ".join(p), n) for (lang, p), n in slow_counts(rows).items() if n >= 6}
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    best = phrases.collocations(table, 6, 15, shards).collect()
    assert {tuple(r) for r in best} == slow_collocations(rows, 6, 15) and len(best) > 30


def test_no_words(spark, documents):
    assert phrases.collocations(documents([(1, None), (2, " . ")])).collect() == []
    assert phrases.collocations(documents([(1, "a")]).limit(0)).collect() == []


def test_words_and_pieces():
    words, piece = phrases.split_words("Ab c.\td\n\n\u00c9 e".encode())
    assert [w.decode() for w in words.to_pylist()] == ["ab", "c", "d", "É", "e"]
    assert np.unique(piece, return_inverse=True)[1].tolist() == [0, 0, 1, 2, 2]
