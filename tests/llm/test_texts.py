"""Operators over document texts against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starforge.llm import components, language, mixing, packing, quality, secrets, simhash, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 1) for i in range(1, 31)} | {(i, 100) for i in range(100, 140)}


def slow_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_texts):
    assert [simhash.fingerprint(t, 3) for t in odd_texts] == [slow_fingerprint(t) for t in odd_texts]


@pytest.mark.parametrize("block", [4096, 40])
def test_fingerprint_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    prints = {0} | {int(c) ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 5))) for c in centres for _ in range(60)}
    signed = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"))
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    values = np.array([s[0] for s in signed])
    near = np.bitwise_count(values[:, None].view(np.uint64) ^ values.view(np.uint64)) <= 3
    least = values
    while (least != (least := np.where(near, least, np.iinfo(np.int64).max).min(axis=1))).any():
        pass
    assert [found.get(v, v) for v in values.tolist()] == least.tolist()


def test_near_duplicates_of_odd_texts(documents, odd_texts):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(enumerate(odd_texts))).collect()}
    assert len(found) == len(odd_texts)
    assert [found[i].component_id for i in (0, 1, 2, 4, 5)] == [0, 0, 0, 4, 4]
    assert simhash.near_duplicate_groups(documents([(1, "a")]).limit(0)).count() == 0


def slow_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_text_counts(odd_texts):
    texts = [t for t in odd_texts if len(t or "") < 5000] + ["a b c a b c\na b\n\na b\n#x <y>", "a a a a", "x y z x y z y z x"]
    assert [quality.count_text(t)[:5] for t in texts] == [slow_counts(t) for t in texts]


def test_quality_keeps_clean_texts_and_rejects_outliers(documents):
    rng = np.random.default_rng(0)
    vocabulary = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(500)]
    clean = [" ".join(rng.choice(vocabulary, rng.integers(60, 300))) for _ in range(400)]
    junk = [" ".join(w + "###" for w in t.split()) for t in clean[:30]]
    repeated = [(7, clean[7]), (None, clean[8])]  # a row twice, and one without an id
    found = quality.judge_quality(documents([*enumerate([*clean, *junk, None, "few words"]), *repeated])).collect()
    assert [r.kept for r in found if r.doc_id in (7, None)] == [True] * 3
    kept = {r.doc_id for r in found if r.kept and r.doc_id is not None}
    assert len(found) == 434 and kept == set(range(400))
    assert quality.judge_quality(documents([(1, "a")]).limit(0)).count() == 0


def test_robust_distances_find_the_least_determinant(spark):
    # A third of the points lie in a tight, slanted cluster beside the others.
    rng = np.random.default_rng(4)
    mix = np.array([[1.0, 0.8, 0.0], [0.0, 0.6, 0.3], [0.0, 0.0, 1.0]])
    good, bad = rng.normal(size=(400, 3)) @ mix, rng.normal(size=(200, 3)) * 0.2 + [6, -6, 5]
    points = np.concatenate([good, bad])
    least = np.inf, None
    for _ in range(100):  # random starts, each refined until it stays
        centre, spread = points[rng.choice(600, 4, replace=False)].mean(0), np.eye(3)
        for _ in range(30):
            off = points - centre
            near = points[np.argsort(np.einsum("ij,jk,ik->i", off, np.linalg.inv(spread), off))[:300]]
            centre, spread = near.mean(0), np.cov(near.T)
        least = min(least, (np.linalg.det(spread), (centre, spread)), key=lambda x: x[0])
    off = points - least[1][0]
    want = np.einsum("ij,jk,ik->i", off, np.linalg.inv(least[1][1]), off)
    rows = [(i, "en", "a", p.tolist()) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, source string, v array<double>")
    found = np.array([r.distance for r in quality.robust_distances(table, [1e-3] * 3).orderBy("doc_id").collect()])
    assert found[:400].max() < 40 < 100 < found[400:].min()
    ratio = found / want
    assert ratio.std() < 0.1 * ratio.mean()


def test_quality_does_not_jump_with_the_size_of_a_source(documents):
    rng = np.random.default_rng(0)
    vocabulary = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(500)]
    prose = [" ".join(rng.choice(vocabulary, rng.integers(60, 300))) for _ in range(1000)]
    marked = [" ".join(w + "#" for w in t.split()) for t in prose[:399]]
    rows = [(t, "en", f"prose{i % 10}") for i, t in enumerate(prose)] + [(t, "en", "b" if i < 199 else "c") for i, t in enumerate(marked)] + [(marked[0], "en", "prose0")]
    found = quality.judge_quality(documents((i, *r) for i, r in enumerate(rows))).where("not kept").collect()
    assert [r.doc_id for r in found] == [1399]


def test_secret_positions_and_redaction(spark, documents, sf0001):
    # made-up credentials
    texts = [
        'é password = "abcdef1" and token: abc', "AKIA" + "A1" * 8 + " AKIASHORT", "x" + "0f" * 12 + "g", None, "",
        "password=token: abcdefgh", "key Zq8vK3xW9pL2mN7tR4yB6cD1 here",
    ]
    docs = documents(enumerate(texts))
    ordinary = spark.read.parquet(f"{sf0001}/documents.parquet")
    table = secrets.train_ratio_table(secrets.labelled_strings(ordinary))
    rows = secrets.find_secrets(docs, table).collect()
    fixed, found = ({r.doc_id: [tuple(s) for s in r[c]] for r in rows} for c in ("base_spans", "spans"))
    assert fixed == {0: [(2, 0, 21)], 1: [(0, 1, 20)], 2: [(1, 2, 25)], 3: [], 4: [], 5: [], 6: []}
    assert found == fixed | {2: [(0, 3, 26), (1, 2, 25)], 6: [(4, 3, 28)]}
    clean = secrets.redact_secrets(docs, table)
    assert clean.columns == docs.columns
    assert {r.doc_id: (r.text, r.spans) for r in clean.collect()}[0] == ('é [secret]" and token: abc', 7)
    assert {r.doc_id: r.text for r in clean.collect()}[3] is None


def test_random_secret_beside_a_hex_string(spark, documents, sf0001):
    # made-up credentials
    digits, other = "0f3a" * 6, "Zq8vK3xW9pL2mN7tR4yB6cD1"
    docs = documents([(0, f"key {digits}-{other} here"), (1, f"key {other}-{digits} here"), (2, f"key {digits} here")])
    table = secrets.train_ratio_table(secrets.labelled_strings(spark.read.parquet(f"{sf0001}/documents.parquet")))
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs, table).collect()}
    assert found == {0: [(4, 2, 28), (4, 3, 53)], 1: [(4, 3, 53), (29, 2, 53)], 2: [(4, 2, 28)]}
    assert {r.text for r in secrets.redact_secrets(docs, table).collect()} == {"key [secret] here"}


def test_randomness_is_a_sum_over_pairs_at_any_length(spark):
    table = [((i * 7919) % 1009 - 500) / 1000 for i in range(secrets.WIDTH**2)]
    place = lambda c: secrets.ALPHABET.find(c) + 1
    tokens = ["a", "Zq8-/x", "..a", "Ab3" * 400_000]  # the last one as long as an embedded image
    rows = spark.createDataFrame([(t,) for t in tokens], "token string").select("token", secrets.randomness(F.col("token"), table))
    wanted = {t: sum(table[place(a) * secrets.WIDTH + place(b)] for a, b in zip(t, t[1:])) for t in tokens}
    assert {r[0]: r[1] for r in rows.collect()} == pytest.approx(wanted, rel=1e-6, abs=1e-6)


def test_mixing_of_odd_rows_and_clashing_columns(documents):
    rows = [(1, None), (2, ""), (3, "two  words\n"), (3, "two  words\n"), (4, "\u4f60\u597d ok")]
    docs = documents(rows).withColumns({c: F.lit(5) for c in ("_lang", "_source", "_topic", "row", "_cell", "probability")})
    found = mixing.sampling_probabilities(docs)
    assert sorted((r.doc_id, r.n_tokens, r._lang, r.row, r._cell) for r in found.collect()) == [
        (1, 0, 5, 5, 5), (2, 0, 5, 5, 5), (3, 2, 5, 5, 5), (3, 2, 5, 5, 5), (4, 3, 5, 5, 5)
    ]
    assert {r.doc_id for r in found.where("sampled").collect()} <= {3, 4}


def test_mixing_reaches_the_target_margins(spark, documents):
    rows = [(i, "word " * (1 + i % 9) + "end", ["en", "de", None][i % 3], "abc"[i * i % 7 % 3]) for i in range(300)]
    goals = {
        "lang": spark.createDataFrame([("en", 1.0), ("de", 2.0), (None, 1.0)], "lang string, share double"),
        "source": spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 3.0), ("absent", 9.0)], "source string, share double"),
    }
    found = mixing.sampling_probabilities(documents(rows), goals)
    for column, wanted in {"lang": {"en": 0.25, "de": 0.5, None: 0.25}, "source": {"a": 0.2, "b": 0.2, "c": 0.6}}.items():
        sums = {r[0]: r[1] for r in found.groupBy(column).agg(F.sum(F.col("n_tokens") * F.col("probability"))).collect()}
        total = sum(sums.values())
        assert {k: v / total for k, v in sums.items()} == pytest.approx(wanted, abs=2e-3)
    assert mixing.sampling_probabilities(documents([(1, "a")]).limit(0)).count() == 0


def test_mixing_a_table_reads_its_texts_once(spark, scratch, documents):
    docs = documents([(i, "word " * (i % 9), ["en", "de", None][i % 3], "ab"[i % 2]) for i in range(60)])
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = mixing.document_mix(spark, scratch)
    assert found.inputFiles() == []  # the sampling step has only what was measured
    assert sorted(found.collect(), key=str) == sorted(mixing.sampling_probabilities(docs).select(*found.columns).collect(), key=str)


def test_packing_holds_every_token_once(documents, odd_texts):
    tokenizers = pytest.importorskip("tokenizers")
    coder = tokenizers.Tokenizer.from_file(packing.default_rank_file().replace(".tiktoken", ".json"))
    texts = odd_texts + ["a <|endoftext|> b<|endoftext|>c", "<|endoftext|>", " x  <|endoftext|>\n y <|endoftext"]
    pieces = packing.pack_documents(documents(enumerate(texts))).toPandas()
    for doc_id, text in enumerate(texts):
        ids = np.array(coder.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        at = 0
        for r in pieces[pieces.doc_id == doc_id].sort_values("start").itertuples():
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    lengths = pieces.groupby("sequence_id").length.sum()
    assert lengths.max() <= 1024 and (lengths < 1024).sum() <= 1
    assert packing.pack_documents(documents([(1, "a")]).limit(0)).count() == 0


def test_neighbours_are_scored_by_all_terms():
    rng = np.random.default_rng(0)
    texts = [np.minimum(rng.zipf(1.3, rng.integers(1, 400)), 999).astype("<u4") for _ in range(60)]
    idf = np.log1p((60.5 - (n := sum(np.bincount(np.unique(t), minlength=1000) for t in texts))) / (n + 0.5))
    mean = np.mean([len(t) for t in texts])
    index = packing.Bm25Index(texts, idf, mean)
    for doc, query in enumerate(texts[:10]):
        counts = np.array([[np.count_nonzero(t == term) for term in np.unique(query)] for t in texts])
        damp = 1.2 * (0.25 + 0.75 * np.array([[len(t)] for t in texts]) / mean)
        assert index.scores(doc) == pytest.approx((idf[np.unique(query)] * counts * 2.2 / (counts + damp)).sum(axis=1), rel=1e-5)


def slow_repeats(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        out.append(bytes(np.frombuffer(data, np.uint8)[~gone]))
    return out


@pytest.mark.parametrize("shard", [1 << 20, 1 << 12])
def test_repeated_passages(documents, odd_texts, monkeypatch, shard):
    texts = [t if len(t or "") < 20_000 else t[:20_000] for t in odd_texts] + ["y" * 60 + (odd_texts[4] or "")[:300]] * 3
    monkeypatch.setattr(substrings, "SHARD", shard)
    found = {r.doc_id: bytes(r.kept) for r in substrings.remove_repeats(documents(enumerate(texts))).collect()}
    assert [found[i] for i in range(len(texts))] == slow_repeats(texts)
    assert substrings.remove_repeats(documents([(1, "a")]).limit(0)).count() == 0


def test_repeats_across_the_parts_of_a_long_text(documents):
    rng = np.random.default_rng(1)
    text = bytes(rng.integers(97, 123, 2 * substrings.BLOCK + 500, dtype=np.uint8)).decode()
    edge = substrings.BLOCK
    rows = [(0, text), (1, "<" + text[edge - 80 : edge + 80] + ">"), (2, text), (2, text), (3, text[edge - 60 : edge + 39])]
    found = {(r.doc_id, bytes(r.kept).decode(), r.n_removed, r.n_spans) for r in substrings.remove_repeats(documents(rows)).collect()}
    assert found == {(0, text, 0, 0), (1, "<>", 160, 1), (2, "", len(text), 1), (3, rows[4][1], 0, 0)}


def test_common_piece_over_several_shards():
    import pyarrow as pa

    rng = np.random.default_rng(0)
    common = bytes(rng.integers(97, 123, 32, dtype=np.uint8))
    texts = [bytes(rng.integers(97, 99, 68, dtype=np.uint8)) + common + b"z" * 68 for _ in range(40)]
    texts = [texts[i] for i in rng.integers(0, 40, 200)]
    rows = [pa.RecordBatch.from_pydict({
        "piece": pa.array([5] * 50), "doc_id": pa.array(range(i, i + 50)), "start": pa.array([0] * 50), "text": pa.array(texts[i : i + 50], pa.binary()),
    }) for i in range(0, 200, 50)]
    old, substrings.SHARD = substrings.SHARD, 1 << 12
    try:
        found = {r["doc_id"] for b in substrings.find_repeats(iter(rows)) for r in b.to_pylist() if r["low"] == 0 and r["high"] == 168}
    finally:
        substrings.SHARD = old
    assert found == {i for i, t in enumerate(texts) if t in texts[:i]}


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.document_languages(spark, sf001).join(docs, "doc_id").where("held_out and lang is not null")
    assert found.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97


def test_languages_of_odd_texts(documents, odd_texts):
    model = language.fit_languages(documents(enumerate(odd_texts)))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(documents(enumerate(odd_texts)), model).collect()}
    assert [found[i] for i in (0, 1, 2, 12, 4)] == ["und"] * 4 + ["en"]
    empty = language.fit_languages(documents([(1, "a")]).limit(0))
    assert language.identify_languages(documents([(1, "a")]), empty).first().lang_pred == "und"


def test_digest_of_nothing_kept(documents):
    assert hashlib.sha256(b"").hexdigest() == substrings.remove_repeats(documents([(1, None)])).select(F.sha2("kept", 256)).first()[0]
