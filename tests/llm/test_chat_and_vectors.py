"""Chat formatting round trips, and neighbours against brute force."""

from __future__ import annotations

import numpy as np

from starforge.llm import chat, neighbours
from starforge.llm.hilbert import hilbert_keys


def test_conversations_read_back(spark):
    # made-up turns, with control strings and backslashes in the texts
    said = [
        ("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", "a <\\| b <\\\\| c <"), ("assistant", None),
        (None, "|im_end|>\n\n"), ("assistant", "<<||image|> \\"),
    ]
    parts = [(7, i, role, [("text", text, None, None)]) for i, (role, text) in enumerate(said)]
    parts += [(7, 5, "user", [("text", "see ", None, None), ("image", None, "a.png", 3), ("audio", None, "b.wav", None)]), (8, None, "user", None)]
    rows = spark.createDataFrame(parts, f"conv_id long, turn int, role string, content {chat.PARTS}")
    found = {r.conv_id: r for r in chat.format_conversations(rows).select("*", chat.read_turns().alias("turns"), chat.read_loss_text().alias("loss")).collect()}
    assert [tuple(t) for t in found[7].turns[:5]] == [(r or "", t or "") for r, t in said]
    assert found[7].loss == "a <\\| b <\\\\| c <<<||image|> \\"
    assert "see <|image|><|audio|>" in found[7].formatted
    assert [tuple(a) for a in found[7].attachments] == [("image", "a.png", 768), ("audio", "b.wav", 25)]
    assert found[7].attachment_tokens == 793
    assert [tuple(t) for t in found[8].turns] == [("user", "")]


def test_hilbert_curve_moves_by_one_cell():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16))
    vectors[::3] = vectors[0]  # a third of all rows are equal
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0]), (5080, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).toPandas()
    assert set(found.query_id) == set(range(0, 3000, 20))
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:20]
        own = own.sort_values("rank")
        assert list(own["rank"]) == list(range(1, 21))
        assert np.allclose(own.score, scores[own.vec_id])
        hits += len(set(best) & set(own.vec_id))
    assert hits / (20 * 150) > 0.9


def test_few_vectors_return_all(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 0")).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
