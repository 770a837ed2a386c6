"""Classifiers on held-out rows, and the language model's probabilities."""

import random
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from fareflow.llm import language_model, quality, toxicity
from tests.llm.samples import ODD, by_id, documents, frame, prose, word


def remainder(i):
    return zlib.crc32(str(i).encode()) % 5 if i is not None else 0


def test_isotonic_regression_pools_falling_neighbours():
    middle, height = quality.isotonic(np.arange(5.0), np.array([0, 1, 0, 1, 1.0]), np.ones(5))
    assert height.tolist() == [0, 0.5, 1] and middle.tolist() == [0, 1.5, 3.5]


def test_quality_on_held_out_documents(spark):
    draw, rows, labels = random.Random(2), [], []
    for i in range(500):
        good = i % 3 > 0
        text = prose(draw, 80)
        rows.append((i, text if good else draw.choice((text.upper().replace(" ", "!! "), " | ".join(text.split()), "spam " * 90))))
        labels.append((i, int(good)))
    labels += [(9999, 1), (3, None), (None, 1)]
    found = quality.quality_scores(frame(spark, rows + ODD), spark.createDataFrame(labels, "doc_id long, label int")).collect()
    assert len(found) == len(rows + ODD)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found)
    assert all(r["held_out"] == (remainder(r["doc_id"]) == 0) for r in found)
    held = [r for r in found if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 500]
    assert len(held) > 50 and np.mean([r["predicted"] == (r["doc_id"] % 3 > 0) for r in held]) > 0.95


def test_toxicity_on_held_out_documents(spark):
    draw, rows, labels = random.Random(2), [], []
    insults = ["blarghest", "snorkful", "grubbling"]  # made-up words stand for insults
    for i in range(600):
        words = [word(draw) for _ in range(60)]
        if i % 5 == 0:
            for _ in range(3):
                words[draw.randrange(60)] = draw.choice(insults) + draw.choice(("", "s", "ly"))
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    found = toxicity.toxicity_scores(frame(spark, rows + ODD), spark.createDataFrame(labels, "doc_id long, label int")).collect()
    assert len(found) == len(rows + ODD)
    held = [r for r in found if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 600]
    assert len(held) > 80 and np.mean([r["predicted"] == (r["doc_id"] % 5 == 0) for r in held]) > 0.97


def test_toxic_texts_without_a_label_are_found():
    """Half of the toxic texts, made up of features that clean ones have more rarely, aren't confirmed."""
    draw = np.random.default_rng(4)
    toxic = draw.random(8000) < 0.3
    has = draw.random((8000, 20)) < np.where(toxic, 0.35, 0.05)[:, None]
    confirmed = toxic & (draw.random(8000) < 0.5)
    text, feature = np.nonzero(has)
    rows = toxicity.Examples(text, feature, np.ones(len(text)), confirmed, 20)
    hidden, share = (toxic & ~confirmed).sum() / (~confirmed).sum(), confirmed.mean()
    estimate = toxicity.hidden_share(rows)
    assert estimate == pytest.approx(hidden, abs=0.04)
    found, plain = (rows.raw(toxicity.fit_weights(rows, share, h)) >= 0 for h in (estimate, 0.0))
    assert found[toxic & ~confirmed].mean() > max(0.9, plain[toxic & ~confirmed].mean() + 0.2)
    assert found[~toxic].mean() < 0.05


@pytest.mark.parametrize("scores", [quality.quality_scores, toxicity.toxicity_scores])
def test_classifiers_without_rows_or_labels(spark, scores):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, label int")
    assert scores(frame(spark, []), labels).count() == 0
    assert scores(frame(spark, ODD), labels.limit(0)).count() == len(ODD)


def test_language_model(spark):
    rows = [(i, t) for i, t in documents(150)] + ODD
    found = language_model.language_model_scores(frame(spark, rows)).collect()
    tokens = [(i, [*(t or "").encode().lower().split(), None]) for i, t in rows]
    count = {}
    for i, words in tokens:
        if remainder(i) != 1:
            for w in words:
                count[w] = count.get(w, 0) + 1
    total, kinds = sum(count.values()), len(count)
    expected = sorted((i is None, i or 0, len(words), sum(w in count for w in words),
                       round(sum(np.log10((count.get(w, 0) + 0.5) / (total + 0.5 * (kinds + 1))) for w in words), 4))
                      for i, words in tokens)
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_tokens"], r["n_known"], round(r["base_score"], 4))
                  for r in found) == expected
    assert all(r["train_tokens"] == total and r["score"] < 0 for r in found)
    held = [r for r in found if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 900]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert language_model.language_model_scores(frame(spark, [])).count() == 0


def test_probabilities_of_the_next_token_sum_to_one():
    model = language_model.LogBilinear.start(np.arange(language_model.OUTPUTS, dtype=float))
    near, far, normaliser = model.tables()
    for a, b in ((0, 1), (5, language_model.START), (language_model.END, 7)):
        assert np.exp(near[a] + far[b] - normaliser[a, b]).sum() == pytest.approx(1, abs=1e-4)


def test_words_of_a_group_depend_on_the_context(spark):
    """Words outside the most frequent ones follow one of two made-up languages with the same endings."""
    draw, rows = random.Random(3), []
    frequent = [f"common{i}" for i in range(language_model.FREQUENT)]
    languages = [[f"{first}{i}xy" for i in range(100)] for first in "pq"]
    for i in range(600):
        rows.append((i, " ".join(draw.choices(languages[i % 2], k=60))))
    rows += [(1000 + i, " ".join(frequent * 30)) for i in range(10)]
    mixed = [(2000 + i, " ".join(draw.choice(languages[k % 2]) for k in range(60))) for i in range(100)]
    held = [r for r in mixed if remainder(r[0]) == 1]
    found = by_id(language_model.language_model_scores(frame(spark, rows + held)))
    pure = np.mean([r["score"] for i, r in found.items() if r["held_out"] and i < 1000])
    assert pure > np.mean([found[i]["score"] for i, _ in held]) + 6


@pytest.mark.parametrize("words", [0, 1, 2, 300])
def test_probabilities_within_a_group_sum_to_one(words):
    draw = np.random.default_rng(5)
    weight = np.concatenate([np.ones(language_model.GROUPS), draw.integers(1, 99, words)])
    group = np.concatenate([np.arange(language_model.GROUPS), np.full(words, 7)])
    paths, bias = language_model.tree(group, weight)
    tree = language_model.WordTree(SimpleNamespace(paths=paths, node_bias=bias))
    leaf = np.flatnonzero(group == 7)
    rows = [np.full(len(leaf), len(bias) + k) for k in (3, 9)]
    assert np.exp(tree.log_probability(leaf, *rows)) == pytest.approx(weight[leaf] / weight[leaf].sum(), rel=1e-4)
    tree.values[:len(bias)] += draw.normal(size=(len(bias), tree.values.shape[1]))
    assert np.exp(tree.log_probability(leaf, *rows)).sum() == pytest.approx(1, abs=1e-4)


def test_rows_move_once_for_all_their_tokens():
    draw, nodes = np.random.default_rng(3), 40
    vocabulary = SimpleNamespace(paths=np.zeros((language_model.GROUPS, 1), np.int32), node_bias=np.zeros(nodes, np.float32))
    one, two = (language_model.WordTree(vocabulary) for _ in range(2))
    vectors = draw.normal(size=(50, language_model.DIMENSIONS + 1)).astype(np.float32)
    place, token, slope = draw.integers(0, nodes, 300), draw.integers(0, 50, 300), draw.normal(size=300).astype(np.float32)
    for tree in (one, two):
        tree.start_training()
    start = one.values.copy()
    one._move(place, vectors, token, slope)
    two._move(place, slope[:, None] * vectors[token])
    assert (one.values == two.values).all() and (one.hits[:nodes] == np.bincount(place, minlength=nodes)).all()
    for row in np.unique(place):
        gradient = (slope[:, None] * vectors[token])[place == row].sum(0) / np.sqrt((place == row).sum())
        assert np.allclose(one.values[row] - start[row], language_model.RATE * gradient / np.sqrt(0.1 + gradient ** 2), atol=1e-5)


def test_statistics_of_odd_texts():
    rows = quality.statistics(pa.array([b"", None, b"A a a", b" "], pa.binary()))
    assert np.isfinite(rows).all() and rows[0].tolist() == rows[1].tolist()
