"""Text scores: word counts against a plain version, the model as a distribution and on held-out text."""

import collections
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import attention, scoring

ODD = [None, "", " \n\t", "x" * 200_000, "A   b  ", "same words\nsame Words", "same words\nsame Words", "é ß 漢字 🙂", "'s it's \x1c"]


def token_list(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def check_counts(docs, found):
    texts = [(r["doc_id"], r["doc_id"] % 7 == 2, token_list(r["text"])) for r in docs.collect()]
    counts = collections.Counter(w for _, out, words in texts if not out for w in words)
    total = sum(counts.values())
    rows = {r["doc_id"]: r for r in found}
    assert len(found) == len(texts)
    for key, out, words in texts:
        row = rows[key]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (out, len(words), total)
        assert row["n_known"] == sum(counts[w] > 0 for w in words)
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert row["base_score"] == pytest.approx(expected, rel=1e-9)
        assert row["score"] < 0


@pytest.mark.parametrize("frequent", [1 << 21, 50])
def test_odd_texts(spark, monkeypatch, frequent):
    monkeypatch.setattr(scoring, "FREQUENT_WORDS", frequent)
    rows = [(k, text, 5, "x") for k, text in enumerate(ODD * 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int, `Key` string")
    check_counts(docs, scoring.score_texts(docs, F.col("doc_id") % 7 == 2).collect())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    rows = scoring.score_texts(docs, F.lit(True)).collect()
    assert [(r["n_known"], r["train_tokens"], r["base_score"]) for r in rows] == [(0, 0, 0.0), (0, 0, 0.0)]
    assert scoring.score_texts(docs.where("doc_id > 5"), F.lit(False)).count() == 0


def test_held_out_text_is_likelier_than_by_word_counts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = scoring.score_texts(docs, F.col("doc_id") % 7 == 2).collect()
    check_counts(docs, found)
    held_out = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_the_model_learns_from_every_text(spark, monkeypatch):
    """The order of words shows only in many texts, far more than the first rounds read."""
    monkeypatch.setattr(scoring, "LEAST_TOKENS", 1)
    monkeypatch.setattr(scoring, "RATES", (0.01, 0.01))
    words = "one two three four five six seven eight".split()
    rows = [(k, " ".join((words[k % 8 :] + words * 30)[:200])) for k in range(700)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    held_out = [r for r in scoring.score_texts(docs, F.col("doc_id") % 7 == 2).collect() if r["held_out"]]
    assert sum(r["score"] for r in held_out) > 0.5 * sum(r["base_score"] for r in held_out)


def small_model(seed=3):
    draw = np.random.default_rng(seed)
    words = attention.vocabulary(draw.integers(0, 50, 2000), 1999)
    return attention.new_parameters(words, seed), words, draw


def test_probabilities_of_all_ids_add_up_to_one():
    model, words, draw = small_model()
    before = np.tile(draw.integers(0, 2000, (1, 32)), (2000, 1))
    wanted = np.full((2000, 16), -1)
    wanted[:, 5] = np.arange(2000)
    assert np.exp(attention.log_probabilities(model, words, before, wanted)).sum() == pytest.approx(1, abs=1e-4)


def test_later_ids_are_not_seen():
    model, words, draw = small_model()
    before = draw.integers(0, 2000, (4, 32))
    wanted = np.full((4, 16), -1)
    wanted[:, 5] = 7
    later = before.copy()
    later[:, 16 + 6 :] = 3
    assert np.allclose(*(attention.log_probabilities(model, words, x, wanted) for x in (before, later)))


def test_windows_predict_each_id_once_after_enough_others():
    texts = [list(range(1, 1 + n)) for n in (0, 1, 15, 16, 17, 50)]
    before, wanted, owner = attention.windows(np.array(sum(texts, [])), np.cumsum([0, *map(len, texts)]), 99)
    for k, text in enumerate(texts):
        assert [x for x in wanted[owner == k].ravel() if x >= 0] == [*text, 99]
        padded = [99] * 17 + text
        for number, (seen, asked) in enumerate(zip(before[owner == k], wanted[owner == k])):
            for j in np.flatnonzero(asked >= 0):
                assert list(seen[: 17 + j]) == padded[16 * number :][: 17 + j]


def test_gradient():
    model, words, draw = small_model()
    model = {name: x.astype(np.float64) for name, x in model.items()}
    before, wanted = draw.integers(0, 2000, (3, 32)), draw.integers(0, 2000, (3, 16))
    slope = attention._gradient(model, attention._forward(model, words, before, wanted)[1])
    loss = lambda: -attention._forward(model, words, before, wanted)[0].astype(np.float64).mean()
    for name, x in model.items():
        place = np.unravel_index(np.abs(slope[name]).argmax(), x.shape)
        kept, step = x[place], 3e-3
        x[place] = kept + step
        high = loss()
        x[place] = kept - step
        assert (high - loss()) / (2 * step) == pytest.approx(slope[name][place], rel=0.03, abs=1e-5), name
        x[place] = kept
