"""Held-out accuracy of the quality classifier and its features, on texts made up for the test."""

import random

import numpy as np
import pyarrow as pa


def made(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Plain words; a quarter of the texts ends its words in marks, another repeats them."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7)))
    out = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(5, 60))]
        if i % 4 == 0:
            words = [w + "$$$" for w in words]
        if i % 4 == 1:
            words = [w for w in words for _ in range(5)]
        out.append((i, " ".join(words), int(i % 4 > 1)))
    return out


def test_held_out_accuracy_and_odd_rows(spark):
    from padrino.llm.quality import fit, score_quality

    schema = "doc_id long, text string, label int"
    model = fit(spark.createDataFrame(made(600, 1), schema))
    docs = spark.createDataFrame([(i, t, y, "x") for i, t, y in made(400, 2)], schema + ", score string")
    scored = score_quality(docs, model).collect()
    assert sum((r.score >= 0.5) == r.label for r in scored) >= 0.97 * len(scored) == 0.97 * 400
    odd = spark.createDataFrame([(1, None, 1), (1, "", 1), (None, " \n", 0)], schema)
    assert len({r.score for r in score_quality(odd, model).collect()}) == 1
    assert score_quality(docs.limit(0), model).count() == 0


def test_one_label_or_none(spark):
    from padrino.llm.quality import fit, score_quality

    rows = spark.createDataFrame([("a b", 1), ("c", 1), (None, 0)], "text string, label int")
    assert all(r.score > 0.99 for r in score_quality(rows, fit(rows)).collect())
    assert {r.score for r in score_quality(rows, fit(rows.limit(0))).collect()} == {0.5}


def test_features_are_runs_inside_words():
    from padrino.llm.arrays import blocks
    from padrino.llm.quality import AGAIN, features

    texts = ["the cat", "", "é", "cat the", "the the", "a b"]
    (block,) = blocks(iter([pa.RecordBatch.from_pydict({"text": texts})]))
    words, three, four = ([set(f[row == r].tolist()) for r in range(len(texts))] for row, f in features(block))
    # " th", "the", "he ", " ca", "cat", "at " and " the", "the ", " cat", "cat "
    assert [len(x) for x in three] == [6, 0, 1, 6, 3, 2] and [len(x) for x in four] == [4, 0, 0, 4, 2, 0]
    assert three[0] == three[3] > three[4] and words[0] == words[3] and AGAIN in words[4] and AGAIN not in np.array(list(words[0]))


def test_long_texts_score_as_one(spark):
    from padrino.llm.arrays import Block
    from padrino.llm.quality import QualityModel

    rng = np.random.default_rng(0)
    model = QualityModel(rng.normal(size=2 << 18).astype(np.float32), 0.1)
    text = np.frombuffer(("some words é " * 200_000).encode(), np.uint8)
    short = text[: len(text) // 200_000 * 100]
    both = Block(None, np.concatenate([text, short]), np.array([0, len(text), len(text) + len(short)]))
    scores = model.score(both)
    assert abs(scores[0] - scores[1]) < 1e-3
