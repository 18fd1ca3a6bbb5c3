"""Language-model scores: exact counts, the filter's probes, and held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpulse.llm import language_model


def made_up_texts(count: int) -> list[tuple[int, str | None]]:
    """Invented texts whose words mostly follow each other in a fixed order."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(50)]

    def text() -> str:
        at, out = rng.randrange(50), []
        for _ in range(rng.randrange(1, 40)):
            at = (at + 1) % 50 if rng.random() < 0.8 else rng.randrange(50)
            out.append(words[at].upper() if rng.random() < 0.1 else words[at])
        return rng.choice([" ", "\n", "\t "]).join([*out, *([f"rare{rng.randrange(10**6)}"] if rng.random() < 0.3 else [])])

    odd = [(count, None), (count + 1, ""), (count + 2, " \n"), (count + 3, "É x w1"), (count + 3, "É x w1")]
    return [(i, text()) for i in range(count)] + odd


def plain_base(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    tokens = {i: [*(text or "").encode().lower().split(), b" "] for i, text in rows}
    counts = Counter(t for i, text in rows if i % 5 for t in tokens[i])
    total = sum(counts.values())
    p = lambda t: math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    return {i: (len(ts), sum(counts[t] > 0 for t in ts), total, sum(map(p, ts))) for i, ts in tokens.items()}


@pytest.mark.parametrize("limits", [{}, {"head_words": 5, "segment_tokens": 300, "part_bytes": 200}])
def test_scores(spark, limits):
    rows = made_up_texts(400)
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    found = language_model.score(df, F.col("doc_id") % 5 != 0, prior=10, **limits).collect()
    want = plain_base(rows)
    assert sorted(r["doc_id"] for r in found) == sorted(i for i, _ in rows)
    for r in found:
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == want[r["doc_id"]][:3]
        assert r["base_score"] == pytest.approx(want[r["doc_id"]][3])
    held_out = [r for r in found if r["doc_id"] % 5 == 0]
    assert sum(r["score"] for r in held_out) > 0.7 * sum(r["base_score"] for r in held_out)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {tuple(r) for r in language_model.score(df, F.lit(False)).collect()} == {(1, 3, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)}
    assert language_model.score(df.limit(0), F.lit(True)).count() == 0


def test_probes_give_the_level_back():
    rng = np.random.default_rng(1)
    pairs = np.unique(rng.integers(0, 2**64, 20_000, dtype=np.uint64))
    counts = rng.integers(1, 200, len(pairs))
    part = language_model.Part(0, 1, [language_model.filter_bits(pairs, counts).tobytes()])
    found = part.counts(pairs)
    rounded = 2.0 ** np.floor(np.log2(counts))
    assert (found >= rounded).all()
    assert (found == rounded).mean() > 0.98
    assert (part.counts(rng.integers(0, 2**64, 20_000, dtype=np.uint64)) == 0).mean() > 0.98


def test_a_repeated_pair_is_probed_once(monkeypatch):
    pairs = np.arange(1, 2001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    counts = np.full(2000, 5)
    part = language_model.Part(0, 1, [language_model.filter_bits(pairs, counts).tobytes()])
    probed, steps = [], language_model.steps
    monkeypatch.setattr(language_model, "steps", lambda found, level: probed.append(len(found)) or steps(found, level))
    assert (part.counts(np.tile(pairs, 50)) >= 4).all()
    assert max(probed) == 2000
