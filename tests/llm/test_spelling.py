"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from gridpulse.llm import spelling


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in counts if is_near(w, word)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= 10 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return rows


@pytest.mark.parametrize("letters", ["abc", "aeiéÿxyz"])
def test_equals_comparison_of_all_pairs(spark, letters):
    rng = random.Random(5)
    counts = {"".join(rng.choice(letters) for _ in range(rng.choice([7, 7, 8]))): rng.choice([2, 3, 20, 25, 300, 4000]) for _ in range(400)}
    word = "a" * 7
    counts |= {word: 2, word + "a": 20, word + "aa": 200, word + "aab": 2000, word + "aabb": 20000, "é" * 3000: 2, "é" * 3001: 20}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling.variants(df).collect()} == plain_variants(counts)


def test_words_of_texts(spark):
    texts = [("Sketches, SKETCHES sketcheés; Étudiant", 1), ("x×sketches sketch", 2), (None, 3), ("", 4), ("", 4)]
    df = spark.createDataFrame(texts, "body string, word int")
    assert {tuple(r) for r in spelling.word_counts(df, "body").collect()} == {("sketches", 2), ("sketcheés", 1), ("Étudiant", 1), ("x×sketches", 1)}
    assert spelling.variants(spelling.word_counts(df.limit(0), "body")).count() == 0
