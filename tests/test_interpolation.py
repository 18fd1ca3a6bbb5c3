"""Limited interpolation and tiered means against plain-Python models."""

from __future__ import annotations

import random

from gridpulse.operators.impute import limited_interpolation, tiered_fill


def _model(values, limit=2):
    out = list(values)
    known = [i for i, v in enumerate(values) if v is not None]
    for i, v in enumerate(values):
        if v is not None:
            continue
        p = max((k for k in known if k < i), default=None)
        q = min((k for k in known if k > i), default=None)
        near = (p is not None and i - p <= limit) or (q is not None and q - i <= limit)
        if not near:
            continue
        if p is not None and q is not None:
            out[i] = values[p] + (values[q] - values[p]) * (i - p) / (q - p)
        else:
            out[i] = values[p] if p is not None else values[q]
    return out


def test_matches_the_model_on_random_gaps(spark):
    rng = random.Random(11)
    rows, want = [], {}
    for s in range(6):
        n = rng.randint(1, 40)
        vals = [None if rng.random() < 0.45 else round(rng.uniform(0, 1), 3) for _ in range(n)]
        for i, v in enumerate(vals):
            rows.append((s, i, v))
        for i, v in enumerate(_model(vals)):
            want[(s, i)] = v
    df = spark.createDataFrame(rows, "s int, t int, x double")
    got = limited_interpolation(df, ["s"], ["t"], ["x"], 2).collect()
    assert len(got) == len(rows)
    for r in got:
        w = want[(r["s"], r["t"])]
        if w is None:
            assert r["x"] is None
        else:
            assert abs(r["x"] - w) < 1e-12
        assert r["x_interpolated"] == (w is not None and dict(((a, b), c) for a, b, c in rows)[(r["s"], r["t"])] is None)


def test_tiers_fill_in_order(spark):
    rows = [
        ("r", "m1", 1.0),
        ("r", "m1", None),
        ("r", "m2", None),
        ("q", "m1", None),
    ]
    df = spark.createDataFrame(rows, "region string, month string, x double")
    out = tiered_fill(df, ["x"], [["region", "month"], ["region"]]).collect()
    got = sorted((r["region"], r["month"], r["x"], r["x_tier"]) for r in out)
    assert got == sorted(
        [("r", "m1", 1.0, 0), ("r", "m1", 1.0, 1), ("r", "m2", 1.0, 2), ("q", "m1", None, None)]
    )


def test_sequence_numbers_are_gapless_per_group(spark):
    from pyspark.sql import functions as F

    from gridpulse.operators.sequence import sequence_numbers

    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.choice([None, 1, 2, 3, 4])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g string, t int")
    got = sequence_numbers(df, ["g"], [F.col("t").asc_nulls_last(), F.col("id").asc()], partitions=7).collect()
    want = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2] is None, r[2] or 0, r[0]))
        for k, r in enumerate(members, start=1):
            want[r[0]] = k
    assert {r["id"]: r["seq"] for r in got} == want
