"""The lookup table is even and stable."""

from collections import Counter

import pytest

from gridpulse.llm import placement


def test_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    full = placement.lookup_table(names, 1009)
    assert set(Counter(full).values()) <= {100, 101}
    fewer = placement.lookup_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(full, fewer, strict=True) if a != "s9") < 0.15 * 1009
    for names, slots in ((["a", "a"], 11), ([], 11), (["a", "b"], 12)):
        with pytest.raises(ValueError):
            placement.lookup_table(names, slots)


def test_rows_with_equal_keys_share_a_shard(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d"), (2, None)], "doc_id long, shard string")
    rows = placement.place(df, ["doc_id"], ["x", "y", "z"], 101).collect()
    assert len(rows) == 5 and rows[0].asDict().keys() == {"doc_id", "slot", "shard"}
    assert len({(r.doc_id, r.slot, r.shard) for r in rows}) == 3
    owner = placement.lookup_table(["x", "y", "z"], 101)
    assert all(r.shard == owner[r.slot] for r in rows)
    assert placement.place(df.limit(0), ["doc_id"], ["x"]).collect() == []
