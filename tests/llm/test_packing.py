"""Cutting and packing: nothing lost, nothing over the capacity, tight fits."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gridpulse.llm import packing


def plain_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 37), max_size=80))
def test_best_fit_decreasing(lengths):
    sequence, offset = packing.best_fit_decreasing(np.array(lengths, dtype=np.int64), 37)
    filled = {}
    for s, o, n in sorted(zip(sequence.tolist(), offset.tolist(), lengths, strict=True)):
        assert o == filled.get(s, 0)
        filled[s] = o + n
    assert sorted(37 - x for x in filled.values()) == plain_best_fit(lengths, 37)


def test_cut_and_pack(spark):
    sizes = [0, 1, 7, 8, 9, 15, 16, 40, 7]
    rows = [(i, np.arange(1, n + 1, dtype="<u4").tobytes(), "p") for i, n in enumerate(sizes)] + [(None, None, "p")]
    df = spark.createDataFrame(rows, "doc_id long, ids binary, offset string")
    pieces = packing.cut(df, capacity=8).collect()
    for i, n in enumerate(sizes):
        own = sorted((r.piece, r.start, r.length, r.ids) for r in pieces if r.doc_id == i)
        assert b"".join(x[3] for x in own) == rows[i][1] + bytes(4)
        assert [x[1] for x in own] == np.cumsum([0, *[x[2] for x in own]]).tolist()[:-1]
        assert all(x[2] == 8 for x in own[1:]) and len(own) == -(-(n + 1) // 8)
    for group_rows in (100, 5):
        packed = packing.pack(packing.cut(df, capacity=8), capacity=8, group_rows=group_rows).collect()
        assert sorted(r.ids for r in packed) == sorted(r.ids for r in pieces)
        ends = {}
        for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == ends.get(r.sequence_id, 0)
            ends[r.sequence_id] = r.offset + r.length
        assert max(ends.values()) <= 8
    assert packing.pack(packing.cut(df.limit(0))).collect() == []
