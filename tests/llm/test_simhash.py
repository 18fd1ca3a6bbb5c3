"""Fingerprints, and components against comparison of all pairs."""

import random

import numpy as np
import xxhash

from gridpulse.llm import simhash


def all_pairs(values, distance):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {v: find(v) for v in values}


def test_fingerprint_bits():
    text = "The ÉTÉ x  was\nhot the ÉtÉ"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), seed=42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text) % 2**64 == want
    assert simhash.fingerprint("Two words") % 2**64 == xxhash.xxh64_intdigest(b"two words", seed=42)
    assert simhash.fingerprint(" \n") == 0


def test_links_connect_what_all_pairs_connect(spark):
    random.seed(3)
    values = set()
    for _ in range(60):  # clusters, chains and lone values
        value = random.getrandbits(64)
        for _ in range(random.choice([1, 2, 15])):
            values.add(int(np.uint64(value).astype(np.int64)))
            for _ in range(random.choice([1, 2, 3])):
                value ^= 1 << random.randrange(64)
    for distance in (1, 2, 3):
        df = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(3)
        found = {r.node: r.root for r in simhash.components(simhash.links(df, distance)).collect()}
        want = all_pairs(values, distance)
        assert {v: found.get(v, v) for v in values} == want


def test_groups_and_one_survivor(spark):
    text = " ".join(f"w{i % 97}x{i}" for i in range(400))
    rows = [(5, text), (3, text + " end"), (9, text), (9, text), (1, None), (2, ""), (4, " "), (7, "something else entirely"), (None, text)]
    df = spark.createDataFrame([(i, t, "c") for i, t in rows], "doc_id long, text string, component_id string")
    groups = simhash.near_duplicates(df).collect()
    assert len(groups) == len(rows)
    assert {(r.doc_id, r.component_id) for r in groups} == {(5, 3), (3, 3), (9, 3), (None, 3), (1, 1), (2, 1), (4, 1), (7, 7)}
    kept = simhash.deduplicate(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 7]
    assert simhash.near_duplicates(df.limit(0)).collect() == []


def test_survivors_with_missing_and_shared_ids(spark):
    texts = [" ".join(f"{name}{i % 97}x{i}" for i in range(200)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (4, texts[1]), (5, texts[2]), (5, texts[3]), (5, texts[3])]
    kept = simhash.deduplicate(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, texts[0]), (4, texts[1]), (5, texts[2]), (5, texts[3])], key=str)
