"""Repetition counts against a plain count of word runs."""

import re
from collections import Counter

from gridpulse.llm import repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"word{i}" for i in range(80))


def plain(text):
    words = WORD.findall(text)

    def inside(n):
        runs = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(runs)
        return {j for i, run in enumerate(runs) if counts[run] > 1 for j in range(i, i + n)}

    lines = text.split("\n")
    repeated = [x for i, x in enumerate(lines) if WORD.search(x) and x in lines[:i]]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(repeated),
        "dup_line_chars": sum(len(w) for x in repeated for w in WORD.findall(x)),
        "n_repeat_words": len(inside(3)),
        **{f"repeat_chars_{n}": sum(len(words[i]) for i in inside(n)) for n in (5, 7, 10)},
    }


def test_counts(spark, small_dir):
    # Made-up texts with repeats, overlaps and unusual white space.
    texts = ["", None, " \n\t", "a b a b a b a", "é é é é\né é é é\n\n\n", "x y x\x1cy # <|>", PROSE + "\n" + PROSE, "z " * 3000]
    texts += [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").limit(100).collect()]
    df = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "id long, text string, kept string")
    rows = repetition.judge(df).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = plain(row.text or "")
        assert {k: row[k] for k in want} == want
        assert row.base_failed == (want["n_words"] < 50 or 100 * want["n_repeat_words"] > 50 * want["n_words"])
        assert not (row.base_failed and row.kept)


def test_verdicts(spark):
    other = " ".join(f"other{i}" for i in range(80))
    third = " ".join(f"third{i}" for i in range(25))
    texts = [PROSE, f"{PROSE}\n{other}\n{third}\n{third}", f"{PROSE} {PROSE[:300]}", "too short"]
    df = spark.createDataFrame(enumerate(texts), "id long, text string")
    assert [r.kept for r in repetition.judge(df).orderBy("id").collect()] == [True, True, False, False]
    assert repetition.judge(df.limit(0)).collect() == []
