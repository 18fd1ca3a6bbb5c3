"""Prompt and completions of made-up conversation pairs."""

from gridpulse.llm import preferences
from gridpulse.llm.preferences import format_preferences

U, A = "user", "assistant"
SCHEMA = "pair_id long, side string, turn long, role string, text string"


def parts(spark, pairs):
    rows = [(p, side, i, role, text) for p, sides in pairs.items() for side, turns in sides.items() for i, (role, text) in enumerate(turns)]
    out = {}
    for r in sorted(format_preferences(spark.createDataFrame(rows + rows[:2], SCHEMA)).collect(), key=lambda r: r.turn):
        trained = None if r.loss_start is None else r.rendered[r.loss_start : r.loss_end]
        out.setdefault((r.pair_id, r.part), []).append((r.rendered, trained))
    return out


def test_common_turns_are_the_prompt(spark):
    hello, fine, bye = (U, "hello"), (A, "fine"), (U, "bye")
    found = parts(
        spark,
        {
            1: {"chosen": [hello, fine, bye, (A, "good")], "rejected": [hello, fine, bye, (A, "bad")]},
            2: {"chosen": [hello, (A, "x"), bye], "rejected": [hello, (A, "y"), bye]},
            3: {"chosen": [hello, fine], "rejected": [hello, fine]},
            4: {"chosen": [hello, fine], "rejected": [hello]},
            5: {"chosen": [(None, None)], "rejected": [(U, "")]},
        },
    )
    assert [x[0] for x in found[1, "prompt"]] == ["<|user|>\nhello<|end|>\n", "<|assistant|>\nfine<|end|>\n", "<|user|>\nbye<|end|>\n"]
    assert all(x[1] is None for x in found[1, "prompt"])
    assert found[1, "chosen"] == [("<|assistant|>\ngood<|end|>\n", "good<|end|>\n")]
    assert found[1, "rejected"] == [("<|assistant|>\nbad<|end|>\n", "bad<|end|>\n")]
    assert found[2, "chosen"] == [("<|assistant|>\nx<|end|>\n", "x<|end|>\n"), ("<|user|>\nbye<|end|>\n", None)]
    assert len(found[3, "prompt"]) == 2 and (3, "chosen") not in found
    assert len(found[4, "prompt"]) == 1 and len(found[4, "chosen"]) == 1 and (4, "rejected") not in found
    assert found[5, "prompt"] == [("<|user|>\n<|end|>\n", None)]


def test_null_keys_and_empty_table(spark):
    df = spark.createDataFrame([(None, "chosen", None, A, "a"), (None, "rejected", None, A, "b")], SCHEMA)
    assert sorted(r.part for r in format_preferences(df).collect()) == ["chosen", "rejected"]
    assert format_preferences(df.limit(0)).collect() == []


def test_one_row_holds_both_completions_of_a_pair(spark):
    """Made-up turns: the two sides part at the assistant's first answer; the rejected one stops there."""
    chosen = [("user", "hi"), ("assistant", "good"), ("user", "more"), ("assistant", "")]
    rejected = [("user", "hi"), ("assistant", "bad")]
    rows = [(7, side, i, role, text) for side, turns in (("chosen", chosen), ("rejected", rejected)) for i, (role, text) in enumerate(turns)]
    rows += [(8, side, None, "user", "same") for side in ("chosen", "rejected")]
    df = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")
    found = {r.pair_id: r for r in preferences.assemble(preferences.format_preferences(df)).collect()}
    pair, end = found[7], preferences.TURN_END
    assert pair.prompt == f"<|user|>\nhi{end}"
    assert pair.chosen == f"<|assistant|>\ngood{end}<|user|>\nmore{end}<|assistant|>\n{end}"
    assert [pair.chosen[a:b] for a, b in pair.chosen_spans] == [f"good{end}", end]
    assert [pair.rejected[a:b] for a, b in pair.rejected_spans] == [f"bad{end}"]
    assert tuple(found[8]) == (8, f"<|user|>\nsame{end}", "", [], "", [])
