"""Preference formatting; all chat turns are made up for the test."""

from tillhouse.llm.preferences import format_preferences

SCHEMA = "pair_id long, side string, turn int, role string, text string, prompt string"


def render(turns):
    return "".join(f"<|im_start|>{r or ''}\n{t or ''}<|im_end|>\n" for r, t in turns)


def test_prefix_completions_and_masks(spark):
    ask, good, bad = ("user", "Hé 😀?"), ("assistant", "Fine"), ("assistant", "No")
    again, null = ("user", "And?"), ("assistant", None)
    pairs = {
        1: ([ask, good], [ask, bad], 1),
        2: ([ask, good, again, good], [ask, good, again, bad, again, good], 3),
        3: ([ask, good], [ask, good], 2),
        4: ([ask], [ask, good], 1),
        5: ([good], [bad], 0),
        6: ([ask, null], [ask, ("assistant", "")], 1),
        7: ([], [ask, good], 0),
        8: ([("user", "x" * 100_000), good] * 50, [("user", "x" * 100_000), good] * 49 + [bad], 98),
    }
    rows = [(i, side, n, *turn, None) for i, (a, b, _) in pairs.items() for side, turns in (("chosen", a), ("rejected", b)) for n, turn in enumerate(turns)]
    rows += [rows[0], (None, "chosen", 0, "user", "x", None), (1, None, 9, "user", "x", None)]
    found = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert set(found) == set(pairs)
    for i, (chosen, rejected, common) in pairs.items():
        r = found[i]
        assert r.n_prompt_turns == common and r.prompt == render(chosen[:common])
        for text, mask, turns in ((r.chosen, r.chosen_mask, chosen), (r.rejected, r.rejected_mask, rejected)):
            assert text == render(turns[common:])
            learned = [f"{t or ''}<|im_end|>\n" for role, t in turns[common:] if role == "assistant"]
            assert [text[s.start : s.end] for s in mask] == learned


def test_empty_table(spark):
    assert format_preferences(spark.createDataFrame([], SCHEMA)).collect() == []
