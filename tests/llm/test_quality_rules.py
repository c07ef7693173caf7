"""Quality measures against a plain restatement."""

import random
import re
from collections import Counter

from tillhouse.llm.quality_rules import measure_quality

SCHEMA = "doc_id long, text string, n_words string, m int"


def restated(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))


def test_measures_and_verdict(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t\x0b", "one", "a a a", "a a a a", "a b c a b c", "x\n\nx\n x\nx", "😀 é#| <b>\r\ntwo three"]
    texts += [" ".join(rng.choice("the of and cat dog".split()) + rng.choice(["", "\n", "\n", "#"]) for _ in range(n)) for n in (3, 10, 60, 60, 400)]
    texts += [" ".join(f"the w{i}" for i in range(n)) for n in (24, 25, 2000)]
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)]
    found = {r.doc_id: r for r in measure_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text in enumerate(texts):
        r, expected = found[i], restated(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert r.kept == (not r.failed_rules) and not (r.kept and r.base_failed)
    assert found[len(texts) - 1].kept and found[len(texts) - 2].kept and not found[len(texts) - 3].kept


def test_empty_table(spark):
    assert measure_quality(spark.createDataFrame([], SCHEMA)).collect() == []
