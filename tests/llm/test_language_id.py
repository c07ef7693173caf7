"""Language identification on made-up languages with their own letters and endings."""

import random

from tillhouse.llm.language_id import train_language_model

SCHEMA = "doc_id long, text string, lang string, score int"


def made_up(rng, lang, words):
    ends = {"aa": ["ing", "the", "wh"], "bb": ["sch", "ung", "ß"], "cc": ["eau", "ç", "oi"]}[lang]
    return " ".join(rng.choice("mnrtl") + rng.choice(ends) for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, lang, rng.choice([3, 20, 200])), lang, 0) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    model = train_language_model(spark.createDataFrame([*rows, (900, None, "aa", 0), (901, "mnr", None, 0)], SCHEMA))
    unseen = [(i, made_up(rng, lang, 30), None, 0) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    odd = [(100, None, "aa", 0), (101, "", "aa", 0), (102, "12 !? \n", "aa", 0), (103, "MING " * 50_000, None, 0)]
    found = {r.doc_id: r for r in model.predict(spark.createDataFrame(unseen + odd, SCHEMA)).collect()}
    assert sum(found[i].lang_pred == ["aa", "bb", "cc"][i % 3] for i in range(60)) >= 57
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (100, 101, 102))
    kept = model.keep_known(spark.createDataFrame(unseen + odd, SCHEMA), 0.5).collect()
    assert {tuple(r) for r in kept} == {r for r in unseen + odd if found[r[0]].score >= 0.5}
    assert found[103].lang_pred == "aa" and all(0 <= r.score <= 1 for r in found.values())


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = train_language_model(empty)
    assert model.predict(empty).collect() == []
    assert model.predict(spark.createDataFrame([(1, "text", None, 0)], SCHEMA)).first().lang_pred == "und"
