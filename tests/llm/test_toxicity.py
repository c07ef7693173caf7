"""Toxicity on made-up texts whose insults are made-up words."""

import random

from tillhouse.llm.toxicity import train_toxicity_model

SCHEMA = "doc_id long, text string, toxic string"
LABELS = "doc_id long, toxic int, text int"


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    bad = [f"zog{c}" for c in "abcdefgh"]
    rows, labels = [], []
    for i in range(600):
        words = [f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(rng.choice([5, 50, 300]))]
        if i % 5 == 0:
            for _ in range(rng.randrange(1, 5)):
                words.insert(rng.randrange(len(words)), rng.choice(bad).upper() + "!!")
        rows.append((i, " ".join(words), None))
        labels.append((i, int(i % 5 == 0), 0))
    odd = [(900, None, None), (901, "", None), (902, "zoga " * 50_000, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    model = train_toxicity_model(docs, spark.createDataFrame([*labels[:400], (900, 1, 0), (901, None, 0)], LABELS))
    found = {r.doc_id: r.score for r in model.score(docs).collect()}
    assert sum((found[i] >= 0.3) == (i % 5 == 0) for i in range(400, 600)) >= 196
    assert found[900] == found[901] < 0.3 <= found[902] and all(0 <= s <= 1 for s in found.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], SCHEMA)
    model = train_toxicity_model(docs, spark.createDataFrame([], LABELS))
    assert 0 <= model.score(docs).first().score < 0.3
    assert model.score(docs.limit(0)).collect() == []
