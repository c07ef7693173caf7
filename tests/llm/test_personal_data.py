"""Personal data against a plain restatement; all addresses, numbers and tokens are made up for the test."""

import re

from tillhouse.llm.personal_data import find_personal_data, mask_personal_data

SCHEMA = "doc_id long, text string, value string, context int"


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def restated(text):
    found = [(m.start(), i, m.end(), k) for i, (k, (p, ok)) in enumerate(KINDS.items()) for m in re.finditer(p, text or "") if ok(m[0])]
    return sorted(found)


def test_fixed_kinds(spark):
    texts = [
        None, "", "é😀 a@b.c_d@e.fé ..@x.y-z. a@b a@@b.c x@y..z", "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255, 1.2.3 9.9.9.999",
        "4111 1111 1111 1111 4111-1111-1111-1111x 4111111111111112 4111  1111 000000000000 12345678901234567890 1",
        "+1 (407) 555-1234 4 +1 (407) 555-1234. +12345678 ++44 20 7946 0958) +1 (", "+4111111111111111 4111.1111.1111.1111",
        "5 4111111111111111", "a" * 50_000 + "@" + "b." * 20_000 + "c " + "1 " * 30_000, "1.1.1.1" * 50,
    ]
    rows = [(i, text, "clash", 0) for i, text in enumerate(texts)]
    for r in find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect():
        assert [tuple(s) for s in r.base] == restated(texts[r.doc_id]), r.doc_id


def test_contexts_lead_to_identifiers_of_other_forms(spark):
    made = [f'Some words api_key = "{i:04x}f00dbeef{i:04d}cafe{i:08x}" end' for i in range(12)]
    texts = [*made, 'then API_KEY = "short-77" follows', "in the year12345 of", "in the year54321 of", "nothing"]
    found = find_personal_data(spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    spans = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in found}
    assert spans[12] == ["short-77"] and len(spans[0][0]) == 28
    assert not spans[13] and not spans[14] and not spans[15]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).collect() == []


def test_masking(spark):
    rows = [(1, "é a@b.cd, +1 407 555 1234, 4111 1111 1111 1111 x", "v", 1), (2, None, "v", 2), (3, "plain", None, 3)]
    masked = mask_personal_data(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [tuple(r) for r in masked] == [(1, "é [email], [phone], [card] x", "v", 1), *rows[1:]]


def test_masking_of_repeated_and_missing_ids(spark):
    rows = [(1, "mail a@b.cd"), (1, "mail a@b.cd"), (1, "x.yz@b.cd or 10.0.0.1"), (1, "plain"), (None, "to a@b.cd"), (None, "to a@b.cd"), (None, None)]
    docs = spark.createDataFrame([(i, t, "v", 0) for i, t in rows], SCHEMA)
    masked = ["[email] or [ip]", "mail [email]", "mail [email]", "None", "plain", "to [email]", "to [email]"]
    assert sorted(str(r.text) for r in mask_personal_data(docs).collect()) == sorted(masked)
