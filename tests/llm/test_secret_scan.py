"""Secret scans on texts with made-up credentials."""

import random
import re

from freightlens.llm.secret_scan import KINDS, SYMBOLS, find_secrets
from tests.llm.rows import documents, odd_documents, prose


def spans(row) -> list[tuple]:
    return [(KINDS[s.kind], s.start, s.end) for s in row.spans]


def test_known_kinds(spark):
    # All values are made up for this test.
    texts = ['é API_KEY: "abcd1234" x', "token==short", "passwd = 'a.b/c+d-e' secret=12345678", "ſecret=12345678 toKen=12345678",
             "AKIA" + "Z" * 12 + " AKIASHORT AKIAAKIA1234567890", "f" * 31 + " " + "0a" * 16 + "g", "token=token=abcdefgh",
             "password = " + "0a" * 20]
    got = {r.doc_id: spans(r) for r in find_secrets(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()}
    assert got == {
        0: [("assign", 2, 20)], 1: [], 2: [("assign", 0, 19), ("assign", 21, 36)], 3: [("assign", 16, 30)],
        4: [("access", 0, 16), ("access", 27, 45)], 5: [("hex", 32, 64)], 6: [("assign", 0, 20)],
        7: [("assign", 0, 51), ("hex", 11, 51)]}


def test_random_tokens_stand_out_from_written_ones(spark):
    # Made-up keys among long written tokens: joined words, paths and numbers.
    draw = random.Random(5)
    keys = {i: "".join(draw.choice(SYMBOLS + "+/") for _ in range(44)) for i in range(0, 200, 10)}
    rows = []
    for i in range(200):
        words = re.findall("[a-z]+", prose(i))
        written = ["".join(words[:9]), "-".join(words[9:16]) + "-2023-05-12", "/" + "/".join(words[16:24]),
                   "".join(w.capitalize() for w in words[24:32]), str(draw.randrange(10 ** 24, 10 ** 25))]
        rows.append((i, " ".join([prose(i), *written, keys.get(i, "")]), None, None))
    got = {r.doc_id: spans(r) for r in find_secrets(documents(spark, rows)).collect()}
    for i, text, _, _ in rows:
        place = [("random", text.index(keys[i]), text.index(keys[i]) + 44)] if i in keys else []
        assert got[i] == place, text


def test_odd_documents(spark):
    found = find_secrets(documents(spark).withColumnRenamed("label", "spans"))
    assert found.count() == len(odd_documents()) and all(r.spans == [] for r in found.collect())
    assert find_secrets(documents(spark, [])).count() == 0
