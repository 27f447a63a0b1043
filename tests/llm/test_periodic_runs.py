"""Periodic runs compared with a search at every period."""

import random

from freightlens.llm.periodic_runs import describe, find_periodic, summarize
from tests.llm.rows import documents, odd_documents


def plain_runs(words: list, least: int = 12) -> list[tuple]:
    """Every maximal repetition, found by trying all periods at all words."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            part = words[start:start + length]
            shorter = any(part[q:] == part[:-q] for q in range(1, period))
            if at > start and length >= max(least, 2 * period) and not shorter:
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_equals_a_search_at_every_period():
    draw = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(draw.randrange(1, 5)):
            variety = draw.choice([1, 2, 3, 10, 40])
            words = [str(draw.randrange(variety)) for _ in range(draw.randrange(70))]
            if words:
                start, period = draw.randrange(len(words)), draw.randrange(1, 12)
                for i in range(start, min(len(words), start + draw.randrange(60))):
                    words[i] = words[start + (i - start) % period]
            texts.append(words)
        runs, left = describe([" ".join(w).encode() for w in texts], 12)
        for words, got, rest in zip(texts, runs, left):
            expected = plain_runs(words)
            dropped = {i for start, length, q in expected for i in range(start + q, start + length)}
            assert [tuple(r) for r in got.tolist()] == expected
            assert rest.decode().split() == [w for i, w in enumerate(words) if i not in dropped]


def test_odd_documents(spark):
    docs = documents(spark, [*odd_documents(), (20, "a b " * 8 + "c", None, None), (21, "z " * 5000, None, None)])
    found = find_periodic(docs.withColumnRenamed("shard", "runs"))
    assert found.columns[-2:] == ["runs", "collapsed"] and found.count() == docs.count()
    got = {r.doc_id: r for r in found.collect()}
    assert [tuple(r) for r in got[20].runs] == [(0, 16, 2)] and got[20].collapsed == "a b c"
    assert [tuple(r) for r in got[21].runs] == [(0, 5000, 1)] and got[21].collapsed == "z"
    assert all(got[i].runs == [] and got[i].collapsed == "" for i in (3, 4, 5))
    rows = {r.doc_id: r for r in summarize(found).collect()}
    assert rows[20][1:6] == (1, 0, 16, 2, 8000) and rows[3][1:6] == (0, None, None, None, None)
    assert None not in rows[3][6:]
    assert find_periodic(documents(spark, [])).count() == 0
