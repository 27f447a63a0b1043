"""Operators over documents, compared with plain Python on small made-up tables with odd rows."""

import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freightlens.llm import bpe, language, line_dedup, minhash, packing, quality_rules, sharding, simhash
from tests.llm.rows import documents, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


def test_quality_measures(docs):
    rows = quality_rules.measure(docs.select("doc_id", "text")).collect()
    assert len(rows) == len(odd_documents())
    for r in rows:
        words = WORD.findall(r.text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        assert tuple(r.measures) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")),
                                     len(lines) - len(set(lines)), len(covered))


def test_a_host_that_mostly_fails_is_rejected(spark):
    rows = [(i, prose(i), None, "good") for i in range(40)] + [(100 + i, "few words", None, "bad") for i in range(60)]
    judged = quality_rules.judge(documents(spark, [*rows, (500, prose(500), None, "bad")])).collect()
    assert {r.doc_id for r in judged if r.kept} == set(range(40))
    kept = quality_rules.keep_good(documents(spark, [*rows, (500, prose(500), None, "bad")]))
    assert {r.doc_id for r in kept.collect()} == set(range(40)) and "text" in kept.columns


def test_shards_move_only_into_the_new_one(spark, docs):
    many = spark.range(3000).selectExpr("id AS doc_id")
    both = sharding.shard_of(sharding.shard_of(many, "doc_id", sharding.even_tree(16)), "doc_id",
                             sharding.even_tree(17), "grown").collect()
    assert all(r.grown in (r.shard, 16) for r in both) and any(r.grown == 16 for r in both)
    assert max(Counter(r.shard for r in both).values()) < 2 * 3000 / 16
    slots = sharding.number_slots(sharding.shard_of(docs, "doc_id", sharding.even_tree(3))).collect()
    for shard in {r.shard for r in slots}:
        own = sorted(r.slot for r in slots if r.shard == shard)
        assert own == list(range(len(own)))


def test_encoding_equals_the_tokenizers_library():
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder, decoder = bpe.Encoder(bpe.read_definition()), bpe.Decoder(bpe.read_definition())
    texts = [t for _, t, _, _ in odd_documents() if t] + [
        "", "It's WE'LL 123 ½ ９", "a<|endoftext|>b", "ΑΣ Σς İx ẞ é", "x\x1cy z​q", "🙂🙂👍🏽 aaaaaaaaaaaa"]
    for text in texts:
        ids = known.encode(text, add_special_tokens=False).ids
        assert memoryview(encoder.encode(text)).cast("I").tolist() == ids
        assert decoder.decode(encoder.encode(text)) == known.decode(ids, skip_special_tokens=False)


def test_tokens_of_odd_documents(spark, docs):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = bpe.tokenize(docs.withColumnRenamed("label", "ids"), "text", bpe.read_definition()).collect()
    expected = [known.encode(t or "", add_special_tokens=False).ids for _, t, _, _ in odd_documents()]
    assert sorted(memoryview(r.ids).cast("I").tolist() for r in rows) == sorted(expected)
    assert sorted(r.decoded for r in rows) == sorted(known.decode(ids, skip_special_tokens=False) for ids in expected)
    assert bpe.tokenize(documents(spark, []), "text", bpe.read_definition()).count() == 0


def test_packing_keeps_every_token_once(docs):
    rows = packing.packed_documents(docs).collect()
    assert sum(r.start == 0 for r in rows) == len(odd_documents())
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY


def test_fill_finds_the_best_sum():
    assert packing.fill({7: 1, 5: 3, 2: 1}, 12) == {7: 1, 5: 1}
    assert packing.fill({7: 1, 5: 1}, 11) == {7: 1}
    assert packing.fill({}, 3) == {}


def test_simhash_groups(spark, docs):
    rows = simhash.group_near(docs.select("doc_id", "text", "label", "first")).collect()
    prints = [r.fingerprint % (1 << 64) for r in rows]
    group = list(range(len(rows)))
    for i in group:
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    for g in set(group):
        members = [r for r, x in zip(rows, group) if x == g]
        ids = [r.doc_id for r in members if r.doc_id is not None]
        assert {r.component_id for r in members} == {min(ids, default=None)}
        assert sum(r.first for r in members) == 1


def test_fingerprint_index_is_not_broadcast(spark, scratch_dir):
    prints = [0, 1, 7, 1 << 40, -1]
    spark.createDataFrame([(p,) for p in prints], "fingerprint bigint").write.parquet(f"{scratch_dir}/prints")
    pairs = simhash.near_fingerprints(spark.read.parquet(f"{scratch_dir}/prints"), 2)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {(r.a, r.b) for r in pairs.collect()} == {(0, 1), (1, 7), (0, 1 << 40), (1, 1 << 40)}


def test_shortened_texts_are_made_once_if_filtered(spark):
    left = line_dedup.remove_repeated_lines(documents(spark, [(1, "a\nb", None, None), (2, "a", None, None), (3, "a\nc", None, None)]))
    kept = left.where("lines_removed = 0 OR text <> ''").withColumn("size", F.length("text"))
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {(r.doc_id, r.text, r.size) for r in kept.collect()} == {(1, "a\nb", 3), (3, "c", 1)}


def test_line_dedup(spark):
    a, b = "one two three four five six", "one two three four FIVE six"
    rows = [(1, f"{a}\n\nshort line", None, None), (2, f"{b}\nshort line\nshort text", None, None),
            (3, f"one two three four five six seven\n{a}", None, None), (None, "new words", None, None), (5, None, None, None)]
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_repeated_lines(documents(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("short text", 2), 3: ("", 2), None: ("new words", 0), 5: (None, 0)}
    assert line_dedup.is_near(b"a b c d", b"b c d a") and not line_dedup.is_near(b"a b c d", b"a x c y")


def test_lines_are_made_from_few_texts_at_a_time():
    texts = pa.RecordBatch.from_pydict({"id": range(1000), "row": range(1000), "text": [b"one line\n\nand another"] * 1000})
    made = list(line_dedup.lines_of(iter([texts])))
    assert sum(b.num_rows for b in made) == 2000 and max(b.num_rows for b in made) <= 2 * line_dedup.ROWS


def test_near_lines_with_shifted_words(spark):
    # Made-up lines: one lacks a word early, the other one late.
    rows = [(1, "the report was sent to all members", None, None), (2, "report was sent to all members today", None, None)]
    got = {r.doc_id: r.lines_removed for r in line_dedup.remove_repeated_lines(documents(spark, rows)).collect()}
    assert got == {1: 0, 2: 1}


def test_near_lines_share_a_key():
    for n in range(5, 30):
        line = [b"%d" % i for i in range(n)]
        for i in range(n):
            left = line[:i] + line[i + 1:]
            others = [left] * (n > 5) + [left[:j] + [b"new"] + left[j:] for j in range(n)]
            for other in others:
                assert line_dedup.is_near(b" ".join(line), b" ".join(other))
                assert set(line_dedup.thirds(line)) & set(line_dedup.thirds(other)), (line, other)


def test_language_of_held_out_texts(spark):
    # Two made-up languages with different letters.
    other = lambda i: prose(i).translate(str.maketrans("aeiou", "yäöüé"))
    rows = [(i, prose(i) if i % 2 else other(i), "xx" if i % 2 else "yy", "s") for i in range(120)]
    network = language.fit(documents(spark, rows[:80]))
    odd = [(200, None, None, None), (201, "12 3", None, None), (202, "", None, None)]
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(documents(spark, rows[80:] + odd), network).collect()}
    assert sum(got[r[0]][0] == r[2] for r in rows[80:]) >= 38
    assert all(got[r[0]] == ("und", 0.0) for r in odd)


def test_every_labelled_language_is_learned(spark):
    # Made-up languages: 250 with one text each, and one whose only text comes 3,000 times.
    rows = [(i, prose(i, 20), f"l{i}", "s") for i in range(250)] + [(1000 + i, prose(999), "copies", "s") for i in range(3000)]
    network = language.fit(documents(spark, rows), texts_per_language=5)
    assert network.languages == sorted({r[2] for r in rows})


def test_copy_groups_and_likeness(spark):
    text = prose(5, 200)
    rows = [(1, text, None, None), (2, text, None, None), (3, text + " more", None, None), (4, prose(6), None, None),
            (5, None, None, None), (6, "", None, None)]
    groups = {r.doc_id: r.group for r in minhash.copy_groups(documents(spark, rows)).collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}
    assert (minhash.signature(text.encode()) == minhash.signature(text.encode())).all()


def test_copy_groups_follow_chains_of_edits(spark):
    # Made-up texts, each the one before with a word changed.
    draw, words, rows = random.Random(3), prose(11, 70).split(), []
    for i in draw.sample(range(40), 40):
        rows.append((i, " ".join(words), None, None))
        words[draw.randrange(len(words))] = f"new{i}"
    sets = {r[0]: set(minhash.shingles(r[1].encode()).tolist()) for r in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if len(sets[a] & sets[b]) >= minhash.SIMILARITY * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = minhash.copy_groups(documents(spark, rows)).collect()
    assert {r.doc_id: r.group for r in got} == group and len(set(group.values())) < 5


def test_empty_tables(spark):
    none = documents(spark, [])
    assert quality_rules.judge(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert simhash.group_near(none).count() == 0
    assert packing.packed_documents(none).count() == 0
    assert language.identify(none, language.fit(none)).count() == 0
    assert minhash.copy_groups(none).count() == 0
