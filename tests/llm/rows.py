"""Small corpora for the tests, all made up."""

import random

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "tu") for b in ("ran", "sel", "tor", "vig", "wun", "zad")]


def prose(seed: int, words: int = 80) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + draw.choice([" ", " ", " ", ".\n"]) for _ in range(words)).strip()


def odd_documents() -> list[tuple]:
    """Ids with NULLs and repeats; NULL, empty, blank, long and repeated texts."""
    long = prose(99, 30_000)
    return [(0, prose(0), "xx", "a"), (1, prose(1), "xx", "a"), (2, prose(0), None, "b"), (3, None, "xx", None),
            (4, "", None, "b"), (5, " \n\t ", "yy", "b"), (6, long, "yy", "a"), (7, long + " end", "yy", "a"),
            (7, prose(7), "yy", "a"), (7, prose(7), "yy", "a"), (None, prose(8), "yy", "a"), (9, "Ünï 日本 \x00 '", "xx", "c")]


SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that the operators use themselves.
CLASHING = ("shard", "slot", "fingerprint", "component_id", "first", "lang_pred", "score", "measures", "host", "label", "node")


def documents(spark, rows=None):
    df = spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA)
    return df.selectExpr("*", *[f"'x' AS {c}" for c in CLASHING])
