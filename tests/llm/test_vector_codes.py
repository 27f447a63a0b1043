"""Vector codes compared with plain k-means over every entry."""

import random

import numpy as np

from freightlens.llm.vector_codes import Grid, compress

SCHEMA = "id bigint, v array<float>, code string, label int, _x int"


def plain(vectors: list[list[float]], parts: int, entries: int, rounds: int, scale: int):
    """Codes, errors and codebooks, every part compared with every entry."""
    x = np.floor(np.array(vectors, np.float32).astype(float) * scale).clip(-2 ** 24, 2 ** 24).astype(int).reshape(len(vectors), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    for last in [False] * rounds + [True]:
        distance = np.stack([((x[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(parts)])
        nearest = distance.argmin(axis=2)
        for p, k in np.ndindex(*books.shape[:2]):
            if not last and (nearest[p] == k).any():
                books[p, k] = x[nearest[p] == k, p].sum(axis=0) // (nearest[p] == k).sum()
    return [bytes(n).hex() for n in nearest.T.astype(np.uint8)], distance.min(axis=2).sum(axis=0).tolist(), books


def test_equals_a_search_of_all_entries(spark):
    draw = random.Random(4)
    vectors = [[draw.gauss(0, 0.1) for _ in range(8)] for _ in range(300)]
    vectors[50:90] = [vectors[7]] * 40
    vectors[100] = [1e30] + [0.0] * 7
    rows = [(i, v, "x", i % 3, 1) for i, v in enumerate(vectors)]
    odd = [(900, None, "x", 1, 1), (901, [0.1, None] * 4, "x", 1, 1), (902, [float("nan")] * 8, "x", 1, 1),
           (903, [float("-inf")] * 8, "x", 1, 1), (904, [0.5] * 4, "x", 1, 1), (905, [], "x", 1, 1)]
    draw.shuffle(rows)
    coded, books = compress(spark.createDataFrame(rows + odd, SCHEMA), "id", "v", parts=2, entries=20, rounds=3)
    got = {r.id: (r.code, r.error) for r in coded.collect()}
    codes, errors, expected = plain(vectors, 2, 20, 3, 1024)
    assert (books == expected).all()
    assert got == dict(enumerate(zip(codes, errors))) | {904: (None, None), 905: (None, None)}
    assert coded.columns == ["id", "label", "_x", "code", "error"]


def test_ties_go_to_the_lower_entry():
    grid = Grid(np.array([[0, 0], [10, 0], [0, 0], [10, 0]]))
    nearest, distance = grid.nearest(np.array([[5, 0], [9, 1], [5, -3], [-40, 7]]))
    assert nearest.tolist() == [0, 1, 0, 0] and distance.tolist() == [25, 2, 34, 1649]


def test_repeated_keys_and_no_rows(spark):
    rows = [(1, [0.5, 0.25], "x", None, 1)] * 3 + [(None, [0.0, 0.0], "x", None, 1)]
    coded, books = compress(spark.createDataFrame(rows, SCHEMA), "id", "v", parts=1)
    assert sorted(r.code for r in coded.collect()) == ["00", "00", "00", "03"] and books.shape == (1, 4, 2)
    coded, books = compress(spark.createDataFrame(rows[:0], SCHEMA), "id", "v")
    assert coded.count() == 0 and books is None
