"""Vector codes, whitening and inner product search against plain computations."""

import hashlib

import numpy as np
import pytest

from textsieve.llm import queries
from textsieve.llm.inner_product_search import SortedLists, highest_inner_products
from textsieve.llm.vector_codes import SplitTree
from textsieve.llm.whitening import fit_whitening

SCHEMA = "vec_id long, embedding array<float>, label int, code string, id long"


def vectors(n=450, length=64, seed=1):
    """Made-up vectors around a few centres, with exact copies, as float32 values."""
    random = np.random.default_rng(seed)
    made = random.normal(size=(5, length))[random.integers(0, 5, n)] * 0.1 + random.normal(size=(n, length)) * 0.1
    made[7:17] = made[3]
    return made.astype(np.float32).astype(float)


def rows_of(made, odd=True):
    rows = [(i, [float(x) for x in v], None if i % 7 == 0 else i % 3, "clash", i) for i, v in enumerate(made)]
    if odd:  # made-up faults: no vector, a null or non-finite component, an empty or short vector
        holes = [[None] + [0.5] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63, [], [1.0, 2.0]]
        rows += [(100_000 + i, v, 1, "x", None) for i, v in enumerate([None, *holes])]
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows_of(vectors()), SCHEMA).repartition(3).write.parquet(f"{path}/full/embeddings.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/empty/embeddings.parquet")
    return path


@pytest.mark.parametrize("entries", [1, 5, 64, 200])
def test_split_tree_finds_the_lowest_of_the_nearest_entries(entries):
    random = np.random.default_rng(entries)
    book = random.integers(-6, 6, (entries, 3))  # small numbers give many ties and repeated entries
    points = random.integers(-9, 9, (2000, 3))
    distances = ((points[:, None] - book[None]) ** 2).sum(axis=2)
    index, squared = SplitTree(book).nearest(points)
    assert (index == distances.argmin(axis=1)).all()
    assert (squared == distances.min(axis=1)).all()


def test_codes_equal_a_plain_computation(spark, folder):
    made = np.floor(256 * vectors()).astype(int)
    parts = made.reshape(len(made), 16, 4)
    code, error, numbers = [""] * len(made), np.zeros(len(made), int), []
    for p in range(16):
        book = parts[:64, p].copy()
        near = lambda: ((parts[:, p, None] - book[None]) ** 2).sum(axis=2)
        for _ in range(2):
            home = near().argmin(axis=1)
            for j in set(home):
                book[j] = parts[home == j, p].sum(axis=0) // (home == j).sum()
        code = [c + f"{j:02x}" for c, j in zip(code, near().argmin(axis=1))]
        error += near().min(axis=1)
        numbers += [str(x) for x in book.ravel()]
    label = [None if i % 7 == 0 else i % 3 for i in range(len(made))]
    found = {r["vec_id"]: r for r in queries.compress_embeddings(spark, f"{folder}/full").collect()}
    assert sorted(found) == list(range(len(made)))
    for i, row in found.items():
        assert (row["code"], row["error"]) == (code[i], error[i])
        assert row["label_error"] == sum(e for e, other in zip(error, label) if other == label[i])
        assert row["codebooks_sha256"] == hashlib.sha256(",".join(numbers).encode()).hexdigest()


def test_whitening_equals_an_eigendecomposition(spark, folder):
    x = np.floor(1024 * vectors()) + 100_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    whitened = (x - x.mean(axis=0)) @ directions[:, :8] / np.sqrt(values[:8])
    found = queries.whiten_embeddings(spark, f"{folder}/full").toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 8 * len(x)
    assert (found["n"] == len(x)).all() and (found["identity_error"] < 1e-9).all()
    ints = x.astype(int)
    assert (found["deviation"].to_numpy()[::8] == ((len(x) * ints - ints.sum(axis=0)) ** 2).sum(axis=1)).all()
    ours = found["whitened"].to_numpy().reshape(-1, 8)
    assert np.allclose(ours * np.sign((ours * whitened).sum(axis=0)), whitened, atol=1e-8)
    assert np.allclose(found["explained"].to_numpy()[:8], values[:8] / values.sum(), rtol=1e-9)


def test_dependent_columns_have_no_whitened_values(spark):
    # Made-up vectors on a line: one component holds all variance.
    table = spark.createDataFrame([([float(i), 2.0 * i, 3.0],) for i in range(20)], "v array<double>")
    fitted = fit_whitening(table, "v")
    assert np.allclose(fitted.explained, [1, 0, 0]) and list(fitted.variances > 0) == [True, False, False]
    assert np.allclose(np.abs(fitted.directions[:, 0]), np.array([1, 2, 0]) / 5**0.5)
    same = fit_whitening(spark.createDataFrame([([1.0, 2.0],)] * 3, "v array<double>"), "v")
    assert not same.variances.any()


@pytest.mark.parametrize("spread", [3, 1000])
def test_sorted_lists_find_the_highest_products(spread):
    random = np.random.default_rng(spread)
    data = random.integers(-spread, spread + 1, (3000, 8))
    data[100:300] = data[5]
    keys = random.permutation(3000)
    lists = SortedLists(keys, data)
    for i in range(0, 400, 9):
        scores = data @ data[i]
        expected = [j for j in np.lexsort((keys, -scores)) if j != i][:10]
        found, products = lists.highest(data[i], 10, keys[i])
        assert list(found) == list(keys[expected]) and list(products) == list(scores[expected])


def test_search_equals_all_products(spark, folder):
    x = np.floor(1024 * vectors()).astype(int)
    found = queries.nearest_embeddings(spark, f"{folder}/full").toPandas()
    assert sorted(set(found["query_id"])) == [0, 100, 200, 300, 400]
    for own, rows in found.sort_values("rank").groupby("query_id"):
        scores = x @ x[own]
        expected = [j for j in np.lexsort((np.arange(len(x)), -scores)) if j != own][:10]
        assert list(rows["rank"]) == list(range(1, 11))
        assert list(rows["vec_id"]) == expected and list(rows["score"]) == list(scores[expected])


def test_repeated_rows_and_few_candidates(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, [-1.0, 0.0]), (3, [1.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    found = highest_inner_products(table, "id", "v", table["id"] == 0).orderBy("rank").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in found] == [(0, 1, 2**19), (0, 1, 2**19), (0, 2, -(2**20))]


@pytest.mark.parametrize("query", [queries.compress_embeddings, queries.whiten_embeddings, queries.nearest_embeddings])
def test_empty_tables_give_empty_results(spark, folder, query):
    full, empty = query(spark, f"{folder}/full"), query(spark, f"{folder}/empty")
    assert empty.count() == 0 and empty.dtypes == full.dtypes
