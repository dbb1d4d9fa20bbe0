"""Similar vectors against every pair, and connected components."""

import numpy as np
import pyarrow as pa

from devicewire.llm import embeddings
from devicewire.llm.components import components
from devicewire.llm.embeddings import similar_vectors
from devicewire.llm.staging import Staging


def test_links_equal_those_of_every_pair(spark):
    random = np.random.default_rng(1)
    points = random.standard_normal((300, 32))
    points = np.concatenate([points, np.repeat(points[:20], 30, axis=0) + 0.2 * random.standard_normal((600, 32))])
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, []), (902, [0.0] * 32), (903, [float("nan")] * 32), (904, [None] * 32), (905, [1.0, 2.0])]
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    wanted = near.sum(axis=1)
    got = np.array([found[i].n_links for i in range(900)])
    assert (got <= wanted).all() and got.sum() >= 0.999 * wanted.sum()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(900, 906))
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_equal_vectors_link_with_each_other(spark):
    """More copies than one piece of a filter holds, scaled ones among them, and a near neighbour."""
    near = [1.0, 0.1] + [0.0] * 14
    rows = [(i, [1.0] + [0.0] * 15) for i in range(600)] + [(600, [4.0] + [0.0] * 15), (601, near), (None, near), (602, [0.0, 1.0] + [0.0] * 14)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    links = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert len(found) == len(rows)
    assert links == {i: (601, 0, i == 0) for i in range(602)} | {602: (0, 602, True), None: (0, None, True)}
    nothing = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert similar_vectors(nothing).count() == 0


def test_close_vectors_share_a_filter_of_a_large_table():
    """Pairs at cosine 0.9, with the filters of a table of 10 million vectors."""
    random = np.random.default_rng(2)
    one, other = random.standard_normal((2, 2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other = 0.9 * one + np.sqrt(0.19) * other / np.linalg.norm(other, axis=1, keepdims=True)
    rows = pa.RecordBatch.from_pydict({"vec_id": list(range(4000)), "vector": [*one.tolist(), *other.tolist()]})
    (passed,) = embeddings._pass(1118)([rows])
    filters = [set(f) for f in passed.column("filters").to_pylist()]
    assert sum(a.isdisjoint(b) for a, b in zip(filters[:2000], filters[2000:])) <= 4


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 140)]
    links = spark.createDataFrame([*chain, *star, (7, 7)], "a long, b long")
    found = {r.id: r.component_id for r in components(links, Staging(spark, "test"), "c").collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
