import numpy as np
import pytest

from spokewise.llm.embedding_dedup import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, least=0.98):
    sound = [(i, np.array(v, dtype=float), l) for i, v, l in rows
             if v and l is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links, root = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}

    def find(x):
        return x if root[x] == x else find(root[x])

    for k, (i, v, l) in enumerate(sound):
        for j, w, m in sound[:k]:
            if l == m and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= least:
                links[i], links[j] = links[i] + 1, links[j] + 1
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (links[i], find(i), find(i) == i) for i in links}


@pytest.mark.parametrize("cell_rows", [16, 4096])
def test_every_link_is_found(spark, cell_rows):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 8))
    vectors = centres[rng.integers(0, 12, 400)] + rng.normal(size=(400, 8)) * rng.choice([0.0, 0.05, 0.2, 1.0], (400, 1))
    rows = [(i, np.float32(v).tolist(), int(i % 2)) for i, v in enumerate(vectors)]
    got = link_vectors(spark.createDataFrame(rows, SCHEMA), cell_rows=cell_rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == expected(rows)


def test_unusable_vectors_link_with_nothing(spark):
    one = [1.0, 2.0]
    rows = [(0, one, 1), (1, one, 1), (2, [2.0, 4.0], 1), (3, one, None), (4, None, 1), (5, [], 1), (6, [0.0, 0.0], 1),
            (7, [float("nan"), 1.0], 1), (8, [float("inf"), 1.0], 1), (9, [None, 1.0], 1), (10, one, 2), (11, [1.0, 2.0, 0.0], 1)]
    got = link_vectors(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n_links", "2 as cell")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == expected(rows)
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_without_groups_are_sent_to_few_places(spark, monkeypatch):
    """Vectors all over the place lie near most borders between cells; they are not copied into each of these cells."""
    stored = []

    def spy(df):
        df = df.checkpoint()
        if "at_home" in df.columns:
            stored.append(df.count())
        return df

    monkeypatch.setattr("spokewise.llm.embedding_dedup.durable", spy)
    vectors = np.random.default_rng(9).normal(size=(3000, 32))
    vectors[1] = vectors[0] + 0.01
    rows = [(i, np.float32(v).tolist(), i // 2 % 10) for i, v in enumerate(vectors)]
    got = link_vectors(spark.createDataFrame(rows, SCHEMA), cell_rows=300).collect()
    assert sorted((r.vec_id, r.component_id) for r in got if r.n_links) == [(0, 0), (1, 0)]
    assert stored == [3000]
