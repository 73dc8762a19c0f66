import random

from spokewise.llm.components import connected_components


def test_chains_stars_and_cycles(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    random.Random(12).shuffle(chain)
    links = chain + [(7, k) for k in range(8, 40)] + [(1, 2), (2, 3), (3, 1), (5, 5), (2, 1)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(100, 161)}, **{k: 7 for k in range(7, 40)}, 1: 1, 2: 1, 3: 1}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
