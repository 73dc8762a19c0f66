"""Matched bike ids equal comparing every pair of ids."""

import itertools
import random

from spokewise.plans.bike_matches import bike_matches, one_edit_pairs


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_pairs_equal_comparing_all_ids(spark):
    rng = random.Random(6)
    ids = sorted({"".join(rng.choices("aAé🙂 0", k=rng.randrange(0, 5))) for _ in range(250)})
    own, listed = ids[::2] + [None, "7 ", "12"], ids[1::2] + [None, "7", "21", ""]
    found = one_edit_pairs(spark.createDataFrame([(i,) for i in own], "bike_id string"),
                           spark.createDataFrame([(i,) for i in listed], "listed_bike_id string")).collect()
    want = {(a, b) for a, b in itertools.product(own, listed) if a is not None and b is not None and one_apart(a, b)}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_matches_tell_how_often_the_listed_bike_is_ridden(spark):
    bikes = spark.createDataFrame([("B7", "M", 1), ("b7x", "N", 2), (None, "O", 3)], "bike_id string, manufacturer string, price_eur int")
    trips = spark.sql("""select col1 as trip_id, timestamp_seconds(col2) as loaded_at, col3 as bike_id
                         from values (1, 1, 'B7'), (1, 2, 'b7'), (2, 1, 'b7x'), (2, 1, 'b7x'), (3, 1, 'b7x')""")
    found = bike_matches(spark.createDataFrame([("b7",), ("zz",)], "bike_id string"), bikes, trips)
    assert sorted(map(tuple, found.collect())) == [("b7", "B7", "M", 1, 0), ("b7", "b7x", "N", 2, 2)]
