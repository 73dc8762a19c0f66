import random

import pytest
from pyspark.sql import functions as F

from spokewise.llm.fingerprints import add_fingerprint, likeness, selected_hashes, selected_places, with_next
from tests.llm.samples import documents, odd_texts, sentence


def marks(df):
    df = add_fingerprint(df, "text", "marks")
    return {r.doc_id: r for r in df.select("doc_id", "text", selected_hashes(F.col("marks")).alias("hashes"),
                                           selected_places(F.col("marks")).alias("places")).collect()}


@pytest.mark.parametrize("shared", [sentence(random.Random(12), 11), "jihgfedcbaabcde", "in a short text by"])
def test_a_shared_run_is_always_noticed(spark, shared):
    """Texts that share 15 characters in a row (window 8 plus run 8 less 1) share a hash, wherever the run stands."""
    rng = random.Random(13)
    texts = [f"{sentence(rng, rng.randint(1, 40))} {shared} {sentence(rng, rng.randint(1, 40))}" for _ in range(60)]
    got = marks(documents(spark, texts))
    common = set.intersection(*(set(row.hashes) for row in got.values()))
    assert common
    for row in got.values():
        at = [place for value, place in zip(row.hashes, row.places) if value in common]
        assert all("".join(row.text.split())[k:k + 8] in "".join(shared.split()) for k in at)


def test_text_without_spaces_may_be_shifted(spark):
    text = "".join(chr(random.Random(k).randint(0x4E00, 0x9FFF)) for k in range(400))
    one, other = (set(row.hashes) for row in marks(documents(spark, [text, "𝒳" + text])).values())
    assert len(one & other) >= len(one) - 1


def test_every_window_selects_its_rightmost_smallest_hash(spark):
    texts = ["a b c d e f " * 5, sentence(random.Random(14), 50)]
    runs = add_fingerprint(documents(spark, texts), "text", "marks", window_doublings=0)
    every = {r.doc_id: r.h for r in runs.select("doc_id", F.transform(
        F.array_sort(F.arrays_zip(selected_places(F.col("marks")).alias("p"), selected_hashes(F.col("marks")).alias("h"))),
        lambda x: x["h"]).alias("h")).collect()}
    for doc_id, row in marks(documents(spark, texts)).items():
        hashes = every[doc_id]
        want = []
        for k in range(len(hashes) - 7):
            place = min(range(k, k + 8), key=lambda p: (hashes[p], -p))
            want += [place] if place not in want else []
        assert row.places == want


def test_odd_texts(spark):
    got = marks(documents(spark, odd_texts(), marks=1))
    assert [bool(got[i].hashes) for i in range(len(odd_texts()))] == [bool(t and t.strip()) for t in odd_texts()]
    assert got[9].hashes == got[10].hashes


def test_likeness_counts_shared_hashes(spark):
    row = spark.range(1).select(*(likeness(F.array(*map(F.lit, a)).cast("array<long>"), F.array(*map(F.lit, b)).cast("array<long>"))
                                  for a, b in (([1, 2, 3], [2, 3, 4, 4]), ([], []), ([1], [])))).first()
    assert tuple(row) == (0.5, 1.0, 0.0)


def test_next_row_across_ranges(spark):
    keys = random.Random(15).sample(range(10**12), 500)
    df = spark.createDataFrame([(k, f"t{k}") for k in keys], "doc_id long, text string")
    for rows_per_range in (7, 10_000):
        got = {r.doc_id: r.after for r in with_next(df, "doc_id", {"after": "text"}, rows_per_range).collect()}
        order = sorted(keys)
        assert got == {k: f"t{after}" for k, after in zip(order, order[1:] + order[:1])}
    assert with_next(df.limit(0), "doc_id", {"after": "text"}).count() == 0
    assert with_next(df.limit(1), "doc_id", {"after": "text"}).first().after == df.first().text
