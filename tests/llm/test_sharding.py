import random

from spokewise.llm.sharding import difference_partition, shard_documents
from tests.llm.samples import documents, odd_texts, sentence


def test_differencing_balances_many_sizes():
    rng = random.Random(2)
    sizes = [rng.randint(1, 10_000) for _ in range(500)]
    sums = [0] * 7
    for size, part in zip(sizes, difference_partition(sizes, 7)):
        sums[part] += size
    assert max(sums) - min(sums) <= 5


def test_differencing_takes_few_or_no_sizes():
    assert difference_partition([], 3) == []
    assert difference_partition([5], 3) in ([0], [1], [2])
    assert len(set(difference_partition([4, 4, 4], 3))) == 3


def test_shards_are_even_whole_groups_and_gapless(spark):
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(1, 60)) for _ in range(300)]
    placed = shard_documents(documents(spark, texts + texts[:40] + odd_texts(), shard=9, size=9)).collect()
    assert len(placed) == 340 + len(odd_texts())
    groups, slots = {}, {}
    for row in placed:
        groups.setdefault((row.text_crc32, row.size), set()).add(row.shard)
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(len(shards) == 1 for shards in groups.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_no_documents_no_shards(spark):
    assert shard_documents(documents(spark, [])).count() == 0
