import subprocess
import sys

import pyarrow as pa

from spokewise.llm.common import few_rows

FREED_BATCHES = """
import pyarrow as pa
from spokewise.llm.common import release_memory

def held():
    return int(open("/proc/self/statm").read().split()[1]) * 4096 / 1e6

release_memory()
before = held()
batches = [pa.array(["some made-up text " * 300] * 10) for _ in range(2000)]
most = held()
del batches
release_memory()
print(before, most, held())
"""


def test_memory_of_arrow_batches_is_given_back():
    # In a process of its own, as nothing else may take or free memory meanwhile.
    out = subprocess.run([sys.executable, "-c", FREED_BATCHES], capture_output=True, text=True, check=True).stdout
    before, most, after = map(float, out.split())
    assert most - before > 80 and after - before < (most - before) / 2


def test_few_rows_keep_all_rows_in_order():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(size))}) for size in (5, 0, 2)]
    assert [batch["n"].to_pylist() for batch in few_rows(iter(batches), 2)] == [[0, 1], [2, 3], [4], [0, 1]]
