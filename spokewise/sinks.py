"""Writing tables, and a journal of finished steps that lets a stopped job resume.

Tables are Parquet folders. A job never overwrites a folder it reads: every step
writes its own folder, and only the journal entry written after a successful
write makes the step count as done. A stop mid-write therefore leaves no table
that any later step would read.
"""

from __future__ import annotations

import json
import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("spokewise")


def write_table(df: DataFrame, path: str, types: dict | None = None) -> str:
    """Replace the table at ``path`` with ``df``, casting only the columns named in ``types``."""
    if types:
        df = df.withColumns({name: F.col(name).cast(dtype) for name, dtype in types.items()})
    df.write.mode("overwrite").parquet(path)
    return path


def create_tables(spark: SparkSession, root: str, specs) -> dict[str, str]:
    """Create each target of ``specs`` as an empty typed table below ``root``; return the paths.

    Tables that already exist are left as they are.
    """
    paths = {spec.name: f"{root.rstrip('/')}/{spec.name}" for spec in specs}
    for spec in specs:
        spec.empty(spark).write.mode("ignore").parquet(paths[spec.name])
    return paths


def describe_tables(spark: SparkSession, root: str, specs) -> DataFrame:
    """One row per column of each table of ``specs`` below ``root``: its place, type, whether it is a key, and the table's rows."""
    described = None
    for spec in specs:
        table = spark.read.parquet(f"{root.rstrip('/')}/{spec.name}")
        columns = F.array(*(F.struct(F.lit(k).alias("position"), F.lit(f.name).alias("column_name"),
                                     F.lit(f.dataType.simpleString()).alias("column_type"), F.lit(f.name in spec.keys).alias("is_key"))
                            for k, f in enumerate(table.schema.fields, 1)))
        rows = (table.agg(F.count("*").alias("table_rows")).withColumn("column", F.explode(columns))
                .select(F.lit(spec.name).alias("table_name"), "column.*", "table_rows"))
        described = rows if described is None else described.union(rows)
    return described


def write_table_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` to ``path`` and return its row count, observed during the write."""
    from pyspark.sql import Observation
    obs = Observation("rows")
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


class StepJournal:
    """Finished steps of one job run, kept as small JSON records below ``root``.

    The records lie on the same file system as the run's tables. Each is written to a
    temporary name and renamed into place.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/_journal"
        self._done: dict[str, dict] | None = None
        self._lock = threading.Lock()

    def _open(self, name: str):
        """The file system of the journal, and one of its paths."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def finished(self) -> dict[str, dict]:
        with self._lock:
            if self._done is None:
                files, records = self._open("*.json")
                some = files.globStatus(records)
                found = self.spark.read.text(f"{self.root}/*.json", wholetext=True).collect() if some else []
                records = [json.loads(row["value"]) for row in found]
                self._done = {record["step"]: record["info"] for record in records}
            return self._done

    def is_done(self, step: str) -> bool:
        return step in self.finished()

    def mark(self, step: str, **info) -> None:
        self.finished()
        files, draft = self._open(f".{step}.tmp")
        stream = files.create(draft, True)
        stream.write(bytearray(json.dumps({"step": step, "info": info}, default=str), "utf-8"))
        stream.close()
        files.rename(draft, self._open(f"{step}.json")[1])
        self._done[step] = info
        log.info("step %s done %s", step, info)
