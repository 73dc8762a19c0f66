"""Stored SQL files, each named after the table it fills, run in the order in which they need each other."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokewise.plans.params import BIKE_TYPE, CITY, CURRENCY, SINCE, STATION_STATUS
from spokewise.sinks import write_table_counted

# Named values that the warehouse's queries take, as ``:since`` and so on.
DEFAULT_VALUES = {"since": SINCE, "bike_type": BIKE_TYPE, "status": STATION_STATUS, "currency": CURRENCY, "city": CITY}

# The warehouse's own queries by table; they read the feeds and the ingested lookups.
WAREHOUSE_QUERIES = {
    "usage": r"""
SELECT CAST(t.start_time AS DATE) AS date, t.start_station_id AS station_id, t.start_station_name AS station_name, t.bike_id,
       sum(t.duration_minutes) AS minutes_in_use
FROM trips t JOIN stations s ON t.start_station_id = s.station_id
WHERE s.status = :status AND t.bike_type = :bike_type AND t.start_time >= :since
  AND t.end_station_id RLIKE '\\A[+-]?[0-9]+\\z' AND try_cast(t.end_station_id AS BIGINT) = t.start_station_id
GROUP BY ALL
""",
    "enriched": """
SELECT u.*, w.temperature, b.manufacturer, CAST(round(b.price_eur * r.rate, 0) AS DECIMAL(38,9)) AS bike_price_czk
FROM usage u JOIN bikes b ON u.bike_id = b.bike_id JOIN rates r ON u.date = r.date AND r.currency_code = :currency
     JOIN weather w ON u.date = w.date AND w.city = :city
""",
    "makers": """
SELECT date, manufacturer, sum(minutes) AS total_minutes, count(bike_id) AS bikes, sum(price) AS total_price_czk
FROM (SELECT date, manufacturer, bike_id, sum(minutes_in_use) AS minutes, max(bike_price_czk) AS price
      FROM enriched GROUP BY date, manufacturer, bike_id)
GROUP BY date, manufacturer
""",
}


def read_queries(spark: SparkSession, folder: str) -> dict[str, str]:
    """The text of every ``.sql`` file in ``folder`` (any Hadoop-compatible path) by its name."""
    files = spark.read.text(f"{folder.rstrip('/')}/*.sql", wholetext=True).select(F.col("_metadata.file_name").alias("name"), "value")
    return {row["name"].removesuffix(".sql"): row["value"] for row in files.collect()}


class MissingTable(ValueError):
    """A query reads a table that neither is stored nor comes from another query."""

    def __init__(self, name: str):
        super().__init__(f"no stored table or query gives {name!r}")
        self.name = name


def _query(spark: SparkSession, text: str, tables: dict[str, str | StructType], values: dict) -> tuple[DataFrame, list[str]]:
    """The lazy result of a query, and the names of the ``tables`` (schemas or paths) that it reads.

    A new session knows no tables, so Spark itself names each one that the text needs.
    """
    session, reads = spark.newSession(), []
    while True:
        try:
            return session.sql(text, args=values), sorted(reads)
        except AnalysisException as problem:
            name = re.sub("`", "", (problem.getMessageParameters() or {}).get("relationName", ""))
            if problem.getCondition() != "TABLE_OR_VIEW_NOT_FOUND" or name in reads:
                raise
            if name not in tables:
                raise MissingTable(name) from problem
            source = tables[name]
            found = session.read.parquet(source) if isinstance(source, str) else session.createDataFrame([], source)
            found.createOrReplaceTempView(name)
            reads.append(name)


def run_queries(spark: SparkSession, queries: dict[str, str], tables: dict[str, str], out_dir: str, values: dict | None = None) -> DataFrame:
    """Run each of ``queries`` (SQL text by table name) once, after those whose tables it reads, and store its result below ``out_dir``.

    ``tables`` are the paths of the stored tables, ``values`` the named values of the texts. Every text is checked before
    the first runs: a table that nothing gives, queries that need each other in a circle, or a text that
    doesn't fit its tables fail the job. Returns, for every query, table_name, reads, level (0 if it reads no other
    query's table, else one more than the highest of those) and result_rows.
    """
    values, checked = {**DEFAULT_VALUES, **(values or {})}, {}
    known: dict[str, str | StructType] = {name: path for name, path in tables.items() if name not in queries}

    def check(name: str, needed_by: tuple[str, ...] = ()) -> None:
        if name in needed_by:
            raise ValueError("queries need each other in a circle: " + " <- ".join((*needed_by, name)))
        while name not in checked:
            try:
                result, reads = _query(spark, queries[name], known, values)
            except MissingTable as missing:
                if missing.name not in queries:
                    raise
                check(missing.name, (*needed_by, name))
            else:
                checked[name] = reads, max((1 + checked[other][1] for other in reads if other in queries), default=0)
                known[name] = result.schema

    for name in queries:
        check(name)
    rows = []
    for name, (reads, level) in sorted(checked.items(), key=lambda query: query[1][1]):
        result, _ = _query(spark, queries[name], known, values)
        known[name] = f"{out_dir.rstrip('/')}/{name}"
        rows.append((name, reads, level, write_table_counted(result, known[name])))
    return spark.createDataFrame(rows, "table_name string, reads array<string>, level int, result_rows long")
