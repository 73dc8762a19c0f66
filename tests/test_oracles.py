"""Every query with expected-result SQL returns the same rows as DuckDB over the same tables."""

import pytest
from pyspark.errors import SparkRuntimeException

from spokewise.plans.quality import USAGE_HISTORY_CHANGES_SQL
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from tests.conftest import tables_dir
from tests.oracle_cases import ORACLE_CASES

SCALES = ("sf0.01", "odd")
# Queries that upsert daily usage into the usage history: they must fail when a
# history row matches several recomputed usage rows.
USAGE_UPSERTS = {"upsert_usage", "refresh_warehouse"}


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    folder = tables_dir(request.param)
    return folder, duck(folder)


def usage_conflicts(con) -> int:
    return con.execute(f"SELECT count(*) FROM ({USAGE_HISTORY_CHANGES_SQL}) c WHERE change = 'conflict'").fetchone()[0]


@pytest.mark.parametrize("name", sorted(ORACLE_CASES))
def test_query_matches_expected_sql(spark, scale, name):
    folder, con = scale
    job, sql = ORACLE_CASES[name]
    if name in USAGE_UPSERTS and usage_conflicts(con):
        with pytest.raises(SparkRuntimeException, match="matches several source rows"):
            job(spark, folder).collect()
        return
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(con, sql))
