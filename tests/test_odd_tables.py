"""Compare jobs with their reference SQL on tables with many nulls, duplicate rows and duplicate keys, if available."""

import os
from pathlib import Path

import duckdb
import pytest

from riskframe.queries import alerting, drift, governance, intake
from tests.helpers import assert_rows_equal
from tests.test_queries_against_sql import SQL_BY_QUERY

QUERIES = (
    intake.ingest_transaction_files,
    intake.infer_csv_tables,
    intake.validate_by_portfolio,
    alerting.settle_alarm_periods,
    drift.monitor_csv_feeds,
    drift.monitor_served_traffic,
    governance.roll_back_failing_canaries,
)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_edge_case_tables(spark, query):
    data_dir = Path(os.environ["TEST_DATA_DIR"], "odd")
    if not data_dir.is_dir():
        pytest.skip("There is no folder of odd tables.")
    with duckdb.connect() as connection:
        for table_path in data_dir.glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        assert_rows_equal(
            query(spark, str(data_dir)),
            connection.execute(SQL_BY_QUERY[query]).fetchall(),
        )
