import re

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def assert_native(monkeypatch):
    """Return an assertion that physical plans have no Python UDFs, RDD scans, Cartesian products or nested loop joins.

    The assertion covers the result and all intermediate Parquet writes.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def get_physical_plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    def record_plan_and_write(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    def assert_native_plans(result_df):
        for plan in (*plans, get_physical_plan(result_df)):
            assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plan)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return assert_native_plans
