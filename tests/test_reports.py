"""Compare each registered report with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_same_rows, assert_scalable_plan, run_sql
from tests.shops import write_shop_tables
from tillbook.plans.catalog import discover_reports
from tillbook.sources.scratch import materialize

REPORTS = discover_reports()


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Check the query plan of every intermediate write, not just that of the final result."""

    def with_plan_check(write):
        def check_and_write(writer, *args, **options):
            assert_scalable_plan(writer._df)
            write(writer, *args, **options)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv", "text"):
            patch.setattr(
                DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
            )
        yield


def test_plan_check_detects_materialized_cross_join(spark):
    with pytest.raises(AssertionError, match="NestedLoop"):
        materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")))


@pytest.fixture(scope="module")
def shops(spark, unusual_spark, data_root, awkward_shop, tmp_path_factory):
    return {
        "ordinary": (spark, str(data_root / "sf0.001")),
        "awkward": (unusual_spark, awkward_shop),
        "empty": (spark, write_shop_tables(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture(scope="module")
def outcomes(request, shops):
    """Run the selected reports concurrently, since they are latency-bound at this data size."""

    def run_report(name, shop):
        result_df = REPORTS[name].run(*shops[shop])
        assert_scalable_plan(result_df)
        return result_df.columns, result_df.collect()

    cases = [
        i.callspec.params
        for i in request.session.items
        if i.originalname == "test_report"
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        (case["name"], case["shop"]): pool.submit(run_report, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("shop", ["ordinary", "awkward", "empty"])
def test_report(name, shop, shops, outcomes):
    columns, rows = outcomes[name, shop].result()
    if REPORTS[name].sql:
        expected_columns, expected_rows = run_sql(REPORTS[name].sql, shops[shop][1])
        assert columns == expected_columns
        assert_same_rows(rows, expected_rows)
