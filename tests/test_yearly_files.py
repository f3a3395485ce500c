"""Test that writing a year-partitioned table requires only one inexpensive sort."""

import pyarrow.parquet as pq

from pricestrata.plans import tables
from tests.building import make_bar, frame


def test_sorting_only_by_date_writes_one_sorted_file_per_year_partition(
    spark, warehouse, tmp_path
):
    bars = [make_bar(ticker, day) for ticker in "AB" for day in range(1_000, 0, -50)]
    warehouse.replace(
        tables.BRONZE, frame(spark, [*bars, make_bar(date=None)]).coalesce(1)
    )
    files = sorted(tmp_path.rglob("_year=*/*.parquet"))
    dates = [
        day for file in files for day in pq.ParquetFile(file).read()["date"].to_pylist()
    ]
    assert len(files) == 4 and dates == [None, *sorted(bar["date"] for bar in bars)]

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    [sort_order] = {
        line
        for line in write_execution.physicalPlanDescription().splitlines()
        if " ASC " in line
    }
    assert "_year" not in sort_order
