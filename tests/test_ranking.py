import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from pricestrata.operators.quantiles import exact_percentiles
from pricestrata.operators.ranking import (
    SLICE_ROWS_SETTING,
    OrderedGroups,
    with_midranks,
)

NUM_ROWS = 900


@pytest.fixture(scope="module")
def rows():
    """Return skewed data with nulls, where one group and one value each cover about half the rows."""
    rng = np.random.default_rng(0)
    values = rng.choice([0.0, 0.0, 0.0, np.nan, 1.0, 1.0], NUM_ROWS) * rng.normal(
        0, 50, NUM_ROWS
    )
    return pd.DataFrame(
        {
            "id": np.arange(NUM_ROWS),
            "team": rng.choice(["hot", "hot", "hot", "b", "c", None], NUM_ROWS),
            "value": values.round(),
            "weight": rng.integers(1, 5, NUM_ROWS),
        }
    )


def to_spark_df(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf))


def to_pandas_by_id(df):
    return df.toArrow().to_pandas().set_index("id").sort_index()


@pytest.mark.parametrize("by", [["team"], []])
def test_ordered_groups_match_pandas_sort(spark, rows, slicing, by):
    result = to_pandas_by_id(
        OrderedGroups(to_spark_df(spark, rows), [-col("value"), "id"], by)
        .position("place", "size")
        .running_total(col("weight"), "so_far")
        .previous(col("value"), "before")
        .following(col("id"), "after")
        .frame
    )
    sorted_pdf = rows.sort_values(
        ["value", "id"], ascending=[False, True], na_position="first"
    )
    groups = sorted_pdf.groupby(by or np.zeros(NUM_ROWS), dropna=False)
    expected = {
        "place": groups.cumcount() + 1,
        "size": groups["id"].transform("size"),
        "so_far": groups["weight"].cumsum(),
        "before": groups["value"].shift(),
        "after": groups["id"].shift(-1),
    }
    for column, values in expected.items():
        np.testing.assert_array_equal(
            result[column], values.sort_index(), err_msg=column
        )


def test_ties_get_average_rank(spark, rows, slicing):
    result = to_pandas_by_id(
        with_midranks(to_spark_df(spark, rows), ["value", "weight"], ["team"])
    )
    groups = rows.groupby("team", dropna=False)
    for column in ("value", "weight"):
        np.testing.assert_array_equal(result[f"{column}_rank"], groups[column].rank())
        np.testing.assert_array_equal(
            result[f"{column}_count"], groups[column].transform("count")
        )


def test_skewed_groups_and_values_are_split_across_partitions(spark, rows):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "20")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = to_spark_df(session, rows.assign(team="hot"))
    positions_df = (
        OrderedGroups(skewed_df, ["value", "id"], ["team"]).position("value_rank").frame
    )
    for ranked_df in (positions_df, with_midranks(skewed_df, ["value"], ["team"])):
        partition_ids = to_pandas_by_id(
            ranked_df.withColumn("task", spark_partition_id())
        )["task"]
        assert partition_ids.value_counts().max() < NUM_ROWS / 3


@pytest.mark.parametrize("scale", [1.0, 1e-9], ids=["many cells", "one cell per sign"])
def test_percentiles_are_exact(spark, rows, slicing, scale):
    scaled_pdf = rows.dropna(subset="team").assign(value=lambda pdf: pdf.value * scale)
    percentiles = [1, 10, 35, 50, 90, 100]
    expected = [
        (team, pct, len(values), value, (values <= value).sum())
        for team, values in scaled_pdf.dropna().groupby("team")["value"]
        for pct in percentiles
        for value in [sorted(values)[-(-pct * len(values) // 100) - 1]]
    ]
    result = exact_percentiles(
        to_spark_df(spark, scaled_pdf), "value", percentiles, ["team"]
    )
    assert sorted(result.collect()) == expected


def test_empty_input_returns_no_ranks_or_percentiles(spark, rows, slicing):
    empty_df = to_spark_df(spark, rows).where("id < 0")
    assert OrderedGroups(empty_df, ["id"]).position("place").frame.isEmpty()
    assert with_midranks(empty_df, ["value"], ["team"]).isEmpty()
    assert exact_percentiles(empty_df, "value", [50]).isEmpty()
