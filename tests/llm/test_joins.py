import random

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from pricestrata.llm.components import EDGE_SCHEMA, connected_components
from pricestrata.llm.joins import lookup
from pricestrata.sources.scratch import create_local_df
from tests.llm.corpus import to_sorted_tuples


@pytest.fixture
def skewed(spark):
    skewed_df = spark.range(9_000).withColumn(
        "key", expr("if(id % 3 = 0, 0, nullif(id, 1))")
    )
    return skewed_df, spark.range(0, 9_000, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, without_broadcasts, how):
    df, lookup_df = skewed
    assert to_sorted_tuples(
        lookup(df, lookup_df, ["key"], "id", how)
    ) == to_sorted_tuples(df.join(lookup_df, "key", how))


def test_hot_key_is_distributed_evenly_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.pricestrata.llm.broadcastBytes", "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(9_000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    joined_df = lookup(skewed_df, session.range(9_000).toDF("key"), ["key"], "id")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.3 * min(
        partition_sizes
    )


def test_connected_components_of_graph_too_large_for_one_task(spark):
    nodes = random.Random(1).sample(range(-500, 500), 120)
    chain, star = nodes[:50], nodes[50:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, max(star)) for leaf in star),
        (chain[0], chain[1]),
    ]
    random.Random(2).shuffle(edges)
    actual_df = connected_components(
        create_local_df(spark, edges, EDGE_SCHEMA), task_edges=30
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected)
