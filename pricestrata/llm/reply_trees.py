"""Select conversations from reply trees.

Paths are found by pointer jumping with self-joins: after n rounds each message has its ancestor
2**n levels up and the sum of the scores in between. The joins exclude the text column, and a tree
of depth d needs log2(d) of them. The same jump tables then expand selected leaves into full paths.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    inline,
    lit,
    nanvl,
    nullifzero,
    struct,
    when,
    zeroifnull,
)

from pricestrata.llm.joins import lookup
from pricestrata.operators.ranking import OrderedGroups
from pricestrata.sources.scratch import stage


def select_best_branches(
    messages: DataFrame, max_branches: int | None = 1
) -> DataFrame:
    """Return the turns of each tree's top root-to-leaf paths (all if ``max_branches`` is None).

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    The result has ``tree_id``, ``branch`` (1-based), ``branch_score``, ``position`` (0-based),
    ``message_id``, ``role`` and ``text``. Branches are ranked by mean message score, with ties
    broken by most turns and then by smallest leaf id.

    A message whose parent is null or missing is a root. Messages in or below a reply cycle have no
    root and are dropped. Null tree and message ids are treated as ordinary ids, and null or NaN
    scores as 0. Duplicate message ids are resolved by keeping the highest-scoring row. Other
    columns are ignored; empty input produces empty output.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    best_version = F.max(
        struct(score.alias("score"), "parent_id", "role", "text")
    ).alias("version")
    nodes = stage(
        messages.groupBy("tree_id", "message_id")
        .agg(best_version)
        .select("tree_id", "message_id", "version.*")
        .withColumn("node", _node_key("message_id"))
    )
    parent_key = when(col("parent_id").isNotNull(), _node_key("parent_id")).alias("up")
    jump_tables = _build_jump_tables(
        nodes.select("node", parent_key, lit(1).cast("long").alias("turns"), "score")
    )
    paths = _select_top_leaves(jump_tables, max_branches)
    for level, jump_table in reversed(list(enumerate(jump_tables[:-1]))):
        paths = _expand_ancestors(paths, jump_table, 2**level)
    turns = lookup(
        stage(paths), nodes.select("node", "role", "text"), ["node"], "branch", "inner"
    )
    return turns.select(
        "node.tree_id",
        "branch",
        "branch_score",
        "position",
        "node.message_id",
        "role",
        "text",
    )


def as_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply chains.

    Every row, including duplicates, becomes a message whose parent is the previous turn. Null turns
    sort last, and ties are broken by role and text.
    """
    sort_keys = [asc_nulls_last(name) for name in ("turn", "role", "text")]
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
    return conversations.select(
        "conv_id", "role", "text", row_number.alias("number")
    ).select(
        col("conv_id").alias("tree_id"),
        col("number").alias("message_id"),
        nullifzero(col("number") - 1).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def _node_key(id_column: str) -> Column:
    """Build a null-safe join key: structs compare equal even when they contain null fields."""
    return struct("tree_id", col(id_column).alias("message_id"))


def _build_jump_tables(parents: DataFrame) -> list[DataFrame]:
    """Build ancestor tables at doubling distances; ``up`` is null once a path reaches its root."""
    jump_tables = [parents]
    has_ancestor = col("up").isNotNull()
    previous_count = None
    pending_count = parents.filter(has_ancestor).count()
    while pending_count and pending_count != previous_count:
        current = jump_tables[-1]
        ancestors = current.toDF("up", "further", "more_turns", "more_score")
        extended = lookup(
            current.filter(has_ancestor), ancestors, ["up"], "node"
        ).select(
            "node",
            col("further").alias("up"),
            (col("turns") + zeroifnull("more_turns")).alias("turns"),
            (col("score") + zeroifnull("more_score")).alias("score"),
        )
        jump_tables.append(
            stage(extended.union(current.filter(~has_ancestor)).hint("rebalance"))
        )
        previous_count = pending_count
        pending_count = jump_tables[-1].filter(has_ancestor).count()
    return jump_tables


def _select_top_leaves(
    jump_tables: list[DataFrame], max_branches: int | None
) -> DataFrame:
    """Return the leaves of the top branches. Trees too large for one task are ranked in slices."""
    parent_nodes = jump_tables[0].select(col("up").alias("node")).distinct()
    leaves = (
        jump_tables[-1].filter("up IS NULL").join(parent_nodes, "node", "left_anti")
    )
    scored = leaves.selectExpr(
        "node.*", "score / turns AS branch_score", "turns - 1 AS position"
    )
    sort_keys = [-col("branch_score"), -col("position"), "message_id"]
    numbered = (
        OrderedGroups(stage(scored), sort_keys, by=["tree_id"]).position("branch").frame
    )
    leaf_key = _node_key("message_id").alias("node")
    ranked = numbered.select("branch", "branch_score", leaf_key, "position")
    return (
        ranked if max_branches is None else ranked.filter(col("branch") <= max_branches)
    )


def _expand_ancestors(
    paths: DataFrame, jump_table: DataFrame, distance: int
) -> DataFrame:
    """For each message in ``paths``, add its ancestor ``distance`` turns earlier, if any."""
    ancestors = jump_table.filter("up IS NOT NULL").select("node", "up")
    ancestor = struct(
        col("up").alias("node"), (col("position") - distance).alias("position")
    )
    node_and_ancestor = inline(array(struct("node", "position"), ancestor))
    joined = lookup(paths, ancestors, ["node"], "branch")
    return joined.select("branch", "branch_score", node_and_ancestor).filter(
        "position >= 0"
    )
