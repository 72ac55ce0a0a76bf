"""Resolving parent chains (resumed crawler runs) to their roots.

Pointer jumping: every node keeps a pointer to an ancestor and the distance
to it, and each round replaces the pointer by the ancestor's own pointer,
doubling the distance covered. A chain of any length resolves in
``ceil(log2(n)) + 1`` rounds of one self-join each; nodes still unresolved
after that lie on (or lead into) a cycle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.lineage import materialize


def resolve_roots(
    nodes: DataFrame,
    id_col: str = "crawl_id",
    parent_col: str = "resumed_from",
    root_col: str = "root_crawl_id",
    depth_col: str = "depth",
) -> DataFrame:
    """One row per node: its root (the ancestor without parent) and its depth.

    A chain that reaches an id absent from ``nodes``, or that loops, gives a
    null root and a null depth.
    """
    base = nodes.select(F.col(id_col).alias("x"), F.col(parent_col).alias("p")).dropDuplicates(["x"])
    state = base.select(
        "x",
        F.coalesce(F.col("p"), F.col("x")).alias("a"),
        F.when(F.col("p").isNull(), 0).otherwise(1).alias("d"),
        F.col("p").isNull().alias("done"),
    )
    state = materialize(state)
    n = state.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    for _ in range(rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        t = state.select(
            F.col("x").alias("tx"), F.col("a").alias("ta"), F.col("d").alias("td"), F.col("done").alias("tdone")
        )
        stepped = state.join(t, F.col("a") == F.col("tx"), "left")
        missing = F.col("tx").isNull() & ~F.col("done")
        state = stepped.select(
            "x",
            F.when(F.col("done"), F.col("a")).when(missing, F.lit(None)).otherwise(F.col("ta")).alias("a"),
            F.when(F.col("done"), F.col("d"))
            .when(missing, F.lit(None))
            .otherwise(F.col("d") + F.col("td"))
            .alias("d"),
            (F.col("done") | missing | F.col("tdone")).alias("done"),
        )
        state = materialize(state)
    return state.select(
        F.col("x").alias(id_col),
        F.when(F.col("done"), F.col("a")).alias(root_col),
        F.when(F.col("done") & F.col("a").isNotNull(), F.col("d")).cast("int").alias(depth_col),
    )


def connected_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Every ``node`` with its ``root``: the least node that links between ``a`` and ``b`` connect it with.

    Each round takes over the least root among the neighbours, then the root of that
    root, so even long chains need few rounds.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = nodes.select("node", F.col("node").alias("root"))
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        stepped = roots.join(near, roots["node"] == near["a"], "left").select(
            "node", F.col("root").alias("before"), F.least("root", "near").alias("via")
        )
        stepped = materialize(stepped)
        further = stepped.select(F.col("node").alias("via"), F.col("via").alias("root"))
        jumped = materialize(stepped.join(further, "via").select("node", "before", "root"))
        roots = jumped.select("node", "root")
        if jumped.where("root <> before").isEmpty():
            return roots
