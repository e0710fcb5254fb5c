"""Roots of preceding-visit chains by pointer jumping.

Each visit may name the visit that preceded it. Following those links back to the first visit of a
chain is done by pointer doubling: every round, each visit replaces its current ancestor with its
ancestor's ancestor and adds up the hops, so a chain of length L resolves in about log2(L) rounds
of one join each. The state is checkpointed every round to keep the plan short; rounds stop when
no visit resolves any more, and visits whose links run into a cycle are left with null results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.session import checkpoint_ready


def chain_roots(visits: DataFrame, id_col: str = "visit_occurrence_id", link_col: str = "preceding_visit_occurrence_id",
                keep: tuple[str, ...] = ("person_id",)) -> DataFrame:
    """Per visit: the root of its chain and the number of links followed (null for cyclic chains)."""
    spark = visits.sparkSession
    checkpoint_ready(spark)
    nodes = visits.select(id_col, link_col, *keep).dropDuplicates([id_col])
    ids = nodes.select(F.col(id_col).alias("_pid"))
    # A link counts only when it names an existing visit.
    linked = (nodes.join(ids, nodes[link_col] == ids["_pid"], "left")
              .select(id_col, *keep, F.col("_pid").alias("parent")))
    state = linked.select(
        F.col(id_col).alias("id"), *keep,
        F.coalesce("parent", id_col).alias("anc"),
        F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("hops"),
        F.col("parent").isNull().alias("is_root"),
        F.col("parent").isNull().alias("anc_is_root"),
    ).checkpoint()
    unresolved = state.where(~F.col("anc_is_root")).count()
    while unresolved:
        look = state.select(F.col("id").alias("_aid"), F.col("anc").alias("_anc2"), F.col("hops").alias("_hops2"),
                            F.col("anc_is_root").alias("_done2"))
        stepped = state.join(look, state["anc"] == look["_aid"], "left")
        moving = ~F.col("anc_is_root")
        state = stepped.select(
            "id", *keep,
            F.when(moving, F.col("_anc2")).otherwise(F.col("anc")).alias("anc"),
            F.when(moving, F.col("hops") + F.col("_hops2")).otherwise(F.col("hops")).alias("hops"),
            "is_root",
            F.when(moving, F.col("_done2")).otherwise(F.col("anc_is_root")).alias("anc_is_root"),
        ).checkpoint()
        now = state.where(~F.col("anc_is_root")).count()
        if now == unresolved:
            break
        unresolved = now
    done = F.col("anc_is_root")
    return state.select(
        F.col("id").alias(id_col), *keep,
        F.when(done, F.col("anc")).alias(f"root_{id_col}"),
        F.when(done, F.col("hops")).cast("int").alias("chain_length"),
    )
