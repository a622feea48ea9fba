"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.llm.common import work_table


def _toward_smallest(links: DataFrame, own: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node.

    ``links`` has every link as (high, low). With ``own`` the node's lower
    neighbours and the node itself are linked, otherwise its higher ones. Both
    keep the components as they are; in turn they flatten them to stars.
    """
    if own:
        ends = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    else:
        ends = links.select(F.inline(F.array(
            F.struct(F.col("high").alias("node"), F.col("low").alias("near")),
            F.struct(F.col("low").alias("node"), F.col("high").alias("near")),
        )))
    smallest = ends.groupBy("node").agg(F.min("near").alias("near")).select(
        F.col("node").alias("root_of"), F.least("node", "near").alias("root")
    )
    joined = ends.join(smallest, F.col("node") == F.col("root_of"))
    moved = joined.where(F.col("near") > F.col("node")) if not own else joined
    out = moved.select(F.col("near").alias("high"), F.col("root").alias("low"))
    if own:
        out = out.unionByName(smallest.select(F.col("root_of").alias("high"), F.col("root").alias("low")))
    return out.where(F.col("high") != F.col("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; the root is the component's smallest node.

    ``links`` has two columns of one orderable type. Alternating large-star and
    small-star steps end after a logarithmic number of turns in practice. No
    step gathers a component in one task: each takes a minimum per node,
    combined map-side, and joins it back. Every turn is stored in the shared
    work folder.
    """
    a, b = links.columns
    state = work_table(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    digest = lambda t: t.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
    before = digest(state)
    while before[0]:
        state = work_table(_toward_smallest(_toward_smallest(state, own=False), own=True), "links")
        after = digest(state)
        if after == before:
            break
        before = after
    return state.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        state.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )
