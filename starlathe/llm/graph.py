"""Group linked near-duplicates into connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.llm.frames import Materializer
from starlathe.operators.components import find_component_leaders


def with_component_min(
    nodes_df: DataFrame, edges_df: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Add a ``smallest`` column with the minimum of ``first`` over the connected component of each ``node``.

    ``edges_df`` connects ``node`` to ``neighbor``. Isolated nodes, usually the majority, skip the graph contraction
    and keep their own value.
    """
    members_df = checkpoint(
        find_component_leaders(edges_df).join(nodes_df.select("node", "first"), "node")
    )
    component_min_df = checkpoint(
        members_df.groupBy("leader").agg(F.min("first").alias("smallest"))
    )
    node_min_df = members_df.join(component_min_df, "leader").select("node", "smallest")
    return nodes_df.join(node_min_df, "node", "left").withColumn(
        "smallest", F.coalesce("smallest", "first")
    )
