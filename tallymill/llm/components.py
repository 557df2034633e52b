"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import ROWS_PER_SALT, salted_join
from tallymill.session import materialize


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Label each ``vertex`` of a two-column edge list with the smallest vertex reachable from it.

    That root vertex is the ``component`` ID and has no row of its own. Vertices may be of any
    orderable type, and edges with a null endpoint are ignored. The iteration count is logarithmic
    in component size, each iteration is checkpointed, and no task collects all neighbours of a
    high-degree vertex.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("lowest")

    def materialize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
        canonical_df = df.select(
            F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
        )
        return materialize(
            canonical_df.where(high != low).distinct(), free_shuffles=True
        )

    def make_edge(src: Column, dst: Column) -> Column:
        return F.struct(src.alias("vertex"), dst.alias("neighbour"))

    edges_df = materialize_edges(edge_list_df.toDF("high", "low"), high, low)
    for join_key, neighbour_col in cycle([("high", "low"), ("low", "high")]):
        vertices_df = materialize(
            edges_df.select(
                F.inline(F.array(make_edge(high, low), make_edge(low, high)))
            )
            .groupBy("vertex")
            .agg(F.min("neighbour").alias("lowest"), F.count("*").alias("degree")),
            free_shuffles=True,
        )
        is_unconverged = (min_neighbour < F.col("vertex")) & (F.col("degree") > 1)
        n_unconverged, max_degree = vertices_df.agg(
            F.count_if(is_unconverged), F.max("degree")
        ).first()
        if not n_unconverged:
            return edges_df.toDF("vertex", "component")
        min_neighbours_df = vertices_df.select(
            F.col("vertex").alias(join_key), min_neighbour
        )
        if max_degree > ROWS_PER_SALT:
            joined_df = salted_join(
                edges_df, min_neighbours_df, join_key, [neighbour_col]
            )
        else:
            joined_df = edges_df.join(min_neighbours_df, join_key)
        if join_key == "high":
            edges_df = materialize_edges(
                joined_df,
                F.when(low == min_neighbour, high).otherwise(low),
                min_neighbour,
            )
        else:
            edges_df = materialize_edges(joined_df, high, F.least(low, min_neighbour))
