"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of passes is
polylogarithmic in the size of a component, even for a chain, and the number of edges never grows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shipgauge.operators.skew import salted_lookup_join


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_lookup_join(edges, min_neighbours, ["low"], spread_by=["high"])
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, sized_by: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_lookup_join(
        edges, _min_neighbours(edges), ["high"], ["low"], sized_by=sized_by
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def connected_components(
    links: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each linked ``node`` with its ``root``, the smallest node in its component.

    ``links`` has two columns, the endpoints of an undirected edge. Roots have no row of their own.
    ``checkpoint`` truncates lineage after each pass by writing a DataFrame to durable storage and
    reading it back.
    """
    edges = links.select(
        greatest(*links.columns).alias("high"), least(*links.columns).alias("low")
    )
    edges = checkpoint(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges), sized_by=edges))
    return edges.toDF("node", "root")
