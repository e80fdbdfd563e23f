"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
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

from swipewatch.session import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node, where the root is the smallest node in its component.

    ``input_edges`` has two columns of the same sortable type. No step increases the edge count or collects a node's
    neighbours in one task: the minimum is partially aggregated and joined back, and Spark splits skewed join keys.
    """
    src, dst = (input_edges[name] for name in input_edges.columns)
    edges = materialize(_orient_edges(input_edges, src, dst).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _orient_edges(input_edges: DataFrame, src: Column, dst: Column | str) -> DataFrame:
    edges = input_edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return edges.filter(col("node") != col("root"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("node").alias("centre")).agg(
        F.min("root").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = edges.withColumnRenamed("root", "centre").join(
        _get_min_neighbours(edges), "centre", "left"
    )
    return joined.select("node", coalesce("smallest", "centre").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.withColumnRenamed("node", "centre").join(
        _get_min_neighbours(edges), "centre"
    )
    src = when(col("root") == col("smallest"), col("centre")).otherwise(col("root"))
    return _orient_edges(joined, src, "smallest").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    non_root_degrees = endpoints.groupBy("end").agg(
        (F.max("has_root") * count("*")).alias("uses")
    )
    return (non_root_degrees.agg(F.max("uses")).first()[0] or 0) <= 1
