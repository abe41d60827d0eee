"""The listed route network: reachability, airport importance and connected parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import normalize_code
from tarmac.operators import graph
from tarmac.plans import silver
from tarmac.plans.feeds import FLIGHTS, read_raw
from tarmac.session import configure


def _route_ends(routes_raw: DataFrame) -> DataFrame:
    return routes_raw.select(
        normalize_code("origin_airport").alias("src"), normalize_code("destination_airport").alias("dst")
    )


def route_airports(routes_raw: DataFrame) -> DataFrame:
    """Airports at either end of a listed route, also if its other end is not known."""
    return graph.nodes_of(_route_ends(routes_raw)).filter("node IS NOT NULL")


def route_edges(routes_raw: DataFrame) -> DataFrame:
    """Distinct directed airport pairs of the route list; NULL ends and self-loops skipped."""
    edges = _route_ends(routes_raw)
    return edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).distinct()


def busiest_origin(flights_clean: DataFrame) -> DataFrame:
    """One row: the origin with the most clean flight events, ties to the smallest code."""
    counts = flights_clean.groupBy("origin_airport").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("origin_airport").asc()).limit(1).select(
        F.col("origin_airport").alias("node")
    )


def route_network_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest route legs from the busiest origin airport to every reachable airport."""
    configure(spark)
    edges = route_edges(read_raw(spark, tables_dir, "routes"))
    start = busiest_origin(silver.clean(spark, tables_dir, FLIGHTS))
    hops = graph.bfs_hops(edges, start)
    return hops.select(F.col("node").alias("airport_code"), F.col("hops").cast("int").alias("hops"))


def airport_network_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-surfer rank of each airport (damping 0.85) on the route network."""
    configure(spark)
    routes = read_raw(spark, tables_dir, "routes")
    ranks = graph.pagerank(route_edges(routes), route_airports(routes), damping=0.85)
    return ranks.select(F.col("node").alias("airport_code"), F.col("rank").alias("rank_score"))


def airport_route_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of airports, direction ignored, with their size."""
    configure(spark)
    routes = read_raw(spark, tables_dir, "routes")
    labels = graph.connected_components(route_edges(routes), route_airports(routes))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("airport_code"), F.col("component").alias("component_id"), "component_size"
    )
