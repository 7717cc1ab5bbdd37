"""Route network queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.network import communities, components, pagerank, paths, takeovers
from skyledger.preparation.cleaning import load_clean
from skyledger.sources import tables


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's PageRank score in the passenger network."""
    return pagerank.pagerank(load_clean(spark, data_dir))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the airport network for each year."""
    return components.compute_yearly_components(load_clean(spark, data_dir))


def airport_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of airports reachable from each airport per year, with shortest-path lengths in stages."""
    return paths.compute_reachability(load_clean(spark, data_dir))


def airport_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's betweenness centrality."""
    return paths.compute_betweenness(load_clean(spark, data_dir))


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return communities of densely connected airports, weighted by flights."""
    return communities.detect_communities(
        load_clean(spark, data_dir), tables.airports(spark, data_dir)
    )


def airline_group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market share by current airline group, resolving takeovers transitively."""
    return takeovers.compute_group_share(
        load_clean(spark, data_dir), tables.read_airlines(spark, data_dir)
    )
