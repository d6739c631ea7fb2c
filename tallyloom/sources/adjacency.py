"""Parse adjacency lists (``u v1 v2 ...``) and validate edge lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, get

from tallyloom.functions.text import drop_first, fields, is_field


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Parse adjacency lines into ``src, dst`` edges, keeping duplicates and self-loops.

    A line without targets produces one row with a null ``dst``, which keeps its node in the graph.
    """
    return (
        lines.filter(col("line").rlike(r"\S"))
        .select(fields("line").alias("ids"))
        .select(get("ids", 0).alias("src"), drop_first("ids", 1).alias("targets"))
        .select("src", explode_outer("targets").alias("dst"))
    )


def filter_valid_edges(edges: DataFrame) -> DataFrame:
    """Keep edges whose ``src`` and ``dst`` are both valid ids in the adjacency list format."""
    return edges.filter(is_field("src") & is_field("dst"))
