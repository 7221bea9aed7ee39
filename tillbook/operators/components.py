"""Connected components by randomised contraction.

In each iteration, every node is labelled with the lowest-hash node among itself and its neighbours,
and nodes with the same label are merged. This removes a constant fraction of the nodes in
expectation for any graph, so even a long chain needs only a logarithmic number of iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tillbook.operators.joins import skew_join
from tillbook.sources.workspace import materialize

log = logging.getLogger(__name__)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list with its component's ``lowest_node`` and ``size``.

    ``edges_df`` has two non-null bigint columns, ``node`` and ``neighbour``. Edges are undirected.
    """
    edges_df = materialize(edges_df.select("node", "neighbour"))
    label_mappings = []
    while True:
        label_mappings.append(
            materialize(_choose_labels(edges_df, seed=len(label_mappings)))
        )
        edges_df = materialize(_contract_edges(edges_df, label_mappings[-1]))
        num_edges = edges_df.count()
        log.info(
            "%d links are left after %d contractions", num_edges, len(label_mappings)
        )
        if not num_edges:
            break

    labels_df = label_mappings.pop()
    for mapping_df in reversed(label_mappings):
        final_labels_df = labels_df.selectExpr("node AS name", "name AS final_name")
        joined_df = skew_join(mapping_df, final_labels_df, "name", "left")
        labels_df = materialize(
            joined_df.selectExpr("node", "coalesce(final_name, name) AS name")
        )
    components_df = labels_df.groupBy("name").agg(
        F.min("node").alias("lowest_node"), count("*").alias("size")
    )
    return skew_join(labels_df, components_df, "name").drop("name")


def _choose_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("name"))
        for endpoint in ("node", "neighbour")
    ]
    candidates_df = edges_df.select(
        explode(array("node", "neighbour")).alias("node"),
        least(*hashed_endpoints).alias("offer"),
    )
    return candidates_df.groupBy("node").agg(
        min_by("offer.name", "offer.hash").alias("name")
    )


def _contract_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    for endpoint in ("node", "neighbour"):
        edges_df = skew_join(
            edges_df, labels_df.toDF(endpoint, f"{endpoint}_name"), endpoint
        )
    return (
        edges_df.filter("node_name != neighbour_name")
        .select(
            greatest("node_name", "neighbour_name").alias("node"),
            least("node_name", "neighbour_name").alias("neighbour"),
        )
        .distinct()
    )
