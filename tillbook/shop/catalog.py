"""A storage layout for the catalog, optimized for lookups by product name.

Lookups skip data at three levels: partition pruning on a hash bucket of the name, files and row
groups that each cover a range of names, and a Bloom filter that rules out a range without a scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tillbook.operators.joins import skew_join

BUCKET_COLUMN = "name_bucket"
NUM_BUCKETS = 16
WRITE_OPTIONS = {
    "parquet.bloom.filter.enabled#product_name": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def _compute_bucket(name: Column) -> Column:
    return pmod(F.hash(name), lit(NUM_BUCKETS))


def cluster_by_name(products: DataFrame) -> DataFrame:
    """Range-partition and sort the catalog for a write partitioned by ``BUCKET_COLUMN``.

    Including the product id avoids skew from common names.
    """
    cluster_columns = [BUCKET_COLUMN, "product_name", "product_id"]
    bucketed_products = products.withColumn(
        BUCKET_COLUMN, _compute_bucket(col("product_name"))
    )
    return bucketed_products.repartitionByRange(*cluster_columns).sortWithinPartitions(
        *cluster_columns
    )


def filter_by_names(clustered_products: DataFrame, names: Sequence[str]) -> DataFrame:
    """Look up a short list of names. Both predicates are pushed down to the scan to skip data."""
    buckets = [_compute_bucket(lit(name)) for name in names]
    predicate = col(BUCKET_COLUMN).isin(buckets) & col("product_name").isin(list(names))
    return clustered_products.filter(predicate).drop(BUCKET_COLUMN)


def join_by_names(clustered_products: DataFrame, names: DataFrame) -> DataFrame:
    """Look up any number of names with a semi join on the ``product_name`` column."""
    distinct_names = names.select("product_name").distinct()
    return skew_join(
        clustered_products, distinct_names, "product_name", "left_semi"
    ).drop(BUCKET_COLUMN)
