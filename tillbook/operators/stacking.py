"""Labelled unions of DataFrames that share a schema."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(
    label_col: str, named_dfs: Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    """Union named DataFrames, adding each one's name in a leading ``label_col`` column."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in named_dfs
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
