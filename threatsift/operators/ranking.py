"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Default value of spark.sql.optimizer.windowGroupLimitThreshold.
MAX_PER_GROUP = 1000


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, with a 1-based row number in `place`.

    Safe for skewed keys: Spark plans a small row-number limit as a `WindowGroupLimit` before
    the shuffle, so each input partition sends at most `limit` rows per key.
    """
    if limit > MAX_PER_GROUP:
        raise ValueError(
            f"more than {MAX_PER_GROUP} rows per key would shuffle whole groups"
        )
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order_by`, dropping duplicates before the shuffle."""
    return top_n_per_key(df, key, order_by, limit=1).drop("place")
