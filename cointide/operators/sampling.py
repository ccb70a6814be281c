"""Small, deterministic samples used to initialize searches and model fits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def sample_by_lowest_hash(df: DataFrame, sample_size: int, n_rows: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``lot`` (a 64-bit hash) from roughly ``n_rows`` input rows.

    Rows are pre-filtered on a hash threshold. With only a sort and limit, every task would emit ``sample_size`` rows.
    """
    fraction = (2 * sample_size + 100) / max(n_rows, 1)
    return (
        df.filter(col("lot") / 2.0**64 + 0.5 <= fraction)
        .orderBy("lot")
        .limit(sample_size)
        .drop("lot")
    )
