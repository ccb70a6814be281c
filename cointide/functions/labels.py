"""Regime labels for cluster IDs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import get, lit

from cointide.functions import ColumnOrName
from cointide.settings import REGIME_NAMES


def regime_name(cluster: ColumnOrName, names: Sequence[str] = REGIME_NAMES) -> Column:
    """Return the regime name for a zero-based cluster ID, or null if the ID is out of range."""
    return get(lit(list(names)), cluster)
