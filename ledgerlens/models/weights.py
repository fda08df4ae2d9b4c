"""Neural network weights as named matrices: random initialization and DataFrame conversion."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlens.errors import MissingInputError
from ledgerlens.session import create_local_df
from ledgerlens.sources.tables import SCHEMAS

Weights = dict[str, np.ndarray]


def load_weights(
    df: DataFrame, names: Sequence[str], optional: Sequence[str] = ()
) -> Weights:
    """Load the named tensors from columns ``tensor``, ``n_rows``, ``n_cols`` and ``weights``."""
    rows = df.filter(col("tensor").isin(*names, *optional)).take(
        len(names) + len(optional)
    )
    weights = {
        row.tensor: np.reshape(row.weights, (row.n_rows, row.n_cols)) for row in rows
    }
    missing = [name for name in names if name not in weights]
    if missing:
        raise MissingInputError(f"The stored weights lack the tensors {missing}")
    return weights


def weights_to_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Convert ``weights`` to a DataFrame that ``load_weights`` can read."""
    rows = [
        (name, *matrix.shape, matrix.ravel().tolist())
        for name, matrix in weights.items()
    ]
    return create_local_df(spark, rows, SCHEMAS["network_weights"])


def glorot_uniform(rng: np.random.Generator, fan_in: int, fan_out: int) -> np.ndarray:
    """Sample initial weights that preserve activation variance (Glorot and Bengio 2010)."""
    limit = np.sqrt(6 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, (fan_in, fan_out))


def dropout_mask(
    rng: np.random.Generator, shape: tuple, rate: float, dtype
) -> np.ndarray:
    """Return an inverted dropout mask: zero with probability ``rate``, scaled to a mean of one."""
    return (rng.random(shape, dtype=np.float32) >= rate).astype(dtype) / (1 - rate)
