"""Clean, impute and standardize feature tables for use as model input."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, forall, size
from pyspark.sql.types import NumericType

from ledgerlens.functions.numbers import is_finite
from ledgerlens.functions.parsing import parse_number
from ledgerlens.operators.features import FEATURES
from ledgerlens.scratch import materialize
from ledgerlens.session import create_local_df

_REQUIRED_FEATURES = ("tx_count", "spend_sum", "recency_days")
_NON_FEATURE_COLUMNS = ("customerid", "label")


def clean_features(features: DataFrame) -> DataFrame:
    """Clean a feature table from an external source.

    Features are parsed as doubles; invalid or non-finite values become null. Customers with a null
    invoice count, spend or recency are dropped. Other nulls remain; ``standardize`` imputes 0.
    """
    parsed_columns = {name: parse_number(col(name).cast("string")) for name in FEATURES}
    return features.withColumns(parsed_columns).dropna(subset=_REQUIRED_FEATURES)


def numeric_columns(
    df: DataFrame, exclude: Sequence[str] = _NON_FEATURE_COLUMNS
) -> list[str]:
    """Return the numeric column names, excluding the id and label by default."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name.lower() not in exclude
    ]


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each column, in feature vector order."""

    moments: dict[str, Sequence[float]]

    @classmethod
    def load(cls, df: DataFrame) -> "Scaling":
        return cls(
            {row.measure: (row.mean, row.deviation) for row in sorted(df.collect())}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (index, name, *stats)
            for index, (name, stats) in enumerate(self.moments.items())
        ]
        return create_local_df(
            spark, rows, "place int, measure string, mean double, deviation double"
        )

    def apply(self, features: DataFrame) -> DataFrame:
        """Return ``customerid`` and the z-score vector ``point``.

        Missing values are imputed with 0 before scaling. Columns constant at fit time scale to 0.
        """
        z_scores = ", ".join(
            f"(`{name}` - ({mean!r}D)) / {stddev!r}D" if stddev else "0D"
            for name, (mean, stddev) in self.moments.items()
        )
        imputed = _fill_missing_features(features, list(self.moments))
        return imputed.selectExpr("customerid", f"array({z_scores}) AS point")


def _fill_missing_features(features: DataFrame, columns: list[str]) -> DataFrame:
    numeric_df = features.selectExpr(
        "customerid", *[f"double(`{name}`)" for name in columns]
    )
    return numeric_df.toDF("customerid", *columns).fillna(0, subset=columns)


def fit_scaling(
    features: DataFrame, columns: Sequence[str]
) -> tuple[Scaling, DataFrame]:
    """Return a ``Scaling`` fitted to ``columns`` and the imputed data materialized in that pass."""
    # Floating-point error can give a constant column a standard deviation slightly above zero.
    moments_template = (
        "array(avg(`{0}`), if(min(`{0}`) < max(`{0}`), stddev_pop(`{0}`), 0))"
    )
    materialized = materialize(
        _fill_missing_features(features, list(columns)),
        **{name: expr(moments_template.format(name)) for name in columns},
    )
    return (
        Scaling({name: materialized.stats[name] for name in columns}),
        materialized.frame,
    )


def standardize(features: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``customerid`` and ``point``, the z-scores of ``columns`` (default: all numeric)."""
    scaling, imputed = fit_scaling(features, columns or numeric_columns(features))
    return scaling.apply(imputed)


def filter_valid_vectors(df: DataFrame, column: str, n_dims: int) -> DataFrame:
    """Keep rows whose vector consists of ``n_dims`` finite values, and add it as ``point``."""
    is_valid = (size(column) == n_dims) & forall(column, is_finite)
    return df.filter(is_valid).withColumn("point", col(column).cast("array<double>"))
