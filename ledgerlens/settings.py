"""Analysis configuration. The defaults correspond to the standard run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any, TypeVar

from ledgerlens.errors import AnalysisError

AnySettings = TypeVar("AnySettings")

DEFAULT_SEED = 1337


@dataclass(frozen=True)
class ExportSettings:
    """Settings for parsing and cleaning CSV exports.

    ``date_formats``, such as ``d.M.yyyy H:mm``, override the defaults and are tried in order.
    ``keep_extras`` keeps the columns that the analysis does not use, such as the country.
    """

    date_formats: Sequence[str] = ()
    keep_extras: bool = False


@dataclass(frozen=True)
class ClusteringSettings:
    """Settings for the K-means sweep.

    ``tolerance`` is relative to the mean feature variance. ``silhouette_tolerance`` is the
    allowed error in the silhouette score; 0 computes the exact score at quadratic cost.
    """

    min_k: int = 2
    max_k: int = 10
    starts: int = 10
    max_iterations: int = 300
    tolerance: float = 1e-4
    silhouette_tolerance: float = 0.01
    stability_seeds: int = 10


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for mini-batch Adam training with early stopping.

    ``shards`` is the number of parallel training tasks. By default it scales with the square root
    of the batch count. It affects the trained model, so it never depends on the cluster size.
    """

    epochs: int
    patience: int
    batch_size: int = 256
    learning_rate: float = 1e-3
    train_share: float = 0.8
    shards: int | None = None


@dataclass(frozen=True)
class AutoencoderSettings:
    """Settings for the autoencoder that reconstructs standardized customer features.

    ``example_weight`` is the weight of a customer's own values in the normalization statistics at
    inference time. It only matters for outliers beyond a few tens of standard deviations.
    """

    bottleneck: int = 8
    l2: float = 1e-4
    dropout: float = 0.1
    example_weight: float = 1 / 4096
    training: TrainingSettings = TrainingSettings(epochs=200, patience=10)


@dataclass(frozen=True)
class SequenceSettings:
    """Settings for the next-SKU model's vocabulary, training windows and architecture.

    ``max_samples`` limits training to a random sample of that many windows.
    ``split_by_customer`` holds out whole customers, so that no validation window overlaps a
    training window.
    """

    window: int = 50
    min_count: int = 5
    max_vocabulary: int = 2000
    embedding_width: int = 64
    state_width: int = 64
    embedding_dropout: float = 0.1
    state_dropout: float = 0.2
    max_samples: int | None = None
    split_by_customer: bool = False
    training: TrainingSettings = TrainingSettings(epochs=10, patience=3)


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest settings: the number of trees and of customers sampled per tree."""

    trees: int = 100
    sample_size: int = 256


@dataclass(frozen=True)
class Settings:
    """All settings that affect the results of a run.

    ``favor_recent`` gives higher RFM scores to recent buyers instead of long-inactive ones.
    """

    seed: int = DEFAULT_SEED
    favor_recent: bool = False
    exports: ExportSettings = ExportSettings()
    clustering: ClusteringSettings = ClusteringSettings()
    autoencoder: AutoencoderSettings = AutoencoderSettings()
    sequence: SequenceSettings = SequenceSettings()
    forest: ForestSettings = ForestSettings()


def with_overrides(settings: AnySettings, overrides: Mapping[str, Any]) -> AnySettings:
    """Return a copy of ``settings`` with nested overrides, e.g. ``{"forest": {"trees": 200}}``."""
    current = {field.name: getattr(settings, field.name) for field in fields(settings)}
    if unknown := sorted(set(overrides) - set(current)):
        raise AnalysisError(
            f"Unknown settings {unknown}; expected some of {list(current)}"
        )
    changes = {
        name: (
            with_overrides(current[name], value)
            if is_dataclass(current[name])
            else value
        )
        for name, value in overrides.items()
    }
    return replace(settings, **changes)
