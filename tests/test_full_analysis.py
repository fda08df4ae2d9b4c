"""Test an end-to-end run from CSV exports and the consistency of its outputs."""

import json
import shutil
from dataclasses import replace

import numpy as np
import pytest
from ledgerlens.errors import AnalysisError
from ledgerlens.operators.features import customer_features
from ledgerlens.operators.segments import cluster_profile
from ledgerlens.settings import Settings, with_overrides
from tests.helpers import column

OVERRIDES = {
    "autoencoder": {"training": {"epochs": 30}},
    "sequence": {"training": {"epochs": 2}},
}
SETTINGS = with_overrides(Settings(), OVERRIDES)


def test_unknown_settings_are_rejected():
    assert SETTINGS.sequence.training == replace(Settings().sequence.training, epochs=2)
    with pytest.raises(AnalysisError, match="epocs"):
        with_overrides(Settings(), {"sequence": {"training": {"epocs": 1}}})
