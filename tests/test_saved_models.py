import shutil

import pytest
from pyspark.sql.functions import lit

from ledgerlens.errors import MissingInputError
from ledgerlens.plans import saved_models
from ledgerlens.queries import clustering, customers
from ledgerlens.settings import Settings, with_overrides
from ledgerlens.sources.outputs import OutputFolder


@pytest.fixture(scope="module")
def features(spark, small_data):
    return customers.customer_features(spark, small_data)


@pytest.fixture(scope="module")
def models(spark, small_data, features, tmp_path_factory) -> OutputFolder:
    model_folder = OutputFolder(spark, str(tmp_path_factory.mktemp("models")))
    fast_settings = with_overrides(
        Settings(), {"autoencoder": {"training": {"epochs": 5}}}
    )
    saved_models.fit_models(
        features,
        clustering.load_default_centres(spark, small_data),
        model_folder,
        fast_settings,
    )
    return model_folder


def test_new_customer_with_same_features_gets_same_scores_without_refitting(
    features, models, outputs
):
    customer_df = features.orderBy("customerid").limit(1)
    baseline_row = (
        saved_models.score_with_models(features, models, outputs)
        .orderBy("customerid")
        .first()
    )
    identical_customers_df = customer_df.union(
        customer_df.withColumn("customerid", lit(-1))
    )
    new_row, existing_row = sorted(
        saved_models.score_with_models(
            identical_customers_df, models, outputs
        ).collect()
    )
    assert existing_row.asDict() == pytest.approx(baseline_row.asDict())
    assert new_row.asDict() == existing_row.asDict() | {
        "customerid": -1,
        "previous_label": None,
    }


def test_missing_model_raises_descriptive_error(features, models, outputs):
    shutil.copytree(
        models.location, outputs.location, ignore=shutil.ignore_patterns("forest")
    )
    with pytest.raises(MissingInputError, match=r"lacks the saved models \['forest'\]"):
        saved_models.score_with_models(features, outputs, outputs)
