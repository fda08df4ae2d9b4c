import logging

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from ledgerlens.plans.ledger import QUARANTINE
from ledgerlens.queries.cleaning import cleaning_audit
from ledgerlens.sources.outputs import OUTPUT_ROOT, OutputFolder
from tests.helpers import collect_rows


@pytest.mark.parametrize("write", [OutputFolder.write_table, OutputFolder.write_csv])
def test_failed_overwrite_preserves_previous_output(spark, outputs, write):
    previous_df = write(outputs, "result", spark.range(3))
    with pytest.raises(PySparkException):
        write(
            outputs,
            "result",
            spark.range(5).filter(assert_true(col("id") < 4).isNull()),
        )
    assert outputs.has("result") and collect_rows(previous_df) == [(0,), (1,), (2,)]


def test_reruns_overwrite_outputs_under_output_root(
    spark, small_data, tmp_path, set_options, caplog
):
    set_options({OUTPUT_ROOT: str(tmp_path)})
    caplog.set_level(logging.INFO, "ledgerlens")
    for _ in range(2):
        counts = dict(cleaning_audit(spark, small_data).collect())
    output_dir = tmp_path / "cleaning_audit"
    n_removed = sum(counts.values()) - counts["kept"]
    assert spark.read.parquet(str(output_dir / QUARANTINE)).count() == n_removed
    assert f"cleaning_audit writes to {output_dir}" in caplog.text


def test_logs_generated_location_when_output_root_is_unset(spark, caplog):
    assert OutputFolder.of_job(spark, "job").location in caplog.text
