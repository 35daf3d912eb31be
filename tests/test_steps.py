"""Test that a step materializes shared DataFrames before running its writes concurrently."""

import pytest
from pyspark.errors import PySparkException

from shoptide.streaming.steps import Step


def test_cached_dataframe_failure_is_raised_before_any_write_starts(spark, output):
    started_writes = []

    def advance(step):
        step.cache(
            step.rows.selectExpr("if(id = 2, raise_error('simulated fault'), id) AS id")
        )
        step.write(lambda: started_writes.append(step.number))

    with pytest.raises(PySparkException, match="simulated fault"):
        Step(spark.range(3), 0, 1, 0, output).run(advance)
    assert not started_writes
