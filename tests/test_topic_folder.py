"""Live jobs read the topic alike whether its table is one file or a folder of files."""

from __future__ import annotations

import pytest
from clicktrail.streaming import runner


def test_a_failing_query_stops_the_others(spark, tmp_path):
    def fail(batch, batch_id):
        raise ValueError("made to fail")

    source = spark.readStream.format("rate").load()
    steady = runner.foreach_batch(source, "steady", f"{tmp_path}/a", lambda batch, batch_id: None, trigger={"processingTime": "1 second"})
    failing = runner.foreach_batch(source, "failing", f"{tmp_path}/b", fail, trigger={"processingTime": "1 second"})
    with pytest.raises(Exception, match="made to fail"):
        runner.run_all([steady, failing])
    assert not steady.isActive and not failing.isActive
