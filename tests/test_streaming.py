"""Test that a stream recovers from a mid-batch failure without data loss or duplicates."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from legwork.sources.tables import read_table
from legwork.streaming import counts, feed, files
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.side_by_side


def make_failing_job(job_class):
    """Return a subclass of ``job_class`` that fails after writing its second batch, before Spark commits it."""

    class FailingJob(job_class):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped for the test")

    return FailingJob


def expect_injected_failure():
    return pytest.raises(StreamingQueryException, match="stopped for the test")


def test_files_are_loaded_exactly_once_across_restart(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def write_and_load_file(passenger_id, job_class=files.LegFileLoader):
        (input_dir / f"{passenger_id}.csv").write_text(
            f"passengerId,flightId,from,to,date\n{passenger_id},2,uk,fr,2017-1-5\nshort\n"
        )
        loader = job_class(spark, str(tmp_path))
        loader.start(loader.watch(str(input_dir))).awaitTermination()
        return loader

    write_and_load_file(0)
    with expect_injected_failure():
        write_and_load_file(1, make_failing_job(files.LegFileLoader))
    loader = write_and_load_file(2)
    assert collect_sorted_rows(
        loader.legs.read().select("passenger_id", "line_no")
    ) == [(0, 2), (1, 2), (2, 2)]
    assert (
        collect_sorted_rows(loader.quarantine.read().select("reason", "line_text"))
        == [("field_count", "short")] * 3
    )
