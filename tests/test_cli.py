"""The command-line entry point runs a job and stores its result."""

from __future__ import annotations

from firegrid.cli import main


def test_running_a_job_writes_its_result(spark, small, tmp_path):
    out = str(tmp_path / "facts")
    assert main(["cell_day_activity", small, out]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["region", "grid_lat", "grid_lon", "date", "detection_count", "total_frp"]
    assert stored.count() > 0
