"""The archive grows by new files only and stays equal to archiving everything at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from firegrid.plans.detection_archive import archive_detections, detection_archive, read_archive
from firegrid.sources.tables import read_fire_rows


def test_runs_add_new_files_and_equal_one_run(spark, odd, tmp_path):
    folder = str(tmp_path / "archive")
    rows = read_fire_rows(spark, odd)
    later = F.hash("object_key") % 2 == 0
    # The files with the larger half of the keys come first, so that later ones also replace earlier representatives.
    archive_detections(spark, rows.where(later), folder)
    new = archive_detections(spark, rows, folder)
    assert new.select("object_key").distinct().count() == rows.where(~later).select("object_key").distinct().count()
    assert archive_detections(spark, rows, folder).isEmpty()
    found = read_archive(spark, folder).drop("in_region", "in_year")
    assert sorted(map(str, found.collect())) == sorted(map(str, detection_archive(spark, odd).collect()))


def test_a_stopped_run_is_not_seen(spark, odd, tmp_path):
    folder = str(tmp_path / "archive")
    rows = read_fire_rows(spark, odd)
    archive_detections(spark, rows, folder)
    before = read_archive(spark, folder).count()
    # What a run leaves that stops before its list of files is written.
    stored = spark.read.parquet(f"{folder}/observations").drop("run")
    stored.write.partitionBy("in_region", "in_year").parquet(f"{folder}/observations/run=stopped")
    assert read_archive(spark, folder).count() == before > 0
