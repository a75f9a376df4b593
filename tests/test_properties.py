"""Laws of the fact job: region-by-region equals one pass, and counts add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from firegrid.functions.parsing import region_of_key
from firegrid.operators.activity import cell_day_activity
from firegrid.operators.detections import detection_cells, typed_detections
from firegrid.operators.facts import build_facts, union_regions
from firegrid.sources.tables import read_fire_rows, read_weather_docs


def _rounded(df):
    return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def test_one_pass_equals_the_union_of_region_passes(spark, odd):
    rows = read_fire_rows(spark, odd)
    docs = read_weather_docs(spark, odd)
    regions = sorted(r[0] for r in rows.select(region_of_key("object_key")).distinct().collect() if r[0] is not None)
    per_region = [
        build_facts(rows.where(region_of_key("object_key") == r), docs.where(region_of_key("object_key") == r))
        for r in regions
    ]
    together = _rounded(build_facts(rows, docs))
    appended = _rounded(union_regions(per_region))
    assert together.exceptAll(appended).count() == 0 and appended.exceptAll(together).count() == 0


def test_detection_counts_sum_to_the_input_rows(spark, odd):
    rows = read_fire_rows(spark, odd)
    activity = cell_day_activity(detection_cells(typed_detections(rows)))
    assert activity.agg(F.sum("detection_count")).first()[0] == rows.count()
    assert build_facts(rows, read_weather_docs(spark, odd)).where("detection_count < 1").count() == 0
