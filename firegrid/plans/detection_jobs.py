"""Jobs over the raw detection lines of a study folder.

Each job takes the session and the folder of stored tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firegrid.operators import activity as activity_ops
from firegrid.operators import detections as detection_ops
from firegrid.operators import events as event_ops
from firegrid.operators import quality as quality_ops
from firegrid.operators import stats as stat_ops
from firegrid.operators import temporal as temporal_ops
from firegrid.operators.regions import region_catalog
from firegrid.session import run_dir, store
from firegrid.sources.tables import read_fire_rows, read_regions


def _typed(spark, root):
    return detection_ops.typed_detections(read_fire_rows(spark, root))


def _cells(spark, root):
    return detection_ops.detection_cells(_typed(spark, root))


def _activity(spark, root):
    return activity_ops.cell_day_activity(_cells(spark, root))


def typed_detections(spark: SparkSession, root: str) -> DataFrame:
    """Raw detection lines as typed rows, malformed text as null."""
    return _typed(spark, root)


def detection_cells(spark: SparkSession, root: str) -> DataFrame:
    """Typed detections with their 0.25-degree grid cell."""
    return _cells(spark, root)


def cell_day_activity(spark: SparkSession, root: str) -> DataFrame:
    """Detections and summed FRP per region, cell and day."""
    return _activity(spark, root)


def select_detections(spark: SparkSession, root: str) -> DataFrame:
    """Detections inside a region's box and the study period, region by position."""
    return detection_ops.select_detections(_typed(spark, root), region_catalog(read_regions(spark, root)))


def set_aside_failing_rows(spark: SparkSession, fire_rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Check every row once and store it as failing or passing; returns the quarantine table and the typed rows that pass.

    The table of all checked rows is written as it is read, without sorting
    rows by their state, and the quarantine table of few rows is taken from it.
    """
    detection_ops.checked_detections(fire_rows).write.mode("errorifexists").parquet(f"{folder}/checked")
    checked = spark.read.parquet(f"{folder}/checked")
    failing = checked.where("reason IS NOT NULL").select("object_key", "line_no", "reason", "raw_value")
    failing.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine"), checked.where("reason IS NULL").select(*detection_ops.TYPED_COLUMNS)


def quarantine_detection_rows(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The quarantine table: lines that fail validation, with the reason and the raw text."""
    folder = folder or run_dir(spark, "checked-detections")
    return set_aside_failing_rows(spark, read_fire_rows(spark, root), folder)[0]


def validated_detections(spark: SparkSession, root: str) -> DataFrame:
    """Typed lines that pass validation."""
    return detection_ops.validated_detections(read_fire_rows(spark, root))


def late_detection_rows(spark: SparkSession, root: str) -> DataFrame:
    """Detections whose day lies outside their file's 5-day window."""
    return detection_ops.late_detections(_typed(spark, root))


def out_of_box_detections(spark: SparkSession, root: str) -> DataFrame:
    """Detections outside their own region's box, with the box they lie in."""
    return detection_ops.out_of_box_detections(_typed(spark, root), region_catalog(read_regions(spark, root)))


def detection_file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landed detection file: counts, repeats, invalid and off-window lines, day range."""
    return quality_ops.detection_file_profile(read_fire_rows(spark, root))


def repeated_detection_rows(spark: SparkSession, root: str) -> DataFrame:
    """Detection lines read more than once."""
    return quality_ops.repeated_detection_rows(read_fire_rows(spark, root))


def cross_file_duplicate_detections(spark: SparkSession, root: str) -> DataFrame:
    """The same detection stored in more than one file."""
    return quality_ops.cross_file_duplicates(read_fire_rows(spark, root))


def cell_activity_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time activity per grid cell."""
    return activity_ops.cell_activity_totals(_activity(spark, root))


def daily_region_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity per region."""
    return activity_ops.daily_region_activity(_cells(spark, root))


def monthly_fire_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Detections and power per region and calendar month over all years."""
    return activity_ops.monthly_fire_climatology(_typed(spark, root))


def annual_region_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly activity per region with the change from the previous year."""
    return activity_ops.annual_region_trend(_cells(spark, root))


def top_fire_cell_days(spark: SparkSession, root: str) -> DataFrame:
    """The ten most intense cell-days of each region."""
    return activity_ops.top_cell_days(_activity(spark, root), 10)


def approx_active_cells(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active cells per region."""
    return stat_ops.approx_active_cells(_cells(spark, root))


def heavy_hitter_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells holding at least 1% of their region's detections."""
    return stat_ops.heavy_hitter_cells(_cells(spark, root), 0.01)


def fire_day_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive fire days per grid cell."""
    return temporal_ops.fire_day_streaks(_activity(spark, root))


def fire_event_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Active cell-days grouped into fire events that spread over neighbouring cells and days."""
    return event_ops.fire_event_clusters(_activity(spark, root))


def fire_event_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size, duration and power of each fire event."""
    return event_ops.fire_event_summary(_activity(spark, root))


def fire_event_daily_growth(spark: SparkSession, root: str) -> DataFrame:
    """New cells and power released so far of each fire event, day by day."""
    return event_ops.fire_event_daily_growth(store(_activity(spark, root), "event-activity"))


def event_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean weather under each fire event, over its cell-days that have weather."""
    from firegrid.operators.facts import join_cell_day
    from firegrid.operators.weather import weather_days
    from firegrid.sources.tables import read_weather_docs

    activity = store(_activity(spark, root), "event-activity")
    facts = join_cell_day(activity, weather_days(read_weather_docs(spark, root)))
    return event_ops.event_weather_summary(event_ops.fire_event_clusters(activity), facts)
