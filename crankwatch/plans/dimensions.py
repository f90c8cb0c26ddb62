"""The city and calendar dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crankwatch.operators.json_codec import decode_json
from crankwatch.operators.lookup import left_join_dimension
from crankwatch.operators.ranking import with_row_index
from crankwatch.registry import job
from crankwatch.schemas import MAP_FEATURE
from crankwatch.sources.inputs import read_lines, read_table
from crankwatch.sources.scratch import materialize
from crankwatch.sources.workspace import Workspace

# Maps each city table column to its source feature property.
_CITY_PROPERTIES = {
    "amcahrtid": "id",
    "name": "name",
    "name_eng": "NAME_ENG",
    "type": "TYPE",
    "type_eng": "TYPE_ENG",
}
_SEASONS = ["winter", "spring", "summer", "autumn"]


def build_city_dimension(lines: DataFrame) -> DataFrame:
    """Build one city row per non-blank line of a map file, with zero-based ids in line order.

    A malformed line keeps its id, with null fields, so that it does not shift subsequent ids.
    """
    features = decode_json(
        lines.filter(F.col("line").rlike(r"(?U)\S")), MAP_FEATURE, "line"
    )
    fields = [
        F.col("properties")[name].alias(column)
        for column, name in _CITY_PROPERTIES.items()
    ]
    indexed = with_row_index(features.select("line_no", *fields), ["line_no"], "id")
    return indexed.select("id", *_CITY_PROPERTIES)


def build_date_spine(spark: SparkSession, anchor: date, days: int) -> DataFrame:
    """Generate ``days`` consecutive dates after ``anchor``, in ascending order."""
    offset = F.col("id").cast("int")
    return spark.range(1, days + 1).select(
        F.date_add(F.lit(str(anchor)), offset).alias("date")
    )


def build_date_dimension(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build one dimension row per ``date``, concatenating the names of holidays on that date."""
    holiday_names = F.array_join(F.sort_array(F.collect_set("name")), ";")
    by_date = holidays.filter("name IS NOT NULL").groupBy(
        F.col("holiday_date").alias("date")
    )
    month = F.month("date")
    return left_join_dimension(
        dates, by_date.agg(holiday_names.alias("holiday")), "date"
    ).select(
        F.unix_date("date").alias("date_id"),
        F.date_format("date", "EEEE").alias("date_name"),
        F.dayofmonth("date").alias("day"),
        "holiday",
        F.weekofyear("date").alias("week"),
        month.alias("month"),
        F.get(F.lit(_SEASONS), (month % 12 / 3).cast("int")).alias("season"),
        F.quarter("date").alias("quarter"),
        F.when(month <= 6, 1).otherwise(2).alias("hal_year"),
        F.year("date").alias("year"),
    )


@job
def city_dimension_load(
    spark: SparkSession,
    data_dir: str,
    map_file: str | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Load the city table from newline-delimited JSON map features.

    Reads the file or directory ``map_file`` if given, otherwise the input table ``map_lines``.
    """
    if map_file:
        lines = materialize(read_lines(spark, map_file))
    else:
        lines = read_table(spark, data_dir, "map_lines")
    table = (workspace or Workspace(spark)).table("city", part=F.lit(0))
    return table.upsert(build_city_dimension(lines)).read()


@job
def calendar_dimension(
    spark: SparkSession,
    data_dir: str,
    anchor: date = date(2020, 4, 1),
    days: int = 100,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Load the date table with calendar attributes and holidays for the days after ``anchor``."""
    holidays = read_table(spark, data_dir, "holidays")
    date_dimension = build_date_dimension(
        build_date_spine(spark, anchor, days), holidays
    )
    table = (workspace or Workspace(spark)).table("date", ["date_id"], part=F.lit(0))
    return table.upsert(date_dimension).read().orderBy("date_id")
