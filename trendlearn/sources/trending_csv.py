"""Parsing and validation of trending-list CSV exports."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlearn.functions.dates import date_to_epoch, parse_trending_date
from trendlearn.functions.text import (
    csv_fields,
    is_csv_record,
    parse_count,
    strip,
    unquote,
)
from trendlearn.operators.distribution import with_columns_once
from trendlearn.sources.lines import LINE_KEY
from trendlearn.sources.quarantine import HEADER, filter_valid_lines

# CSV fields in file order. Fields are read by position, never by header name.
FIELDS = (
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "category",
    "publish_time",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "description",
    "country",
)
WIDTH = len(FIELDS)

# Each job validates only the fields it uses, so an unparseable date does not exclude a video from
# a job that ignores dates.
OVERLAP_FIELDS = ("video_id", "category", "country")
GROWTH_FIELDS = ("video_id", "country", "trending_date", "views")
TABLE_FIELDS = ("video_id", "category", "country", "trending_date", "views")


def parse_trending_lines(
    lines: DataFrame,
    required_fields: Collection[str] = TABLE_FIELDS,
    width: int = WIDTH,
) -> DataFrame:
    """Parse each line into typed columns and a rejection ``reason``, which is null if valid.

    The reason is the first that applies: ``malformed`` (not one CSV record of ``width`` fields),
    ``header``, ``missing_field``, ``bad_date`` or ``bad_views``. The last three apply only to
    ``required_fields``. ``views_text`` holds the unparsed view count.

    The fields between views and country vary by export, but country is always last.
    """
    positions = {name: index for index, name in enumerate(FIELDS)} | {
        "country": width - 1
    }
    if positions["country"] <= positions["views"]:
        raise ValueError(f"{width} fields are too few for a trending line")
    fields = F.col("_fields")

    def get_field(name: str) -> Column:
        return strip(unquote(F.get(fields, positions[name])))

    extracted_df = with_columns_once(
        lines, _fields=csv_fields(F.col("line"))
    ).withColumns(
        {
            "_well_formed": is_csv_record(F.col("line"), fields, width),
            "video_id": get_field("video_id"),
            "trending_date": get_field("trending_date"),
            "title": F.nullif(get_field("title"), F.lit("")),
            "category": get_field("category"),
            "views_text": get_field("views"),
            "country": get_field("country"),
        }
    )
    typed_df = with_columns_once(
        extracted_df,
        trending_date=parse_trending_date(F.col("trending_date")),
        views=parse_count(F.col("views_text")),
    )
    return (
        typed_df.withColumn("reason", _rejection_reason(required_fields))
        .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        .drop("_fields", "_well_formed")
    )


def to_typed_rows(parsed_df: DataFrame) -> DataFrame:
    """Project the valid lines to the schema of the typed trending table."""
    return filter_valid_lines(parsed_df).select(
        *LINE_KEY,
        "video_id",
        "trending_date",
        date_to_epoch(F.col("trending_date")).alias("day_epoch"),
        "title",
        "category",
        "views",
        "country",
    )


def _rejection_reason(required_fields: Collection[str]) -> Column:
    empty_checks = [
        F.col(name) == ""
        for name in ("video_id", "category", "country")
        if name in required_fields
    ]
    reason_expr = (
        F.when(~F.col("_well_formed"), "malformed")
        .when(F.col("video_id") == FIELDS[0], HEADER)
        .when(reduce(or_, empty_checks, F.lit(False)), "missing_field")
    )
    for name, reason in (("trending_date", "bad_date"), ("views", "bad_views")):
        if name in required_fields:
            reason_expr = reason_expr.when(F.col(name).isNull(), reason)
    return reason_expr
