"""Column expressions shared by the jobs. Every function maps Columns to a Column and stays
inside Spark's generated code (no Python evaluation) unless its name says ``udf``."""

from blotter.functions.daypart import DAY_PARTS, DEFAULT_DAY_PART, day_part, day_part_udf
from blotter.functions.dates import REPORT_DATE_FORMAT, report_date, report_timestamp, valid_hhmm
from blotter.functions.geo import (
    EARTH_RADIUS_M,
    PROJECTION_LATITUDE,
    planar_distance,
    project_x,
    project_y,
    usable_point,
)
from blotter.functions.text import normalize_address

__all__ = [
    "DAY_PARTS",
    "DEFAULT_DAY_PART",
    "EARTH_RADIUS_M",
    "PROJECTION_LATITUDE",
    "REPORT_DATE_FORMAT",
    "day_part",
    "day_part_udf",
    "normalize_address",
    "planar_distance",
    "project_x",
    "project_y",
    "report_date",
    "report_timestamp",
    "usable_point",
    "valid_hhmm",
]
