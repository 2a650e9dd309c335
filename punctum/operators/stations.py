"""Station dimension: one row per station code with segment, position, department and region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctum.functions import department_of, first_segment, short_code, split_coordinates

STATION_COLUMNS = ["name", "trigram", "segment", "commune_code", "uic", "station_code",
                   "department_code", "department", "region", "lat", "lon"]


def build_stations(stations_raw: DataFrame, departments: DataFrame,
                   extra: DataFrame | None = None) -> DataFrame:
    """One row per item of the ``;``-separated code list of each station.

    A station without codes keeps one row with null codes.  Names and trigrams
    are kept exactly as delivered; a code listed by two stations gives two rows.
    ``extra`` adds stations missing from the list (for instance border points),
    given by any subset of the output columns, usually ``station_code``,
    ``name`` and ``department_code``; their department and region are looked
    up like the others.
    """
    lat, lon = split_coordinates("geo_position")
    exploded = stations_raw.select(
        F.col("station_name").alias("name"), "trigram",
        first_segment("segments").alias("segment"),
        "commune_code",
        F.explode_outer(F.split("uic_codes", ";")).alias("uic"),
        lat.alias("lat"), lon.alias("lon"),
    ).withColumns({
        "station_code": short_code("uic"),
        "department_code": department_of("commune_code"),
    })
    deps = departments.select(
        F.col("department_code").alias("_dep_code"),
        F.col("department_name").alias("department"),
        F.col("region_name").alias("region"))
    if extra is not None:
        keep = [c for c in ("name", "trigram", "segment", "commune_code", "uic", "lat", "lon",
                            "station_code", "department_code") if c in extra.columns]
        exploded = exploded.unionByName(extra.select(*keep), allowMissingColumns=True)
    joined = exploded.join(deps, exploded["department_code"] == deps["_dep_code"], "left")
    return joined.select(*STATION_COLUMNS)
