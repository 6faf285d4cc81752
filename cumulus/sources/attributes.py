"""The regional attribute table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTE_COLUMNS = {
    "country": "string",
    "state": "string",
    "population": "bigint",
    "urban_pct": "double",
    "rural_pct": "double",
    "hdi": "double",
    "gdp_ppp_bn": "double",
}


def scan_attributes(region_stats: DataFrame) -> DataFrame:
    """All attribute rows with declared types; national rows have state ``All``."""
    return region_stats.select(*[F.col(c).cast(t).alias(c) for c, t in ATTRIBUTE_COLUMNS.items()])
