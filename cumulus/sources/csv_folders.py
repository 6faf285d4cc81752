"""Folders of daily report CSV files, as the feeds publish them.

Each file is named ``M-D-YYYY.csv`` and the name is the only source of its
report date; other files in the folder (such as a README) are ignored. A
folder is read in one scan, whatever the number of files, and the date is
taken from each row's source file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.dates import is_report_file, report_date_from_path
from cumulus.operators.joins import join_small
from cumulus.session import fresh_dir
from cumulus.sources.catalogue import BOM, header_width, layout_of

READ_OPTIONS = {
    "header": "true",
    "pathGlobFilter": "*.csv",
    "recursiveFileLookup": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
}


def read_dated_csv(spark: SparkSession, folder: str, schema: str, date_col: str = "date") -> DataFrame:
    """Read every ``*.csv`` file of ``folder`` with one layout and stamp rows with the date in the file name.

    Raises, naming the file, when a ``.csv`` name carries no date.
    """
    raw = spark.read.schema(schema).options(**READ_OPTIONS, multiLine="true").csv(folder)
    name = F.col("_metadata.file_name")
    date = report_date_from_path(name)
    checked = F.when(date.isNull(), F.raise_error(F.concat(F.lit("report file name carries no M-D-YYYY date: "), name))).otherwise(date)
    return raw.select("*", checked.alias(date_col))


def write_dated_csv(df: DataFrame, folder: str, date_col: str = "date") -> None:
    """Write ``df`` as one CSV file with header per value of ``date_col``, in folders ``<date_col>=M-D-YYYY``.

    Each date's rows are written by one task, so each folder holds one file.
    """
    stem = F.date_format(F.col(date_col), "MM-dd-yyyy")
    (
        df.withColumn(date_col, stem)
        .repartition(date_col)
        .write.mode("overwrite")
        .partitionBy(date_col)
        .options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", escape='"')
        .csv(folder)
    )


# Zero-based column positions of each landed field in each CSV layout of the feeds.
# Global legacy files (6 or 8 fields): Province/State, Country/Region, Last Update,
# Confirmed, Deaths, Recovered[, Latitude, Longitude].
LEGACY_POSITIONS = {
    "province_state": 0, "country_region": 1, "last_update": 2, "confirmed": 3, "deaths": 4, "recovered": 5,
    "lat": 6, "long_": 7,
}
# Global modern files (12 or 14 fields): FIPS, Admin2, Province_State, Country_Region,
# Last_Update, Lat, Long_, Confirmed, Deaths, Recovered, Active, Combined_Key[, Incident_Rate,
# Case_Fatality_Ratio].
MODERN_POSITIONS = {
    "fips": 0, "admin2": 1, "province_state": 2, "country_region": 3, "last_update": 4, "lat": 5, "long_": 6,
    "confirmed": 7, "deaths": 8, "recovered": 9, "active": 10, "combined_key": 11, "incident_rate": 12,
    "case_fatality_ratio": 13,
}
# US files: Province_State, Country_Region, Last_Update, Lat, Long_, Confirmed, Deaths,
# Recovered, Active, FIPS, Incident_Rate, Total_Test_Results, People_Hospitalized,
# Case_Fatality_Ratio, UID, ISO3, Testing_Rate, Hospitalization_Rate.
US_POSITIONS = {
    "province_state": 0, "country_region": 1, "last_update": 2, "lat": 3, "long_": 4, "confirmed": 5,
    "deaths": 6, "recovered": 7, "active": 8, "fips": 9, "incident_rate": 10, "total_test_results": 11,
    "people_hospitalized": 12, "case_fatality_ratio": 13, "uid": 14, "iso3": 15, "testing_rate": 16,
    "hospitalization_rate": 17,
}
# A file's header line, told from its data lines by its first field.
HEADER_LINE = f'^{BOM}?"?(Province/State|FIPS|Province_State)"?,'

LANDED_TYPES = {
    "fips": "bigint", "lat": "double", "long_": "double", "incident_rate": "double", "case_fatality_ratio": "double",
    "total_test_results": "bigint", "people_hospitalized": "bigint", "uid": "bigint", "testing_rate": "double",
    "hospitalization_rate": "double",
}
GLOBAL_COLUMNS = (
    "fips", "admin2", "province_state", "country_region", "last_update", "lat", "long_", "confirmed", "deaths",
    "recovered", "active", "combined_key", "incident_rate", "case_fatality_ratio",
)
US_COLUMNS = tuple(US_POSITIONS)


def parse_report_lines(catalogue: DataFrame, lines: DataFrame, feed: str) -> DataFrame:
    """Split the raw ``line`` texts (with their ``file_path``) of ``feed``'s report files into landed columns.

    The layout of a line is that of its file's header in ``catalogue``. Counts stay text, an empty field
    is null, and ``line`` is kept as it was read. Fields beyond the known ones are only in ``line``.
    """
    layouts = {"us": US_POSITIONS} if feed == "us" else {"legacy": LEGACY_POSITIONS, "modern": MODERN_POSITIONS}
    files = catalogue.filter((F.col("feed") == feed) & is_report_file(F.col("file_path"))).select(
        "file_path", layout_of(F.lit(feed), header_width(F.col("header"))).alias("_layout")
    )
    schema = ", ".join(f"c{i} string" for i in range(max(len(p) for p in layouts.values())))
    cells = F.from_csv("line", schema, {"quote": '"', "escape": '"'})
    split = join_small(lines.filter("line != ''"), files, "file_path").select("file_path", "line", "_layout", cells.alias("_cells"))

    def pick(name: str) -> Column:
        found = [F.when(F.col("_layout") == layout, F.col(f"_cells.c{at[name]}")) for layout, at in layouts.items() if name in at]
        return F.nullif(F.coalesce(*found), F.lit("")).try_cast(LANDED_TYPES.get(name, "string")).alias(name)

    return split.select("file_path", *[pick(c) for c in (US_COLUMNS if feed == "us" else GLOBAL_COLUMNS)], "line")


def read_report_folder(spark: SparkSession, folder: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """Read a folder of daily report CSV files of ``feed`` ('global' or 'us'), whatever the mix of layouts.

    Returns ``(catalogue, lines)`` shaped like the landed tables: the catalogue has ``file_path, feed,
    header, published_at`` (the file's modification time), the lines the landed columns of the feed and
    the raw ``line``. A file without a recognisable header gets a null header, which ingest rejects
    naming the file.

    The text is read once, here, into a compressed copy that keeps headers apart from data lines. A line's
    layout is only known from its file's header, and so headers are found without going through the data.
    """
    path = F.col("_metadata.file_path").alias("file_path")
    raw = spark.read.option("pathGlobFilter", "*.csv").text(folder).select(path, F.col("value").alias("line"))
    copy = fresh_dir(spark, "report_text")
    raw.withColumn("is_header", F.col("line").rlike(HEADER_LINE)).write.partitionBy("is_header").parquet(copy)
    text = spark.read.schema("file_path string, line string, is_header boolean").parquet(copy)
    headers = text.filter("is_header").groupBy("file_path").agg(F.min("line").alias("header"))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder).select(path, "modificationTime")
    catalogue = files.join(headers, "file_path", "left").select(
        "file_path", F.lit(feed).alias("feed"), "header", F.col("modificationTime").cast("timestamp_ntz").alias("published_at")
    )
    catalogue = catalogue.checkpoint()
    return catalogue, parse_report_lines(catalogue, text.filter("not is_header").drop("is_header"), feed)


ATTRIBUTE_SCHEMA = "country string, state string, population bigint, urban_pct double, rural_pct double, hdi double, gdp_ppp_bn double"


def read_attribute_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the regional attribute CSV (Country, State, Population, Urban %, Rural %, HDI, GDP) by position."""
    return spark.read.schema(ATTRIBUTE_SCHEMA).options(header="true", encoding="UTF-8").csv(path)
