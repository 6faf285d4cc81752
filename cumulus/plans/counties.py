"""County rows of the global feed against state rows, and counties against their surroundings."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.dates import week_start
from cumulus.operators.increments import cumulative_to_daily, series_window
from cumulus.sources.catalogue import checked_report_files, layout_check
from cumulus.sources.reports import scan_global_reports
from cumulus.sources.tables import FeedTables

COUNTY = ("country", "state", "admin2")
EARTH_KM = 6371.0
COUNTS = ("confirmed", "deaths")
SIZE_LIMITS = ((50_000, "under 50k"), (250_000, "50k to 250k"), (1_000_000, "250k to 1m"))
LARGEST_SIZE = "1m and over"


def county_state_gap(tables: FeedTables, country: str = "US") -> DataFrame:
    """County sums beside state-level rows of the same state and date, where the feed has both.

    A positive gap means counties are missing; a panel that sums both kinds counts cases twice.
    """
    modern = layout_check(tables.report_files).filter("layout = 'modern'").select("file_path")
    lines = tables.global_reports.filter((F.col("country_region") == country) & F.col("province_state").isNotNull())
    rows = scan_global_reports(tables.report_files, lines, extra=("admin2",)).join(modern, "file_path", "left_semi")
    county = F.col("admin2").isNotNull()

    def total(rows_of: Column, measure: str) -> Column:
        return F.coalesce(F.sum(F.when(rows_of, F.col(measure))), F.lit(0)).cast("bigint")

    sums = rows.groupBy(F.col("province_state").alias("state"), "date").agg(
        F.count_if(county).alias("n_counties"),
        F.count_if(~county).alias("n_states"),
        *[total(kind, m).alias(f"{name}_{m}") for m in ("confirmed", "deaths") for name, kind in (("county", county), ("state", ~county))],
    )
    return sums.filter("n_counties > 0 and n_states > 0").select(
        "state", "date", "n_counties",
        *[c for m in ("confirmed", "deaths") for c in (F.col(f"county_{m}"), F.col(f"state_{m}"), (F.col(f"state_{m}") - F.col(f"county_{m}")).alias(f"gap_{m}"))],
    )


def _recent_counties(tables: FeedTables, days: int) -> DataFrame:
    """Per county series its latest position and its new cases over the last ``days`` days of the feed."""
    scan = scan_global_reports(tables.report_files, tables.global_reports.filter("admin2 is not null"), extra=("admin2", "lat", "long_"))
    rows = scan.withColumnsRenamed({"country_region": "country", "province_state": "state"}).filter("country is not null and state is not null")
    place = F.when(F.col("lat").isNotNull() & F.col("long_").isNotNull(), F.struct("lat", "long_"))
    daily = rows.groupBy(*COUNTY, "date").agg(F.coalesce(F.sum("confirmed"), F.lit(0)).alias("total"), F.min(place).alias("place"))
    start = F.date_sub(daily.select(F.max("date")).scalar(), days - 1)
    # New cases are the last total less the last one before the period, so no day needs its predecessor.
    earlier = F.max_by("total", F.when(F.col("date") < start, F.col("date")))
    return daily.groupBy(*COUNTY).agg(
        (F.max_by("total", "date") - F.coalesce(earlier, F.lit(0))).cast("bigint").alias("new_confirmed"),
        F.max_by("place", F.when(F.col("place").isNotNull(), F.col("date"))).alias("place"),
    )


def regional_hotspots(tables: FeedTables, days: int = 7, within_km: float = 100.0) -> DataFrame:
    """Every county's new cases of the last ``days`` days and those of all counties ``within_km`` of it.

    Positions are points in space, cut into cubes as wide as the distance: only counties in the same or
    a neighbouring cube are compared, also across the poles and the date line. Counties at one position
    are summed first. A county without a position has no area and is in none.
    """
    counties = _recent_counties(tables, days).select(*COUNTY, "place.lat", "place.long_", "new_confirmed")
    lat, long_ = F.radians("lat"), F.radians("long_")
    axes = {"x": F.cos(lat) * F.cos(long_), "y": F.cos(lat) * F.sin(long_), "z": F.sin(lat)}
    points = (
        counties.filter("lat is not null")
        .groupBy("lat", "long_")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("new_confirmed").alias("new"))
        .withColumns({a: c * EARTH_KM for a, c in axes.items()})
    )
    cube = [F.floor(F.col(a) / within_km) for a in axes]
    near = F.array(*[F.struct(*[(c + step).alias(f"c{a}") for a, c, step in zip(axes, cube, steps, strict=True)]) for steps in itertools.product((-1, 0, 1), repeat=3)])
    centres = points.select("lat", "long_", *[F.col(a).alias(f"{a}0") for a in axes], F.explode(near).alias("cube"))
    others = points.select("n", "new", *axes, F.struct(*[c.alias(f"c{a}") for a, c in zip(axes, cube, strict=True)]).alias("cube"))
    straight = F.sqrt(sum(((F.col(a) - F.col(f"{a}0")) ** 2 for a in axes), F.lit(0.0)))
    areas = (
        centres.join(others, "cube")
        .filter(2 * EARTH_KM * F.asin(F.least(straight / (2 * EARTH_KM), F.lit(1.0))) <= within_km)
        .groupBy("lat", "long_")
        .agg(F.sum("n").alias("n_counties"), F.sum("new").alias("area_confirmed"))
    )
    return counties.join(areas, ["lat", "long_"], "left").select(*COUNTY, "lat", "long_", "new_confirmed", "n_counties", "area_confirmed")


def _county_lines(tables: FeedTables, country: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Lines of a country's counties, repeats within a file removed."""
    lines = tables.global_reports.filter((F.col("country_region") == country) & F.col("province_state").isNotNull() & F.col("admin2").isNotNull())
    scan = scan_global_reports(tables.report_files, lines, extra=("admin2", *extra))
    return scan.withColumnsRenamed({"country_region": "country", "province_state": "state"})


def county_dropout_repair(tables: FeedTables, country: str = "US") -> DataFrame:
    """State totals of county counts, with each county's last known count on days it is missing.

    A county counts from its first to its last line, on every day the feed has a file. Without the repair
    one missing line looks like a fall of the state's total and a jump on the next day.
    """
    counties = (
        _county_lines(tables, country)
        .groupBy(F.trim("state").alias("state"), F.trim("admin2").alias("county"), "date")
        .agg(*[F.sum(m).alias(m) for m in COUNTS])
    )
    w = series_window(("state", "county"))
    known = counties.select(
        "*",
        *[F.coalesce(F.last(m, ignorenulls=True).over(w), F.lit(0)).alias(f"known_{m}") for m in COUNTS],
        F.coalesce(F.date_sub(F.lead("date").over(w), 1), "date").alias("until"),
    )
    # Each line stands for the days up to the county's next one; its own counts hold on its day only.
    days = known.select("*", F.explode(F.sequence("date", "until")).alias("day"))
    own = F.col("day") == F.col("date")
    with_file = checked_report_files(tables.report_files, "global").select(F.col("report_date").alias("day")).distinct()
    missing = ~own | F.col("confirmed").isNull() | F.col("deaths").isNull()
    return (
        days.join(with_file, "day", "left_semi")
        .groupBy("state", F.col("day").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("n_counties"),
            F.count_if(missing).alias("n_filled"),
            *[F.coalesce(F.sum(F.when(own, F.col(m))), F.lit(0)).cast("bigint").alias(f"reported_{m}") for m in COUNTS],
            *[F.sum(f"known_{m}").cast("bigint").alias(m) for m in COUNTS],
        )
    )


def incidence_by_county_size(tables: FeedTables, country: str = "US") -> DataFrame:
    """Weekly new cases and deaths per 100,000 people, in counties grouped by population.

    The feed reports cases per 100,000 people beside cases, which gives each county's population; the
    latest day on which all its lines carry both is used. Counties without such a day are left out, as
    is every county's first day, which holds all cases until then.
    """
    rate = F.col("incident_rate")
    usable = F.coalesce((F.col("confirmed") > 0) & (rate > 0) & (rate < float("inf")), F.lit(False))
    people = F.when(F.every(usable), F.sum(F.when(usable, F.col("confirmed") / rate * 100000)))
    totals = (
        _county_lines(tables, country, ("incident_rate",))
        .groupBy(*COUNTY, "date")
        .agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in COUNTS], people.alias("people"))
    )
    county = Window.partitionBy(*COUNTY)
    latest = F.max_by("people", F.when(F.col("people").isNotNull(), F.col("date"))).over(county)
    daily = cumulative_to_daily(totals, COUNTY, measures=COUNTS, carried=("people",)).select(
        *COUNTY, "date", *COUNTS, latest.alias("population"), F.min("date").over(county).alias("first_date")
    )
    size = F.lit(LARGEST_SIZE)
    for limit, name in reversed(SIZE_LIMITS):
        size = F.when(F.col("population") < limit, name).otherwise(size)
    weeks = (
        daily.filter("date > first_date and population is not null")
        .groupBy(*COUNTY, "population", week_start(F.col("date")).alias("week_start"))
        .agg(*[F.sum(m).alias(m) for m in COUNTS])
    )
    return (
        weeks.groupBy(size.alias("size_class"), "week_start")
        .agg(F.count(F.lit(1)).alias("n_counties"), F.sum("population").alias("population"), *[F.sum(m).cast("bigint").alias(f"new_{m}") for m in COUNTS])
        .select("*", *[(F.col(f"new_{m}") / F.col("population") * 100000).alias(f"{m}_per_100k") for m in COUNTS])
    )
