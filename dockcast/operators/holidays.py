"""Public holiday calendar, read from a table or generated from rules when no table is available."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    date_add,
    floor,
    inline,
    lit,
    make_date,
    next_day,
    struct,
)

from dockcast.functions.clock import utc_date
from dockcast.sources.scratch import materialize

DEFAULT_COUNTRY = "HU"

# Hungary's public holidays, as a fixed (month, day) or an offset in days from Easter Sunday.
_FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1),
    "National Day": (3, 15),
    "Labour Day": (5, 1),
    "State Foundation Day": (8, 20),
    "Republic Day": (10, 23),
    "All Saints' Day": (11, 1),
    "Christmas Day": (12, 25),
    "Second Day of Christmas": (12, 26),
}
_EASTER_HOLIDAYS = {
    "Good Friday": -2,
    "Easter Sunday": 0,
    "Easter Monday": 1,
    "Whit Sunday": 49,
    "Whit Monday": 50,
}


def get_holiday_dates(
    public_holidays: DataFrame, country: str = DEFAULT_COUNTRY
) -> list[date]:
    """Collect a country's sorted holiday dates. At most 366 a year is few enough to use as literals in features."""
    dates = (
        public_holidays.filter(col("country") == country)
        .select("holiday_date")
        .dropna()
    )
    return sorted(row.holiday_date for row in dates.coalesce(1).distinct().collect())


def easter_sunday(year: Column) -> Column:
    """Return the date of Gregorian Easter Sunday, using Lichtenberg's form of Gauss's algorithm."""
    century = floor(year / 100)
    metonic_year = year % 19
    moon_shift = 15 + floor((3 * century + 3) / 4) - floor((8 * century + 13) / 25)
    moon_age = (19 * metonic_year + moon_shift) % 30
    correction = floor((moon_age + floor(metonic_year / 11)) / 29)
    paschal_full_moon = date_add(
        make_date(year, lit(3), lit(21)), (moon_age - correction).cast("int")
    )
    return next_day(paschal_full_moon, "Sunday")


def build_statutory_holidays(years: DataFrame) -> DataFrame:
    """Generate Hungary's public holidays for each ``year``, using the ``public_holidays`` table schema.

    Bridge days are excluded because they are set by decree each year and cannot be computed.
    """
    year = col("year")
    dates = {
        name: make_date(year, lit(month), lit(day))
        for name, (month, day) in _FIXED_HOLIDAYS.items()
    }
    dates |= {
        name: date_add("easter", offset_days)
        for name, offset_days in _EASTER_HOLIDAYS.items()
    }
    holidays = [
        struct(
            day.alias("holiday_date"),
            lit(DEFAULT_COUNTRY).alias("country"),
            lit(name).alias("holiday_name"),
        )
        for name, day in dates.items()
    ]
    return years.withColumn("easter", easter_sunday(year)).select(
        inline(array(*holidays))
    )


def reconcile_holidays(
    observations: DataFrame, public_holidays: DataFrame
) -> DataFrame:
    """Compare listed and statutory holidays in the observed years, with observation counts per date.

    If a date is only ``listed`` or only ``statutory``, the holiday feature of its observations may be wrong.
    """
    daily_counts = materialize(
        observations.groupBy(utc_date("ts").alias("holiday_date")).agg(
            count("*").alias("n_observations"),
            count_distinct("station_id").alias("n_stations"),
        )
    )
    year = F.year("holiday_date").alias("year")
    years = daily_counts.select(year).distinct()
    listed = public_holidays.filter(col("country") == DEFAULT_COUNTRY).select(
        "holiday_date", year
    )
    listed_dates = listed.join(years, "year").select(
        "holiday_date", lit(True).alias("from_table")
    )
    statutory_dates = build_statutory_holidays(years).select(
        "holiday_date", lit(False).alias("from_table")
    )
    return (
        listed_dates.unionByName(statutory_dates)
        .groupBy("holiday_date")
        .agg(
            bool_or("from_table").alias("listed"),
            bool_or(~col("from_table")).alias("statutory"),
        )
        .join(daily_counts, "holiday_date", "left")
        .fillna(0)
    )
