"""Join and aggregate resident and city data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.grouping import count_by
from millrace.operators.joins import join_lookup
from millrace.operators.views import sql


def name_counts(residents: DataFrame) -> DataFrame:
    """Count residents by first name via the ``name_counts`` view (columns Name and Name-Count)."""
    counts = count_by(residents, "first_name").toDF("Name", "Name-Count")
    query = "SELECT Name AS name, `Name-Count` AS name_count FROM name_counts"
    return sql(query, name_counts=counts)


def join_cities(residents: DataFrame, cities: DataFrame) -> DataFrame:
    """Join each resident to every matching city lookup row, using null-safe equality."""
    return join_lookup(residents, cities, "city")


def aggregate_by_country(residents: DataFrame, cities: DataFrame) -> DataFrame:
    """Count residents and distinct first names per country, deduplicating the city lookup first."""
    country_lookup = cities.select("city", "country").distinct()
    return (
        join_lookup(residents.select("first_name", "city"), country_lookup, "city")
        .groupBy("country")
        .agg(
            F.count("*").alias("resident_count"),
            F.count_distinct("first_name").alias("distinct_names"),
        )
    )
