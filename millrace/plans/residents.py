"""Plans for the residents and cities tables."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import residents
from millrace.sources.files import read_table


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "residents"), read_table(
        spark, data_dir, "cities"
    )


def count_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count residents by first name."""
    return residents.name_counts(read_table(spark, data_dir, "residents"))


NAME_COUNTS_SQL = (
    "SELECT first_name AS name, count(*) AS name_count FROM residents GROUP BY name"
)


def enrich_residents_with_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each resident with the country and population of their city."""
    return residents.join_cities(*_tables(spark, data_dir))


RESIDENTS_WITH_CITIES_SQL = """
SELECT first_name, residents.city, cities.city AS lookup_city, country, population
FROM residents JOIN cities ON residents.city IS NOT DISTINCT FROM cities.city
"""


def residents_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count residents and distinct first names per country."""
    return residents.aggregate_by_country(*_tables(spark, data_dir))


COUNTRY_COUNTS_SQL = """
SELECT country, count(*) AS resident_count, count(DISTINCT first_name) AS distinct_names
FROM residents
JOIN (SELECT DISTINCT city, country FROM cities) AS places
  ON residents.city IS NOT DISTINCT FROM places.city
GROUP BY country
"""
