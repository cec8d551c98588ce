from millrace.jobs import residents
from tests.support import to_multiset, table

RESIDENTS = [
    ("Ada", "Oslo"),
    ("Ada", "Oslo"),
    ("ada", "Oslo"),
    (None, None),
    ("Bo", "Nowhere"),
]


def test_name_counts_registers_view_with_display_column_names(spark):
    counts_df = residents.name_counts(
        table(spark, "first_name string, city string", RESIDENTS)
    )
    assert to_multiset(counts_df) == to_multiset(
        [("Ada", 2), ("ada", 1), (None, 1), ("Bo", 1)]
    )
    assert to_multiset(
        spark.sql("SELECT Name FROM name_counts WHERE `Name-Count` > 1")
    ) == to_multiset([("Ada",)])


def test_residents_of_duplicate_cities_are_counted_once_per_country(spark):
    cities = [
        ("Oslo", "Norway"),
        ("Oslo", "Norway"),
        ("Oslo", "USA"),
        (None, "Unknown"),
    ]
    counts_df = residents.aggregate_by_country(
        table(spark, "first_name string, city string", RESIDENTS),
        table(spark, "city string, country string", cities),
    )
    assert to_multiset(counts_df) == to_multiset(
        [("Norway", 3, 2), ("USA", 3, 2), ("Unknown", 1, 0)]
    )
