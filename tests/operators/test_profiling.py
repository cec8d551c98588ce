import math

from millrace.operators.profiling import profile_columns
from tests.support import to_multiset, table

SCHEMA = "`a.b` string, big long, pay double"


def test_distinct_counts_are_exact_and_ranges_exclude_non_finite_values(spark):
    rows = [
        ("", 2**60, math.nan),
        ("é", 2**60 + 1, math.nan),
        ("Z", None, -0.0),
        (None, None, 0.0),
    ]
    profile = profile_columns(
        table(spark, SCHEMA, [*rows, ("", None, math.inf), ("", None, 6.0)])
    )
    assert to_multiset(profile.drop("min_time", "max_time")) == to_multiset(
        [
            ("a.b", 6, 1, 3, 3, 3, "", "é", None, None, None),
            ("big", 6, 4, 0, 2, 1, None, None, 2.0**60, 2.0**60, 2.0**60),
            ("pay", 6, 0, 0, 4, 2, None, None, 0.0, 6.0, 2.0),
        ]
    )


def test_profiles_all_columns_of_empty_table(spark):
    expected = [(name, *[0] * 5, *[None] * 7) for name in ("a.b", "big", "pay")]
    assert to_multiset(profile_columns(table(spark, SCHEMA, []))) == to_multiset(
        expected
    )
