import pytest
from pyspark.sql import functions as F

from millrace.jobs import staff
from millrace.operators.conforming import SchemaMismatchError
from millrace.schemas import DEPARTMENT_SCHEMA, DEPARTMENT_EMPLOYEE_SCHEMA
from tests.support import to_multiset, table, values


def create_memberships_df(spark, memberships):
    return table(
        spark,
        DEPARTMENT_EMPLOYEE_SCHEMA,
        [(None, None, email, 1, department_id) for email, department_id in memberships],
    )


def test_flatten_rosters_numbers_employees_in_sorted_order(spark):
    departments_df = table(
        spark, DEPARTMENT_SCHEMA, [("1", "A"), ("1", "A"), ("1", "B"), (None, "C")]
    )
    employees = [(None, "z", "e", 1), ("Z", None, "e", 2), *[("a", "b", "", None)] * 3]
    memberships_df = table(
        spark,
        DEPARTMENT_EMPLOYEE_SCHEMA,
        [
            (*row, department_id)
            for row in employees[::-1]
            for department_id in ("1", None, "9")
        ],
    )
    indexed_employees = list(enumerate(employees, 1))
    expected = [
        ("1", name, position, 5, *row)
        for name in "AB"
        for position, row in indexed_employees
    ]
    expected.append((None, "C", 0, 0, None, None, None, None))

    rosters_df = staff.rosters(departments_df, memberships_df)
    assert rosters_df.count() == 3
    assert to_multiset(staff.flatten_rosters(rosters_df)) == to_multiset(expected)


def test_large_department_is_written_as_single_record(spark, tmp_path):
    copies = F.explode(F.array_repeat("email", 100_001))
    memberships_df = create_memberships_df(spark, [("e", "1")]).withColumn(
        "copy", copies
    )
    staff.rosters(
        table(spark, DEPARTMENT_SCHEMA, [("1", "A")]), memberships_df
    ).write.parquet(f"{tmp_path}/out")
    assert values(
        spark.read.parquet(f"{tmp_path}/out").select(F.size("employees"))
    ) == [100_001]


def test_rosters_reject_narrowing_salary_cast(spark):
    memberships_df = table(spark, DEPARTMENT_EMPLOYEE_SCHEMA, []).withColumn(
        "salary", F.col("salary").cast("long")
    )
    with pytest.raises(SchemaMismatchError, match="salary"):
        staff.rosters(table(spark, DEPARTMENT_SCHEMA, []), memberships_df)


def test_top_earners_ranks_duplicate_rows_once(spark):
    rows = [
        *[("a", "a", None, 9, "1")] * 5,
        ("b", "b", "e", 9, "1"),
        ("c", "c", "e", None, "1"),
    ]
    ranked_df = staff.get_top_earners(table(spark, DEPARTMENT_EMPLOYEE_SCHEMA, rows))
    assert to_multiset(ranked_df.select("place", "first_name")) == to_multiset(
        [(1, "b"), (2, "a")]
    )


def test_only_matching_non_empty_emails_connect_departments(spark):
    memberships_df = create_memberships_df(
        spark,
        [
            *[("x", "10"), ("x", "9"), ("x", "9"), ("y", "9"), ("y", "c"), ("y", None)],
            *[("X", "d"), ("", "d"), ("", "e"), (None, "e"), (None, "10")],
        ],
    )
    assert to_multiset(
        staff.find_multi_department_employees(memberships_df)
    ) == to_multiset([("x", 2, "10,9"), ("y", 2, "9,c")])
    assert to_multiset(staff.find_department_components(memberships_df)) == to_multiset(
        [("10", "10", 3), ("9", "10", 3), ("c", "10", 3), ("d", "d", 1), ("e", "e", 1)]
    )


def test_deduplicates_departments_with_same_name_and_salary_extremes(spark):
    department_rows = [
        ("1", "A"),
        ("2", "A"),
        ("3", "A"),
        ("4", "empty"),
        (None, "no id"),
    ]
    salary_rows = [
        (9, "1"),
        (2, "1"),
        (None, "1"),
        (2, "2"),
        (9, "2"),
        (None, "3"),
        (5, None),
    ]
    memberships_df = table(
        spark,
        DEPARTMENT_EMPLOYEE_SCHEMA,
        [(None, None, None, *row) for row in salary_rows],
    )
    extremes_df = staff.distinct_salary_extremes(
        table(spark, DEPARTMENT_SCHEMA, department_rows), memberships_df
    )
    assert to_multiset(extremes_df) == to_multiset([("A", 9, 2), ("A", None, None)])
