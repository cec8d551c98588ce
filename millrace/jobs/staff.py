"""Build rosters and reports from departments and their employee assignments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.conforming import conform_to_schema
from millrace.operators.execution import materialize
from millrace.operators.graphs import connected_components
from millrace.operators.grouping import min_max_by, top_n_per_group
from millrace.operators.joins import join_lookup
from millrace.operators.nesting import nest_children
from millrace.schemas import (
    DEPARTMENT_SCHEMA,
    EMPLOYEE_SCHEMA,
    DEPARTMENT_EMPLOYEE_SCHEMA,
)


def rosters(departments: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per distinct department, with its struct and a sorted array of employees."""
    deduplicated = conform_to_schema(departments, DEPARTMENT_SCHEMA).distinct()
    parents = deduplicated.select(
        F.col("id").alias("department_id"), F.struct("*").alias("department")
    )
    employee = F.struct(*EMPLOYEE_SCHEMA.names)
    nested = nest_children(
        parents,
        conform_to_schema(assignments, DEPARTMENT_EMPLOYEE_SCHEMA),
        "department_id",
        [],
        employee,
        name="employees",
    )
    return nested.select("department", "employees")


def flatten_rosters(nested_rosters: DataFrame) -> DataFrame:
    """Explode rosters to one row per employee, numbered by ``slot``; empty rosters get slot 0."""
    with_size = nested_rosters.withColumn("roster_size", F.size("employees"))
    return with_size.select(
        "*", F.posexplode_outer("employees").alias("index", "employee")
    ).select(
        F.col("department.id").alias("department_id"),
        "department.department_name",
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("slot"),
        "roster_size",
        "employee.*",
    )


def distinct_salary_extremes(
    departments: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return distinct (name, max salary, min salary) rows for departments with employees."""
    salary_ranges = min_max_by(
        assignments.dropna(subset="department_id"), ["department_id"], "salary"
    )
    joined = join_lookup(
        departments.select(*DEPARTMENT_SCHEMA.names),
        salary_ranges,
        "id",
        "department_id",
    )
    return joined.select("department_name", "max_salary", "min_salary").distinct()


def get_top_earners(assignments: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each department's top distinct assignments by salary; email and names break ties."""
    with_salary = (
        assignments.select(*DEPARTMENT_EMPLOYEE_SCHEMA.names)
        .dropna(subset=["department_id", "salary"])
        .distinct()
    )
    order_by = [
        F.desc("salary"),
        *map(F.asc_nulls_last, ("email", "last_name", "first_name")),
    ]
    ranked = top_n_per_group(with_salary, ["department_id"], order_by, top_n)
    return ranked.select("department_id", "place", *EMPLOYEE_SCHEMA.names)


def find_multi_department_employees(assignments: DataFrame) -> DataFrame:
    """Return employees, identified by email, who belong to two or more departments."""
    # Deduplicate in parallel first, so a shared email collects each department only once.
    memberships = _select_memberships(assignments).distinct()
    departments_by_email = memberships.groupBy("email").agg(
        F.collect_list("department_id").alias("ids")
    )
    return departments_by_email.where(F.size("ids") > 1).select(
        "email",
        F.size("ids").cast("long").alias("department_count"),
        F.array_join(F.sort_array("ids"), ",").alias("department_ids"),
    )


def find_department_components(assignments: DataFrame) -> DataFrame:
    """Return the minimum id and size of each department's connected component.

    Departments are connected by shared employees. Linking each of an employee's departments to the
    one with the lowest id gives the same components as all pairs, with one edge per assignment.
    """
    memberships = _select_memberships(assignments)
    min_departments = (
        memberships.groupBy("email")
        .agg(
            F.min("department_id").alias("b"), F.max("department_id").alias("greatest")
        )
        .where(F.col("b") != F.col("greatest"))
        .drop("greatest")
    )
    edges = join_lookup(
        memberships.toDF("email", "a"), materialize(min_departments), "email"
    )
    departments = (
        assignments.select(F.col("department_id").alias("node")).dropna().distinct()
    )
    components = materialize(connected_components(departments, edges))
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    joined = join_lookup(components, component_stats, "component")
    return joined.select(F.col("node").alias("department_id"), "group_id", "group_size")


def _select_memberships(assignments: DataFrame) -> DataFrame:
    has_keys = (F.col("email") != "") & F.col("department_id").isNotNull()
    return assignments.where(has_keys).select("email", "department_id")
