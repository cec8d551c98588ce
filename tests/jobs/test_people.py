import itertools
import random

import pytest

from millrace.jobs import people
from tests.support import timestamp_at, to_multiset, message, create_messages_df, table


def decode_messages(spark, *messages):
    return people.decode(create_messages_df(spark, messages))


@pytest.mark.usefixtures("tiny_slices")
def test_salary_history_merges_runs_across_slices_of_hot_key(spark):
    rng = random.Random(0)
    salaries_by_person = {
        7: [1] * 90 + [2] + [1] * 60 + rng.choices([1, 2], k=150),
        8: [5],
        9: [5, 5, 6],
    }
    messages = [
        message(
            offset,
            {"id": person_id, "salary": salary},
            timestamp_at(offset // 3),
            partition=person_id,
        )
        for person_id, salaries in salaries_by_person.items()
        for offset, salary in enumerate(salaries)
    ]
    incomplete_messages = [message(999, [{"id": 7}, {"salary": 3}], timestamp_at(1))]

    expected = []
    for person_id, salaries in salaries_by_person.items():
        start = 0
        for version, (salary, run) in enumerate(itertools.groupby(salaries), 1):
            end = start + len(list(run))
            valid_to = timestamp_at(end // 3) if end < len(salaries) else None
            expected.append(
                (
                    person_id,
                    version,
                    salary,
                    timestamp_at(start // 3),
                    valid_to,
                    end - start,
                )
            )
            start = end
    shuffled_messages = rng.sample(messages, len(messages))
    assert to_multiset(
        people.build_salary_history(
            decode_messages(spark, *shuffled_messages, *incomplete_messages)
        )
    ) == to_multiset(expected)


def test_extreme_birth_years_do_not_overflow(spark):
    people_df = decode_messages(
        spark, message(0, [{"dob_year": year} for year in (-(2**31), 2002, 2003, None)])
    )
    adult_ages = [2024 + 2**31, 22]
    assert to_multiset(
        people.filter_adults(people_df).select("age", "age_next_year")
    ) == to_multiset((age, age + 1) for age in adult_ages)
    assert to_multiset(people.count_by_age(people_df)) == to_multiset(
        (age, 1) for age in [*adult_ages, 21, None]
    )


def test_percentile_rank_error_is_within_one_percent(spark):
    rng = random.Random(0)
    salaries_by_year = {
        1970: [int(rng.lognormvariate(10, 1)) for _ in range(30_000)],
        1971: [-5, 9],
        1972: [3] * 40 + [4],
        None: [7],
    }
    rows = [
        (year, salary)
        for year, salaries in salaries_by_year.items()
        for salary in [*salaries, None]
    ]
    percentiles_df = people.salary_percentiles(
        table(spark, "dob_year int, salary int", [*rows, (1, None)])
    )
    assert to_multiset(
        percentiles_df.select("dob_year", "pct", "salaries")
    ) == to_multiset(
        (year, pct, len(salaries_by_year[year]))
        for year in salaries_by_year
        for pct in people.PERCENTILES
    )
    for year, pct, count, estimate in percentiles_df.collect():
        assert estimate in salaries_by_year[year]
        assert (
            sum(salary < estimate for salary in salaries_by_year[year])
            <= count * (pct + 1) / 100
        )
        assert (
            sum(salary <= estimate for salary in salaries_by_year[year])
            >= count * (pct - 1) / 100
        )


def test_each_record_is_written_to_either_valid_or_quarantine_output(spark, tmp_path):
    records = [{"id": 1, "name": ""}, {"id": 2, "name": "x", "dob_month": 13}, None]
    people.write_valid_and_quarantine(
        decode_messages(spark, message(0, records)), f"{tmp_path}/ok", f"{tmp_path}/bad"
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/ok").select("pos")
    ) == to_multiset([(1,)])
    invalid_df = spark.read.parquet(f"{tmp_path}/bad").select("pos", "broken_rules")
    assert dict(invalid_df.collect()) == {
        2: ["bad_month"],
        3: ["id_missing", "name_missing"],
    }


def test_null_salaries_are_counted_but_excluded_from_mean(spark):
    messages = message(0, [{"salary": 1}, {"salary": 4}, {}], timestamp_at(0)), message(
        1, {"salary": "x"}, timestamp_at(1)
    )
    means_df = people.mean_salary_per_timestamp(decode_messages(spark, *messages))
    assert to_multiset(means_df) == to_multiset(
        [(timestamp_at(0), 3, 2.5), (timestamp_at(1), 1, None)]
    )
