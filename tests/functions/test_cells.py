from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from millrace.functions import cells
from millrace.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP
from millrace.session import settings
from tests.support import create_value_df, values

INVALID_NUMBERS = [
    None,
    "",
    " 1",
    "1 ",
    "1\n",
    "+1",
    "-",
    "1e3",
    "0x1",
    "١",
    "NaN",
    "1d",
    ".5",
    "1.",
]
INVALID_TIMESTAMPS = [
    *[
        "2023-02-29T00:00:00",
        "0000-00-00T00:00:00",
        "0000-01-01T00:00:00",
        "2024-01-01",
    ],
    *[
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:60",
        "2024-01-01 00:00:00",
        "2024-1-1T0:0:0",
    ],
    *["2024-01-01T00:00:00Z", "2024-01-01T00:00:00.5"],
]
CASES = [
    (INT, {"007": 7, "-2147483648": -(2**31), "2147483648": None, "1.0": None}),
    (
        LONG,
        {
            "0" * 30 + "1": 1,
            "9223372036854775807": 2**63 - 1,
            "9223372036854775808": None,
        },
    ),
    (DOUBLE, {"40": 40.0, "-0.25": -0.25, "1,5": None}),
    (
        TIMESTAMP,
        {
            "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
            **dict.fromkeys(INVALID_TIMESTAMPS),
        },
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("kind", "cases"), CASES, ids=lambda value: str(value)[:16])
def test_parse_cell_accepts_one_format_per_type(spark, kind, cases, ansi):
    cases = {**dict.fromkeys(INVALID_NUMBERS), **cases}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = values(
            create_value_df(spark, cases).select(cells.parse_cell(F.col("value"), kind))
        )
    assert dict(zip(cases, actual)) == cases


def test_parse_cell_preserves_strings_unless_empty(spark):
    parsed_df = create_value_df(spark, ["", " a ", None]).select(
        cells.parse_cell(F.col("value"), STRING)
    )
    assert values(parsed_df) == [None, " a ", None]


def test_parse_count_accepts_up_to_nine_digits_without_sign(spark):
    counts_df = create_value_df(spark, ["999999999", "0000000001", "-1", "02"])
    assert values(counts_df.select(cells.parse_count(F.col("value")))) == [
        999999999,
        None,
        None,
        2,
    ]


def test_only_nonempty_cells_are_flagged_invalid(spark):
    flags_df = create_value_df(spark, [None, "", "1", "two"]).select(
        cells.misfits(F.col("value"), INT)
    )
    assert values(flags_df) == [False, False, False, True]


def test_parse_cell_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="boolean"):
        cells.parse_cell(F.col("value"), BooleanType())
