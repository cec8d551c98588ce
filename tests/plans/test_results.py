"""Check that every plan expressible in SQL returns the same results as its reference query."""

import re

import pytest

from millrace.plans import (
    nested,
    words,
)
from tests import by_hand
from tests.support import to_multiset, open_tables


def test_json_to_parquet_values_match_reference_parser(spark, data_root):
    data_dir = data_root / "sf0.01"
    files = (
        open_tables(data_dir).sql("SELECT file_id, body FROM nested_files").fetchall()
    )
    records = [
        (file_id, item)
        for file_id, body in files
        for item in by_hand.parse_json_objects(body) or []
    ]
    leaves = nested.convert_json_files_to_parquet(spark, str(data_dir)).collect()
    non_null_values = (
        [value for value in leaf if value is not None] for leaf in leaves
    )
    assert to_multiset(non_null_values) == to_multiset(by_hand.json_leaves(records))
