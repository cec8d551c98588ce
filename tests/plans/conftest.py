import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import EDGE_CASE_TEXTS

# Key and non-nullable columns for each table. Tables with none may contain duplicate rows.
RELIABLE_COLUMNS = {
    "topic_messages": {
        "topic",
        "partition_no",
        "offset_no",
        "ts",
        "ts_type",
        "received_at",
    },
    "person_files": {"file_id", "arrived_at", "body"},
    "nested_files": {"file_id", "body"},
    "user_csv_lines": {"file_id", "line_no", "line_text"},
    "user_profiles": {"id"},
    "shop_orders": {"row_no"},
    "documents": {"doc_id"},
    **dict.fromkeys(("residents", "cities", "departments", "employees"), ()),
    **dict.fromkeys(("trains", "train_cars"), ()),
}


@pytest.fixture(scope="session")
def roughened(data_root, tmp_path_factory) -> Path:
    """Copy the smallest sample tables, injecting nulls, edge-case strings and duplicate rows."""
    rng = random.Random(0)
    output_dir = tmp_path_factory.mktemp("roughened")
    for name, protected_cols in RELIABLE_COLUMNS.items():
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        rows = table.to_pylist()
        for field in table.schema:
            sampled_rows = (
                [] if field.name in protected_cols else rng.sample(rows, len(rows) // 6)
            )
            for row in sampled_rows:
                inject_text = field.type == pa.string() and rng.random() < 0.5
                row[field.name] = rng.choice(EDGE_CASE_TEXTS) if inject_text else None
        rows += [] if protected_cols else rng.choices(rows, k=len(rows) // 6)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return output_dir
