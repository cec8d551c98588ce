"""Tests for column pruning and predicate pushdown in plans."""

import re

import pytest

from millrace.plans import messages, orders, people, residents, users, words
from tests.support import plan_text

REQUIRED_COLUMNS = {
    people.mean_salary_per_timestamp: {"topic", "msg_value", "ts"},
    messages.audit_topic_offsets: {"topic", "partition_no", "offset_no"},
    messages.late_messages: {"topic", "partition_no", "offset_no", "ts", "received_at"},
    orders.order_totals_by_status: {
        "row_no",
        "id",
        "status",
        "currency",
        "date_modified",
        "total",
    },
    residents.count_names: {"first_name"},
    users.paginate_all_users: {"id"},
    words.repeated_words: {"text"},
}

PUSHED_FILTERS = {
    people.decode_people: "EqualTo(topic,test-events)",
    orders.order_totals_by_status: "Not(EqualTo(id,))",
}


@pytest.fixture
def scan_details(spark, data_root):
    def get_details(plan, heading: str) -> str:
        text = plan_text(plan(spark, f"{data_root}/sf0.001"), "formatted")
        return " ".join(re.findall(f"{heading}: (.*)", text))

    return get_details


@pytest.mark.parametrize("plan", REQUIRED_COLUMNS, ids=lambda plan: plan.__name__)
def test_unused_columns_are_pruned(scan_details, plan):
    assert (
        set(re.findall(r"(\w+):", scan_details(plan, "ReadSchema")))
        == REQUIRED_COLUMNS[plan]
    )


@pytest.mark.parametrize("plan", PUSHED_FILTERS, ids=lambda plan: plan.__name__)
def test_filters_are_pushed_down(scan_details, plan):
    assert PUSHED_FILTERS[plan] in scan_details(plan, "PushedFilters")
