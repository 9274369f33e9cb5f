"""Tests for which response bodies are treated as parseable. All bodies, including malformed ones, are synthetic."""

import json
from datetime import datetime

import pytest

from quayside.plans.slots.responses import CALL_SCHEMA
from quayside.plans.titles.documents import build_related_title_edges
from quayside.plans.titles.ratings import title_ratings
from quayside.sources.tables import table_path
from tests.support import collect_multiset, table

AVAILABLE_SESSION = {
    "min_age_limit": 18,
    "available_capacity": 1,
    "available_capacity_dose1": 1,
}
POLL_BODIES = [
    json.dumps(
        {
            "sessions": [
                AVAILABLE_SESSION,
                7,
                "[]",
                AVAILABLE_SESSION | {"available_capacity_dose2": "many"},
            ]
        }
    )
]
POLL_BODIES += [json.dumps({"sessions": [AVAILABLE_SESSION]}) + ',"ttl":24']
TITLE_RESPONSES = [
    (
        "similar",
        "A",
        json.dumps({"Similar": {"Results": [{"Name": "x"}, "oops", {"Name": "y"}]}}),
    ),
    (
        "similar",
        "B",
        json.dumps({"Similar": {"Results": [{"Name": "x"}]}}) + ',"more":1',
    ),
    (
        "details",
        "A",
        json.dumps({"Ratings": ["N/A", {"Source": "Rotten Tomatoes", "Value": "85%"}]}),
    ),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    base_dir = str(tmp_path_factory.mktemp("bodies"))
    poll_rows = [
        (call_id, "sessions", None, None, "7", "01-03-24", datetime(2024, 2, 29), body)
        for call_id, body in enumerate(POLL_BODIES)
    ]
    table(spark, CALL_SCHEMA, poll_rows).write.parquet(
        table_path(base_dir, "slot_calls")
    )
    title_rows = [(call_id, *call) for call_id, call in enumerate(TITLE_RESPONSES)]
    schema = "call_id long, endpoint string, title string, body string"
    table(spark, schema, title_rows).write.parquet(table_path(base_dir, "title_calls"))
    return base_dir


def test_invalid_title_and_rating_entries_are_skipped_without_shifting_positions(
    spark, data_dir
):
    edges_df = build_related_title_edges(spark, data_dir)
    assert collect_multiset(edges_df, "title", "position", "related_title") == {
        ("A", 1, "x"): 1,
        ("A", 3, "y"): 1,
    }
    assert collect_multiset(title_ratings(spark, data_dir), "title", "rating") == {
        ("A", 85): 1
    }
