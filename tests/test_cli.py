"""Tests for the ad hoc CLI commands. The load commands are tested with their jobs.

All API responses here, including the malformed ones, are synthetic.
"""

import json
from collections import Counter
from datetime import date, timedelta

import pytest

from quayside import cli
from quayside.sinks.versioned import VersionedTable
from tests.support import collect_multiset, table

DISTRICTS = {
    "districts": [
        {"district_id": district_id, "district_name": "Harbour"}
        for district_id in (7, 8)
    ]
}


def make_poll(call_id, **centres):
    sessions = [
        {
            "name": name,
            "min_age_limit": min_age,
            "available_capacity": capacity,
            "available_capacity_dose1": capacity,
        }
        for name, (min_age, capacity) in centres.items()
    ]
    return make_call(
        call_id,
        "sessions",
        {"sessions": sessions},
        district_id="7",
        query_date="01-03-24",
    )


def make_call(call_id, endpoint, body, **params):
    fetched_at = f"2024-02-29T10:{call_id:02d}:00"
    return {
        "call_id": call_id,
        "endpoint": endpoint,
        "fetched_at": fetched_at,
        "body": json.dumps(body),
        **params,
    }


def write_landing_file(folder, name, *calls):
    (folder / f"_{name}").write_text("\n".join(map(json.dumps, calls)))
    (folder / f"_{name}").rename(folder / name)


@pytest.fixture
def responses(tmp_path):
    folder = tmp_path / "responses"
    folder.mkdir()
    polls = (
        make_poll(2, Hall=(18, 0)),
        make_poll(3) | {"body": "<html>"},
        make_poll(4, Clinic=(45, 9), Hall=(18, 3)),
    )
    write_landing_file(
        folder,
        "first.json",
        make_call(1, "districts", DISTRICTS, state_id=10, state_name="Goa"),
        *polls,
    )
    return folder


def find_slots(responses_dir, district, *options):
    filter_args = ["--age", "18", "--dose", "1", "--since", "2024-02-29T09:00"]
    cli.main(
        ["find-slots", str(responses_dir), "Goa", district, *filter_args, *options]
    )


def test_find_slots_lists_centres_from_first_alert(spark, responses, tmp_path):
    find_slots(responses, "Harbour", "--output", str(tmp_path / "out"))
    slots_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_multiset(
        slots_df, "call_id", "session_pos", "name", "dose_capacity"
    ) == Counter([(4, 2, "Hall", 3)])


def test_find_slots_lists_valid_districts_for_unknown_district(spark, responses):
    with pytest.raises(SystemExit, match="districts of Goa are: Harbour"):
        find_slots(responses, "harbour")


@pytest.mark.parametrize(
    ("state", "answer"),
    [("Gao", "states are: .* Goa"), ("Assam", "No district list .*id=4")],
)
def test_find_slots_distinguishes_unknown_state_from_missing_district_list(
    spark, responses, state, answer
):
    with pytest.raises(SystemExit, match=answer):
        cli.main(
            [
                "find-slots",
                str(responses),
                state,
                "Harbour",
                "--age",
                "18",
                "--dose",
                "1",
            ]
        )


def test_watch_slots_starts_from_given_timestamp_or_defaults_to_now(
    spark, responses, tmp_path, capsys
):
    def run_watch(work_dir, *since_args):
        watch_args = [
            str(responses),
            "Goa",
            "Harbour",
            "--age",
            "45",
            "--dose",
            "1",
            *since_args,
        ]
        cli.main(["watch-slots", *watch_args, "--work", str(tmp_path / work_dir)])
        return capsys.readouterr().out

    assert "Clinic" in run_watch("earlier", "--since", "2024-02-29T09:00")
    write_landing_file(responses, "second.json", make_poll(5, Clinic=(45, 0)))
    assert "no_slots" in run_watch("earlier")

    today = date.today()
    assert "no_poll" in run_watch("now")
    watch = VersionedTable(spark, str(tmp_path / "now/watches")).read().first()
    assert (
        watch.started_at.date() >= today
        and watch.query_date == f"{watch.started_at + timedelta(days=1):%d-%m-%y}"
    )


def test_follow_exits_silently_on_empty_landing_folder(spark, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    cli.main(
        ["follow", "order-totals", str(tmp_path / "landing"), str(tmp_path / "work")]
    )
    assert not capsys.readouterr().out


def test_recommend_ranks_by_rating_then_title_descending(spark, tmp_path):
    def make_similar(title, names):
        return (
            "similar",
            title,
            json.dumps({"Similar": {"Results": [{"Name": name} for name in names]}}),
        )

    def make_details(title, *values):
        return (
            "details",
            title,
            json.dumps(
                {"Ratings": [{"Source": "Rotten Tomatoes", "Value": v} for v in values]}
            ),
        )

    documents = [
        make_similar("A", "Z"),
        make_similar("A", "BCDEFG"),
        make_similar("B", "AC"),
        ("details", "F", '{"Ratings": ['),
    ]
    documents += [
        make_details("B", "99%", "50%"),
        make_details("C", "50%"),
        make_details("D", "85%"),
        make_details("E", "N/A"),
    ]
    calls = [(call_id, *document) for call_id, document in enumerate(documents)]
    table(
        spark, "call_id int, endpoint string, title string, body string", calls
    ).write.parquet(f"{tmp_path}/calls")
    cli.main(
        [
            "recommend",
            f"{tmp_path}/calls",
            "A",
            "B",
            "Unheard of",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    ranked = sorted(
        collect_multiset(
            spark.read.parquet(f"{tmp_path}/out"), "rank", "title"
        ).elements()
    )
    assert ranked == list(enumerate("DCBFEA", 1))


def test_listed_job_runs_by_name(spark, sample_dir, capsys):
    cli.main(["list"])
    assert "retail.amount_quantiles" in capsys.readouterr().out
    cli.main(["run", "retail.amount_quantiles", sample_dir, "--show", "500"])
    assert "USD" in capsys.readouterr().out
