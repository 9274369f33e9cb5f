"""End-to-end and failure recovery tests for the daily retail batch."""

import gzip
import shutil
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from quayside import cli
from quayside.plans.retail.backfill import create_scratch_batch
from quayside.plans.retail.daily import DailyBatch, IncompleteFolderError
from quayside.plans.retail.layout import SALE_SCHEMA, RetailLayout
from quayside.sources.delimited import DelimitedFormat
from tests.support import collect_multiset, get_file_mtimes, stopped_at

FIRST = date(2024, 2, 28)
SECOND = date(2024, 2, 29)
THIRD = date(2024, 3, 2)

# The malformed quantity in s4 is synthetic test data.
INPUTS = {
    "Sales_Landing/SalesDump_28022024": [
        "s1|p1|2|v1|2024-02-28 10:00:00|99.0|EUR",
        "s2|p1||v1|||EUR",
        "s3|p1|3||||EUR",
        "s4|p1|many|v1|||EUR",
    ],
    "Sales_Landing/SalesDump_29022024": ["s2|p1|5||||EUR", "s5|unlisted|1|v1|||EUR"],
    "Sales_Landing/SalesDump_02032024": ["s3|p1||v1|||XXX"],
    "Products": ["id|name|price|currency|updated", 'p1|"Tea | ""green"""|4.0|EUR|'],
    "USD_Rates": ["Euro|EUR|0.5|", "Worthless|XXX|0|"],
    "Vendors": ["v1|Corner Shop|1 Quay|Cork|Munster|Ireland|12|"],
}
TOTALS = [(FIRST, 4, 1, 3, 1), (SECOND, 2, 2, 2, 1), (THIRD, 1, 1, 1, 1)]


def make_batch(spark, folder):
    return DailyBatch(spark, RetailLayout(f"{folder}/Inputs/", f"{folder}/Outputs"))


def write_inputs(folder, inputs):
    for name, lines in inputs.items():
        (folder / "Inputs" / name).mkdir(parents=True, exist_ok=True)
        (folder / "Inputs" / name / "data.txt").write_text("\n".join(lines))


def read_csv_lines(folder):
    return {
        line
        for path in Path(folder).glob("*.csv")
        for line in path.read_text().splitlines()
    }


@pytest.fixture
def landed(spark, tmp_path):
    write_inputs(tmp_path, INPUTS)
    return make_batch(spark, tmp_path)


@pytest.fixture(scope="module")
def finished_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("daily")
    write_inputs(folder, INPUTS)
    (folder / "retail.toml").write_text(
        f'input_folder = "{folder}/Inputs"\noutput_folder = "{folder}/Outputs"'
    )
    cli.main(["daily", str(folder / "retail.toml"), "--retry-delay", "0"])
    return folder


@pytest.fixture
def finished(spark, finished_folder, tmp_path):
    shutil.copytree(finished_folder, tmp_path, dirs_exist_ok=True)
    return make_batch(spark, tmp_path)


def test_held_sales_are_completed_by_later_dumps_and_priced(finished):
    assert collect_multiset(
        finished.reports(),
        "dump_date",
        "sale_id",
        "sale_amount_currency",
        "sale_amount_usd",
    ) == Counter(
        [
            (FIRST, "s1", 8.0, 16.0),
            (SECOND, "s2", 20.0, 40.0),
            (THIRD, "s3", 12.0, None),
        ]
    )
    assert sorted(collect_multiset(finished.control_totals())) == TOTALS


def test_outputs_are_pipe_delimited_with_header(finished_folder):
    assert read_csv_lines(finished_folder / "Outputs/Hold/HoldData_29022024") == {
        "sale_id|product_id|quantity_sold|vendor_id|sale_date|sale_amount|sale_currency|hold_reason",
        "s3|p1|3||||EUR|Vendor_ID is null",
        "s4|p1||v1|||EUR|Qty sold is null",
    }
    expected_line = (
        's3|p1|"Tea | ""green"""|v1|Corner Shop|Cork|Munster|Ireland|3|12.0|XXX||'
    )
    assert expected_line in read_csv_lines(finished_folder / "Outputs/Final")


def test_catch_up_skips_completed_days(finished, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    finished.catch_up()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_rerun_is_idempotent_and_does_not_rewrite_other_days(finished):
    mtimes_before = get_file_mtimes(finished.layout.hold.of(SECOND))
    finished.run_day(THIRD)
    assert get_file_mtimes(finished.layout.hold.of(SECOND)) == mtimes_before
    assert sorted(collect_multiset(finished.control_totals())) == TOTALS


def test_incomplete_folder_is_rejected_on_read_and_rewritten(finished):
    for path in Path(finished.layout.valid.of(THIRD)).iterdir():
        path.unlink()
    with pytest.raises(IncompleteFolderError):
        finished.enrich(THIRD)
    finished.catch_up()
    assert sorted(collect_multiset(finished.control_totals())) == TOTALS


def test_catch_up_resumes_day_that_failed_before_final_write(landed):
    landed.refine(FIRST)
    mtimes_before = get_file_mtimes(landed.layout.valid.of(FIRST))
    with stopped_at(DelimitedFormat, "write"):
        landed.report(FIRST)
    landed.catch_up(until=SECOND)
    assert collect_multiset(landed.final_report(), "sale_id") == Counter([("s1",)])
    assert get_file_mtimes(landed.layout.valid.of(FIRST)) == mtimes_before


def test_corrected_dump_propagates_to_later_days(finished, tmp_path):
    write_inputs(
        tmp_path,
        {"Sales_Landing/SalesDump_29022024": ["s2|p1|5||||EUR", "s4|p1|1||||EUR"]},
    )
    finished.catch_up()
    assert sorted(collect_multiset(finished.control_totals()))[1:] == [
        (SECOND, 2, 2, 1, 2),
        (THIRD, 1, 1, 0, 1),
    ]


def test_late_arriving_file_is_ingested_and_corrections_are_reported(finished):
    mtimes_before = get_file_mtimes(finished.layout.valid.of(FIRST))
    (Path(finished.layout.dumps.of(SECOND)) / "late.txt").write_text("s4|p1|1||||EUR")
    changes = collect_multiset(
        finished.corrections(),
        "dump_date",
        "folder",
        "sale_id",
        "rows_before",
        "rows_after",
    )
    assert sorted(changes) == [
        (SECOND, "Hold", "s4", 1, 0),
        (SECOND, "Valid", "s4", 0, 1),
        (THIRD, "Hold", "s4", 1, 0),
    ]
    assert collect_multiset(
        finished.reports().filter("sale_id = 's4'"), "dump_date"
    ) == {(SECOND,): 1}
    assert collect_multiset(finished.final_report(), "sale_id") == {("s3",): 1}
    assert get_file_mtimes(finished.layout.valid.of(FIRST)) == mtimes_before
    assert finished.corrections().isEmpty()


@pytest.mark.parametrize("multiline", [False, True])
def test_crlf_files_produce_same_report_and_master_data_is_parsed_once(
    spark, finished_folder, tmp_path, multiline
):
    write_inputs(
        tmp_path,
        {
            name: [*(f"{line}\r" for line in lines), ""]
            for name, lines in INPUTS.items()
        },
    )
    batch = DailyBatch(
        spark, replace(make_batch(spark, tmp_path).layout, multiline=multiline)
    )
    with patch.object(
        DelimitedFormat, "read", autospec=True, side_effect=DelimitedFormat.read
    ) as mock_read:
        batch.catch_up()
    assert (
        sum(call.args[2].endswith("Products") for call in mock_read.call_args_list) == 1
    )
    assert collect_multiset(batch.reports()) == collect_multiset(
        make_batch(spark, finished_folder).reports()
    )


def test_backfill_writes_same_outputs_with_compression(spark, finished):
    batch = create_scratch_batch(spark, sales=finished.landed_sales())
    layout = replace(batch.layout, input_folder=finished.layout.input_folder)
    DailyBatch(spark, layout).catch_up()
    uncompressed_dir = Path(finished.layout.output_folder)
    compressed_dir = Path(layout.output_folder)
    for folder in [
        *uncompressed_dir.glob("Valid/*"),
        *uncompressed_dir.glob("Hold/*"),
        uncompressed_dir / "Final",
    ]:
        files = (compressed_dir / folder.relative_to(uncompressed_dir)).glob("part-*")
        contents = [gzip.decompress(path.read_bytes()).decode() for path in files]
        assert {
            line for text in contents for line in text.splitlines()
        } == read_csv_lines(folder)
    report_metadata = [
        pq.read_metadata(path) for path in compressed_dir.glob("Reports/*/*.parquet")
    ]
    assert {
        meta.row_group(0).column(0).compression
        for meta in report_metadata
        if meta.num_rows
    } == {"ZSTD"}
    assert (
        sorted(collect_multiset(DailyBatch(spark, layout).control_totals())) == TOTALS
    )


def test_line_endings_are_detected_in_compressed_files(spark, tmp_path):
    (tmp_path / "crlf.csv.gz").write_bytes(gzip.compress(b'"a\nb"|c\r\n'))
    (tmp_path / "lf.csv.gz").write_bytes(gzip.compress(b'd|"e\r"\n'))
    file_format = DelimitedFormat("one StringType,other StringType", multiline=True)
    assert collect_multiset(file_format.read(spark, str(tmp_path))) == Counter(
        [("a\nb", "c"), ("d", "e\r")]
    )


def test_previous_hold_output_is_required_after_first_day(landed):
    with pytest.raises(IncompleteFolderError, match="HoldData_28022024"):
        landed.refine(SECOND)


def test_failed_task_is_retried_once_and_enrichment_runs_only_on_success(landed):
    outcomes = [OSError("first try"), OSError("second try"), OSError("first try"), None]
    with patch.object(DailyBatch, "refine", side_effect=outcomes), patch.object(
        DailyBatch, "report"
    ) as mock_report:
        with pytest.raises(OSError, match="second try"):
            landed.run_day(FIRST)
        mock_report.assert_not_called()
        landed.run_day(FIRST)
        mock_report.assert_called_once_with(FIRST)


def test_configured_schema_is_case_insensitive_and_landed_amounts_can_be_kept(
    spark, landed
):
    schema = ",".join(
        f"{name.upper()} {data_type}"
        for name, data_type in map(str.split, SALE_SCHEMA.split(","))
    )
    batch = DailyBatch(
        spark, replace(landed.layout, sale_schema=schema, keep_landed_amounts=True)
    )
    batch.catch_up(until=THIRD)
    assert collect_multiset(batch.reports(), "sale_id", "sale_amount_usd") == Counter(
        [("s1", 198.0), ("s2", 40.0)]
    )
    assert any(
        line.startswith("SALE_ID|PRODUCT_ID|")
        for line in read_csv_lines(batch.layout.valid.of(SECOND))
    )
