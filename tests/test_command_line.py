"""End-to-end CLI tests for the path reports, using a dataset small enough to verify by hand."""

import logging

import pytest

from tests.comparing import list_csv_files, read_csv_rows, file_names, read_report_rows
from tests.made_up import (
    DAY_MS,
    JULY,
    NOVEMBER,
    OCTOBER,
    make_ad_hit,
    make_hit,
    write_data_dir,
)
from touchtrail.catalogue import discover_jobs
from touchtrail.cli import main

pytestmark = pytest.mark.usefixtures("spark")

RUN_NAME = "2_2019-10-01_2019-11-01_null_5"
VIEW = "view:net / null:p1"
CLICK = "click:net / null:p2"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    history = [
        make_hit("returning", OCTOBER - 60 * DAY_MS, "search", goal=5),
        make_hit("returning", OCTOBER - 20 * DAY_MS, "social"),
        make_hit("lapsed", OCTOBER - 15 * DAY_MS, "search", goal=5),
        make_hit("punctual", JULY - 1, "search"),
    ]
    current = [
        make_ad_hit("returning", OCTOBER + DAY_MS, "p1", "0"),
        make_hit(
            "returning", OCTOBER + 4 * DAY_MS, "direct", goal=5, ga_location="card"
        ),
        make_hit("returning", OCTOBER + 5 * DAY_MS, "mail", goal=9),
        make_hit("returning", OCTOBER + 6 * DAY_MS, "organic"),
        make_hit("returning", NOVEMBER + DAY_MS, "late", goal=5),
        make_hit("browsing", OCTOBER + 2 * DAY_MS, "search"),
        make_ad_hit("twice", OCTOBER + 9 * DAY_MS, "p2", None, goal=5),
        make_hit("twice", OCTOBER + 10 * DAY_MS, "direct", goal=5),
        make_hit("lapsed", OCTOBER + 14 * DAY_MS, "mail"),
        make_hit("other project", OCTOBER, "search", goal=5, projectid=3),
        make_hit("other platform", OCTOBER, "search", goal=5, src="ga"),
        make_hit("punctual", NOVEMBER - 1, "direct", goal=5),
        make_hit("punctual", NOVEMBER, "mail"),
        make_hit(None, OCTOBER, "search", goal=5),
        make_hit("twice", OCTOBER, None),
    ]
    input_dir = tmp_path_factory.mktemp("by-hand")
    return write_data_dir(input_dir, hits_history=history, hits_current=current)


@pytest.fixture
def report(data_dir, tmp_path):
    """Return a function that writes a report to ``tmp_path``. Options set to None are omitted."""

    def run_report(command, *flags, **overrides):
        options = {
            "project": "2",
            "start": "2019-10-01",
            "finish": "2019-11-01",
            "goals": "5",
            "product": "null",
            "platforms": "adriver, bq",
            "inputs": f"{data_dir}/hits_{{history,old}}.parquet/*,{data_dir}/hits_current.parquet",
            "output": f"{tmp_path}/paths_",
        } | overrides
        option_args = (
            f"--{name}={value}" for name, value in options.items() if value is not None
        )
        main([command, *flags, *option_args])

    return run_report


def test_run_writes_frequencies_and_timelines_and_logs_counts(report, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "touchtrail"):
        report("frequency")
    assert "3 converting clients, 2 hits set aside" in caplog.text
    assert read_report_rows(tmp_path / f"paths_{RUN_NAME}") == [
        ["user_path", "count"],
        ["direct", "2"],
        [CLICK, "1"],
        [f"social=>{VIEW}=>direct", "1"],
    ]
    files = list_csv_files(tmp_path / f"paths_{RUN_NAME}_timelines")
    assert read_csv_rows(files[0])[0] == ["clientid", "user_path", "timeline"]
    timeline = "=>".join(str(OCTOBER + days * DAY_MS) for days in (-20, 1, 4))
    assert sorted(row for file in files for row in read_csv_rows(file)[1:]) == [
        ["punctual", "direct", str(NOVEMBER - 1)],
        ["returning", f"social=>{VIEW}=>direct", timeline],
        ["twice", CLICK, str(OCTOBER + 9 * DAY_MS)],
        ["twice", "direct", str(OCTOBER + 10 * DAY_MS)],
    ]


def test_rerun_overwrites_only_its_own_output_directory(report, tmp_path):
    other_dir = tmp_path / "paths_2_2019-10-01_2019-11-01_card_5;7"
    report("frequency", product="card", goals="5,7")
    original_files = file_names(other_dir)
    report("frequency")
    report("frequency", "--no-lookback")
    assert file_names(other_dir) == original_files
    assert read_report_rows(other_dir)[1:] == [["direct", "1"]]
    paths = [path for path, _ in read_report_rows(tmp_path / f"paths_{RUN_NAME}")[1:]]
    assert paths == ["direct", CLICK, f"{VIEW}=>direct"]


def test_share_report_includes_converting_client_hits_after_end_date(report, tmp_path):
    report("share")
    assert read_report_rows(tmp_path / f"paths_{RUN_NAME}") == [
        ["paths", "true", "false", "share"],
        ["direct", "2", "", "0.4"],
        [CLICK, "1", "", "0.2"],
        ["organic=>late", "1", "", "0.2"],
        [f"{VIEW}=>direct", "1", "", "0.2"],
        ["mail", "", "1", ""],
    ]


def test_share_report_with_lookback_stops_at_end_date(report, tmp_path):
    report("share", "--lookback-start=2019-07-01")
    assert read_report_rows(tmp_path / f"paths_{RUN_NAME}")[-2:] == [
        [f"social=>{VIEW}=>direct", "1", "", "0.25"],
        ["organic", "", "1", ""],
    ]


def test_report_without_conversions_writes_header_only(report, tmp_path):
    report("share", goals="77", product="")
    output_dir = tmp_path / "paths_2_2019-10-01_2019-11-01__77"
    assert read_report_rows(output_dir) == [["paths", "true", "false", "share"]]


def test_accepts_queued_request_argument_names_as_aliases(report, tmp_path):
    report("timelines", project=None, goals=None, projectID="2", target_numbers="5")
    assert list_csv_files(tmp_path / f"paths_{RUN_NAME}_timelines")


@pytest.mark.parametrize(
    ("fault", "complaint"),
    [
        ({"project": None}, "required: --project"),
        ({"inputs": None}, "required: --inputs"),
        ({"project": "two"}, "not a whole number"),
        ({"goals": "5,"}, "a value is empty"),
        ({"start": "20191001"}, "not written as yyyy-mm-dd"),
        ({"start": "2019-09-31"}, "not a day"),
        ({"finish": "2019-10-01"}, "is not before the finish"),
    ],
)
def test_rejects_invalid_arguments(report, tmp_path, capsys, fault, complaint):
    with pytest.raises(SystemExit):
        report("frequency", **fault)
    assert complaint in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_rejects_output_path_that_would_overwrite_input(report, tmp_path):
    with pytest.raises(ValueError, match="holds the input"):
        report("frequency", inputs=f"{tmp_path}/paths_{RUN_NAME}/hits.parquet")


def test_options_override_job_defaults(spark, data_dir, tmp_path):
    main(["run", "top_paths", data_dir, "--goals=9", f"--result={tmp_path}/top"])
    (top_row,) = spark.read.parquet(f"{tmp_path}/top").collect()
    assert top_row.user_path == f"social=>{VIEW}=>mail"


def test_options_set_path_separator_and_markers(spark, report, data_dir, tmp_path):
    report("frequency", separator=" > ")
    assert [f"social > {VIEW} > direct", "1"] in read_report_rows(
        tmp_path / f"paths_{RUN_NAME}"
    )
    options = ["--separator=/", "--conversion-mark=!", "--plain-mark="]
    main(["run", "sql_marked_paths", data_dir, *options, f"--result={tmp_path}/paths"])
    assert (2, f"social/{VIEW}/direct!", 1) in spark.read.parquet(
        f"{tmp_path}/paths"
    ).collect()


def test_rejects_unsupported_job_option(data_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "top_paths", data_dir, "--project=2"])
    assert "top_paths does not take: project" in capsys.readouterr().err


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(discover_jobs())
