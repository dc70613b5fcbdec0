"""End-to-end CLI tests for the trending jobs, using CSV files of synthetic data."""

import ast
import gzip

import pytest

from tests.support.compare import assert_same_rows, read_output_lines
from trendlearn import cli
from trendlearn.jobs.output import read_rejected
from trendlearn.sources.lines import read_lines
from trendlearn.sources.trending_csv import FIELDS
from trendlearn.streaming.trending import open_table

HEADER = ",".join(FIELDS)

TRENDING_RECORDS = """
    a 17.14.11 Music 100 GB
    a 17.15.11 Music 1000 GB
    a 17.16.11 Music 99999 GB
    b:1 18.01.02 Music 2500 GB
    b:1 18.31.01 Music 100 GB
    c 17.14.11 Music 0 GB
    c 17.15.11 Music 500 GB
    d 17.14.11 Sports 100 GB
    d 17.15.11 Sports 999 GB
    e 17.14.11 Kids' 10 GB
    e 17.20.11 Kids' 100 GB
    a 18.31.02 Music n/a US
    d 17.14.11 Comedy 70 US
    e 17.14.11 Kids' 9 US
    e 17.14.11 Kids' 100 US
"""
TRUNCATED_LINE = 'z,17.14.11,"never closed'


def make_csv_line(record):
    video_id, day, category, views, country = record.split()
    return f'\t{video_id},{day},"Hello, ""world""",x,x,{category},x,x,{views},x,x,x,x,"{country}"'


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner for two CSV files, the second of which has its header mid-file."""
    lines = [make_csv_line(record) for record in TRENDING_RECORDS.strip().splitlines()]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.csv").write_text("\n".join([HEADER, TRUNCATED_LINE, *lines[:4]]))
    (tmp_path / "in/2.csv").write_text(
        "\r\n".join([*lines[4:9], HEADER, "", *lines[9:], ""])
    )

    def run_command(name, *options):
        output_dir = tmp_path / "out"
        cli.main(
            [
                name,
                f"--input-path={tmp_path / 'in'}",
                f"--output-path={output_dir}",
                *options,
            ]
        )
        return output_dir

    return run_command


def test_overlap_job(spark, run, capsys):
    output_dir = run("category-overlap")
    assert read_output_lines(output_dir) == [
        '("Kids\'", (1, 100.0))',
        "('Music', (3, 33.33333333333333))",
    ]
    assert capsys.readouterr().out.splitlines() == [
        "Kids'; total: 1 percentage: 100.0 in US",
        "Music; total: 3 percentage: 33.33333333333333 in US",
    ]
    rejected_df = read_rejected(spark, str(output_dir)).select(
        "file_id", "line", "reason"
    )
    assert_same_rows(
        rejected_df, [(0, TRUNCATED_LINE, "malformed"), (1, "", "malformed")]
    )


def test_overlap_is_directional(run):
    output_dir = run("category-overlap", "--first-country=US", "--second-country=GB")
    assert read_output_lines(output_dir) == [
        '("Kids\'", (1, 100.0))',
        "('Music', (1, 100.0))",
    ]


def test_country_is_last_field_regardless_of_column_count(run, tmp_path):
    lines = [f"a,,,,,News,,,,{'x,' * 8}{country}" for country in ("GB", "US")]
    (tmp_path / "in/3.csv").write_text("\n".join(lines))
    assert read_output_lines(run("category-overlap", "--width=18")) == [
        "('News', (1, 100.0))"
    ]


def test_growth_job(spark, run):
    output_dir = run("view-growth")
    assert read_output_lines(output_dir) == [
        "GB; b:1, 25.0",
        "GB; e, 10.0",
        "GB; a, 10.0",
    ]
    reasons_df = read_rejected(spark, str(output_dir)).select("reason")
    assert_same_rows(reasons_df, [("malformed",), ("malformed",), ("bad_date",)])


def test_growth_job_options(run):
    output_dir = run("view-growth", "--ties=numeric", "--min-ratio=11")
    assert read_output_lines(output_dir) == [
        "GB; b:1, 25.0",
        "US; e, 11.11111111111111",
    ]


def test_every_data_line_is_loaded_or_rejected(spark, run):
    output_dir = str(run("load-trending"))
    assert (
        spark.read.parquet(output_dir).filter("""title = 'Hello, "world"'""").count()
        == 14
    )
    assert read_rejected(spark, output_dir).count() == 3


def test_ingest_processes_only_new_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    stream_dir = str(tmp_path / "stream")
    input_dir.mkdir()
    for name, lines in (
        ("1.csv", [HEADER, TRUNCATED_LINE]),
        ("2.csv", [make_csv_line("a 17.1.1 x 5 GB")]),
    ):
        (input_dir / name).write_text("\r\n".join([*lines, ""]))
        cli.main(
            ["ingest-trending", f"--input-path={input_dir}", f"--folder={stream_dir}"]
        )
    ledger_df = open_table(spark, stream_dir, "ledger").snapshot()
    assert_same_rows(
        ledger_df.select("headers", "loaded", "rejected"), [(1, 0, 1), (0, 1, 0)]
    )
    assert (
        open_table(spark, stream_dir, "rejected").appended().first().line
        == TRUNCATED_LINE
    )


@pytest.mark.parametrize(
    "command", ["category-overlap", "view-growth", "load-trending"]
)
def test_fails_if_output_directory_exists(run, tmp_path, command, capsys):
    (tmp_path / "out").mkdir()
    with pytest.raises(SystemExit):
        run(command)
    assert "already exists" in capsys.readouterr().err
    assert not list((tmp_path / "out").iterdir())


@pytest.mark.usefixtures("many_tasks")
def test_byte_offsets_are_exact_across_splits(spark, settings, tmp_path):
    lines = ["é" * (i % 7) + "x" * (i % 3) for i in range(3000)]
    input_dir = tmp_path / "with space"
    input_dir.mkdir()
    (input_dir / "a empty.csv").write_bytes(b"")
    (input_dir / "b%20.csv").write_bytes("\n".join(lines).encode())
    (input_dir / "c.csv").write_bytes("\r\n".join(lines).encode())
    (input_dir / "d.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    expected = []
    for file_id, newline_length in ((1, 1), (2, 2), (3, 1)):
        offset = 0
        for line in lines:
            expected.append((file_id, offset, line))
            offset += len(line.encode()) + newline_length
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines_df = read_lines(spark, str(input_dir)).drop("file_path")
    assert_same_rows(lines_df, expected)
    assert_same_rows(
        lines_df.filter("line = ''"), [row for row in expected if not row[2]]
    )
