"""Tests for the file job and the CLI, using small synthetic files."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest

from tests.compare import assert_rows_equal
from tests.model import made_up
from tests.model.made_up import point, square
from zonetag import cli
from zonetag.catalog import JOBS
from zonetag.plans.deliveries import tag_files_by_cell
from zonetag.plans.file_job import BadLineError, FileJob
from zonetag.plans.tagging import tag_points_by_cell

# Over the extent from (0 0) to (10 10), three partitions give a 2x2 grid; one cell has no boundaries.
SAMPLE_LOCATIONS = {
    "origin": point(0, 0),
    "unmapped": point(10, 10),
    "on a line": point(5, 2),
    "overlap": point(2, 2),
    "footprint": square(3.5, 1.5, 1),
    "nowhere": "POINT EMPTY",
}
SAMPLE_BOUNDARY_LINES = [
    "Low\tsheet\tPOLYGON ((1 1, 7 1, 7 4, 1 4, 1 1))",
    f'"High"\tsheet\t{square(1, 1, 2)}',
]


def location(name, wkt):
    return "\t".join([name, *[""] * 10, wkt])


def read_output_labels(output_dir):
    lines = [
        line
        for part in Path(output_dir).glob("part-*")
        for line in part.read_text().splitlines()
    ]
    return sorted((line.split("\t")[0], line.split("\t")[-1]) for line in lines)


def write_files(folder, **files):
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text("".join(f"{line}\n" for line in lines))
    return str(folder)


def build_cli_args(job):
    return ["-input", job.input, "-referenceData", job.reference_data]


@pytest.fixture
def job(tmp_path):
    return FileJob(
        write_files(
            tmp_path / "locations",
            book=[location(*item) for item in SAMPLE_LOCATIONS.items()],
        ),
        write_files(tmp_path / "map", sheet=SAMPLE_BOUNDARY_LINES),
        str(tmp_path / "tagged"),
        partitions=3,
    )


@pytest.fixture
def job_with_bad_line(job):
    # Deliberately malformed WKT.
    write_files(
        Path(job.input),
        late=[location("fine", "POINT EMPTY"), location("cut", "POINT (1")],
    )
    return job


@pytest.mark.parametrize(
    "change",
    [{"input": None}, {"reference_data": ""}, {"output": None}, {"partitions": 0}],
)
def test_rejects_invalid_options(job, change):
    with pytest.raises(ValueError, match=next(iter(change))):
        replace(job, **change)


def test_tag_command_tags_by_cell_and_overwrites_output(spark, job, caplog):
    write_files(Path(job.output), **{"part-left-by-a-stopped-run": ["stale\tline"]})
    with caplog.at_level(logging.INFO, "zonetag"):
        assert (
            cli.main(
                ["tag", *build_cli_args(job), "-output", job.output, "-partitions", "3"]
            )
            == 0
        )
    assert read_output_labels(job.output) == [
        ("footprint", "Low"),
        *[("on a line", "Low")] * 2,
        ("origin", ""),
        ("overlap", "High"),
    ]
    assert "POLYGON((0.0 10.0,10.0 10.0,10.0 0.0,0.0 0.0,0.0 10.0))" in caplog.text
    assert "all cells (4): MULTIPOLYGON" in caplog.text
    assert "occupied cells (3): MULTIPOLYGON" in caplog.text


def test_tag_keeping_all_outputs_or_quarantines_every_line(spark, job_with_bad_line):
    job = replace(job_with_bad_line, partitions=1000)
    job.tag_keeping_all(spark)
    assert read_output_labels(job.output) == [
        ("fine", ""),
        ("nowhere", ""),
        ("on a line", "Low"),
        ("origin", ""),
        ("overlap", "High"),
        ("unmapped", ""),
    ]
    quarantine_df = spark.read.parquet(f"{job.output}_quarantine").select(
        "file_name", "line_no", "reason"
    )
    assert_rows_equal(
        quarantine_df, [("book", 5, "wrong_kind"), ("late", 2, "bad_geometry")]
    )


def test_strict_run_reports_bad_line_and_writes_no_output(spark, job_with_bad_line):
    with pytest.raises(BadLineError, match="bad_geometry in poi file late, line 2:"):
        job_with_bad_line.tag_by_cell(spark)
    assert not Path(job_with_bad_line.output).exists()


def test_failed_run_removes_stale_success_marker(spark, job):
    job.tag_by_cell(spark)
    expected = read_output_labels(job.output)
    write_files(
        Path(job.reference_data), sheet=[*SAMPLE_BOUNDARY_LINES, "a made-up stray line"]
    )
    with pytest.raises(
        BadLineError, match="too_few_fields in boundary file sheet, line 3:"
    ):
        job.tag_by_cell(spark)
    assert not Path(job.output, "_SUCCESS").exists()

    write_files(Path(job.reference_data), sheet=SAMPLE_BOUNDARY_LINES)
    job.tag_by_cell(spark)
    assert [path.name for path in Path(job.output).glob("_*")] == [
        "_SUCCESS"
    ] and read_output_labels(job.output) == expected


def test_table_job_output_matches_file_job(spark, job, tmp_path):
    locations = [
        *enumerate(SAMPLE_LOCATIONS.values()),
        (3, SAMPLE_LOCATIONS["overlap"]),
    ]
    write_files(
        Path(job.input), book=[location(str(poi_id), wkt) for poi_id, wkt in locations]
    )
    job.tag_by_cell(spark)
    fields = [
        line.replace('"', "").split("\t") for line in sorted(SAMPLE_BOUNDARY_LINES)
    ]
    tables_dir = made_up.write_tables(
        tmp_path,
        {
            "pois": [{"poi_id": poi_id, "wkt": wkt} for poi_id, wkt in locations],
            "boundaries": [
                {"boundary_id": i, "risk_label": row[0], "wkt": row[2]}
                for i, row in enumerate(fields)
            ],
        },
    )
    tagged_df = tag_points_by_cell(spark, tables_dir, job.partitions)
    assert_rows_equal(
        tagged_df.selectExpr("string(poi_id)", "risk_label"),
        read_output_labels(job.output),
    )
    assert_rows_equal(
        tagged_df,
        [
            (0, 0, None, ""),
            (2, 0, 1, "Low"),
            (2, 2, 1, "Low"),
            *[(3, 0, 0, "High")] * 2,
            (4, 0, 1, "Low"),
        ],
    )


def test_rejects_input_without_an_envelope(spark, job):
    write_files(Path(job.input), book=[location("nowhere", "POINT EMPTY")])
    with pytest.raises(ValueError, match="no row has an envelope"):
        job.tag_by_cell(spark)


def test_does_not_overwrite_input_or_unrelated_files(spark, job, tmp_path):
    other_dir = write_files(tmp_path / "other", notes=["keep me"])
    table_dir = str(tmp_path / "claims")
    spark.sql("SELECT 1 AS claim, 2024 AS year").write.partitionBy("year").parquet(
        table_dir
    )
    for path, error in [
        (job.input, "overlaps"),
        (str(tmp_path), "overlaps"),
        (other_dir, "notes"),
        (table_dir, "year"),
    ]:
        with pytest.raises(ValueError, match=error):
            replace(job, output=path).tag_by_cell(spark)
    assert Path(other_dir, "notes").exists() and Path(job.input, "book").exists()
    assert (
        Path(table_dir, "_SUCCESS").exists()
        and spark.read.parquet(table_dir).count() == 1
    )


def test_check_command_lists_rejected_files(spark, job_with_bad_line, capsys):
    assert cli.main(["check", *build_cli_args(job_with_bad_line)]) == 1
    assert (
        capsys.readouterr().out
        == "poi file late, line 2: bad_geometry (1 of 2 lines are bad)\n"
    )


def test_check_command_accepts_field_options(spark, job, capsys):
    write_files(Path(job.input), book=[point(1, 1)])
    assert cli.main(["check", *build_cli_args(job), "--location-geometry", "0"]) == 0
    assert capsys.readouterr().out == ""


def test_quarantine_preserves_line_numbers_of_restored_files(spark, tmp_path):
    line_texts = {i: location("fine", point(i, i)) for i in range(50, 0, -1)} | {
        7: "a made-up stray line"
    }
    lines = [
        {"file_name": "book", "line_no": line_no, "line_text": text}
        for line_no, text in line_texts.items()
    ]
    tag_files_by_cell(
        spark,
        made_up.write_tables(tmp_path, {"poi_lines": lines}),
        str(tmp_path / "tagged"),
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/tagged_quarantine").select("line_no"), [(7,)]
    )


def test_run_and_watch_commands(spark, tmp_path):
    (tmp_path / "tables").mkdir()
    change = made_up.awkward_tables()["poi_changes"][0]
    change |= {"is_delete": False, "insured_value": 7, "wkt": point(25, -1)}
    pois = [
        {"poi_id": i, "wkt": wkt} for i, wkt in enumerate(SAMPLE_LOCATIONS.values())
    ]
    tables_dir = made_up.write_tables(
        tmp_path / "tables", {"pois": pois, "poi_changes": [change]}
    )
    result_dir, inbox_dir, state_dir = (
        str(tmp_path / name) for name in ("result", "inbox", "state")
    )

    command = [
        "run",
        "uniform_grid",
        "--tables",
        tables_dir,
        "--result",
        result_dir,
        "--set",
    ]
    assert cli.main([*command, "partitions=8"]) == 0
    assert cli.main([*command, "partitions=0"]) == 1
    assert spark.read.parquet(result_dir).count() == 9

    spark.read.parquet(f"{tables_dir}/poi_changes.parquet").write.parquet(
        f"{inbox_dir}/poi_changes"
    )
    path_args = [
        "--tables",
        tables_dir,
        "--inbox",
        inbox_dir,
        "--state",
        state_dir,
        "--result",
        result_dir,
    ]
    assert cli.main(["watch", "tile_occupancy", *path_args, "--set", "side=10"]) == 0
    assert_rows_equal(spark.read.parquet(result_dir), [(2, -1, 1, 7)])


def test_jobs_command_describes_every_job(capsys):
    assert cli.main(["jobs"]) == 0
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()[::2]
    ] == list(JOBS)
