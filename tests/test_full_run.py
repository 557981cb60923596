"""Tests for the full analysis run: input validation, resuming after interruption, and the CLI."""

import os
import shutil

import pytest

from postpulse import cli
from postpulse.errors import SchemaError
from postpulse.plans.analysis.full_run import (
    full_analysis_run,
    get_published_run,
    build_run_name,
)
from postpulse.sources.tables import Dataset
from tests.support.compare import assert_matches_definition
from tests.support.datasets import make_timestamp, write_dataset, write_parquet_file
from tests.support.faults import Stopped, stop_before_publishing


def test_invalid_schema_writes_no_output(spark, tmp_path, folder):
    data_dir = write_dataset(tmp_path)
    write_parquet_file(tmp_path / "interactions.parquet", "feed_lines", [])
    with pytest.raises(SchemaError, match="column interaction_id is missing"):
        full_analysis_run(spark, data_dir, folder.path)
    assert not folder.exists()


def test_run_resumes_on_same_input_and_restarts_on_changed_input(
    spark, awkward_dir, sample_dir, tmp_path, folder
):
    data_dir = str(shutil.copytree(awkward_dir, tmp_path / "input"))
    with pytest.raises(Stopped), stop_before_publishing("_progress/2"):
        full_analysis_run(spark, data_dir, folder.path)
    assert get_published_run(folder) is None
    run_dir = folder / build_run_name(Dataset(spark, data_dir), "posts", "interactions")
    summary_dir = run_dir / "statistics" / "summary"
    original_files = os.listdir(summary_dir.path)

    findings = full_analysis_run(spark, data_dir, folder.path)
    assert_matches_definition(findings, "full_analysis_run", awkward_dir)
    assert os.listdir(summary_dir.path) == original_files

    for table in ("posts", "interactions"):
        shutil.copyfile(f"{sample_dir}/{table}.parquet", f"{data_dir}/{table}.parquet")
    with pytest.raises(Stopped), stop_before_publishing("_progress/2"):
        full_analysis_run(spark, data_dir, folder.path)
    assert get_published_run(folder).path == run_dir.path
    assert os.listdir(summary_dir.path) == original_files
    full_analysis_run(spark, data_dir, folder.path)
    findings = (get_published_run(folder) / "findings").read_table()
    assert_matches_definition(findings, "full_analysis_run", sample_dir)


def test_rewriting_any_input_file_changes_run_name(spark, tmp_path):
    run_names = set()
    for user_id, files_to_write in enumerate([[0, 1, 2], [0], [1], [2]]):
        for file_index in files_to_write:
            post = (file_index, user_id, "", make_timestamp("09:00"))
            write_parquet_file(
                tmp_path / "posts.parquet" / f"{file_index}.parquet", "posts", [post]
            )
        run_names.add(build_run_name(Dataset(spark, str(tmp_path)), "posts"))
    assert len(run_names) == 4


def test_cli_passes_options_and_writes_result(awkward_dir, folder, capsys):
    options = ["--input", awkward_dir, "--output", folder.path, "--at-least", "100"]
    assert cli.main(["threshold_outliers", *options]) == 0
    assert "post_id" in capsys.readouterr().out
    assert (folder / cli.RESULT_TABLE).read_table().count() == 1


@pytest.mark.usefixtures("spark")
def test_cli_reports_invalid_input_without_traceback(tmp_path, capsys):
    assert (
        cli.main(["load_posts", "--input", str(tmp_path), "--months", "2024-01"]) == 1
    )
    assert capsys.readouterr().err.startswith("error: table posts is missing")
