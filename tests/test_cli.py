"""CLI tests that run on the shared test Spark session."""

import json
import shutil

import pytest

from docsync.cli import main
from docsync.plans.films import MOVIE_MODEL, SPECS
from docsync.sources.catalog import SCHEMAS
from tests.support import assert_same_rows, run_reference_query


def test_jobs_lists_names_and_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert (
        "movie_documents           Store one document per film"
        in capsys.readouterr().out
    )


def test_mapping_prints_json(capsys):
    main(["mapping", "person"])
    assert "fullname" in json.loads(capsys.readouterr().out)["mappings"]["properties"]


def test_run_writes_job_result(spark, odd_dir, tmp_path):
    result_dir = str(tmp_path / "result")
    main(["run", "backlog_count", odd_dir, "--result-dir", result_dir])
    assert_same_rows(
        spark.read.parquet(result_dir), run_reference_query(odd_dir, "backlog_count")
    )
    with pytest.raises(SystemExit, match="stores nothing"):
        main(["run", "backlog_count", odd_dir, "--output-dir", result_dir])


def test_sync_resumes_from_legacy_state_file(odd_dir, warehouse, tmp_path):
    state_file = tmp_path / "state.json"
    state_file.write_text(
        json.dumps({spec.cursor_key: "2022-03-13 02:00:01+00:00" for spec in SPECS})
    )
    options = [
        "--source-dir",
        odd_dir,
        "--warehouse",
        warehouse.path,
        "--state-file",
        str(state_file),
    ]
    assert main(["sync", "--once", *options]) == 0
    movies = warehouse.target(MOVIE_MODEL).heads()
    assert_same_rows(movies.select("id"), [("f2",), ("f4",), ("f8",)])


def test_stream_processes_files_in_landing_dir(odd_dir, warehouse, tmp_path):
    for spec in SPECS:
        (tmp_path / spec.changes).mkdir()
        shutil.copy(f"{odd_dir}/{spec.changes}.parquet", tmp_path / spec.changes)
    options = ["--source-dir", odd_dir, "--warehouse", warehouse.path]
    options += ["--landing-dir", str(tmp_path)]
    assert main(["stream", "--once", *options]) == 0
    expected = [row[:1] for row in run_reference_query(odd_dir, "stream_sync_movies")]
    assert_same_rows(warehouse.target(MOVIE_MODEL).heads().select("id"), expected)


def test_mirror_applies_deletes_and_link_changes(odd_dir, warehouse, tmp_path):
    for table in SCHEMAS:
        (tmp_path / table).mkdir()
    for table in ("root_deletes", "genre_filmwork_changes"):
        shutil.copy(f"{odd_dir}/{table}.parquet", tmp_path / table)
    options = ["--source-dir", odd_dir, "--warehouse", warehouse.path]
    assert (
        main(["stream", "--mirror", "--once", "--landing-dir", str(tmp_path), *options])
        == 0
    )
    movies = warehouse.target(MOVIE_MODEL).heads().select("id")
    assert_same_rows(movies, zip(["", "f1", "f3", "f6", "f7", "f8", "f9"]))


def test_rejects_page_size_for_unknown_index(odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "sync",
                "--source-dir",
                odd_dir,
                "--warehouse",
                "",
                "--page-size",
                "films=5",
            ]
        )
    assert "no such index: films" in capsys.readouterr().err
