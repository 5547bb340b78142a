from __future__ import annotations

import io

from feedloom.cli import main
from tests.boards import answer, jobs, page, run, source
from tests.support import append_rows, assert_same_rows


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "Which boards keep missing their runs" in capsys.readouterr().out


def test_bootstraps_lake_from_sources_runs_and_fetch_log(
    spark, tmp_path, capsys, monkeypatch
):
    input_dir, lake_dir, output_dir = (
        str(tmp_path / name) for name in ("inputs", "lake", "output")
    )
    append_rows(input_dir, "feed_sources", [source("up"), source("down")])
    append_rows(input_dir, "ingest_runs", [run(1, "up", "down")])
    append_rows(
        input_dir,
        "fetch_log",
        [
            answer("up", 1, page(jobs(1, 2, company="Acme"))),
            answer("down", 1, b"<html>"),
        ],
    )
    assert (
        main(["ingest", "--input", input_dir, "--lake", lake_dir, "--full-refresh"])
        == 1
    )

    monkeypatch.setattr("sys.stdin", io.StringIO("SELECT max(title) FROM bronze_up"))
    assert main(["sql", "--lake", lake_dir]) == 0
    assert "Job 2" in capsys.readouterr().out

    assert main(["curate", "--lake", lake_dir]) == 0
    assert "Acme" in capsys.readouterr().out

    assert main(["query", "records_per_source", lake_dir, "--output", output_dir]) == 0
    assert_same_rows(
        spark.read.parquet(output_dir), [("up", 2, 2, 1), ("down", 0, 0, 0)]
    )
