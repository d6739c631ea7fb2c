"""Tests for the command-line interface."""

import pytest

from tallyloom import cli
from tests.building import read_part_lines
from tests.comparing import to_sorted_rows


def test_runs_job_on_raw_files(spark, tmp_path, capsys):
    (tmp_path / "play.txt").write_text("sea salt sea\n")
    path_args = f"--corpus {tmp_path}/play.txt --output {tmp_path}/report --save {tmp_path}/table"
    cli.main(["word_count", *path_args.split(), "--top", "1"])
    assert read_part_lines(tmp_path / "report") == ["token,count", "sea,2"]
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "table"))) == [("sea", 2)]
    assert "sea" in capsys.readouterr().out


def test_accepts_named_inputs_and_list_options(spark, tmp_path):
    (tmp_path / "pages").write_text("page unknown 1 1\n")
    (tmp_path / "model").write_text("1\t0.25\n")
    input_args = f"--instances new={tmp_path}/pages --models a={tmp_path}/model b={tmp_path}/model"
    cli.main(
        f"spam_ensemble_vote {input_args} --members a b --output {tmp_path}/out".split()
    )
    assert read_part_lines(tmp_path / "out") == ["page,2.00000,spam"]


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for job_name in cli.JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([job_name, "--help"])
        assert exc_info.value.code == 0 and "--save" in capsys.readouterr().out


def test_accepts_named_directories_as_arguments(spark, tmp_path):
    (tmp_path / "votes").write_text("p,1.0,spam\nq,-1.0,ham\n")
    (tmp_path / "labels").write_text("p spam\nq ham\n")
    input_args = f"vote={tmp_path}/votes --labels truth={tmp_path}/labels"
    cli.main(
        f"evaluate_prediction_folders {input_args} --output {tmp_path}/out".split()
    )
    assert read_part_lines(tmp_path / "out")[1:] == ["vote,truth,2,0,1,1,1.0"]
