import json

import pytest

from fitloom import cli
from fitloom.queries.folders import split_paths, table_path


@pytest.mark.parametrize("area", cli.JOBS)
def test_every_job_prints_help(area, capsys):
    parser = cli.build_parser()
    for job in cli.JOBS[area]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([area, job, "--help"])
        assert "--save-table" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        "income sweep --train a",
        "reviews trace-log-loss --train a --dev b --settings speed=1",
    ],
)
def test_rejects_missing_and_unknown_options(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(arguments.split())


def test_batch_job_prints_report_and_saves_table(spark, tiny, tmp_path, capsys):
    train_path, dev_path = split_paths(tiny, "income", "train", "dev")
    cli.main(
        f"income sweep --train {train_path} --dev {dev_path} --ks 1 3 --scale 0 1.5 --save-table {tmp_path}/table".split()
    )
    assert json.loads(capsys.readouterr().out)["report"]["width"] > 2
    assert spark.read.parquet(f"{tmp_path}/table").count() == 4


def test_individual_settings_can_be_overridden(spark, tiny, tmp_path):
    train_path, dev_path = split_paths(tiny, "house", "train", "dev")
    options = f"--train {train_path} --dev {dev_path} --output {tmp_path}/out --save-table {tmp_path}/table"
    cli.main(
        f"houses trace-trees {options} --settings max_trees=7 rate=0.5 patience=none".split()
    )
    assert spark.read.parquet(f"{tmp_path}/table").count() == 7


def test_streaming_job_runs_until_input_is_exhausted(spark, tiny, tmp_path, capsys):
    options = f"--arrivals {table_path(tiny, 'house_dev')} --output {tmp_path}"
    cli.main(f"stream track-scaling {options} --pace files_per_batch=1".split())
    assert "grlivarea" in capsys.readouterr().out
