"""The CLI exposes every job and forwards its options."""

import pytest

from catalogsift.cli import build_parser, run
from catalogsift.plans import all_jobs
from tests.snapshots import SHOP


def test_every_job_has_help(capsys):
    parser = build_parser()
    for args in [[], *([name] for name in all_jobs())]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0
        assert "snapshot" in capsys.readouterr().out


def test_prints_result_to_stdout(spark, snapshot_of, capsys):
    options = "--keywords sys lock --include-system --databases shop".split()
    run(
        spark,
        build_parser().parse_args(["search_detailed", snapshot_of(**SHOP), *options]),
    )
    assert "dbo.sysdeadlock" in capsys.readouterr().out


def test_saves_result_as_csv(spark, snapshot_of, tmp_path):
    options = ["--additions", "again", "--additions", "end", "--format", "csv"]
    args = [
        "hits_append_keyword",
        snapshot_of(**SHOP),
        "--save",
        str(tmp_path / "result"),
    ]
    run(spark, build_parser().parse_args([*args, *options]))
    rows = spark.read.csv(str(tmp_path / "result"), header=True).collect()
    assert [row.asDict() for row in rows] == [
        {"db": "shop", "object_id": "5", "again": "1", "end": "1", "score": "2"}
    ]
