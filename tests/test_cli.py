"""Tests for the command-line interface."""

import json

import pytest

from twinsift.cli import main
from twinsift.sources.lakehouse import Lakehouse


def test_requires_catalog_argument(capsys):
    with pytest.raises(SystemExit):
        main(["detect"])
    assert "--catalog" in capsys.readouterr().err


def test_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    assert "gold_strict: Write only the licences" in capsys.readouterr().out


def test_runs_pipeline_steps_individually(spark, sample_dir, tmp_path, capsys):
    # Use synthetic rows because no landing submission targets this table.
    (tmp_path / "sites.csv").write_text(
        "platform_name,reviews_count\nblog,85.0\nforum,\n"
    )
    csv_args = ["--rows", str(tmp_path / "sites.csv"), "--format", "csv"]
    for step in (
        ["setup", "--location", str(tmp_path)],
        ["load", "--landing", str(sample_dir / "landing_rows.parquet")],
        ["insert", "--entity", "digital_presence", *csv_args],
        ["detect", "--num-results", "3"],
        ["analyze"],
        ["gold", "--rule", "distinct", "--threshold", "provider=0.9"],
    ):
        main([*step, "--catalog", "stepwise"], spark)
    assert "gold digital_presence: done" in capsys.readouterr().out
    lakehouse = Lakehouse(spark, "stepwise")
    gold_df = (
        lakehouse.gold("digital_presence")
        .read()
        .select("digital_presence_id", "reviews_count")
    )
    assert sorted(gold_df.collect()) == [(1, 85), (2, None)]
    assert (
        0
        < lakehouse.gold("provider").read().count()
        <= lakehouse.bronze("provider").read().count()
    )


def test_runs_pipeline_with_custom_registry(spark, sample_dir, tmp_path, capsys):
    entities = [
        {
            "name": "supplier",
            "key": "s_suppkey",
            "excluded": ["s_acctbal"],
            "threshold": 0.9,
        },
        {"name": "absent", "key": "id"},
    ]
    (tmp_path / "registry.json").write_text(json.dumps(entities))
    source_args = [
        "--registry",
        str(tmp_path / "registry.json"),
        "--data",
        str(sample_dir),
    ]
    main(
        ["run", "--catalog", "own", "--embedding", "hashed_counts", *source_args], spark
    )
    stdout = capsys.readouterr().out
    assert "gold supplier: done" in stdout and "detect absent: no_table" in stdout
