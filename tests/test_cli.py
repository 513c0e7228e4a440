"""End-to-end CLI tests covering a database migration from preview to report."""

import json

import pytest

from evenkeel.cli import main
from tests.support import frame


def test_commands_return_expected_exit_codes(spark, tmp_path, capsys):
    source = tmp_path / "shop"
    target = f"store:{tmp_path}/replica"
    specs_path = tmp_path / "specs.json"
    specs_path.write_text(
        json.dumps({"items": {"key": ["code"], "max_length": {"code": 1}}})
    )
    output_paths = (str(tmp_path / f"out-{i}") for i in range(99))

    def append_item(code):
        frame(spark, [(code,)], "code string").write.parquet(
            str(source / "items"), mode="append"
        )

    def run_cli(command, *options):
        return main(
            [command, str(source), target, "--source-specs", str(specs_path), *options],
            spark,
        )

    append_item("a")
    assert run_cli("preview", "--output", next(output_paths)) == 0
    assert run_cli("full") == 0
    assert run_cli("compare", "--output", next(output_paths)) == 0
    append_item("b")
    assert run_cli("compare", "--output", next(output_paths)) == 1
    assert run_cli("verify", "--output", next(output_paths)) == 1
    assert run_cli("preview", "--of", "sync", "--output", next(output_paths)) == 0
    assert run_cli("sync") == 0
    assert run_cli("verify", "--output", next(output_paths)) == 0
    assert run_cli("evolve", "--table", "items") == 0
    append_item("too long")
    assert run_cli("preview", "--of", "sync", "--output", next(output_paths)) == 1
    assert (
        run_cli(
            "preview",
            "--of",
            "delta",
            "--table",
            "items",
            "--output",
            next(output_paths),
        )
        == 1
    )
    assert run_cli("tables", "--table", "items") == 1
    assert "length of code in 1 rows" in capsys.readouterr().out
    assert (
        main(
            ["report", target, "--format", "csv", "--output", next(output_paths)], spark
        )
        == 0
    )
    assert main(["runs", target], spark) == 0
    assert capsys.readouterr().out.count("|completed|") >= 2


def test_rejects_plain_directory_as_write_target(spark, tmp_path):
    with pytest.raises(SystemExit):
        main(["full", f"store:{tmp_path}/a", str(tmp_path)], spark)
