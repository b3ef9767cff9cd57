import json
from datetime import date

import pytest

from tests.helpers import read_all_lines
from tradeloom import cli
from tradeloom.sources.tables import table_path
from tradeloom.sources.trade_source import JdbcSource


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda *arguments: cli.main([str(argument) for argument in arguments])


def test_end_to_end_from_mock_transactions_to_report(run, tiny_data, tmp_path):
    run(
        "generate",
        table_path(tiny_data, "countries"),
        tmp_path,
        "--seed=3",
        "--end-date=2020-01-01",
        "--count=5000",
    )
    run("prepare-edges", tmp_path / "transactions", tmp_path)
    run("sampled-report", tmp_path / "edge_list", tmp_path, "--fraction=0.2")
    report = read_all_lines(tmp_path / "report")
    assert report and all(line[:3] == line[-3:] for line in report)
    run(
        "stream-files",
        tmp_path / "transactions",
        tmp_path / "streamed",
        tmp_path / "progress",
    )
    assert list((tmp_path / "streamed/edges").iterdir())


def test_runs_query_by_name(spark, run, tiny_data, tmp_path):
    run("query", "vertex_degrees", tiny_data, "--output-dir", tmp_path / "degrees")
    assert spark.read.parquet(str(tmp_path / "degrees")).columns[0] == "code"
    with pytest.raises(ValueError, match="vertex_degrees"):
        run("query", "no_such_query", tiny_data)


def test_parses_jdbc_source_from_config_file(tmp_path):
    # The JDBC URL is a placeholder.
    (tmp_path / "source.json").write_text(
        json.dumps({"url": "jdbc:example://host/db", "connections": 2})
    )
    options = cli.build_parser().parse_args(
        ["load-trades", f"@{tmp_path}/source.json", "graph", "--start=2020-01-31"]
    )
    assert options.source == JdbcSource("jdbc:example://host/db", connections=2)
    assert (options.start, options.end) == (date(2020, 1, 31), None)
