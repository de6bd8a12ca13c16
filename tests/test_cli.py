import pytest

from gustline.cli import main
from gustline.plans.rehearsals import prepare_sandbox


@pytest.fixture
def gustline(spark, capsys):
    def run_cli(*arguments) -> str:
        main([str(argument) for argument in arguments], spark)
        return capsys.readouterr().out

    return run_cli


def test_loads_and_queries_new_warehouse(spark, gustline, odd_warehouse, tmp_path):
    warehouse = tmp_path / "warehouse"
    as_of_option = "--as-of=2020-06-04T14:30+02:00"
    (tmp_path / "stations.txt").write_text("00417\n")
    gustline("create-tables", warehouse)
    gustline("load-station-list", tmp_path / "stations.txt", warehouse)
    gustline(
        "load-weather",
        prepare_sandbox(spark, odd_warehouse, "run_archives")[1],
        warehouse,
        as_of_option,
        "--policy=day-ahead",
    )
    _, market_landing = prepare_sandbox(spark, odd_warehouse, "market_files")
    for _ in range(2):
        gustline("load-market", "generation", market_landing, warehouse, as_of_option)

    assert "year=2020/month=6" in gustline("compact", "generation", warehouse)
    assert "|6 rows|" in gustline(
        "sql", "SELECT count(*) || ' rows' AS n FROM generation", warehouse
    )
    gustline("query", "weather.wind_rose", warehouse, "--output", tmp_path / "rose")
    assert spark.read.parquet(str(tmp_path / "rose")).select(
        "stationid", "row_count"
    ).collect() == [("00417", 1)]
