import os

import pytest

from blotter import cli
from tests.conftest import data


def test_cli_writes_a_job_result(spark, folder):
    out = os.path.join(folder, "q1")
    cli.main(["day_part_share", "--base", data("sf0.001"), "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["Day_Part", "Crime_Count", "Percentage"]
    assert written.count() == 4


def test_cli_saves_where_told(spark, folder):
    saved = os.path.join(folder, "combined")
    cli.main(["combine_crime_extracts", "--base", data("sf0.001"), "--save", saved, "--rows", "1"])
    assert spark.read.parquet(os.path.join(saved, "crimes_combined.parquet")).count() > 0
    assert len([f for f in os.listdir(os.path.join(saved, "crimes_combined_csv")) if f.endswith(".csv")]) == 1
    with pytest.raises(SystemExit):
        cli.main(["combine_crime_extracts", "--base", data("sf0.001")])
