"""CSV files with published headers; all values are made up for the tests."""

import pytest

from blotter.plans import calendar
from blotter.sources import published
from blotter.sources.tables import CRIME_COLUMNS, CRIME_SCHEMA, read_table
from tests.builders import crime_rows


def write(folder, name, lines):
    (folder / f"{name}.csv").write_text("\n".join(lines) + "\n")


def line(values):
    return ",".join("" if v is None else '"' + str(v).replace('"', '""') + '"' for v in values)


def test_from_published_headers_to_busiest_months(spark, tmp_path):
    rows = crime_rows({"LOCATION": ' 5 "A", B ', "PREMIS_DESC": ""}, {"DR_NO": 2, "DATE_OCC": None})
    headers = [c.replace("_", " ").title() for c in CRIME_COLUMNS]
    write(tmp_path, "crimes_2010_2019", [line(headers), *map(line, rows)])
    write(tmp_path, "crimes_2020_2025", [line(["note", *CRIME_COLUMNS[::-1], "note"]), *(line(["x", *r[::-1], "y"]) for r in rows)])
    write(tmp_path, "police_stations", ["X,Y,FID,Division,Location,Prec", "-118.2,34.0,1,CENTRAL,251 E 6TH ST,1"])
    write(tmp_path, "income_by_zip", ["Zip Code;Community;Estimated Median Income", "90001;South, East;$1,234.50"])
    base = f"{tmp_path}/tables"
    loaded = published.load_published_folder(spark, str(tmp_path), base)
    kept = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(map(tuple, loaded.collect()), key=lambda r: r[0]) == [kept[0], kept[0], kept[1], kept[1]]
    assert loaded.schema.simpleString() == spark.createDataFrame([], CRIME_SCHEMA).schema.simpleString()
    assert [tuple(r) for r in read_table(spark, base, "income_by_zip").collect()] == [(90001, "South, East", "$1,234.50")]
    assert (2020, 1, 2) in [tuple(r)[:3] for r in calendar.top_months_per_year(spark, base).collect()]


@pytest.mark.parametrize("header", ["Zip Code;Community", "Zip Code;ZIP_CODE;Community;Estimated Median Income"])
def test_missing_and_doubled_headers_fail(spark, tmp_path, header):
    write(tmp_path, "income_by_zip", [header, "1;a;b;c"])
    with pytest.raises(ValueError, match="headers for column"):
        published.read_published_csv(spark, f"{tmp_path}/income_by_zip.csv", *published.PUBLISHED_FILES["income_by_zip"])
