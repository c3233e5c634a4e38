"""Properties over random small incident logs (with odd values): counts add up, and how the
input is partitioned changes no answer."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter.plans import calendar, day_parts, stations
from blotter.sources.tables import CRIME_SCHEMA
from tests.builders import crime_rows

rows_strategy = st.lists(
    st.fixed_dictionaries({
        "DR_NO": st.integers(1, 30),
        "TIME_OCC": st.one_of(st.none(), st.integers(0, 2400), st.sampled_from([1, 1200, 1160, 9999])),
        "PREMIS_DESC": st.sampled_from(["STREET", "Street", "STREET ", "HOUSE", None]),
        "DATE_OCC": st.sampled_from(["2020 Jan 05 12:00:00 AM", "2019 Dec 31 12:00:00 AM", "2013 Feb 30 12:00:00 AM", "", None]),
        "LAT": st.sampled_from([34.0, 34.2, 0.0, None, float("nan")]),
        "LON": st.sampled_from([-118.3, -118.5, 0.0, None]),
    }),
    min_size=0,
    max_size=40,
)
STATIONS = [(-118.25, 34.0, 1, "A", "x", 1), (-118.45, 34.3, 2, "B", "y", 2), (None, None, 3, "C", "z", None)]


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_counts_add_up_and_partitioning_changes_nothing(spark, rows, parts):
    crimes = spark.createDataFrame(crime_rows(*rows), CRIME_SCHEMA)
    spread = crimes.repartition(parts)
    shares = day_parts.street_day_part_share(crimes)
    kept = sum(1 for r in rows if r["PREMIS_DESC"] == "STREET")
    assert sum(r["Crime_Count"] for r in shares.collect()) == kept
    assert _sorted(shares) == _sorted(day_parts.street_day_part_share(spread))
    assert _sorted(calendar.top_months(crimes)) == _sorted(calendar.top_months(spread))
    assert sum(r["crime_total"] for r in calendar.monthly_counts(crimes).collect()) == len(rows)

    sites = spark.createDataFrame(STATIONS, "X double, Y double, FID int, DIVISION string, LOCATION string, PREC int")
    summary = stations.station_summary(crimes, sites)
    usable = {r["DR_NO"] for r in rows
              if r["LAT"] not in (None, 0.0) and r["LON"] not in (None, 0.0) and r["LAT"] == r["LAT"]}
    assert sum(r["#"] for r in summary.collect()) == len(usable)
    assert _sorted(summary) == _sorted(stations.station_summary(spread, sites))
