"""The grid join used for many sites gives exactly the nearest site found by comparing with each."""

from unittest import mock

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter.operators import nearest


def _run(spark, pts, sites, max_literal):
    p = spark.createDataFrame(pts, "id long, x double, y double, tag int")
    s = spark.createDataFrame(sites, "x double, y double, label string")
    with mock.patch.object(nearest, "MAX_LITERAL_SITES", max_literal):
        out = nearest.nearest_site_per_key(p, s, ["id"], label="label", point_extra=["tag"])
    return sorted((r["id"], r["nearest"]["distance"], r["nearest"]["label"], r["nearest"]["tag"]) for r in out.collect())


coords = st.floats(min_value=-60000, max_value=60000, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    pts=st.lists(st.tuples(st.integers(0, 15), coords, coords, st.integers(0, 3)), min_size=1, max_size=40),
    sites=st.lists(st.tuples(coords, coords, st.sampled_from("ABCDEFGH")), min_size=1, max_size=12),
)
def test_grid_equals_literal_form(spark, pts, sites):
    assert _run(spark, pts, sites, 0) == _run(spark, pts, sites, 4096)


def test_far_points_are_resolved(spark):
    pts = [(1, 0.0, 0.0, 0), (2, 5.0e6, 5.0e6, 0), (3, 1500.0, 0.0, 0)]
    sites = [(1.0e7, 1.0e7, "FAR"), (1000.0, 0.0, "NEAR"), (2000.0, 0.0, "ALSO")]
    assert _run(spark, pts, sites, 0) == _run(spark, pts, sites, 4096)


def test_twin_sites_in_both_forms(spark):
    import random

    rnd = random.Random(11)
    pts = [(rnd.randint(0, 200), rnd.uniform(-5e4, 5e4), rnd.uniform(-5e4, 5e4), rnd.randint(0, 3)) for _ in range(500)]
    sites = [(rnd.uniform(-5e4, 5e4), rnd.uniform(-5e4, 5e4), f"S{i:02d}") for i in range(40)]
    sites.append(sites[3][:2] + ("S99",))  # a twin site: ties go to the smaller label
    assert _run(spark, pts, sites, 4096) == _run(spark, pts, sites, 0)
