"""Fair driver ratings against the same equations solved whole."""

import numpy as np
import pytest

from tarmac.plans.ratings import separate_ratings

COLUMNS = "driver_id string, passenger_id string, rating long"


def solved(rows, weight=5.0):
    rows = [r for r in rows if None not in r]
    drivers, passengers = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    effects = np.zeros((len(rows), len(drivers) + len(passengers)))
    for i, (driver, passenger, _) in enumerate(rows):
        effects[i, drivers.index(driver)] = effects[i, len(drivers) + passengers.index(passenger)] = 1
    stars = np.array([r[2] for r in rows], float)
    values = np.linalg.solve(effects.T @ effects + weight * np.eye(effects.shape[1]), effects.T @ (stars - stars.mean()))
    return dict(zip(drivers, stars.mean() + values))


@pytest.mark.parametrize("weight", [5.0, 0.5])
def test_ratings_solve_the_equations(spark, weight):
    rng = np.random.default_rng(3)
    rows = [(f"d{min(d, 9)}", f"p{p}", int(s)) for d, p, s in zip(rng.integers(0, 30, 400), rng.integers(0, 60, 400), rng.integers(1, 6, 400))]
    rows += [("alone", "only", 1), (None, "p1", 5), ("d1", None, 5), ("unrated", "p1", None)]
    found = {r.driver_id: r for r in separate_ratings(spark.createDataFrame(rows, COLUMNS), weight).collect()}
    expected = solved(rows, weight)
    assert set(found) == set(expected)
    assert all(abs(found[d].fair_rating - value) < 1e-6 for d, value in expected.items())
    assert found["alone"].rated_rides == 1 and found["alone"].avg_rating == 1.0


def test_a_strict_passenger_does_not_harm_a_driver(spark):
    rows = [("a", "strict", 2)] * 20 + [("b", "kind", 5)] * 20 + [("c", "strict", 2)] * 20 + [("c", "kind", 5)] * 20
    found = {r.driver_id: r for r in separate_ratings(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found["b"].avg_rating - found["a"].avg_rating == 3
    assert found["b"].fair_rating - found["a"].fair_rating < 1.5


def test_without_ratings_there_are_no_drivers(spark):
    assert separate_ratings(spark.createDataFrame([("a", "b", None)], COLUMNS)).collect() == []
