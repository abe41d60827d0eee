"""Training and scoring of the delay model on small rows."""

import datetime as dt
import random

from tarmac.plans import delay_model as model


def _features(spark, n=300):
    """Made-up flights: those of airline LATE are delayed; no weather was ever reported."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        late = i % 3 == 0
        at = dt.datetime(2024, 4, 1) + dt.timedelta(hours=5 * i)
        airline = None if i == 7 else "LATE" if late else "FINE"
        rows.append((str(i), airline, "AAA", rng.choice(["BBB", "CCC"]), at, at.hour, 1, 500, 60, int(late)))
    df = spark.createDataFrame(
        rows, "event_id string, airline_code string, origin_airport string, destination_airport string, "
        "scheduled_departure_utc timestamp, departure_hour int, departure_day_of_week int, distance_miles int, "
        "scheduled_duration_minutes int, is_delayed int",
    )
    return df.selectExpr("*", *(f"CAST(NULL AS DOUBLE) AS {c}" for c in model.NUMERIC if c not in df.columns))


def test_model_trains_without_weather_and_scores_every_row(spark, tmp_path):
    features = _features(spark)
    rows = model._prepared(features)
    strength = model.best_strength(rows)
    assert strength == min(model.STRENGTHS)  # the airline tells all, so the weakest pull to the mean is best
    model.fit(rows, strength).save(str(tmp_path / "model"))
    scored = model.score(features, str(tmp_path / "model")).collect()
    assert len(scored) == 300 and all(0 <= r.delay_probability <= 1 for r in scored)
    by_id = {r.event_id: r for r in scored}
    assert by_id["3"].delay_probability > 0.9 > 0.1 > by_id["4"].delay_probability


def test_strongest_regularization_without_a_validation_slice(spark):
    rows = model._prepared(_features(spark, 20))
    assert model.best_strength(rows) == model.STRENGTHS[0]
