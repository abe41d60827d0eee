"""The history known at any time equals one worked out from what had arrived by then."""

import os
import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import shifts
from tarmac.operators.quality import valid_rows
from tarmac.plans import known_history, silver
from tarmac.plans.feeds import AIRCRAFT_CHANGES, read_raw
from tarmac.session import checkpointed, configure


def _made_up(spark, schema):
    """Few ids that come again and again, late, out of order, deleted, or for another aircraft; made up for the test."""
    random.seed(8)
    start, rows = datetime(2024, 1, 1), []
    for place in range(160):
        row = dict.fromkeys(schema.names, "x") | {
            "cdc_event_id": random.choice([None, *"abcdefghijkl"]), "aircraft_id": random.choice("PQ"), "seat_capacity": random.choice([100, 120]),
            "operation": random.choice(["INSERT", "UPDATE", "DELETE", None]), "sequence_number": random.randrange(6),
            "effective_time_utc": f"2023-01-0{random.randrange(1, 5)}", "batch_id": 60 - place // 3 + random.randrange(4),
            "_source_file": random.choice("fg"), "_ingested_at": start + timedelta(hours=place // 3),
        }
        rows.append(tuple(row[name] for name in schema.names))
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("made_up", [True, False])
def test_any_earlier_history_can_be_reproduced(spark, tables, made_up):
    configure(spark)
    raw = read_raw(spark, os.path.join(tables, "odd"), AIRCRAFT_CHANGES.raw_table)
    std = silver.standardized_from(_made_up(spark, raw.schema) if made_up else raw, AIRCRAFT_CHANGES)
    history = checkpointed(known_history.history_as_known_from(valid_rows(silver.tagged_from(std, AIRCRAFT_CHANGES), AIRCRAFT_CHANGES.reason_column)))
    moments = sorted(r[0] for r in std.select("_ingested_at").distinct().collect())
    for moment in [moments[len(moments) * i // 6] for i in range(6)] + [moments[-1]]:
        known = known_history.known_at(history, F.lit(moment))
        expected = silver.aircraft_history_from(silver.clean_from(std.filter(F.col("_ingested_at") <= moment), AIRCRAFT_CHANGES))
        assert known.columns == expected.columns
        assert sorted(map(str, known.collect())) == sorted(map(str, expected.collect()))
    stretches = sorted(((str(r[:-2]), r.known_from, r.known_to) for r in history.collect()))
    assert len(stretches) > 50
    for (a, _, until), (b, since, _) in zip(stretches, stretches[1:], strict=False):
        assert a != b or until < since


def test_the_cheapest_of_all_cuts_is_found():
    rng = np.random.default_rng(5)
    for count in (1, 2, 9):
        for _ in range(20):
            rows = rng.integers(1, 200, count)
            bad = rng.binomial(rows, np.where(np.arange(count) < count // 2, 0.02, rng.choice([0.02, 0.4, 1.0])))

            def cost(cuts):
                total = 0.0
                for a, b in zip(cuts, [*cuts[1:], count], strict=True):
                    n, r = rows[a:b].sum(), bad[a:b].sum()
                    total += 3 * np.log(count) - 2 * sum(x * np.log(x / n) for x in (r, n - r) if x)
                return total

            every = [[0, *rest] for size in range(count) for rest in combinations(range(1, count), size)]
            assert cost(shifts.best_cut(rows, bad)) == pytest.approx(min(map(cost, every)))
