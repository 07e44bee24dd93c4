"""Exact sums against fractions, in any division of the rows."""

from __future__ import annotations

import math
import random
import struct
from fractions import Fraction

import pytest

from ledgerflow.functions.exact import exact_total

INF, NAN = float("inf"), float("nan")


def nearest(values):
    values = [v for v in values if v is not None]
    special = [v for v in values if not math.isfinite(v)]
    if special:
        return sum(special)
    if not values:
        return None
    try:
        return float(sum(map(Fraction, values)))
    except OverflowError:
        return INF if sum(map(Fraction, values)) > 0 else -INF


@pytest.mark.parametrize("partitions", [1, 7, 200])
def test_sums_have_the_same_bits_for_any_division(spark, partitions):
    rng = random.Random(4)
    groups = {
        "cents": [round(rng.uniform(-500, 500), 2) for _ in range(3000)],
        "wide": [rng.uniform(-1, 1) * 2.0 ** rng.randint(-1070, 1000) for _ in range(500)],
        "cancel": [1e300, 0.1, -1e300, 0.2, 5e-324, -0.3],
        "powers": [2.0**k for k in range(-1074, 1000, 31)],
        "limits": [1.7976931348623157e308, 1.7976931348623157e308], "zero": [0.0, -0.0, None], "none": [None, None],
        "inf": [1.0, INF], "nan": [1.0, INF, -INF], "one": [NAN], None: [0.1] * 10,
    }
    rows = [(k, v) for k, values in groups.items() for v in values]
    rng.shuffle(rows)
    found = exact_total(spark.createDataFrame(rows, "k string, v double").repartition(partitions), ["k"], "v").collect()
    bits = {r.k: r.total is not None and struct.pack("d", r.total + 0.0) for r in found}
    for k, values in groups.items():
        want = nearest(values)
        assert bits[k] == (want is not None and struct.pack("d", want + 0.0)) or math.isnan(want), k
    assert math.isnan(next(r.total for r in found if r.k == "nan")) and len(found) == len(groups)
