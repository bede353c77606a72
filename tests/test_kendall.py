import math
import random

import numpy as np
import pytest

from postaudit.operators.stats import kendall_matrix


def brute(x, y):
    conc = disc = tx = ty = 0
    n = len(x)
    for i in range(n):
        for j in range(i + 1, n):
            dx, dy = np.sign(x[j] - x[i]), np.sign(y[j] - y[i])
            conc += dx * dy > 0
            disc += dx * dy < 0
            tx += dx == 0
            ty += dy == 0
    n0 = n * (n - 1) // 2
    den = (n0 - tx) * (n0 - ty)
    return (conc - disc) / math.sqrt(den) if den > 0 else None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_kendall_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    # Made-up data: continuous x with repeats, coarse y, and some nulls.
    data = []
    for _ in range(150):
        x = None if rnd.random() < 0.05 else round(rnd.gauss(0, 1), 1)
        y = None if rnd.random() < 0.05 else float(rnd.randint(0, 6)) if rnd.random() < 0.7 else rnd.random()
        data.append((x, y))
    df = spark.createDataFrame(data, "x double, y double")
    pairs = [(a, b) for a, b in data if a is not None and b is not None]
    want = brute(np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs]))
    r = kendall_matrix(df, ["x", "y"], lower_only=True).first()
    assert (r.col_a, r.col_b, r.n) == ("y", "x", len(pairs))
    assert abs(r.r - want) < 1e-12
