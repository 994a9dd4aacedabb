"""The exact ratio rounding against Python's decimal arithmetic, on random and edge operands."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from martlet.functions import exprs as X
from martlet.operators import facts


def _expected(n: Decimal, d: Decimal) -> Decimal | None:
    if d == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 60
        q = (abs(n) / abs(d)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    return -q if (n < 0) != (d < 0) else q


def test_exact_ratio_matches_decimal_rounding(spark):
    rng = random.Random(7)
    rows = [(Decimal("0.0124999600"), Decimal("1.0000")), (Decimal("0.0125000000"), Decimal("1.0000")),
            (Decimal("-0.0125000000"), Decimal("1.0000")), (Decimal("1.0000000"), Decimal("3.0000")),
            (Decimal("2.0000000"), Decimal("-3.0000")), (Decimal("0"), Decimal("5.0000"))]
    for _ in range(2000):
        d = Decimal(rng.randint(-10**9, 10**9)).scaleb(-4)
        n = Decimal(rng.randint(-10**12, 10**12)).scaleb(-7)
        rows.append((n, d))
    df = spark.createDataFrame(rows, "n decimal(34,7), d decimal(29,4)")
    got = df.select("n", "d", X.exact_ratio(F.col("n"), F.col("d"), 3, num_scale=7, den_scale=4).alias("r")).collect()
    for r in got:
        want = _expected(r.n, r.d)
        if want is not None and abs(want) >= Decimal("1e9"):
            continue
        assert r.r == want, (r.n, r.d, r.r, want)


def test_weighted_rate_caps_and_defaults(spark):
    df = spark.createDataFrame(
        [(Decimal("30.0000000"), Decimal("50.0000")), (Decimal("0E-7"), Decimal("50.0000")),
         (Decimal("5.0000000"), Decimal("0.0000")), (Decimal("-1.0000000"), Decimal("10.0000"))],
        "w decimal(34,7), g decimal(29,4)")
    out = [r.rate for r in df.select(facts.weighted_rate(F.col("w"), F.col("g")).alias("rate")).collect()]
    assert out == [Decimal("0.500"), Decimal("0.000"), Decimal("0.000"), Decimal("-0.100")]
