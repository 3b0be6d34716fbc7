"""Exact percentiles and counts against Spark's own aggregates."""

import random

from pyspark.sql import functions as F

from marketlens.operators.grouping import counts_and_percentiles
from tests.compare import bag


def test_percentiles_equal_the_built_in_aggregate(spark):
    draw = random.Random(3)
    kinds = [
        lambda: draw.gauss(0, 50), lambda: float(draw.randrange(-3, 4)), lambda: 7.25, lambda: None,
        lambda: draw.choice([0.0, -0.0, 1e-320, -1e300, 5e-5, None]), lambda: 100 + draw.random() / 1e6,
    ]
    rows = [(g if g else None, kinds[g](), draw.choice([True, False, None])) for g in range(6) for _ in range(801)]
    rows += [(100 + n, float(n * k), None) for n in range(5) for k in range(n)] + [(200, None, None)]
    table = spark.createDataFrame(rows, "team int, speed double, ok boolean").repartition(6)
    shares = {"least": 0.0, "tenth": 0.1, "median": 0.5, "upper": 0.95, "most": 1.0}
    found = counts_and_percentiles(
        table, ["team"], {"n": F.lit(True), "good": F.col("ok")}, {k: (F.col("speed"), p) for k, p in shares.items()}
    )
    expected = table.groupBy("team").agg(
        F.count(F.lit(1)), F.count_if(F.coalesce("ok", F.lit(False))), *(F.percentile("speed", F.lit(p)) for p in shares.values())
    )
    assert bag(found.collect()) == bag(expected.collect())
    assert counts_and_percentiles(table.limit(0), ["team"], {"n": F.lit(True)}, {"m": (F.col("speed"), 0.5)}).count() == 0
