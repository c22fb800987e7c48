"""Strict decimal validation and wall-clock parsing."""

import random
from decimal import Decimal, InvalidOperation

from pyspark.sql import functions as F

from cabmart.functions.values import is_invalid_decimal, packed_id, typed_decimal, unpacked_id, wall_clock

TRICKY = ["0", "-0", "12", "12.", "12.3", "12.34", "12.345", "0000001", "1234567", "123456", "9999.99", "10000",
          "10000.00", "00009999.99", "-9999.99", "1,234.50", "+5", " 5", "5 ", "1e3", "abc", "n/a", "-", ".5", "",
          "999.99999999", "1000.0", "-999.12345678", "8.5"]


def fits(text, precision, scale):
    """The definition: an optional '-', digits, an optional '.' with at most ``scale`` digits, within the type."""
    import re

    pattern = r"-?[0-9]+" if scale == 0 else r"-?[0-9]+(\.[0-9]{0,%d})?" % scale
    if not re.fullmatch(pattern, text):
        return False
    try:
        value = Decimal(text.rstrip(".") or "0")
    except InvalidOperation:
        return False
    return abs(value) < Decimal(10) ** (precision - scale)


def test_validity_matches_definition(spark):
    rnd = random.Random(11)
    alphabet = "0123456789.-\n"
    values = TRICKY + ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 12))) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for precision, scale in [(6, 0), (4, 0), (6, 2), (11, 8)]:
        rows = df.select("v", is_invalid_decimal(F.col("v"), precision, scale).alias("bad"),
                         typed_decimal(F.col("v"), precision, scale).alias("typed")).collect()
        for r in rows:
            assert r["bad"] == (not fits(r["v"], precision, scale)), (r["v"], precision, scale)
            assert (r["typed"] is None) == r["bad"]


def test_wall_clock_cuts_and_rejects(spark):
    df = spark.createDataFrame([("2022-01-01T10:30:00.000",), ("2022-01-01T10:30:00+05:00",), ("2022-02-30T08:00:00.000",),
                                ("2022-01-01",), ("2022-01-01 10:30:00",), (None,)], "s string")
    got = [r[0] for r in df.select(wall_clock(F.col("s"))).collect()]
    import datetime as dt

    assert got == [dt.datetime(2022, 1, 1, 10, 30), dt.datetime(2022, 1, 1, 10, 30), None, None, None, None]


def test_report_rounding_matches_numpy(spark):
    import numpy as np

    from cabmart.functions.report_math import ratio

    rnd = random.Random(5)
    pairs = [(rnd.randint(0, 10**6) / 100, rnd.randint(1, 5000)) for _ in range(4000)]
    pairs += [(0.25, 1), (0.35, 1), (2.675, 1), (1.005, 1), (-0.5, 1), (5.0, 0)]
    df = spark.createDataFrame(pairs, "a double, b long")
    got = df.select("a", "b", ratio(F.col("a"), F.col("b"), 1).alias("r1"),
                    ratio(F.col("a"), F.col("b"), 2, 100.0).alias("r2p")).collect()
    for r in got:
        if r["b"] == 0:
            assert r["r1"] is None and r["r2p"] is None
            continue
        assert r["r1"] == np.round(r["a"] / r["b"], 1)
        assert r["r2p"] == np.round((r["a"] / r["b"]) * 100, 2)


def test_packed_ids_come_back_as_they_were(spark):
    ids = ["00ff", "0", "abc", "ABCD", "aBcd", "", None, "taxi é", "01", "\x01", "f" * 128]  # made up for the test
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ids)], "n int, id string").withColumn("packed", packed_id(F.col("id")))
    rows = df.select("id", unpacked_id(F.col("packed")).alias("back"), F.length("packed").alias("size"), "packed").collect()
    assert all(r["id"] == r["back"] for r in rows) and len({r["packed"] and bytes(r["packed"]) for r in rows}) == len(ids)
    assert max(r["size"] or 0 for r in rows) == 65
