"""Damaged and missing pages on made-up bodies."""

from pyspark.sql import functions as F

from cabmart.operators.extraction_gaps import extraction_gaps, is_sound


def test_only_complete_arrays_of_objects_are_sound(spark):
    sound = ["[]", ' [{}] ', '[{"a":{"b":[1]}},{"a":"]"}]']
    damaged = ['[{"a":1}', '{"a":1}', '[{"a":1}]x', "[],[]", '[{"a":1},2]', "[null]", "[[]]", "null", "", '["{}"]', None]
    bodies = spark.createDataFrame([(b,) for b in sound + damaged], "body string")
    assert [r[0] for r in bodies.coalesce(1).select(is_sound(F.col("body"))).collect()] == [True] * len(sound) + [False] * len(damaged)


def test_gaps(spark):
    record = '[{"trip_start_timestamp":"%s","trip_id":"x"},{"trip_id":"z"}]'
    pages = [
        ("a", None, None, record % "1"), ("a", "1", "x", record % "2"), ("a", "1", "x", "[{"),  # the second copy is damaged
        ("b", "5", "x", "[{"), ("b", "7", "x", "["), ("b", "7", "x", "[]"), ("other", "1", "x", "["),
    ]
    got = extraction_gaps(
        spark.createDataFrame(pages, "source_name string, after_timestamp string, after_trip_id string, body string"),
        spark.createDataFrame([("a",), ("b",), ("c",)], "source_name string"),
        spark.createDataFrame([("b", "4", "x")], "source_name string, last_timestamp string, last_trip_id string"),
    )
    assert {tuple(r) for r in got.collect()} == {
        ("a", "2", "x", "missing"), ("b", "5", "x", "damaged"), ("b", "4", "x", "missing"), ("c", None, None, "missing"),
    }
