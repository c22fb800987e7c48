"""One row per trip: any order and grouping of landing rounds, retries and broken-off merges give the same trips."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from cabmart.plans.trip_merge import merge_trips, newest_trips, read_trips

SCHEMA = "trip_id string, trip_date date, trip_start_timestamp timestamp_ntz, fare_amount int, file_path string, landed_at timestamp"


def landed_rounds(spark):
    """Made-up rounds in which trips land again, change their date and repeat within a file."""
    rnd, rounds = random.Random(4), []
    for r in range(4):
        rows = []
        for i in rnd.sample(range(20), 9):
            start = dt.datetime(2022, 1, rnd.randint(1, 5), 8) if rnd.random() > 0.2 else None
            row = (f"t{i}", start and start.date(), start, rnd.randint(1, 99), f"f{rnd.randint(0, 1)}", dt.datetime(2023, 4, 1 + r, 6))
            rows += [row, row]
        rounds.append(spark.createDataFrame({(r[0], r[4]): r for r in rows}.values(), SCHEMA))
    return rounds


def merged(spark, rounds):
    path = tempfile.mkdtemp(prefix="trips-") + "/trips"
    for r in rounds:
        merge_trips(spark, r, path)
    return path, sorted(map(str, read_trips(spark, path, r.schema).collect()))


def test_rounds_in_any_order_equal_the_newest_versions(spark):
    rounds = landed_rounds(spark)
    everything = rounds[0].unionByName(rounds[1]).unionByName(rounds[2]).unionByName(rounds[3])
    expected = sorted(map(str, newest_trips(everything).collect()))
    best = {}
    for r in everything.collect():
        if r["trip_id"] not in best or (r["landed_at"], r["file_path"]) > (best[r["trip_id"]]["landed_at"], best[r["trip_id"]]["file_path"]):
            best[r["trip_id"]] = r
    assert expected == sorted(map(str, best.values()))
    path, in_order = merged(spark, rounds)
    _, mixed = merged(spark, [rounds[3], rounds[1].unionByName(rounds[0]), rounds[3], rounds[2]])
    assert in_order == mixed == expected
    stored = spark.read.parquet(path).count()
    merge_trips(spark, rounds[2], path)
    assert spark.read.parquet(path).count() == stored


def test_a_broken_off_merge_is_completed(spark):
    first = spark.createDataFrame([("a", None, None, 1, "f", dt.datetime(2023, 4, 1))], SCHEMA)
    second = spark.createDataFrame([("a", None, None, 2, "g", dt.datetime(2023, 4, 2)), (None, None, None, 3, "g", dt.datetime(2023, 4, 2))], SCHEMA)
    path = tempfile.mkdtemp(prefix="trips-") + "/trips"
    merge_trips(spark, first, path)
    # Only the file with the new version became visible, not the one that names the old version.
    second.where("trip_id is not null").withColumn("replaced", F.lit(False)).write.mode("append").parquet(path)
    assert read_trips(spark, path, second.schema).count() == 2
    merge_trips(spark, second, path)
    assert [r["fare_amount"] for r in read_trips(spark, path, second.schema).collect()] == [2]


def test_merging_shuffles_only_hashes_of_the_stored_trips(spark, monkeypatch, capsys):
    """Large joins are planned by shuffles; the join over all stored trips has to carry one number for each."""
    from cabmart.plans import trip_merge

    rounds, plans, store = landed_rounds(spark), {}, trip_merge.stored
    monkeypatch.setattr(trip_merge, "stored", lambda df, name: plans.update({name: df}) or store(df, name))
    merged(spark, rounds[:2])
    plans["landed-again"].explain("formatted")
    assert "ReadSchema: struct<trip_id:string>" in (text := capsys.readouterr().out) and "file_path" not in text
