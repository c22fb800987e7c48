"""Records that the extraction lost: pages that arrived damaged, and pages that were never fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmart.sources.tables import stored


def is_sound(body: Column) -> Column:
    """Whether a page body is one complete JSON array that holds only objects.

    The body is judged inside brackets of its own, as a parser would ignore what
    follows the array. An object with the same key twice isn't sound.
    """
    whole = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    records = F.try_variant_get(F.get(whole, F.lit(0)), "$", "array<variant>")
    objects = F.forall(records, lambda r: F.coalesce(F.schema_of_variant(r).startswith("OBJECT"), F.lit(False)))
    return F.coalesce((F.size(whole) == 1) & objects, F.lit(False))


def extraction_gaps(api_pages: DataFrame, extract_sources: DataFrame, extract_cursors: DataFrame) -> DataFrame:
    """The cursors to fetch again: ``(source_name, after_timestamp, after_trip_id, reason)``.

    A cursor is ``damaged`` if all pages fetched with it are. It is ``missing`` if no page was
    fetched with it although the extraction had to go on from there: it is a source's
    saved cursor (or none), or the greatest key of a sound page. Each body is parsed once; what
    is compared afterwards is one small row per page.
    """
    names = extract_sources.select("source_name").distinct()
    cursor = ["source_name", "after_timestamp", "after_trip_id"]
    records = F.from_json("body", "array<struct<trip_start_timestamp:string,trip_id:string>>")
    complete = F.filter(records, lambda r: r["trip_start_timestamp"].isNotNull() & r["trip_id"].isNotNull())
    pages = api_pages.join(names, "source_name", "left_semi").select(*cursor, is_sound(F.col("body")).alias("sound"), F.array_max(complete).alias("last"))
    pages = stored(pages, "page-cursors")
    fetched = pages.groupBy(*cursor).agg(F.bool_or("sound").alias("sound"))
    saved = names.join(extract_cursors, "source_name", "left").select("source_name", "last_timestamp", "last_trip_id")
    needed = pages.where("sound and last is not null").select("source_name", "last.trip_start_timestamp", "last.trip_id")
    needed = saved.union(needed).distinct().toDF(*cursor)
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"f.{c}")) for c in cursor]
    missing = needed.alias("n").join(fetched.alias("f"), same, "left_anti").withColumn("reason", F.lit("missing"))
    return fetched.where(~F.col("sound")).select(*cursor, F.lit("damaged").alias("reason")).union(missing)
