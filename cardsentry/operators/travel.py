"""Cards used at two places too far apart for the time between the payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.schemas import EVENT_TIME, KEY

EARTH_KM = 6371.0
MAX_KMH = 900.0


def great_circle_km(lat1: Column, long1: Column, lat2: Column, long2: Column) -> Column:
    """Distance on a sphere between two places given in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(long1, long2)
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def hours_between(start: Column, end: Column) -> Column:
    """Hours between two zone-free timestamps, to the microsecond."""
    return (end - start).cast("interval second").cast("decimal(20,6)").cast("double") / 3600


def stops(transactions: DataFrame) -> DataFrame:
    """Distinct (card, time, place) of the transactions that have all of them, with the smallest id among equal ones."""
    places = ("merch_lat", "merch_long")
    known = F.col("cc_num").isNotNull() & F.col(EVENT_TIME).isNotNull() & ~F.isnan(places[0]) & ~F.isnan(places[1])
    placed = transactions.where(known).dropna(subset=list(places))
    # -0.0 and 0.0 are one place; adding zero makes them one value.
    return placed.groupBy("cc_num", F.col(EVENT_TIME).alias("at"), *[(F.col(p) + 0.0).alias(p) for p in places]).agg(F.min(KEY).alias(KEY))


def impossible_travel(transactions: DataFrame, max_kmh: float = MAX_KMH) -> DataFrame:
    """Pairs of successive stops of a card that no journey at ``max_kmh`` connects.

    Stops are ordered within a card's day, and the last one of a day is carried
    into the card's next active day, so a busy card is spread over its days.
    """
    stop = F.struct("at", "merch_lat", "merch_long", KEY)
    rows = stops(transactions).select("cc_num", F.to_date("at").alias("day"), stop.alias("stop"))
    days = rows.groupBy("cc_num", "day").agg(F.max("stop").alias("stop"))
    carried = days.select("cc_num", F.lead("day").over(Window.partitionBy("cc_num").orderBy("day")).alias("day"), "stop").where("day IS NOT NULL")
    before = F.lag("stop").over(Window.partitionBy("cc_num", "day").orderBy("stop"))
    pairs = rows.withColumn("own", F.lit(True)).unionByName(carried.withColumn("own", F.lit(False))).withColumn("before", before).where("own AND before IS NOT NULL")
    a, b = (lambda field: F.col("before")[field]), (lambda field: F.col("stop")[field])
    km = great_circle_km(a("merch_lat"), a("merch_long"), b("merch_lat"), b("merch_long"))
    measured = pairs.select(
        "cc_num", a("at").alias("from_time"), a(KEY).alias("from_trans_num"), b("at").alias("to_time"), b(KEY).alias("to_trans_num"),
        km.alias("km"), hours_between(a("at"), b("at")).alias("hours"),
    )
    return measured.where(F.col("km") > F.lit(max_kmh) * F.col("hours")).withColumn("kmh", F.try_divide("km", "hours")).drop("hours")


IMPOSSIBLE_TRAVEL_SQL = f"""
WITH stops AS (
  SELECT cc_num, trans_date_trans_time AS moment, merch_lat, merch_long, min(trans_num) AS trans_num
  FROM source_txns
  WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL AND NOT isnan(merch_lat) AND NOT isnan(merch_long)
  GROUP BY ALL
), pairs AS (
  SELECT cc_num, lag(moment) OVER w AS from_time, lag(trans_num) OVER w AS from_trans_num, moment AS to_time, trans_num AS to_trans_num,
         2 * {EARTH_KM} * asin(sqrt(least(1, pow(sin(radians(merch_lat - lag(merch_lat) OVER w) / 2), 2)
           + cos(radians(merch_lat)) * cos(radians(lag(merch_lat) OVER w)) * pow(sin(radians(merch_long - lag(merch_long) OVER w) / 2), 2)))) AS km
  FROM stops WINDOW w AS (PARTITION BY cc_num ORDER BY moment, merch_lat, merch_long)
), timed AS (SELECT *, (epoch_us(to_time) - epoch_us(from_time)) / 3.6e9 AS hours FROM pairs)
SELECT cc_num, from_time, from_trans_num, to_time, to_trans_num, km, km / nullif(hours, 0) AS kmh
FROM timed WHERE km > {MAX_KMH} * hours
"""
