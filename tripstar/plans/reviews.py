"""Reports for a closer look: odd fares, days with missing deliveries, the busiest moments.

The SQL beside each report states the same result for small data, in DuckDB's dialect.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions import null_safe_on
from tripstar.operators import fits_broadcast, lookup
from tripstar.sources import TRIP_MODEL_COLUMNS, model_trips

# Share of a group's values around its middle that are looked at one by one.
MIDDLE = 0.002

FARE_OUTLIERS_SQL = """
WITH rated AS (
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, passenger_count, trip_distance,
           fare_amount, total_amount, fare_amount / trip_distance AS fare_per_mile
    FROM trip_records WHERE trip_distance > 0 AND fare_amount IS NOT NULL),
compared AS (
    SELECT *, median(fare_per_mile) OVER (PARTITION BY PULocationID, DOLocationID) AS median_fare_per_mile FROM rated),
spread AS (
    SELECT *, median(abs(fare_per_mile - median_fare_per_mile)) OVER (PARTITION BY PULocationID, DOLocationID)
        AS median_deviation FROM compared)
SELECT * FROM spread
WHERE abs(fare_per_mile - median_fare_per_mile) > greatest(10 * median_deviation, 0.01)"""

VENDOR_DAY_GAPS_SQL = """
WITH days AS (
    SELECT VendorID, CAST(day AS DATE) AS pickup_date
    FROM (SELECT DISTINCT VendorID FROM past_trips), generate_series(DATE '2025-12-01', DATE '2026-02-28', INTERVAL 1 DAY) t(day)),
counted AS (
    SELECT VendorID, pickup_date, count(tpep_pickup_datetime) AS trip_count
    FROM days LEFT JOIN past_trips USING (VendorID)
    WHERE CAST(tpep_pickup_datetime AS DATE) = pickup_date GROUP BY ALL),
filled AS (SELECT VendorID, pickup_date, coalesce(trip_count, 0) AS trip_count FROM days LEFT JOIN counted USING (VendorID, pickup_date))
SELECT now.VendorID, now.pickup_date, any_value(now.trip_count) AS trip_count, median(earlier.trip_count) AS expected_trips
FROM filled now JOIN filled earlier
    ON now.VendorID = earlier.VendorID AND now.pickup_date - earlier.pickup_date IN (7, 14, 21, 28)
GROUP BY now.VendorID, now.pickup_date HAVING any_value(now.trip_count) < median(earlier.trip_count) / 2"""

BUSIEST_MOMENT_SQL = """
WITH trips AS (
    SELECT tpep_pickup_datetime AS start, tpep_dropoff_datetime AS stop FROM trip_records
    WHERE tpep_pickup_datetime < tpep_dropoff_datetime),
days AS (
    SELECT DISTINCT unnest(generate_series(date_trunc('day', start), stop - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS moment
    FROM trips),
moments AS (SELECT moment FROM days UNION SELECT start FROM trips),
changes AS (
    SELECT moment, sum(change) AS change FROM (
        SELECT start AS moment, 1 AS change FROM trips UNION ALL SELECT stop, -1 FROM trips
        UNION ALL SELECT moment, 0 FROM moments) GROUP BY moment),
counted AS (SELECT moment, sum(change) OVER (ORDER BY moment) AS trips FROM changes)
SELECT CAST(moment AS DATE) AS day, CAST(max(trips) AS BIGINT) AS peak_trips, arg_max(moment, (trips, -epoch_us(moment))) AS peak_from
FROM counted SEMI JOIN moments USING (moment) GROUP BY 1 HAVING max(trips) > 0"""


def exact_medians(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """The exact median of ``value`` for each group of ``keys``; the mean of the middle two of an even number.

    An approximate pass finds where a group's middle lies. In a second pass, values below and
    above are only counted, so that however large a group is, few of its values are sorted. A NULL
    key is one like any other.
    """
    bounds = df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.count(value).alias("_n"),
        F.percentile_approx(value, [0.5 - MIDDLE / 2, 0.5 + MIDDLE / 2], 10_000).alias("_middle")).cache()
    placed = lookup(df.select(*keys, value), bounds, null_safe_on([df[k] for k in keys], [bounds[f"_{k}"] for k in keys]),
                    "inner", fits_broadcast(bounds))
    within = (F.when(F.col(value) < F.col("_middle")[0], F.lit(float("-inf")))
              .when(F.col(value) > F.col("_middle")[1], F.lit(float("inf"))).otherwise(F.col(value)))
    counted = placed.groupBy(*keys, "_n", within.alias("_value")).agg(F.count(F.lit(1)).alias("_times"))
    up_to = F.sum("_times").over(Window.partitionBy(*keys).orderBy("_value"))

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("_up_to") > place, F.col("_value")))

    return counted.withColumn("_up_to", up_to).groupBy(*keys).agg(
        ((at(F.floor((F.col("_n") - 1) / 2)) + at(F.floor(F.col("_n") / 2))) / 2).alias(name))


def fare_outliers(trips: DataFrame) -> DataFrame:
    """Trips whose fare per mile lies far outside that of their zone pair, with the pair's figures.

    Far means more than ten times the pair's median deviation from its median, and more
    than a cent. Trips without a fare or a positive distance have no fare per mile and aren't judged.
    """
    pair = ["PULocationID", "DOLocationID"]
    judged = (model_trips(trips).select(*[name for name, _ in TRIP_MODEL_COLUMNS])
              .where("trip_distance > 0 AND fare_amount IS NOT NULL")
              .withColumn("fare_per_mile", F.col("fare_amount") / F.col("trip_distance")))
    for value, name in (("fare_per_mile", "median_fare_per_mile"), ("_off", "median_deviation")):
        medians = exact_medians(judged, pair, value, name).withColumnsRenamed({k: f"_{k}" for k in pair}).cache()
        judged = lookup(judged, medians, null_safe_on([judged[k] for k in pair], [medians[f"_{k}"] for k in pair]), "inner",
                        fits_broadcast(medians)).drop(*[f"_{k}" for k in pair])
        judged = judged.withColumn("_off", F.abs(F.col("fare_per_mile") - F.col("median_fare_per_mile")))
    return judged.where((F.col("_off") > 10 * F.col("median_deviation")) & (F.col("_off") > 0.01)).drop("_off")


def vendor_day_gaps(trips: DataFrame, first: date, last: date) -> DataFrame:
    """Days from ``first`` to ``last`` on which a vendor has under half the trips of the same weekday before.

    Expected is the median of the vendor's trips 7, 14, 21 and 28 days earlier, as far as
    the period goes back. A day without trips counts as 0, so a silent vendor is listed until
    its expected trips are 0 too.
    """
    day = F.to_date("tpep_pickup_datetime")
    counts = trips.where(day.between(F.lit(first), F.lit(last))).groupBy("VendorID", day.alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trip_count"))
    days = trips.select("VendorID").distinct().select(
        "VendorID", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("pickup_date"))
    by_day = Window.partitionBy("VendorID").orderBy("pickup_date")
    earlier = F.sort_array(F.array_compact(F.array(*[F.lag("trip_count", n).over(by_day) for n in (7, 14, 21, 28)])))
    known = F.size("_earlier")
    middle = [F.get("_earlier", F.floor(n / 2).cast("int")) for n in (known - 1, known)]
    return (days.join(counts, ["VendorID", "pickup_date"], "left").withColumn("trip_count", F.coalesce("trip_count", F.lit(0)))
            .withColumn("_earlier", earlier)
            .select("VendorID", "pickup_date", "trip_count", ((middle[0] + middle[1]) / 2).alias("expected_trips"))
            .where(F.col("trip_count") < F.col("expected_trips") / 2))


def busiest_moment_per_day(trips: DataFrame) -> DataFrame:
    """The most trips under way at one moment of each day, and the first such moment.

    A trip is under way from its pickup up to, but not including, its dropoff. Starts and
    ends are added up per moment before they are sorted, and a day only needs to know how many trips it
    starts with, so days are counted side by side, and a trip of many days isn't repeated for each.
    """
    start, stop = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    ends = F.explode(F.array(F.struct(start.alias("moment"), F.lit(1).alias("change")),
                             F.struct(stop.alias("moment"), F.lit(-1).alias("change"))))
    changes = (trips.where(start < stop).select(ends.alias("end")).groupBy("end.moment")
               .agg(F.sum("end.change").alias("change")).withColumn("day", F.to_date("moment")))
    # One row per day from here to its carried trips, with the days on which nothing starts or ends.
    by_day = Window.orderBy("day")
    daily = changes.groupBy("day").agg(F.sum("change").alias("change")).select(
        "day", F.sum("change").over(by_day).alias("after"), F.lead("day").over(by_day).alias("next"),
        (F.sum("change").over(by_day) - F.col("change")).alias("before"))
    quiet = daily.where("after > 0 AND next > date_add(day, 1)").select(
        F.explode(F.expr("sequence(date_add(day, 1), date_sub(next, 1))")).alias("day"), F.col("after").alias("change"))
    midnight = F.col("day").cast("timestamp_ntz").alias("moment")
    carried = daily.select("day", F.col("before").alias("change")).union(quiet).select(midnight, "change", "day")
    moments = changes.union(carried).groupBy("day", "moment").agg(F.sum("change").alias("change"))
    trips_now = F.sum("change").over(Window.partitionBy("day").orderBy("moment"))
    return (moments.select("day", "moment", trips_now.alias("trips")).groupBy("day")
            .agg(F.max("trips").alias("peak_trips"), F.max_by("moment", F.struct("trips", -F.unix_micros(
                F.col("moment").cast("timestamp")))).alias("peak_from"))
            .where("peak_trips > 0"))
