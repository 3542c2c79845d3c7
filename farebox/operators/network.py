"""Fastest ways through the rail network, and how journeys compare with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.journeys import station_keys
from farebox.functions.columns import name_key
from farebox.session import run_folder

#: Connections are first joined into stretches of up to 2^3 of them, so that each
#: round of the search goes eight stops further.
DOUBLINGS = 3


def _shortest(ways: DataFrame) -> DataFrame:
    return ways.groupBy("from_code", "to_code").agg(F.min("seconds").alias("seconds"))


def _joined(ways: DataFrame, onward: DataFrame) -> DataFrame:
    """Ways that go on where others end."""
    onward = onward.select(F.col("from_code").alias("via"), F.col("to_code").alias("end"),
                           F.col("seconds").alias("more"))
    return (ways.join(onward, ways["to_code"] == onward["via"])
            .select("from_code", F.col("end").alias("to_code"), (F.col("seconds") + F.col("more")).alias("seconds"))
            .where("from_code <> to_code"))


def fastest_ways(connections: DataFrame, origins: DataFrame) -> DataFrame:
    """``from_code``, ``to_code`` and least ``seconds`` for every station that can be reached.

    ``connections`` lead one way, in ``travel_seconds``; those without a positive
    time are ignored. ``origins`` holds distinct ``from_code`` values. A station
    itself is not among those it reaches.

    Only ways that the last round made faster are carried on. Each round is
    written down, so a lost executor costs one round.
    """
    spark = connections.sparkSession
    folder = run_folder(spark, "fastest_ways")
    stretches = _shortest(connections.where("travel_seconds > 0 AND from_code <> to_code").select(
        "from_code", "to_code", F.col("travel_seconds").cast("long").alias("seconds")))
    for doubling in range(DOUBLINGS):
        stretches.write.parquet(f"{folder}/stretches{doubling}")
        stretches = spark.read.parquet(f"{folder}/stretches{doubling}")
        stretches = _shortest(stretches.unionAll(_joined(stretches, stretches)))
    stretches.write.parquet(f"{folder}/stretches")
    stretches = spark.read.parquet(f"{folder}/stretches")

    (stretches.join(origins, "from_code", "left_semi").withColumn("faster", F.lit(True))
     .write.parquet(f"{folder}/0"))
    turn = 0
    while True:
        known = spark.read.parquet(f"{folder}/{turn}")
        if not known.where("faster").limit(1).count():
            return known.drop("faster")
        further = _joined(known.where("faster").drop("faster"), stretches).withColumn("before", F.lit(None).cast("long"))
        turn += 1
        (known.withColumn("before", F.col("seconds")).drop("faster").unionByName(further)
         .groupBy("from_code", "to_code").agg(F.min("seconds").alias("seconds"), F.max("before").alias("before"))
         .select("from_code", "to_code", "seconds",
                 (F.col("before").isNull() | (F.col("seconds") < F.col("before"))).alias("faster"))
         .write.parquet(f"{folder}/{turn}"))


def excess_journey_time(journeys: DataFrame, stations: DataFrame, connections: DataFrame) -> DataFrame:
    """Per pair of stations, how long journeys take beyond the fastest way by rail.

    Journeys between unknown stations or without a positive duration do not
    count, nor do pairs that no chain of connections joins. Journeys are summed
    per pair of names before they meet the network.
    """
    codes = station_keys(stations, "station_code")
    pairs = (journeys.where("journey_duration > 0")
             .groupBy(name_key(F.col("station_start")).alias("start_key"), name_key(F.col("station_end")).alias("end_key"))
             .agg(F.count("*").alias("n"), F.sum("journey_duration").alias("minutes"))
             .join(codes.toDF("start_key", "start_code"), "start_key").join(codes.toDF("end_key", "end_code"), "end_key")
             .groupBy("start_code", "end_code").agg(F.sum("n").alias("journey_count"), F.sum("minutes").alias("minutes")))
    ways = fastest_ways(connections, pairs.select(F.col("start_code").alias("from_code")).distinct())
    return (pairs.join(ways.toDF("start_code", "end_code", "seconds"), ["start_code", "end_code"], "left")
            .withColumn("fastest_seconds", F.when(F.col("start_code") == F.col("end_code"), F.lit(0)).otherwise(F.col("seconds")))
            .where("fastest_seconds IS NOT NULL")
            .select("start_code", "end_code", "journey_count",
                    (F.col("minutes") / F.col("journey_count")).alias("avg_duration"), "fastest_seconds",
                    (60 * F.col("minutes") - F.col("journey_count") * F.col("fastest_seconds")).alias("excess_seconds")))
