"""The station that a misspelt name most likely means.

Two names at most two edits apart have a text in common that leaves out at most
two characters of each. Names meet stations through those shared texts, so no
name is compared with all stations and no likely station is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.journeys import station_keys

MOST_EDITS = 2


def _with_one_left_out(text: Column) -> Column:
    places = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))


def _shortened(text: Column) -> Column:
    """The text itself and all texts that leave out one or two of its characters."""
    one = _with_one_left_out(text)
    return F.array_distinct(F.concat(F.array(text), one, F.flatten(F.transform(one, _with_one_left_out))))


def likeliest_stations(names: DataFrame, stations: DataFrame) -> DataFrame:
    """Each distinct ``name`` with the nearest station's code and the number of edits to it.

    Names are in their matching form. Of stations equally near, the lesser code
    counts. With more than two edits to every station, both columns are NULL.
    """
    names = names.where("name IS NOT NULL").select("name").distinct()
    known = station_keys(stations, "station_code")
    longest = known.agg(F.coalesce(F.max(F.char_length("match_key")), F.lit(0))).first()[0]
    tried = (names.where(F.char_length("name") <= longest + MOST_EDITS)
             .select("name", F.explode(_shortened(F.col("name"))).alias("shared")))
    pairs = (tried.join(known.select("*", F.explode(_shortened(F.col("match_key"))).alias("shared")), "shared")
             .select("name", "match_key", "station_code").distinct())
    best = (pairs.withColumn("distance", F.levenshtein("name", "match_key")).where(F.col("distance") <= MOST_EDITS)
            .groupBy("name").agg(F.min(F.struct("distance", "station_code")).alias("best")))
    return names.join(best, "name", "left").select("name", "best.station_code", "best.distance")
