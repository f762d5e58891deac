"""Texts that people typed: one spelling per city, and a search that forgives a typing error."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@cache
def _accents() -> tuple[str, str]:
    """Accented letters and the same letters without accents, in step; then all combining marks, which have no partner."""
    letters, plain, marks = [], [], []
    for c in map(chr, range(sys.maxunicode + 1)):
        if unicodedata.category(c)[0] == "M":
            marks.append(c)
        elif (parts := unicodedata.normalize("NFD", c)) != c:
            base = [p for p in parts if unicodedata.category(p)[0] != "M"]
            if len(base) == 1:
                letters.append(c)
                plain.append(base[0])
    return "".join(letters + marks), "".join(plain)


def tidy_spaces(text: Column) -> Column:
    """No white space of any kind at the ends, one space for each inner run of it."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def comparable(text: Column) -> Column:
    """``text`` in lower case, without accents and surplus white space."""
    letters, plain = _accents()
    return tidy_spaces(F.translate(F.lower(text), letters, plain))


def city_standardization(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Every spelling of a city with its state, its records over the three tables and the city's standard name.

    Spellings are the same city if they agree in state and, up to a first '/', in
    their ``comparable`` text. The standard name is the most frequent tidy spelling
    (lower case, no '/', no surplus white space), the smallest of equally frequent
    ones; without a tidy one it is the comparable text itself.
    """
    city, state = F.col("city"), F.col("state")
    pairs = [df.select(F.col(f"{p}_city").alias("city"), F.col(f"{p}_state").alias("state")).where(city.isNotNull())
             .groupBy("city", "state").agg(F.count("*").alias("records"))
             for df, p in ((customers, "customer"), (sellers, "seller"), (geolocation, "geolocation"))]
    counted = pairs[0].union(pairs[1]).union(pairs[2]).groupBy("city", "state").agg(F.sum("records").alias("records")) \
        .withColumn("same", comparable(F.substring_index("city", "/", 1)))
    tidy = (city == F.lower(city)) & ~city.contains("/") & (city == tidy_spaces(city))
    names = counted.groupBy("same", "state").agg(F.min(F.when(tidy, F.struct(-F.col("records"), "city")))["city"].alias("tidy")) \
        .select(F.col("same").alias("_same"), F.col("state").alias("_state"), F.col("tidy"))
    return counted.join(names, (F.col("same") == F.col("_same")) & state.eqNullSafe(F.col("_state"))).select(
        "city", "state", F.when(F.col("same") != "", F.coalesce("tidy", "same")).alias("standard_city"), "records")


def _halves(text: Column, length: Column) -> Column:
    """Two keys: the first half of a text of ``length`` characters, and the last. One wrong character spoils only one."""
    half = F.floor(length / 2).cast("int")
    return F.array(F.struct(F.lit("first").alias("end"), length.alias("length"), F.substring(text, F.lit(1), half).alias("part")),
                   F.struct(F.lit("last").alias("end"), length.alias("length"), F.right(text, length - half).alias("part")))


def customer_search(searches: DataFrame, people: DataFrame, top: int = 20) -> DataFrame:
    """The first ``top`` people whose id or city is a ``search_text``, give or take one character.

    ``people`` holds ``customer_unique_id`` and ``customer_city``. Texts are compared
    in their ``comparable`` form; blank ones neither find nor are found. Every
    different id and city is listed by its two halves, and a search looks up its
    own halves as they would be if a character had been added, lost or replaced. So
    only texts that share a half are compared. A text that many people share is
    compared once and stands for its first ``top`` people; more of them cannot appear.
    """
    person, city = F.col("customer_unique_id"), F.col("customer_city")
    first = Window.partitionBy("text").orderBy("customer_unique_id")
    named = people.select("customer_unique_id", "customer_city", F.explode(F.array_distinct(F.array(comparable(person), comparable(city)))).alias("text")) \
        .where(F.col("text") != "").withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= top).drop("nth")
    size = F.length("text")
    listed = named.select("text").distinct().select("text", F.explode(_halves(F.col("text"), size)).alias("key"))
    wanted = searches.select("search_text", comparable(F.col("search_text")).alias("typed")).where(F.col("typed") != "").distinct()
    typed = F.length("typed")
    lookups = wanted.select("typed").distinct().select("typed", F.explode(F.flatten(F.array(
        *[_halves(F.col("typed"), typed + shift) for shift in (-1, 0, 1)]))).alias("key"))
    near = lookups.join(listed, "key").select("typed", "text").distinct() \
        .withColumn("distance", F.levenshtein("typed", "text", 1)).where(F.col("distance") >= 0)
    found = wanted.join(near, "typed").join(named, "text").groupBy("search_text", "customer_unique_id", "customer_city") \
        .agg(F.min("distance").alias("distance"))
    order = Window.partitionBy("search_text").orderBy("distance", "customer_unique_id")
    return found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top) \
        .select("search_text", "position", "customer_unique_id", "customer_city", "distance")
