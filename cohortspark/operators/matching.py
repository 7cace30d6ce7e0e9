"""Recognising people who come from another facility and are registered here already.

Names may differ in two characters. If the registered name is cut into three pieces, two changes leave one of
them whole, so it also stands in the other name, at most two places away. Records are compared only if they share
such a piece besides a birthdate or phone number, so a common birthdate doesn't bring all its records together.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortspark.config import CODES, Codes
from cohortspark.operators.identity import phone_digits
from cohortspark.sources.tables import Tables, live

MOST_CHANGES = 2
UNKNOWN_BIRTHDATE = "1900-01-01"


@F.pandas_udf(StringType())
def _decomposed(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFD")


def full_name(given: Column, family: Column) -> Column:
    """Given and family name in lower case, without white space and accents; NULL if one of them is missing or blank."""
    white = r"[\s\p{Z}\x85]+"
    given, family = (F.regexp_replace(F.lower(part), white, "") for part in (given, family))
    both = F.when((given != "") & (family != ""), F.concat(given, family))
    return F.regexp_replace(_decomposed(both), r"\p{M}+", "")


def _described(people: DataFrame, names: DataFrame, phones: DataFrame) -> DataFrame:
    """Each person's full names, with birthdate and phone numbers: ``person_id, name, birthdate, phones``."""
    spelt = live(names).select("person_id", full_name(F.col("given_name"), F.col("family_name")).alias("name"))
    numbers = phones.filter("phone is not null").groupBy("person_id").agg(F.collect_set("phone").alias("phones"))
    born = F.when(F.col("birthdate") != F.lit(UNKNOWN_BIRTHDATE).cast("date"), F.col("birthdate"))
    return live(people).select("person_id", born.alias("birthdate")).join(
        spelt.filter("name is not null").distinct(), "person_id"
    ).join(numbers, "person_id", "left").withColumn("phones", F.coalesce("phones", F.array().cast("array<string>")))


def _with_keys(people: DataFrame, pieces: Column) -> DataFrame:
    """One row for each piece of the name and each birthdate or phone number."""
    evidence = F.array_compact(F.concat(F.array(F.col("birthdate").cast("string")), F.col("phones")))
    keyed = people.withColumn("evidence", F.explode(evidence)).withColumn("piece", F.explode(F.array_distinct(pieces)))
    return keyed.withColumn("key", F.xxhash64("evidence", "piece")).drop("evidence", "piece")


def _piece(name: Column, length: Column, i: int, shift: int = 0) -> Column:
    """Piece ``i`` of a name of ``length`` characters, with that length, looked up ``shift`` places further in ``name``."""
    parts = MOST_CHANGES + 1
    begin, end = (F.floor(length * k / parts).cast("int") for k in (i, i + 1))
    at = begin + shift
    text = F.when((at >= 0) & (end + shift <= F.length(name)), F.substring(name, at + 1, end - begin))
    return F.struct(length.alias("length"), F.lit(i).alias("i"), text.alias("text"))


def match_incoming_persons(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Pairs of an incoming and a registered person with nearly the same name and the same birthdate or phone number.

    ``distance`` is the smallest number of characters to insert, delete or replace between a full name of each, at most two.
    The placeholder birthdate 1900-01-01 is nobody's. Every match of a person is listed.
    """
    types = [codes.phone_attribute, codes.second_phone_attribute]
    listed = live(t.incoming_person).select("person_id", F.explode("attributes").alias("a")).select("person_id", "a.*")

    def phones(attributes: DataFrame) -> DataFrame:
        kept = live(attributes).filter(F.col("person_attribute_type_id").isin(types))
        return kept.select("person_id", phone_digits(F.col("value")).alias("phone"))

    here = _described(t.person, t.person_name, phones(t.person_attribute))
    incoming = _described(t.incoming_person, t.incoming_person_name, phones(listed))
    name, changes = F.col("name"), range(-MOST_CHANGES, MOST_CHANGES + 1)
    whole = F.array(*[_piece(name, F.length(name), i) for i in range(MOST_CHANGES + 1)])
    near = F.filter(F.array(*[
        _piece(name, F.length(name) + more, i, shift) for more in changes for i in range(MOST_CHANGES + 1) for shift in changes
    ]), lambda p: p["text"].isNotNull())
    one = _with_keys(incoming, near).select("key", F.struct("person_id", "name", "birthdate", "phones").alias("a"))
    other = _with_keys(here, whole).select("key", F.struct("person_id", "name", "birthdate", "phones").alias("b"))
    pairs = one.join(other, "key").select(
        F.col("a.person_id").alias("incoming_id"), F.col("b.person_id").alias("person_id"),
        F.levenshtein("a.name", "b.name", MOST_CHANGES).alias("distance"),
        F.coalesce(F.col("a.birthdate") == F.col("b.birthdate"), F.lit(False)).alias("same_birthdate"),
        F.arrays_overlap("a.phones", "b.phones").alias("same_phone"),
    )
    return pairs.filter("distance >= 0 and (same_birthdate or same_phone)").groupBy("incoming_id", "person_id").agg(
        F.min("distance").alias("distance"), F.max("same_birthdate").alias("same_birthdate"),
        F.max("same_phone").alias("same_phone"),
    )
