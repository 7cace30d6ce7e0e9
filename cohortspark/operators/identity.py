"""Identity resolution: shared national ids, patient clusters, likely duplicate persons.

No operator here forms all pairs inside a group. Records sharing a key are
linked to the group's lowest id (a star), which connects the group with one
edge per record; clusters then follow by connected components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.config import CODES, Codes
from cohortspark.operators.components import connected_components
from cohortspark.sources.tables import Tables, live

ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCN"

# White space of any kind at either end: spaces, tabs, line breaks, no-break spaces.
OUTER_SPACE = r"^[\s\u00A0]+|[\s\u00A0]+$"


def normalized_nid(identifier: Column) -> Column:
    """An NID with outer white space removed, '-' read as '/', and letters upper-cased."""
    return F.upper(F.regexp_replace(F.regexp_replace(identifier, OUTER_SPACE, ""), "-", "/"))


def _nid_holders(t: Tables, codes: Codes) -> DataFrame:
    return (
        live(t.patient_identifier)
        .filter(F.col("identifier_type") == codes.nid_identifier)
        .select("patient_id", normalized_nid(F.col("identifier")).alias("nid"))
    )


def normalized_duplicate_identifiers(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Normalised NIDs held by two or more distinct patients, with patient and row counts."""
    return (
        _nid_holders(t, codes)
        .groupBy("nid")
        .agg(F.countDistinct("patient_id").alias("patients"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("patients") >= 2)
    )


def patient_identity_clusters(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Patients linked by a shared normalised NID, directly or through a chain.

    One row per patient of a component of two or more patients, labelled with
    the component's smallest patient id and its size.
    """
    holders = _nid_holders(t, codes).distinct()
    shared = holders.groupBy("nid").agg(
        F.count(F.lit(1)).alias("_k"), F.min("patient_id").alias("lowest")
    ).filter(F.col("_k") >= 2).select("nid", "lowest")
    # Link every holder to the lowest patient id of its NID: one edge per holder, never all pairs.
    links = holders.join(shared, "nid").select("patient_id", "lowest")
    labels = connected_components(links, "patient_id", "lowest").select(
        F.col("node").alias("patient_id"), F.col("component").alias("cluster_id")
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster_id").filter(F.col("size") >= 2).select("patient_id", "cluster_id", "size")


def _clean_text(c: Column) -> Column:
    return F.regexp_replace(F.translate(F.upper(F.trim(c)), ACCENTED, PLAIN), r"\s+", " ")


def phone_digits(c: Column) -> Column:
    """The last nine digits of a phone number, or NULL with fewer than nine digits."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(digits) >= 9, F.substring(digits, -9, 9))


# What a shared key says about two records. A household shares a phone, so that alone says little.
RULE_WEIGHTS = {
    "nid": 4,
    "name_birthdate": 3,
    "similar_name_birthdate": 3,
    "similar_name_phone": 3,
    "name_address": 1,
    "similar_name_address": 1,
    "phone": 1,
}


def person_match_keys(t: Tables, codes: Codes = CODES) -> DataFrame:
    """(person_id, rule, key) blocking keys from names, birthdates, addresses, phones and NIDs."""
    names = live(t.person_name).select(
        "person_id", _clean_text(F.col("given_name")).alias("given"), _clean_text(F.col("family_name")).alias("family")
    ).filter((F.length("given") > 0) & (F.length("family") > 0))
    births = t.person.filter(
        (F.col("voided") == 0) & F.col("birthdate").isNotNull() & (F.col("birthdate") > F.lit("1900-01-01").cast("date"))
    ).select("person_id", "birthdate")
    places = live(t.person_address).select(
        "person_id",
        F.concat_ws("|", _clean_text(F.col("county_district")), _clean_text(F.col("address5"))).alias("place"),
    ).filter(F.col("place") != "|")
    phones = live(t.person_attribute).filter(
        F.col("person_attribute_type_id").isin(codes.phone_attribute, codes.second_phone_attribute)
    ).select("person_id", phone_digits(F.col("value")).alias("phone")).filter(F.col("phone").isNotNull())
    nids = _nid_holders(t, codes).select(F.col("patient_id").alias("person_id"), "nid")

    # Names that sound alike share their codes, so a misspelt name still meets the right one.
    sounds = names.select(
        "person_id", F.concat_ws("|", F.soundex(F.regexp_replace("given", " .*", "")), F.soundex("family")).alias("sound")
    )

    def keyed(rule: str, left: DataFrame, right: DataFrame, *parts: str) -> DataFrame:
        both = left.join(right, "person_id")
        return both.select("person_id", F.lit(rule).alias("rule"), F.concat_ws("|", *parts).alias("key"))

    keys = [
        keyed("name_birthdate", names, births, "given", "family", "birthdate"),
        keyed("name_address", names, places, "given", "family", "place"),
        keyed("similar_name_birthdate", sounds, births, "sound", "birthdate"),
        keyed("similar_name_address", sounds, places, "sound", "place"),
        keyed("similar_name_phone", sounds, phones, "sound", "phone"),
        phones.select("person_id", F.lit("phone").alias("rule"), F.col("phone").alias("key")),
        nids.select("person_id", F.lit("nid").alias("rule"), F.col("nid").alias("key")),
    ]
    out = keys[0]
    for k in keys[1:]:
        out = out.unionByName(k)
    return out.distinct()


def duplicate_person_candidates(t: Tables, codes: Codes = CODES) -> DataFrame:
    """Pairs (person, candidate) of records that share a blocking key.

    Each person is paired with the lowest other person id sharing a key, per
    rule; ``matched_on`` lists the rules and ``score`` adds up their weights. Linking to
    the group's lowest id keeps the output linear in the input, even for a
    key shared by a large share of all records, and still connects every group.
    """
    keys = person_match_keys(t, codes)
    reps = keys.groupBy("rule", "key").agg(
        F.min("person_id").alias("candidate_person_id"), F.countDistinct("person_id").alias("_k")
    ).filter(F.col("_k") >= 2)
    pairs = keys.join(reps, ["rule", "key"]).filter(F.col("person_id") != F.col("candidate_person_id"))
    weight = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(w)) for rule, w in RULE_WEIGHTS.items()])
    # A person holds several keys of one rule, such as two phones: the rule counts once.
    rules = pairs.select("person_id", "candidate_person_id", "rule").distinct()
    return rules.groupBy("person_id", "candidate_person_id").agg(
        F.array_sort(F.collect_list("rule")).alias("matched_on"), F.sum(weight).cast("int").alias("score")
    )
