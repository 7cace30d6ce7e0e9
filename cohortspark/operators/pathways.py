"""Frequent orders of visits before patients leave ART, by sequential pattern mining."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.config import CODES, Codes
from cohortspark.functions import days_between
from cohortspark.operators.visits import assign_visit_types
from cohortspark.sources.tables import Tables, live, live_patients

LONGEST = 2**31 - 1  # visits in a pathway: no limit


def care_pathways(
    t: Tables, mapping: DataFrame, days_before: int = 180, least_patients: int = 3, least_percent: int = 5, codes: Codes = CODES
) -> DataFrame:
    """Lists of visit types that many patients had in this order in the ``days_before`` days before leaving ART.

    Other visits may lie in between. A pathway needs ``least_patients`` patients and ``least_percent`` percent of all who left,
    those without visits included. Each patient counts once for a pathway. Visits at one time
    are ordered by type, and repeated entries of one visit count once.
    """
    enrolled = live(t.patient_program).filter(F.col("program_id") == codes.art_program).join(live_patients(t), "patient_id")
    exits = live(t.patient_state).filter(
        F.col("state").isin(list(codes.art_exit_states)) & F.col("end_date").isNull() & F.col("start_date").isNotNull()
    )
    leavers = enrolled.join(exits, "patient_program_id").groupBy("patient_id").agg(F.min("start_date").alias("left")).checkpoint()
    visits = assign_visit_types(t.encounter, mapping).filter(
        (F.col("voided") == 0) & F.col("visit_type").isNotNull() & F.col("encounter_datetime").isNotNull()
    ).join(leavers, "patient_id").filter(days_between(F.col("left"), F.col("encounter_datetime")).between(1, days_before))
    orders = visits.groupBy("patient_id").agg(
        F.array_sort(F.collect_set(F.struct("encounter_datetime", "visit_type"))).alias("visits")
    ).select(F.transform("visits", lambda v: F.array(v["visit_type"])).alias("sequence")).checkpoint()
    everyone, with_visits = leavers.count(), orders.count()
    needed = max(least_patients, -(-everyone * least_percent // 100))
    if needed > with_visits:
        return orders.limit(0).select(F.flatten("sequence").alias("pathway"), F.lit(0).cast("long").alias("patients"))
    # Half a patient less, so that rounding can't ask for one more.
    finder = PrefixSpan(minSupport=(needed - 0.5) / with_visits, maxPatternLength=LONGEST, sequenceCol="sequence")
    found = finder.findFrequentSequentialPatterns(orders)
    return found.select(F.flatten("sequence").alias("pathway"), F.col("freq").alias("patients"))
