"""Cohort reporting and data repair over longitudinal patient records, on Spark.

The package is a set of DataFrame-to-DataFrame operators over a facility's
clinical extract (people, encounters, coded observations, programme
enrolments and their states):

* ``sources``   read the extract with declared schemas, the visit-type lookup,
                and write versioned table snapshots;
* ``functions`` column expressions shared by the operators;
* ``operators`` cohorts, demographics, programme states, repair, quality
                checks, analytics and identity resolution;
* ``plans``     the reports and export preparation assembled from operators,
                and one runnable job per report;
* ``streaming`` Structured Streaming jobs over arriving encounters and
                observations.
"""

from cohortspark.config import Codes, Period

__all__ = ["Codes", "Period"]
