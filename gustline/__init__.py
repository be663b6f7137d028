"""gustline: anomaly detection for fleets of wind turbines on Apache Spark.

The package turns raw per-turbine sensor exports into one combined readings
table, profiles it, fits K-Means models per turbine and across the fleet,
flags readings far from their cluster centre, and validates the flags with a
logistic regression.  Every step is a DataFrame transformation that handles
all turbines in the same Spark jobs, so the number of jobs does not grow with
the fleet.

Layout:

* ``functions``  column expressions (time parsing, number parsing, hashing,
  vector arithmetic).
* ``sources``    readers and writers (tables, raw CSV exports, saved reports).
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, scaling,
  clustering, scoring, classification, profiles).
* ``plans``      the jobs a data team runs, bound to a folder of tables.
* ``streaming``  Structured Streaming versions of ingest, dedupe and scoring.
"""

from gustline.config import DetectionConfig, FEATURES

__all__ = ["DetectionConfig", "FEATURES"]
__version__ = "0.1.0"
