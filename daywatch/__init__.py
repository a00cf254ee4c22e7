"""daywatch: find days on which an entity's event volume is unusual for that entity.

The library is a set of lazy ``DataFrame -> DataFrame`` operators built only from
Spark's own functions, plus batch, incremental and streaming jobs composed from
them.  Every operator takes the entity and time column names as arguments, so the
same detector runs on service orders, workshops, vehicles or any other key.

Layout:

* ``daywatch.functions`` - column expressions (lenient timestamp parsing, exact
  z-score arithmetic, key canonicalisation).
* ``daywatch.sources`` - reading tables, catalog fallback, schema checks and
  timestamp normalisation.
* ``daywatch.operators`` - scoping filters, the detector, alternative baselines,
  reports, sketches, deduplication and review labels.
* ``daywatch.plans`` - named jobs over a folder of tables, each a function of
  ``(spark, data_dir)``.
* ``daywatch.streaming`` - Structured Streaming versions of the daily counts and
  the anomaly set.
"""

from daywatch.operators.scoring import Thresholds, daily_counts, detect, score_days

__all__ = ["Thresholds", "daily_counts", "detect", "score_days"]
