"""stratus: weather and ride-fare analytics as Spark DataFrame jobs.

The package is split by role:

* ``sources``   -- reading the tables, the raw CSV feed and CSV files.
* ``functions`` -- column expressions (flags, bins, place names, distances).
* ``operators`` -- DataFrame -> DataFrame building blocks (splits, profiles,
  lookups, distributions, cleaning, regression).
* ``plans``     -- the named analyses, each a function of (spark, base_dir)
  that reads the tables under ``base_dir`` and returns a DataFrame.
* ``streaming`` -- incremental ingest of the raw feed.
"""

__version__ = "0.1.0"
