"""Customer analytics for an online marketplace, built on Spark DataFrames.

From raw order, item, payment and review tables the library produces operational
reports, per-customer extracts for any set of time periods, cleaned and scaled
features, k-means customer segments, and the stability and drift measures that
tell when a segmentation needs retraining.

Subpackages:

* ``sources``   - declared schemas, table loading, quarantine, extract files, saved tables
* ``functions`` - column expressions shared by the operators (dates, statuses, statistics)
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - end-to-end jobs taking ``(spark, root)``, which read the source tables
  under ``root`` and save their outputs
* ``streaming`` - incremental versions of reports and extracts on Structured Streaming
"""

__version__ = "0.1.0"
