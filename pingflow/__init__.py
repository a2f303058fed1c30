"""pingflow: daily analytics of device-location pings on Apache Spark.

Every operator is a ``DataFrame -> DataFrame`` transformation that works on
any number of partition days in a single Spark plan.  The sub-packages are:

* ``pingflow.sources``   -- reading the day-partitioned ping lake, lookups and
  daily result files, writing them back, and restartable backfills.
* ``pingflow.functions`` -- column expressions for zone keys and clock times.
* ``pingflow.operators`` -- home inference, counts, origin-destination flows,
  visit networks, co-presence networks, graph metrics, data quality.
* ``pingflow.plans``     -- composed multi-step jobs (daily and monthly runs)
  and one ready-made job per published result table.
* ``pingflow.streaming`` -- the daily results kept current while ping files
  keep arriving.
"""

__version__ = "0.1.0"
