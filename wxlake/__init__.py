"""wxlake: a Spark-native lake for hourly weather-forecast collections.

Landed forecast responses (nested JSON bodies with their delivery metadata) are
classified, flattened into bronze, normalised into silver, modelled as a star
schema (the ``weather_prediction`` fact with ``dim_city`` and ``dim_time``),
published into catalog tables and served as a joined reporting dataset.

Every step is a DataFrame transformation; Spark plans, partitions and shuffles
the work.  Sub-packages:

* ``functions``  column expressions (unit conversions, sectors, keys, cleaning)
* ``sources``    table, landing, lake-layer and warehouse readers and writers
* ``operators``  DataFrame -> DataFrame transforms (parse, bronze, silver, gold,
  report, quality, analytics, history, operations)
* ``plans``      composite jobs and the named queries over a table folder
* ``streaming``  Structured Streaming jobs over a landing log
"""

__version__ = "0.1.0"
