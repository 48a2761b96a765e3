"""Bike-share trip and weather analytics on Spark DataFrames.

The package is organised by role:

* ``functions``  -- Column -> Column building blocks (time, geometry, labels, measures).
* ``operators``  -- DataFrame -> DataFrame transformations (cleaning, features, weather,
  station and network analytics, models).
* ``sources``    -- readers and writers (trip and weather CSV, reports, tables).
* ``plans``      -- complete reports and jobs that take a session and a data folder.
* ``streaming``  -- Structured Streaming versions of the trip jobs.

Every operator is built from Spark built-ins so that Catalyst can push filters into the
scan, prune columns and keep the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
