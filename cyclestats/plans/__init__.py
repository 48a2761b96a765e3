"""Complete reports and jobs. Each public function takes a session and the folder that
holds the ``trips``, ``weather_hourly`` and ``trip_files`` Parquet tables, and returns a
DataFrame; jobs also write their datasets.

Constants ending in ``_SQL`` state the same results in DuckDB SQL over views named after
the tables; the test suite compares the two.
"""
