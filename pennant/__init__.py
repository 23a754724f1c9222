"""pennant: season stat-leader analytics on Apache Spark.

The package turns stored leader pages and raw leader rows into clean long and
wide tables, answers leaderboard questions over them, and builds the datasets a
dashboard draws.  Every public function is a DataFrame transformation, so the
work is planned by Catalyst and runs wherever the session runs.

Layout:

* ``functions`` - column expressions (number parsing, text folding, rounding).
* ``sources``   - readers for stored tables, leader pages and dropped CSV lines.
* ``operators`` - reusable relational steps (cleaning, pivots, ranking, sketches).
* ``plans``     - the named queries and report datasets built from operators.
* ``streaming`` - Structured Streaming ingest jobs with checkpointed restarts.
* ``jobs``      - one ``(spark, folder)`` entry point per query, reading the
  stored tables of ``folder``.
"""

__version__ = "0.1.0"
