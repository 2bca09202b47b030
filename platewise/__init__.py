"""Food-safety inspection analytics on Spark.

The package ingests inspection and violation feeds, types and merges them into
keyed tables, attaches coordinates to addresses, runs data-quality checks and
answers "which restaurants are closest to this point, with their latest score"
for one point or for a whole table of requests.

Layout:

* ``platewise.sources``   -- fixed schemas, table readers and writers, the pull log
* ``platewise.functions`` -- column expressions (typing, distance, text)
* ``platewise.operators`` -- DataFrame -> DataFrame building blocks
* ``platewise.plans``     -- the load, refresh and geocoding jobs and named queries
* ``platewise.streaming`` -- the same jobs driven by Structured Streaming
"""

from platewise.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
