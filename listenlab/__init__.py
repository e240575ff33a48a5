"""listenlab: music-listening analytics and recommendation on Spark.

The package turns landed API responses and raw catalogue/play exports into
clean tables, derives preference labels and time features, trains and
evaluates tree classifiers with Spark MLlib, recommends tracks for many
requests at once, and profiles tables.

Layout:

* ``sources``   -- reading and writing tables, parsing landed JSON responses.
* ``functions`` -- reusable column expressions (IDs, dates, UTC clock parts)
  and distributed ranking helpers.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- end-to-end jobs that read a folder of tables, run the
  operators and (for stage jobs) write their outputs.
* ``streaming`` -- Structured Streaming versions of the ingest and counting jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
