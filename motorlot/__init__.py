"""motorlot: used-car listings analytics on Apache Spark.

The library turns RSS and Atom feed snapshots into typed, deduplicated
listing tables; searches them by brand, year, price and recency; runs saved
searches and submitted search forms in bulk; trains and evaluates a linear
price model; and scores, swaps models on, tails and filters a live stream of
adverts.  Everything is built from DataFrame expressions, Spark ML and Spark's
structured streams, so the same transformations serve batch and stream jobs.

Sub-packages:

* ``sources``   -- table readers with fixed schemas, landed-file and stream readers
* ``functions`` -- Column-level helpers (text, numbers, tokens, time, range keys)
* ``operators`` -- DataFrame -> DataFrame transformations (feeds, listings,
  search, saved searches, pricing, scoring, live view)
* ``streams``   -- checkpointed stream jobs
* ``plans``     -- end-to-end jobs that read a folder of tables and return results
"""

__version__ = "0.1.0"
