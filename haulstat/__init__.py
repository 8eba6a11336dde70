"""haulstat: business-directory and carrier-registry analytics on Apache Spark.

Ranks moving companies by a Bayesian average of their ratings, links directory
profiles to carrier-registry records that share no key, scores review text for
sentiment, and profiles and maintains the source tables.  Every operator is a
DataFrame -> DataFrame function that composes with ``DataFrame.transform``; only
sinks run actions.

Sub-packages:

* ``sources``   -- reading and writing tables (Parquet, CSV, JDBC, SQL).
* ``functions`` -- Column expressions: phones, match keys, tokens, scores.
* ``operators`` -- table operators: cleaning, ranking, linkage, sentiment,
  profiling, keyed merges, graph components, sketches, classification.
* ``plans``     -- end-to-end jobs and the named queries built from them.
* ``streaming`` -- Structured Streaming versions of the rollups and dedups.
"""

__version__ = "0.1.0"
