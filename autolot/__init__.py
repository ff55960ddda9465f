"""autolot: Spark jobs for a used-car marketplace.

The package turns stored search and detail pages into daily listing
snapshots, merges them into a soft-deleting listing state, cleans that
state into a typed warehouse, trains and compares price regressors,
promotes the best one and scores pricing requests in batches or as a
stream.  Every step is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, MLlib stages and Structured Streaming, so the work
is planned by Catalyst and spread over the cluster.

Layout:

* ``sources``   -- readers and writers for state, warehouse and reports.
* ``functions`` -- column expressions (HTML fragments, text cleaning).
* ``operators`` -- the building blocks: extraction, snapshot merge,
  cleaning, training-set preparation, features, models, evaluation and
  promotion.
* ``plans``     -- whole jobs over a folder of tables (daily ingest,
  warehouse, training chain, scoring) and the reports built on them.
* ``streaming`` -- the streaming merge of snapshots and request scoring.
"""

__all__ = ["presets", "schemas"]
