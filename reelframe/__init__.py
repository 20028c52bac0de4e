"""reelframe: film-catalogue analytics as Spark DataFrame jobs.

The package loads raw catalogue dumps (titles, ratings, people, credits) and an
external box-office feed, normalises them into validated tables, reshapes them
into nested documents, integrates sources through views, links the feed to the
catalogue, and answers analytical questions over each form.  It also mines
functional dependencies, frequent co-star itemsets and k-means clusters.

Layout:

* ``reelframe.sources``   -- typed readers and writers (TSV, JSON, Parquet).
* ``reelframe.functions`` -- column expressions (id parsing, lenient numbers, ...).
* ``reelframe.operators`` -- generic DataFrame operators (joins, dictionaries,
  constraint checks, dependency discovery, itemsets, k-means).
* ``reelframe.plans``     -- the catalogue pipelines and queries built from them.
* ``reelframe.streaming`` -- incremental, restartable ingestion of the feed.
"""

__version__ = "0.1.0"
