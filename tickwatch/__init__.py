"""tickwatch: market-tick and social-post analytics on Apache Spark.

The package turns two landed JSON feeds (price ticks and scored posts) into
gated, published marts: an asset dimension, a five-tick volatility and
anomaly table, and a panic index that blends tick-over-tick price drops with
negative social sentiment in the same minute. Every operator is a function
from DataFrames to DataFrames; only the pipeline and streaming modules write.

Sub-packages:

* ``sources``    - table readers, the feed decoder, CSV seeds, JSON publishing
* ``functions``  - column expressions (time buckets, scores, keys, labels)
* ``operators``  - staging, rolling windows, marts, serving, quality, feed ops
* ``plans``      - gated refresh, model builds, gate timeline, ad-hoc SQL
* ``streaming``  - Structured Streaming ingest and refresh jobs
"""

__all__ = ["session", "schemas"]
