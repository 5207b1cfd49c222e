"""flickwise: movie ratings analytics and item recommendation on Spark DataFrames.

The package counts movie popularity in batch and on live event streams, finds
similar movies by log-likelihood similarity, recommends unseen movies with
item-based collaborative filtering, parses the text exports other systems
produce, and publishes the results as keyed serving tables.

Layout:

* ``sources``   -- explicit-schema readers for the raw tables and text formats.
* ``functions`` -- reusable column expressions (tokenizing, similarity, formats).
* ``operators`` -- ``DataFrame -> DataFrame`` transforms, batch and streaming alike.
* ``sinks``     -- keyed serving tables and text exports.
* ``streaming`` -- Structured Streaming jobs built from the same transforms.
* ``plans``     -- end-to-end jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
