"""starload: build and load a retail star-schema warehouse with Spark.

The package turns landed raw data (order lines, customer snapshots, a product
feed, people-API responses and CSV files) into a dimensional warehouse: a
calendar, an insert-once product dimension, a type-2 customer dimension and an
order-line fact table that is loaded incrementally behind a watermark.

Layout:

* ``starload.functions`` -- column expressions (date keys, ISO weeks, row hashes).
* ``starload.sources``   -- reading and writing files, staging tables and JDBC.
* ``starload.operators`` -- DataFrame -> DataFrame warehouse operators
  (deduplication, surrogate keys, SCD2, upsert, watermarks, quality checks).
* ``starload.plans``     -- the retail jobs composed from the operators.
* ``starload.streaming`` -- the fact load as a restartable stream.
"""

__version__ = "0.1.0"
