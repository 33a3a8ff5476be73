"""paperlink: entity resolution for publication catalogs, written as Spark DataFrame jobs.

The package finds records that describe the same paper across two catalogs (or inside one),
from raw tagged citation dumps to resolved, one-record-per-entity tables:

* ``sources``   read and write dumps, catalogs, pair files and reports;
* ``functions`` column expressions: word splitting, initials, n-grams, set similarities;
* ``operators`` DataFrame-to-DataFrame steps: cleaning, blocking, matching, scoring,
  evaluation, clustering, resolution and dataset variants;
* ``plans``     named end-to-end jobs over a folder of tables, each ``(spark, tables_dir)``;
* ``streaming`` incremental versions of ingestion and matching on Structured Streaming.
"""

__version__ = "0.1.0"
