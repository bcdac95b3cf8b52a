"""catfold: categorise social-media creator accounts with Spark.

The package is organised by layer:

* ``catfold.functions`` - Column expressions (text cleaning, label parsing, score maths).
* ``catfold.sources``   - reading snapshot and database tables, writing versioned tables and CSV.
* ``catfold.operators`` - DataFrame -> DataFrame steps (joins, votes, deduplication, corpus steps).
* ``catfold.plans``     - end-to-end jobs that read a table root and return a DataFrame.
* ``catfold.streaming`` - Structured Streaming versions of the post deduplication and roll-up.
"""

__version__ = "0.1.0"
