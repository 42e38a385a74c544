"""shelfstat: public-library statistics on Spark.

Loads the library statistics inputs into ten typed, validated tables, checks their
key and null rules, and answers reports over them as lazy DataFrames.

Layout:

* ``sources``    reading raw inputs, stored tables, text files and line listings
* ``functions``  column expressions (trimming, parsing, rounding, formatting)
* ``operators``  reusable DataFrame building blocks (dedupe with conflicts,
                 nearest value, top-k overall and per group)
* ``plans``      loaders, constraint checks, reports, profiles and load jobs
* ``streaming``  Structured Streaming versions of the incremental loads
* ``jobs``       one function per named job, taking ``(spark, input_dir)``
"""

__version__ = "0.1.0"
