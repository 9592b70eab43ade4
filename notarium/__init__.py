"""notarium: turn collections and streams of PDF business documents into tables with Spark.

Layers:

* ``functions``  column expressions (pt-BR numbers, name cleaning, token patterns)
* ``sources``    table loading, PDF decoding, inbox files, notifications and sinks
* ``operators``  DataFrame-to-DataFrame steps of the text and layout extractors
* ``plans``      whole jobs and reports, each a function of ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
