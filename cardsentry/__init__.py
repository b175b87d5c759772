"""cardsentry: fraud scoring of card transactions on Spark, in batch and as a stream.

The package is a set of DataFrame -> DataFrame transforms plus thin readers and
writers at the edges:

* ``functions``  column expressions (time, names, short ids, percentages)
* ``sources``    table, CSV and change-topic readers; idempotent table writers
* ``operators``  decoding, cleaning, balancing, forest scoring, monitoring
* ``streaming``  the change-stream scorer and live aggregates
* ``plans``      named jobs that read a folder of tables and return a DataFrame

Nothing runs at import time and the caller owns the SparkSession.
"""

__version__ = "0.1.0"
