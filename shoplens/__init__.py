"""shoplens: Spark-native analytics for online-shop clickstream events.

The package turns raw view / cart / purchase events into a clean event table
and answers profiling, ranking, distribution, funnel, audit and classification
questions about it. Every operator is a function from DataFrames to
DataFrames, so the work stays distributed on Spark.

Layout:

* ``shoplens.functions``  column expressions (hour, main category, price band)
* ``shoplens.sources``    table and CSV readers and writers
* ``shoplens.operators``  cleaning, profiling, rankings, distributions, sessions
* ``shoplens.plans``      whole jobs over a folder of tables: cleaning, merge,
                          audit log, classifier, report
* ``shoplens.streaming``  the same cleaning and counters as streaming queries
"""

__version__ = "0.1.0"
