"""Order-stream analytics on Spark.

JSON order events arrive on a topic, are decoded against a fixed schema,
appended to a raw ("bronze") table and rolled up into one-minute revenue
windows per category (the "silver" table).  Reports, data-quality checks and
a test-order generator run on those tables as Spark DataFrame jobs.

Subpackages:

* ``functions``  column expressions (JSON codec, event-time parsing, money text)
* ``sources``    table and topic readers/writers
* ``operators``  DataFrame -> DataFrame transformations
* ``streaming``  Structured Streaming sinks and the pipeline entry point
* ``plans``      named jobs that read tables from a folder and compose operators
"""

__version__ = "0.1.0"
