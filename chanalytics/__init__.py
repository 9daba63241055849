"""Channel analytics on Spark.

A warehouse of posts and photos collected from public messaging channels,
expressed as Spark DataFrame jobs: incremental loads from a JSON message lake,
a staged message set, a star schema (channel and date dimensions, message and
image-detection facts), distributed object detection over stored images, data
quality checks, and engagement reports.

Layout:

* ``sources``   - readers and writers for the lake, images, CSV output and tables
* ``functions`` - column expressions (rounding, text, keys, time)
* ``operators`` - reusable DataFrame operators (keyed loads, vision, checks, sketches)
* ``plans``     - the staging model, marts and reports composed from them
* ``streaming`` - Structured Streaming versions of the incremental jobs
* ``jobs``      - runnable entry points over a folder of Parquet tables
"""

__version__ = "0.1.0"
