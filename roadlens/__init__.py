"""roadlens: traffic-sensor analytics on Spark.

Joins road-sensor readings to road-segment metadata and reports travel time,
speed and vehicle-count statistics for a rectangle, per street and per city;
decodes and monitors a live message feed per micro-batch; and fits a linear
regression that scores readings as they arrive.

Sub-packages:

* ``sources``   -- table, text-file and message-feed readers with declared schemas
* ``functions`` -- column expressions: line parsing, payload decoding, time buckets
* ``operators`` -- DataFrame -> DataFrame building blocks (join, filters, stats, ranking)
* ``plans``     -- batch jobs assembled from operators (report, ingest, regression)
* ``streaming`` -- Structured Streaming jobs (monitor, ingest, current state, windows)
"""

from roadlens.schemas import MEASURES, BBox, DEFAULT_BOX

__all__ = ["MEASURES", "BBox", "DEFAULT_BOX"]
