"""roadsense: vehicle-telemetry analytics on Spark.

Batch and streaming jobs that validate connected-car telemetry, detect likely
crashes and unstable engine load, enrich the detections through a pluggable text
model, and merge the verdicts into one alert feed.
"""

__version__ = "0.1.0"
