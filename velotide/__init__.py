"""velotide: bike-share fleet analytics on Spark.

Feeds publish, every few seconds or minutes, the complete list of bikes that
are parked right now.  A bike that drops off the list is out on a rental.
This package turns such snapshots into validated observations, per-bike state
and inferred trips, and answers the two questions a fleet operator asks:
which bikes are free near a point, and how much each bike was used.

Everything is expressed as DataFrame transformations so Catalyst can prune
columns, push filters into the Parquet scan and plan the shuffles.

Layout:
  functions/  Column expressions (distance, durations, request parameters).
  sources/    Reading tables and feed documents, writing observations.
  operators/  DataFrame -> DataFrame building blocks (validation, history,
              one-step updates, search, usage, analytics).
  plans/      Named jobs: (spark, data_dir) -> DataFrame over stored tables.
  streaming/  Structured Streaming ingestion and stateful tracking.
"""

__all__ = ["schemas", "session"]
