"""eventide: event-log and sensor-stream analytics as composable Spark DataFrame functions.

Every operator is a plain function from DataFrame to DataFrame. Batch forms are
built from Spark SQL built-ins so Catalyst can push filters into the Parquet scan,
prune columns and plan partial aggregation; streaming forms use Structured
Streaming with watermarks and keyed state.
"""

__version__ = "0.1.0"
