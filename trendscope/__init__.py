"""trendscope: analytics over daily snapshots of trending-video charts, on Spark.

The package turns per-region snapshot tables (or the raw CSV files they come
from) into the six trending reports, their building blocks, data-quality
audits, incremental tables and streaming jobs. Every function is a lazy
DataFrame transformation or a job that runs on the cluster; nothing is
collected to the driver.

Subpackages:
    functions  column expressions (date parsing, tag splitting, ratios)
    sources    table readers, declared schemas, CSV parsing, report sinks
    operators  reusable DataFrame -> DataFrame building blocks
    plans      the queries, each a function of (spark, data_dir)
    streaming  Structured Streaming jobs over landed snapshot batches
"""

__version__ = "0.1.0"
