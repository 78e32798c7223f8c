"""joinkeep: keep a stored join of keyed tables current as the tables change.

The library stores keyed tables as plain Parquet, applies upserts to them while
recording row-level change feeds, and refreshes a stored join from only the
rows that changed, with checkpointed Structured Streaming.  Every step is a
DataFrame plan that Spark partitions and shuffles; the driver only handles
small metadata such as bucket numbers, batch numbers and commit counts.

Subpackages
-----------
functions  column-level helpers: tag parsing, change types, bucketing
sources    reading inputs, stored tables, change feeds and catalog names
operators  DataFrame -> DataFrame building blocks: merges, change capture,
           change folding, joins, layout and reports
streaming  draining change feeds with foreachBatch, previews, stream folds
plans      end-to-end jobs over a set of input tables
"""

from joinkeep.session import get_session, storage_root, new_run_dir

__all__ = ["get_session", "storage_root", "new_run_dir"]
