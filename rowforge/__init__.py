"""rowforge: record analytics on Spark DataFrames.

Operators for delimited logs (parsing, tokenizing, counting, totalling,
ranking, routing), keyed sparse tables (bulk puts, lookups, deletes, scans),
file trees (listing, usage, compaction) and path-keyed change logs (snapshots,
change feeds), in batch and Structured Streaming form.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run on executors (user hooks, streaming
# state functions) are shipped by value, so executors need no install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
