"""feedlake: ingest dated file feeds with Spark.

A portal publishes files per flow and day. For any number of days, feedlake
lists what the portal offers, downloads the files on executors, stores them
unchanged or decompressed, and announces each day's file names on a topic.
Listings, files, upload receipts and announcements are DataFrames, so the
same tables also answer monitoring questions (what is late, missing,
duplicated or broken).

Entry points per job live in :mod:`feedlake.jobs`; the DataFrame-level
building blocks live in the subpackages.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run on executors (pandas UDFs, Arrow
# mappers) are pickled with their code, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
