"""Corpus preparation for language-model training, as Spark jobs.

Every operator takes a DataFrame and names the columns it reads; other columns, whatever their
names, never take part. Results are keyed by the caller's ids. Intermediate results that are
read more than once are checkpointed to the session's shared checkpoint folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
