"""Operators that prepare text corpora for training language models, and the jobs that apply them to tables."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions of this package travel to the executors with each job, which then need no copy of it.
register_pickle_by_value(sys.modules[__name__])
