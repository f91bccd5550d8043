"""Jobs that prepare text corpora and embeddings for training language models."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's code with them, so executors needn't have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
