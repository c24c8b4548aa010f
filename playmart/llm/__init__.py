"""Operators that prepare a text corpus for training a language model."""

from pyspark import cloudpickle

import playmart

# Pickle the library by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(playmart)
