"""LLM training data preparation: filtering, deduplication, mixing and tokenization.

Operators take and return DataFrames. :mod:`skytally.llm.jobs` applies them to the tables in a
corpus directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed. Classes are serialized with
# all their methods, so those methods must not reference skytally code outside this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
