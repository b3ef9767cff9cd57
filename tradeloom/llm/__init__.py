"""Text corpus preparation for language-model training: scoring, cleaning, deduplication and mixing.

Operators take a DataFrame with `doc_id` and `text`. Unless documented otherwise, every row is a
document even if its id is null or duplicated, null text is treated as an empty string, other columns
are ignored or passed through regardless of their names, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
