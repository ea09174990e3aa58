"""Operators that turn crawled documents into training data for language models.

Nothing else in snaplens depends on this package. Its tasks require numpy and pyarrow, and some also require duckdb,
regex or tokenizers. The package itself is pickled by value, so it does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
