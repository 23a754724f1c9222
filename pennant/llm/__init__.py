"""Preparing text corpora for language-model training: filtering, de-duplication, mixing and packing.

Every operator takes a table of documents (or pages) as a DataFrame and
returns a DataFrame; ``jobs`` applies them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Executors run the operators without needing a copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
