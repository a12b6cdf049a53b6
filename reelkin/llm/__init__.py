"""Text preprocessing for LLM training: extraction, identification, cleaning, deduplication, mixing and tokenization.

Operators take and return DataFrames. They read only the columns they require, so extra input columns never collide
with internal ones. The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
