"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing and tokenisation.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They read only the columns they specify,
so extra columns never cause name conflicts. Texts are processed in full, and empty input produces empty output.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
