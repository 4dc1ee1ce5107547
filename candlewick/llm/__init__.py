"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. All operators handle edge cases the same way:

- Null text is treated as an empty string. Texts are always processed in full.
- IDs are passed through without validation. Null and duplicate IDs are allowed, and every input row
  gets its own result unless an operator is documented to merge rows.
- Operators read only the columns they specify, so extra columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
