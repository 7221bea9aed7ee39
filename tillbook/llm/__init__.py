"""Operators that turn a corpus of documents into training data for language models.

Documents have a bigint ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- null or duplicate ``doc_id`` values are allowed, and each duplicate row gets its own result;
- extra columns pass through unchanged, unless an output column of the same name replaces them;
- empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
