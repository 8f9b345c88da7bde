"""Text corpus preprocessing for language model training.

The operators take a DataFrame of web pages, or of documents with ``doc_id`` and ``text`` columns.
Unless documented otherwise:

- Null text is treated as empty, text is never truncated, and empty input produces empty output.
- Other columns are passed through. An output column replaces an input column of the same name.
- "Earlier" means a smaller ``doc_id``. Null ids sort last, and the text hash breaks ties.
- Rows with the same id and text count as one document, and all receive the same result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
