"""Text corpus preprocessing for language model training.

All operators take documents with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- An empty input produces an empty result with the usual schema.
- Extra columns may have any name and any values. Operators that annotate documents ignore them;
  operators that filter documents pass them through unchanged.
- IDs are expected to be unique. Each operator documents how it handles null and duplicate IDs.

Functions that run inside tasks are pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
