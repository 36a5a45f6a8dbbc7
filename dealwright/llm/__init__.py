"""Text preprocessing for language model training: filtering, deduplication, sharding and packing.

Operators read ``doc_id`` and ``text`` unless documented otherwise. Reporting operators ignore all
other columns; operators that filter or rewrite documents pass them through unchanged, regardless of
their names. Texts are always processed in full, whatever their length, and empty input produces an
empty result. ``jobs`` applies each operator to a table. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
