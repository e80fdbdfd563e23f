"""Text corpus preparation for LLM training: filtering, deduplication, scoring, mixing and archives.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

* A document consists of a ``doc_id`` and a ``text``. Null text is treated as empty, and text is never truncated.
* Rows with a null id are dropped, and the rest are deduplicated by id (see ``corpus.deduplicate_by_key``).
* Extra columns are ignored, regardless of name. Reports omit them, and filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
