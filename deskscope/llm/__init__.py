"""Text corpus preparation for language model training: filtering, deduplication, counting and mixing.

Each module implements one DataFrame operator, ``common`` contains shared helpers, and ``jobs`` runs the operators
on a directory of tables. The rest of the library doesn't depend on this package.
"""

import sys

from deskscope.session import register_modules_by_value

register_modules_by_value(sys.modules[__name__])
