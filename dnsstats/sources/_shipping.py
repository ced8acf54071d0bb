"""Making the library's task code available to Python workers.

Functions run on executors by ``mapInArrow`` refer to this package.  It is
pickled by value, so workers need not have it installed or on their path.
"""

from __future__ import annotations

_done = False


def ship_library() -> None:
    global _done
    if _done:
        return
    import dnsstats
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(dnsstats)
    _done = True
