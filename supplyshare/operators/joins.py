"""Join helpers.

Only a side whose size has been checked is broadcast.  The check is a
``limit(max_rows + 1).count()``, which stops reading once the bound is
exceeded; above the bound the side is returned unchanged and Spark plans a
shuffle join (sort-merge, with adaptive skew splitting).

Check results are remembered per plan and input-file signature (path, size
and modification time of every file), so repeated queries over unchanged local
files skip the counting job, while a changed file is counted again.  Plans over
remote storage or without files are counted every time.
"""

from __future__ import annotations

import os
from collections import OrderedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound for broadcasting a lookup table.  The activity classification has
# about 1,300 codes, so this leaves a wide margin while keeping the broadcast
# a few megabytes.
LOOKUP_BROADCAST_ROWS = 200_000

# How many check results are remembered.
_MEMORY = 256
_checked: OrderedDict[tuple, bool] = OrderedDict()


def _signature(df: DataFrame) -> tuple | None:
    """The plan's semantic hash and (path, size, mtime) of each local input file; None if not local."""
    files = df.inputFiles()
    if not files:
        return None
    stats = []
    for f in files:
        path = f.removeprefix("file:")
        if "://" in path:
            return None
        st = os.stat(path)
        stats.append((path, st.st_size, st.st_mtime_ns))
    return (df.semanticHash(), tuple(sorted(stats)))


def broadcast_if_small(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` as is."""
    signature = _signature(df)
    key = (signature, max_rows) if signature is not None else None
    small = _checked.get(key) if key is not None else None
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        if key is not None:
            _checked[key] = small
            while len(_checked) > _MEMORY:
                _checked.popitem(last=False)
    return F.broadcast(df) if small else df
