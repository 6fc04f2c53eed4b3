"""Row fingerprints for change detection.

The fingerprint is the SHA-256 of the row rendered as JSON with every field
named, nulls written out and timestamps to the microsecond.  Rendering keeps
``('a', NULL)`` apart from ``(NULL, 'a')`` and NULL apart from empty text,
which plain column hashes such as ``xxhash64`` do not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def record_hash(columns: Sequence[str | Column]) -> Column:
    """Hex SHA-256 fingerprint of the given columns, in order."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.sha2(F.to_json(F.struct(*cols), JSON_OPTIONS), 256)
