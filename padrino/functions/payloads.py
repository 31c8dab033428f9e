"""JSON documents for outbound messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_text(*fields: Column) -> Column:
    """Serialise named columns as one JSON object; NULL members are kept as null.

    ``to_json`` escapes quotes, backslashes and control characters, so names
    typed by people can never break the document.
    """
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
