"""Text normalisation and templating."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_key(col: Column | str) -> Column:
    """Matching key for e-mails and invitation codes.

    Strips U+0020 spaces at both ends (tabs and other padding are kept) and
    lower-cases.  Spark's ``trim`` removes only the space character, which is
    exactly the normalisation the programme applies.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first || ' ' || last``; NULL when either part is NULL (no concat_ws)."""
    a = F.col(first) if isinstance(first, str) else first
    b = F.col(last) if isinstance(last, str) else last
    return F.concat(a, F.lit(" "), b)


_PLACEHOLDER = re.compile(r"\{([a-zA-Z_][a-zA-Z0-9_]*)\}")


def render_template(template: str) -> Column:
    """Turn ``'text {column} text'`` into a ``concat`` of literals and columns.

    The template is a short caller-supplied string; it is split once on the
    driver and evaluated per row inside whole-stage code generation.  A NULL
    column makes the whole text NULL, like SQL string concatenation.
    """
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        parts.append(F.col(m.group(1)).cast("string"))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    if not parts:
        return F.lit("")
    return parts[0] if len(parts) == 1 else F.concat(*parts)
