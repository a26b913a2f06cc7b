"""Reading fields of JSON text by path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_path_text(body, path: str) -> Column:
    """The value at ``path`` (e.g. ``$.weather[0].description``) as text.

    An absent path, an out-of-range index or text that is not JSON gives
    null; numbers come back in their JSON spelling.
    """
    b = F.col(body) if isinstance(body, str) else body
    return F.try_variant_get(F.try_parse_json(b), path, "string")


def json_path_present(body, path: str) -> Column:
    """True when ``path`` exists in the document, even when it holds JSON null."""
    b = F.col(body) if isinstance(body, str) else body
    return F.try_variant_get(F.try_parse_json(b), path, "variant").isNotNull()
