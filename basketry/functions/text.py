"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII controls \t \n \v \f \r, the separators
# \x1C-\x1F, NEL (\x85) and every space separator (category Z, which
# includes the no-break space).
WHITE_SPACE = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"


def trim_space(c: Column) -> Column:
    """Remove surrounding Unicode white space (plain ``trim`` removes only
    ASCII spaces)."""
    return F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def fold(c: Column) -> Column:
    """Trimmed and lower-cased, for comparing names sent in varied forms."""
    return F.lower(trim_space(c))
