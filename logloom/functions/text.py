"""Text clean-up and splitting.

Raw lines are trimmed the way Java's ``String.trim`` does: every character up to U+0020 (tabs,
CR, LF and other control characters included) goes from both ends. SQL ``trim`` alone keeps tabs.
Splitting on whitespace uses the Java ``\\s`` class: space, tab, LF, VT, FF and CR.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, all removed by a Java-style trim.
CONTROL_CHARS = "".join(chr(code) for code in range(0x21))

# One or more of space, tab, LF, VT, FF, CR.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Remove characters U+0000..U+0020 from both ends."""
    return F.trim(_col(c), F.lit(CONTROL_CHARS))


def strip_trailing(c: Column | str, sep: str) -> Column:
    """Remove every trailing repetition of ``sep`` (as Java ``split`` ignores trailing empty fields)."""
    import re

    return F.regexp_replace(_col(c), f"(?:{re.escape(sep)})+\\z", "")


def split_fields(c: Column | str, pattern: str = WHITESPACE_RUN) -> Column:
    """Trim, then split on a regular expression. An empty line gives one empty field."""
    return F.split(trim_control(c), pattern)


def tokens(c: Column | str) -> Column:
    """Whitespace tokens of a line, never an empty token; NULL for a NULL line."""
    return F.filter(split_fields(c), lambda t: t != F.lit(""))
