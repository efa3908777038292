"""Text column functions shared by the log, word-count and model jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020 at either end of a decoded body: control characters and space.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# Characters that have a meaning in a regular expression and need a backslash to stand for themselves.
_REGEX_META = ".$|()[{^?*+\\"


def _literal_pattern(sep: str) -> str:
    """A one-character separator as a pattern that the JVM splits on without compiling a regex."""
    return "\\" + sep if sep in _REGEX_META else sep


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_leading(text: Column | str, sep: str) -> Column:
    """Split on a one-character separator the way JVM ``String.split`` does.

    Leading and inner empty pieces are kept and trailing ones dropped: ``"a b"`` gives
    ``[a, b]``, ``" a  b  "`` gives ``["", a, "", b]``, ``""`` gives ``[""]`` and a string of
    separators only gives ``[]``. A NULL input gives NULL. ``F.split`` alone keeps trailing
    empty pieces, so the trailing separators are trimmed first.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    c = _col(text)
    trimmed = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _literal_pattern(sep), -1))
    )


def words(text: Column | str) -> Column:
    """Tokens of a line cut at every single space (see :func:`split_keep_leading`)."""
    return split_keep_leading(text, " ")


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(_col(data).cast("string"))


def trim_control(text: Column | str) -> Column:
    """Strip leading and trailing characters at or below U+0020 (tabs, CR, LF, NUL, space)."""
    return F.regexp_replace(_col(text), _EDGE_CONTROL, "")


def decode_body(body: Column | str) -> Column:
    """Event body as text: UTF-8 decoded, then trimmed of edge control characters."""
    return trim_control(decode_utf8(body))


def field(text: Column | str, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) field of a separated line, NULL when the line has fewer."""
    return F.get(split_keep_leading(text, sep), index)
