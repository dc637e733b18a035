"""Find record boundaries in CSV text and statement boundaries in SQL text, without otherwise parsing either.

A scanner takes complete lines and their initial state: 0, or the number identifying the type of quote or comment that
is still open. It returns the text split at each boundary, with the incomplete remainder last, and the final state.
"""

import re
import sys
from collections.abc import Callable
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Scanner(NamedTuple):
    """A record format: its name, number of states, split function (``cut``) and the bytes treated as blank."""

    record: str
    states: int
    cut: Callable[[bytes, int], tuple[list[bytes], int]]
    blank: bytes

    def records_among(self, pieces: list[bytes]) -> list[bytes]:
        """Strip leading blank bytes from each piece and drop the empty results."""
        return [record for piece in pieces if (record := piece.lstrip(self.blank))]


# A quote starts a quoted value only at the beginning of a field. Elsewhere it is a literal character.
_CSV_RECORD = re.compile(
    rb'(?s)((?:[^"\r\n]++|(?<![^,\r\n])(?:"[^"]*+")++(?!")|(?<=[^,\r\n])")*+)(?:\r\n?|\n)|(.+)'
)


def _split_csv_records(text: bytes, state: int) -> tuple[list[bytes], int]:
    if b'"' not in text:
        return [text] if state else [*text.splitlines(), b""], state
    records, remainders = zip(*_CSV_RECORD.findall(b'"' * state + text), strict=True)
    pieces = [*records[:-1], remainders[-1]] if remainders[-1] else [*records, b""]
    pieces[0] = pieces[0][state:]
    return pieces, int(bool(remainders[-1]))


class _SqlSpan(NamedTuple):
    """A SQL region where semicolons are not terminators. ``lead + opener`` is literal text that opens the region."""

    lead: bytes
    opener: bytes
    opening: bytes
    rest: bytes

    @property
    def whole(self) -> bytes:
        return self.opening + self.rest


_DOLLARS = rb"\$(?:[A-Za-z_]\w*+)?+\$"
_QUOTES = (
    _SqlSpan(b"", b"'", rb"'(?<!\b[eE]')", rb"[^']*+'"),
    _SqlSpan(b"", b'"', rb'"', rb'[^"]*+"'),
    _SqlSpan(b"E", b"'", rb"'(?<=\b[eE]')", rb"(?:[^'\\]++|\\.|'')*+'"),
    _SqlSpan(
        b"",
        b"$$",
        rb"(?<!\w)" + _DOLLARS,
        rb"(?:[^$]++|(?!%b)\$)*+%b" % (_DOLLARS, _DOLLARS),
    ),
)
_BLOCK_COMMENT = _SqlSpan(b"", b"/*", rb"/\*", rb"(?:[^*]++|\*(?!/))*+\*/")
_COPY_DATA = _SqlSpan(
    b" stdin",
    b";\n",
    rb"(?<=\s(?i:stdin));",
    rb"(?:[^\\]++|(?!(?<=\n)\\\.\r?\n)\\)*+\\\.\r?\n",
)
_SPANS = (*_QUOTES, _BLOCK_COMMENT, _COPY_DATA)

# Matches code, including closed quotes, up to a terminator, unclosed span, comment, psql command or end of input.
_SQL_STEP = re.compile(
    rb"""(?s)((?:[^;'"$/\\-]++|%b|-(?!-)|/(?!\*)|(?!%b)\$)*+)(?:(%b|(?!%b);)|%b|%b|(?:--|\\)[^\r\n]*+|\Z)"""
    % (
        b"|".join(quote.whole for quote in _QUOTES),
        _QUOTES[-1].opening,
        _COPY_DATA.whole,
        _COPY_DATA.opening,
        _BLOCK_COMMENT.whole,
        b"|".join(b"(%b.*)" % span.opening for span in _SPANS),
    )
)
_CODE, _END = 1, 2

# Fast path for most of a dump: every semicolon terminates a statement and nothing needs to be stripped.
_PLAIN_SQL = re.compile(
    rb"""(?:[^;'"$/\\-]++|'(?<!\b[eE]')[^';]*+'|-(?!-)|;(?<!\s(?i:stdin);))*+"""
)


def _split_sql_statements(text: bytes, state: int) -> tuple[list[bytes], int]:
    """Split SQL into statements, replacing each comment with a space and dropping COPY data rows."""
    if not state and _PLAIN_SQL.fullmatch(text):
        return text.split(b";"), 0
    open_span = _SPANS[state - 1] if state else _SqlSpan(b"", b"", b"", b"")
    pieces, fragments, state = [], [], 0
    for match in _SQL_STEP.finditer(open_span.lead + open_span.opener + text):
        fragments.append(match[_CODE])
        if match.lastindex == _END:
            pieces.append(b" ".join(fragments))
            fragments = []
        elif match.lastindex > _END:
            state = match.lastindex - _END
            fragments[-1] += (
                match[match.lastindex] if _SPANS[state - 1] in _QUOTES else b""
            )
            break
    pieces.append(b" ".join(fragments))
    pieces[0] = pieces[0].removeprefix(
        open_span.lead + (open_span.opener if open_span in _QUOTES else b"")
    )
    return pieces, state


CSV_RECORDS = Scanner("quoted value", 2, _split_csv_records, blank=b"")
SQL_STATEMENTS = Scanner(
    "statement", 1 + len(_SPANS), _split_sql_statements, blank=b" \t\r\n\f\v"
)
