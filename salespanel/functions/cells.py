"""Rules for raw period cells.

A cell is text exactly as the collector wrote it. It is acceptable when it is
empty (null or only spaces), a missing-value token, or a plain number: an
optional sign, ASCII digits and an optional fraction, with spaces around
allowed. Anything else (``1,234``, ``约300``, full-width digits) is a bad cell
that rejects its file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salespanel.constants import MISSING_TOKENS

BLANK_PATTERN = r"^ *\z"
NUMBER_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"

EMPTY = "empty"
TOKEN = "token"
NEGATIVE = "negative"
DECIMAL = "decimal"
INTEGER = "integer"
BAD = "bad"


def is_blank(cell: Column) -> Column:
    """True for null or only-space cells."""
    return cell.isNull() | F.coalesce(cell.rlike(BLANK_PATTERN), F.lit(False))


def is_token(cell: Column) -> Column:
    """True for the exact missing-value tokens (case matters)."""
    return F.coalesce(cell.isin(*MISSING_TOKENS), F.lit(False))


def is_number(cell: Column) -> Column:
    """True for a plain decimal number, spaces around allowed."""
    return F.coalesce(cell.rlike(NUMBER_PATTERN), F.lit(False))


def is_valid_cell(cell: Column) -> Column:
    """True when the cell passes the cell rule; never null."""
    return is_blank(cell) | is_token(cell) | is_number(cell)


def is_bad_cell(cell: Column) -> Column:
    return ~is_valid_cell(cell)


def cell_sales(cell: Column) -> Column:
    """Units sold in a cell: its number, or 0.0 for blanks and missing tokens.

    Only numbers are cast, so the result does not depend on ANSI mode.
    """
    return F.when(is_number(cell), F.trim(cell).try_cast("double")).otherwise(F.lit(0.0))


def valid_cell_sales(cell: Column) -> Column:
    """As :func:`cell_sales` for the cells of a valid file, whose text needs no second test.

    What is not a number there is a blank or a missing-value token.
    """
    return F.coalesce(F.nanvl(cell.try_cast("double"), F.lit(0.0)), F.lit(0.0))


PLAIN_DIGITS_PATTERN = r"^[0-9]+\z"


def cell_kind(cell: Column) -> Column:
    """Classify a cell as empty, token, negative, decimal, integer or bad.

    Null cells and bare digit runs are by far the most frequent, so they are
    decided first with the cheapest tests.
    """
    trimmed = F.trim(cell)
    return (
        F.when(cell.isNull(), F.lit(EMPTY))
        .when(cell.rlike(PLAIN_DIGITS_PATTERN), F.lit(INTEGER))
        .when(is_blank(cell), F.lit(EMPTY))
        .when(is_token(cell), F.lit(TOKEN))
        .when(is_number(cell) & trimmed.startswith("-"), F.lit(NEGATIVE))
        .when(is_number(cell) & trimmed.contains("."), F.lit(DECIMAL))
        .when(is_number(cell), F.lit(INTEGER))
        .otherwise(F.lit(BAD))
    )


_TOKENS_ALT = "|".join(r"\Q" + t + r"\E" for t in MISSING_TOKENS)
_SEP = "\u0001"
# One cell of a joined line: blank, token or number, and then the end of the
# cell (lookahead), so the alternatives never overlap and the repetition can
# be possessive (no backtracking on long lines). Bare digits, the most frequent
# cells, are tried first.
_CELL = r"(?:[0-9]++| *|" + _TOKENS_ALT + r"| *[+-]?[0-9]+(?:\.[0-9]+)? *)(?=" + _SEP + "|\\z)"
# A whole line's cells joined by U+0001, null cells dropped.
LINE_PATTERN = "^" + _CELL + "(?:" + _SEP + _CELL + r")*+\z"


def all_cells_valid(cells: Column) -> Column:
    """True when every cell of the array passes the cell rule: one regex per line.

    Null cells join as empty pieces (blank, so valid). A cell holding the
    separator itself would split into pieces, so the line counts as settled
    only when the joined text has exactly one separator fewer than cells.
    Everything here is code-generated; no per-cell lambda runs.
    """
    joined = F.array_join(cells, _SEP, "")
    n_separators = F.length(joined) - F.length(F.replace(joined, F.lit(_SEP), F.lit("")))
    return F.coalesce(
        (F.size(cells) == 0) | (joined.rlike(LINE_PATTERN) & (n_separators == F.size(cells) - 1)),
        F.lit(False),
    )


def count_bad_cells(cells: Column) -> Column:
    """Number of bad cells in an array of cells, without exploding it.

    Most lines are clean, so a single regex over the joined line settles them;
    only lines failing it are checked cell by cell.
    """
    return F.when(all_cells_valid(cells), F.lit(0)).otherwise(F.size(F.filter(cells, is_bad_cell)))


def count_cells_of_kind(cells: Column, kind: str) -> Column:
    return F.size(F.filter(cells, lambda c: cell_kind(c) == F.lit(kind)))
