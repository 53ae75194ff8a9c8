"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Installment statuses that count as a default.
DEFAULT_STATUSES = ("late", "missed", "written_off")

# Reporting date: an installment has matured when its due date is on or before it.
AS_OF = "2026-07-01"

# Actor recorded for a write whose feed row names none.
DEFAULT_ACTOR = "sqlite_session_user"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """``''`` becomes NULL; any other text, spaces included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def parse_date(c: str | Column) -> Column:
    """Strict ``yyyy-MM-dd`` text to a date; blank, NULL or invalid text gives NULL."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def is_defaulted(status: str | Column = "status") -> Column:
    """True for the default statuses, compared exactly (case and spaces kept)."""
    return F.coalesce(_col(status).isin(*DEFAULT_STATUSES), F.lit(False))


def is_matured(due_date: str | Column = "due_date", as_of: str = AS_OF) -> Column:
    """True when the (parsed) due date is on or before ``as_of``."""
    return F.coalesce(_col(due_date) <= F.lit(as_of).cast("date"), F.lit(False))


def ratio_half_up(num: str, den: str, places: int = 4, when_undefined: Column | None = None) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, from the exact fraction.

    Both arguments name non-negative integral columns.  The rounding is done in
    integer arithmetic, ``(num * 2s + den) div (2 * den)`` with ``s = 10^places``,
    so it never depends on how a double represents the quotient.  A zero or NULL
    denominator gives ``when_undefined`` (NULL by default).
    """
    scale = 10 ** places
    q = F.expr(f"(CAST(`{num}` AS DECIMAL(38,0)) * {2 * scale} + `{den}`) "
               f"div (2 * nullif(`{den}`, 0))")
    value = q.cast("double") / F.lit(float(scale))
    if when_undefined is None:
        return value
    return F.coalesce(value, when_undefined)


def node_uid(node_type: str | Column, node_id: str | Column) -> Column:
    """``c_<id>`` for a customer and ``m_<id>`` for a merchant."""
    prefix = F.when(_col(node_type) == "customer", F.lit("c_")).when(
        _col(node_type) == "merchant", F.lit("m_"))
    return F.concat(prefix, _col(node_id).cast("string"))


def sha256_hex(c: str | Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 text; NULL for NULL or ``''``."""
    return F.sha2(blank_to_null(c), 256)


def mask_email(c: str | Column) -> Column:
    """First character, ``***@``, then everything after the first ``@``.

    An address without ``@`` keeps only its first character and ``***@``.
    NULL or ``''`` gives NULL.
    """
    e = blank_to_null(c)
    at = F.instr(e, "@")
    rest = F.when(at > 0, e.substr(at + 1, F.length(e))).otherwise(F.lit(""))
    return F.concat(e.substr(1, 1), F.lit("***@"), rest)


def year_start(c: str | Column) -> Column:
    """1 January of the date's year; blank or invalid text gives NULL."""
    return F.trunc(parse_date(c), "year")
