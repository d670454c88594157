"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentinel_to_null(c: Column | str, token: str) -> Column:
    """NULL where the value is exactly ``token`` (case-sensitive), else the value."""
    return F.nullif(_col(c), F.lit(token))


def decimal_comma(c: Column | str) -> Column:
    """Read a decimal written with a comma ('193,0' -> 193.0). Every comma becomes
    a dot, so a thousands separator ('1.234,5') and other bad text give NULL."""
    return F.replace(_col(c), F.lit(","), F.lit(".")).try_cast("double")


def with_fallback(value: Column | str, prefix: str, code: Column | str) -> Column:
    """``value``, else ``prefix + code + ')'``. Like SQL ``concat``, the fallback
    is NULL when the code is NULL."""
    return F.coalesce(_col(value), F.concat(F.lit(prefix), _col(code), F.lit(")")))
