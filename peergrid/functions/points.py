"""Classify a rubric item's raw points token.

An assessment item stores ``points`` as the JSON token the reviewer's
client sent.  The reports accept only JSON numbers:

* a number token (``4``, ``2.5``, ``-1``, ``1e1``; white space around it,
  tabs and line ends included, is ignored) is ``ok`` and gives its value as a double;
* the token ``NaN`` is ``nan`` and gives NULL;
* anything else -- a quoted string such as ``"5"``, ``true``, ``null`` or a
  missing field (SQL NULL) -- is ``invalid`` and gives NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON number grammar (RFC 8259): optional minus, integer part without
# leading zeros, optional fraction, optional exponent.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

OK, NAN, INVALID = "ok", "nan", "invalid"


def _token(raw: Column) -> Column:
    return F.trim(raw, F.lit(" \t\r\n"))


def points_status(raw: Column) -> Column:
    token = _token(raw)
    return (F.when(token.rlike(JSON_NUMBER), F.lit(OK))
            .when(token == F.lit("NaN"), F.lit(NAN))
            .otherwise(F.lit(INVALID)))


def points_value(raw: Column) -> Column:
    token = _token(raw)
    return F.when(token.rlike(JSON_NUMBER), token.try_cast("double"))
