"""Text rendering that must match the report headings and CSV cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(x: Column) -> Column:
    """A double written as Python writes a float: ``45.0``, ``2.5``, ``None``.

    Whole numbers below 1e16 print with one decimal (Spark's own cast would
    switch to ``1.0E7`` at ten million); other values use Spark's shortest
    decimal form.
    """
    whole = (F.abs(x) < F.lit(1e16)) & (x == F.floor(x))
    return (F.when(x.isNull(), F.lit("None"))
            .when(F.isnan(x), F.lit("nan"))
            .when(whole, F.concat(x.cast("decimal(20,0)").cast("string"), F.lit(".0")))
            .otherwise(x.cast("string")))


def none_text(s: Column) -> Column:
    """A string as Python's f-string renders it: NULL becomes ``None``."""
    return F.coalesce(s, F.lit("None"))


def json_string_array(arr: Column) -> Column:
    """A JSON array of strings (NULL elements written as ``null``)."""
    return F.when(arr.isNotNull(), F.to_json(arr))


def code_points(s: Column) -> Column:
    """Length in Unicode code points (Spark's ``char_length``)."""
    return F.char_length(s)


def csv_cell(s: Column) -> Column:
    """One CSV field (RFC 4180): quoted when it holds a comma, quote, line
    break or edge white space, with quotes doubled; NULL is an empty field
    and the empty string is written as ``""``."""
    needs_quotes = s.rlike('[",\\r\\n]|^\\s|\\s$')
    quoted = F.concat(F.lit('"'), F.regexp_replace(s, '"', '""'), F.lit('"'))
    return (F.when(s.isNull(), F.lit(""))
            .when(s == F.lit(""), F.lit('""'))
            .when(needs_quotes, quoted)
            .otherwise(s))


def number_cell(text: Column) -> Column:
    """One CSV field with the text of a number, which never needs quotes."""
    return F.coalesce(text, F.lit(""))
