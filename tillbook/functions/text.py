"""Text normalization for matching."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, translate, trim


def match_form(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters only; null if the result is empty."""
    return nullif(translate(trim(text), ascii_uppercase, ascii_lowercase), lit(""))
