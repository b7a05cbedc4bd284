"""Folded names for reports that look past case, blanks and Unicode form.

Spark has no built-in Unicode normalisation, so this one step is an
Arrow-batched pandas UDF; it only runs in audit reports, never in billing,
which always compares names exactly.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def fold_names(s: pd.Series) -> pd.Series:
    """Trim outer white space, put in NFC form, lower-case with Unicode rules."""
    return s.str.strip().str.normalize("NFC").str.lower()
