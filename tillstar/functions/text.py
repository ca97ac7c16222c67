"""Unicode normalisation of dimension text.

Spark has no built-in Unicode normalisation, so this one helper runs as an
Arrow-batched pandas UDF. It is applied to dimension rows (one per product),
never to the fact table, so its cost does not grow with the sales volume.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc_trim_lower(s: pd.Series) -> pd.Series:
    return s.str.strip(" ").str.normalize("NFC").str.lower()


def merged_label(c: str | Column) -> Column:
    """Surrounding spaces removed, NFC form, lower case: one label per spelling variant."""
    return _nfc_trim_lower(F.col(c) if isinstance(c, str) else c)
