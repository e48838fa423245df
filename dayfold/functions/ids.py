"""Id normal forms for variant detection.

The rollups compare ids as exact text.  To find ids that are probably the same
entity written differently (case, outer white space, full-width digits), an id
is mapped to its Unicode NFKC form, stripped of outer white space and
lower-cased.  Spark has no built-in Unicode normalisation, so this one step is
an Arrow-batched pandas UDF; everything around it stays in built-in operators.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with each task, so executors need not have the
# package installed to run the normal-form UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normal_form(value: str | None) -> str | None:
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).strip().lower()


@F.pandas_udf(T.StringType())
def normal_id(ids: pd.Series) -> pd.Series:
    """NFKC form, outer white space removed, lower-cased; NULL stays NULL."""
    return ids.map(_normal_form, na_action="ignore")


def normal_id_column(id_col: Column) -> Column:
    return normal_id(id_col)
