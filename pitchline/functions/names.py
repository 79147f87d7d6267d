"""Name columns used to match roster players with squad-page cards."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _fold_one(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s.replace("Đ", "Dj"))
    return "".join(c for c in decomposed if not unicodedata.combining(c))


@pandas_udf(T.StringType())
def _fold_batch(names: pd.Series) -> pd.Series:
    return names.map(_fold_one, na_action="ignore")


def fold_names(name: Column | str) -> Column:
    """Accent-free form of a name: capital 'Đ' becomes 'Dj', then NFKD, then combining marks dropped.

    Case and white space are kept; letters without a decomposition ('Ø', 'ß', 'đ')
    survive. Spark has no Unicode normalisation, so this one step runs as a
    vectorised UDF over Arrow batches.
    """
    name = F.col(name) if isinstance(name, str) else name
    return _fold_batch(name)


def last_names(name: Column | str) -> Column:
    """Text after the last space, or the whole string."""
    name = F.col(name) if isinstance(name, str) else name
    return F.substring_index(name, " ", -1)


def name_initials(name: Column | str) -> Column:
    """First character, not folded; NULL for an empty or missing name."""
    name = F.col(name) if isinstance(name, str) else name
    return F.nullif(F.substring(name, 1, 1), F.lit(""))


def ascii_lower(s: Column) -> Column:
    """Lower-case A-Z only; every other character is left as it is."""
    return F.translate(s, _UPPER, _LOWER)
