"""Row selection that keeps expensive expressions evaluated once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column, columns: list[str | Column] | None = None) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, with ``columns`` (default: all).

    Equivalent to ``where(condition).select(columns)``, but expressed as a
    generator: the optimizer pushes a filter below the projection that
    computes its inputs, evaluating parses twice, while it leaves a
    generator in place.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (columns or df.columns)]
    return df.select(F.inline(F.filter(F.array(F.struct(*cols)), lambda _: F.coalesce(condition, F.lit(False)))))
