"""Labelled documents in bounded number, on which the classifiers are trained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values that a hash of a row falls into.
STEPS = 1 << 30


def sample_per_class(labelled: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each class, or all of a smaller class; none without a label.

    Rows are chosen by a hash of their ``doc_id``, so every run chooses the same.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    shares = [(row[label], int(STEPS * min(1.0, size / row["count"])))
              for row in labelled.groupBy(label).count().collect()]
    if not shares:
        return labelled.limit(0)
    share = F.create_map(*[F.lit(x) for pair in shares for x in pair])[F.col(label)]
    return labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(STEPS)) < share)
