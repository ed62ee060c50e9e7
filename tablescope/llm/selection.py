"""Filter a corpus by id, avoiding a shuffle of the document text where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_IDS = 2_000_000


def filter_by_ids(
    docs: DataFrame, ids: DataFrame, most_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Semi-join `docs` with `ids`, a single-column DataFrame of integer ids whose column name is the join key.

    The ids are counted first and broadcast if there are at most `most_broadcast`; otherwise both sides are shuffled.
    """
    return docs.join(
        F.broadcast(ids) if ids.count() <= most_broadcast else ids, ids.columns, "semi"
    )
