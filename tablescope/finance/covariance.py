"""Per-basket covariance matrices in long format."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.finance.panel import DAYS_PER_YEAR, Returns
from tablescope.operators.skew import lookup_join
from tablescope.runtime.batches import to_matrix
from tablescope.runtime.sizing import task_count

TILE_SIZE = 128


def compute_covariances(
    members: DataFrame, returns: Returns, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Compute the annualised sample `covariance` for each pair in a basket with `symbol_a` <= `symbol_b`.

    A large basket's matrix is split into square tiles, each computed independently as one matrix product.
    This replicates each return series once per tile rather than once per pair.
    """
    basket_window = Window.partitionBy("basket_id")
    tile_keys = ["basket_id", "row_band", "column_band"]
    banded_members = members.withColumns(
        {
            "band": F.floor(
                (F.row_number().over(basket_window.orderBy("symbol")) - 1) / tile_size
            ),
            "last_band": F.floor((F.count("*").over(basket_window) - 1) / tile_size),
        }
    )
    tile_members = (
        banded_members.withColumn("other", F.explode(F.sequence(F.lit(0), "last_band")))
        .selectExpr(
            "basket_id",
            "symbol",
            "band",
            "least(band, other) row_band",
            "greatest(band, other) column_band",
        )
        .repartition(task_count(members), *tile_keys)
    )

    def compute_tile(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("symbol")
        series = to_matrix(group["returns"])
        bands = group["band"].to_numpy()
        row_idx, col_idx = np.nonzero(
            np.triu(np.outer(bands == key[1].as_py(), bands == key[2].as_py()))
        )
        covariances = pa.nulls(len(row_idx), pa.float64())
        if series.shape[1] >= 2:
            covariances = (
                np.atleast_2d(np.cov(series))[row_idx, col_idx] * DAYS_PER_YEAR
            )
        pairs = {
            "symbol_a": group["symbol"].take(row_idx),
            "symbol_b": group["symbol"].take(col_idx),
        }
        return pa.table(
            {
                "basket_id": group["basket_id"].take(row_idx),
                **pairs,
                "covariance": covariances,
            }
        )

    id_type = members.schema["basket_id"].dataType.simpleString()
    tiles = lookup_join(tile_members, returns.table, "symbol", "inner").groupBy(
        tile_keys
    )
    return tiles.applyInArrow(
        compute_tile,
        f"basket_id {id_type}, symbol_a string, symbol_b string, covariance double",
    )
