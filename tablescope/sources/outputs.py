"""Output writers that overwrite previous results on a rerun, but never unrelated files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from tablescope.functions.names import columns
from tablescope.runtime.storage import list_directory


def result_writer(
    df: DataFrame, path: str, extension: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising `FileExistsError` if `path` holds anything but a previous result."""

    def is_output_entry(name: str) -> bool:
        is_data = name.startswith("part-") and name.endswith(f".{extension}")
        is_partition = bool(partition_by) and name.startswith(f"{partition_by[0]}=")
        return is_data or is_partition or name in ("_SUCCESS", "_temporary")

    unexpected_entries = [
        name
        for name in list_directory(df.sparkSession, path)
        if not is_output_entry(name)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]!r}, which is not part of an earlier result"
        )
    writer = df.write.mode("overwrite")
    return writer.partitionBy(*partition_by) if partition_by else writer


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet and return a scan of the output, so that downstream steps do not recompute it."""
    result_writer(df, path, "parquet", partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema).parquet(path).select(columns(df.columns))
    )
