"""Export tables for use in external tools."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.jobs.common import run_concurrently
from firmlake.operators.frames import union_all
from firmlake.store.outputs import Outputs

EXPORT_FORMATS = ("parquet", "csv", "json")


def export_table(
    outputs: Outputs, name: str, df: DataFrame, formats: Sequence[str] = EXPORT_FORMATS
) -> DataFrame:
    """Publish ``df`` as ``<name>_<format>`` in each format, overwriting any previous export.

    Returns the union of the rows read back from each export, with a ``format`` column.
    """
    write_actions = (
        partial(outputs.publish, f"{name}_{fmt}", df, fmt) for fmt in formats
    )
    exports = run_concurrently(df.sparkSession, *write_actions)
    return union_all(
        export.rows.select(F.lit(fmt).alias("format"), "*")
        for fmt, export in zip(formats, exports, strict=True)
    )
