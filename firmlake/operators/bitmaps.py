"""Count changes exactly, using one bit per update id to deduplicate repeated deliveries.

Each bitmap is a 64-bit integer covering a block of consecutive ids. The feed's ids can be sparse,
so wider bitmaps would be mostly empty. Bitmaps are merged with bitwise OR, which allows map-side
aggregation before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.dates import utc_date
from firmlake.tables import CHANGE_BITMAPS, CHANGE_COUNTS


def change_bitmaps(changes: DataFrame) -> DataFrame:
    """Build bitmaps per UTC day and change type, skipping rows with a null timestamp or type."""
    day = utc_date("changed_at")
    bits = changes.dropna(subset=["changed_at", "change_type"]).select(
        F.trunc(day, "week").alias("week"),
        day.alias("change_date"),
        "change_type",
        F.expr("shiftright(update_id, 6) as block"),
        F.expr("shiftleft(1L, int(update_id & 63)) as ids"),
    )
    return union_bitmaps(bits)


def union_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge the bitmaps for each block with bitwise OR."""
    return bitmaps.groupBy(*CHANGE_BITMAPS.key).agg(F.bit_or("ids").alias("ids"))


def count_daily_changes(bitmaps: DataFrame) -> DataFrame:
    """Count ``changes`` per day and type from bitmaps already merged by :func:`union_bitmaps`."""
    return bitmaps.groupBy(*CHANGE_COUNTS.key).agg(
        F.sum(F.bit_count("ids")).alias("changes")
    )
