"""Point-in-interval range joins that avoid generating every matching point-span pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit, sequence, when


def max_over_covering_spans(
    points: DataFrame, spans: DataFrame, keys: Sequence[str], point: str, value: str
) -> DataFrame:
    """For each key and integer `point`, return the maximum `value` among the key's spans that contain the point.

    A span runs from `first` to `last` inclusive, and null means unbounded on that side. Points with no
    matching span are omitted. `points` is read twice, so materialize it if it is expensive to compute.

    As in a segment tree, each span is decomposed into aligned power-of-two blocks, and each block is
    reduced to its maximum value before the shuffle. A point then joins to its containing block at each
    level. This allows an equi-join, and both sides grow only by a factor logarithmic in the points' range.
    """
    min_point, max_point = points.agg(F.min(point), F.max(point)).first()
    min_point, max_point = (0, 0) if min_point is None else (min_point, max_point)
    max_level = (max_point - min_point).bit_length()
    levels = explode(sequence(lit(0), lit(max_level)))

    # Positions are offsets from `min_point`, and `stop` is exclusive. At each level, blocks in [left, right)
    # lie fully inside the span. A boundary block is emitted only if its sibling is outside that range.
    begin = greatest(col("first") - min_point, lit(0))
    stop = when(col("last") < max_point, col("last") - min_point + 1).otherwise(
        1 << max_level
    )
    boundary_blocks = expr(
        "array(IF(left % 2 = 1, left, NULL), IF(right % 2 = 1, right - 1, NULL))"
    )
    blocks = (
        spans.select(*keys, value, begin.alias("begin"), stop.alias("stop"))
        .filter("begin < stop")
        .withColumn("level", levels)
        .withColumns(
            {
                "left": expr("-shiftright(-begin, level)"),
                "right": expr("shiftright(stop, level)"),
            }
        )
        .filter("left < right")
        .withColumn("block", explode(boundary_blocks))
        .filter("block IS NOT NULL")
        .groupBy(*keys, "level", "block")
        .agg(F.max(value).alias(value))
    )
    return (
        points.withColumn("level", levels)
        .withColumn("block", expr(f"shiftright({point} - ({min_point}), level)"))
        .join(blocks, [*keys, "level", "block"])
        .groupBy(*keys, point)
        .agg(F.max(value).alias(value))
    )
