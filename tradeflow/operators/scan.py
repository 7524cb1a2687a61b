"""Running aggregates in message order that stay parallel under skew.

A plain ``Window.partitionBy(group).orderBy(offset)`` puts a whole group — a
topic partition, or one busy client's day — into a single task.  Here the
message order ``(partition, offset)`` is cut into blocks of ``block_rows``
offsets.  Rows are shuffled once, by (group, block), and each block computes
its running value.  The block totals are read off those same windowed rows
(which are already partitioned by block, so no second shuffle of the rows),
carried forward per group over the much smaller table of blocks, and joined
back.  No task sorts more than one block of one group, however hot the group,
and the input is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Offsets per block.  Bounds the rows one task sorts for a running aggregate
#: (65,536 slim rows, a few MB) and, for a topic partition of n messages,
#: makes the block table n/65,536 rows, carried forward in one task per
#: group: under ten million small rows even if one partition held 10^11
#: messages.  Smaller blocks give more parallel tasks on smaller inputs.
DEFAULT_BLOCK_ROWS = 1 << 16

_BLOCK = "_block"
_UPTO = "_upto"
_BEFORE = "_before"
_CARRY = "_carry"
_BLOCK_TOTAL = "_block_total"


def _unique(columns: list[str]) -> list[str]:
    return list(dict.fromkeys(columns))


def _window_aggregate(how: str, value: Column) -> Column:
    return {"sum": F.sum, "max": F.max, "count": F.count}[how](value)


def _carry_aggregate(how: str, value: Column) -> Column:
    return {"sum": F.sum, "max": F.max, "count": F.sum}[how](value)


def _combine(how: str, carry: Column, within: Column) -> Column:
    if how == "max":
        return F.greatest(carry, within)
    zero = F.lit(0) if how == "count" else F.lit(0.0)
    return F.coalesce(carry, zero) + F.coalesce(within, zero)


def running_aggregate(
    df: DataFrame,
    group: list[str],
    value: str | Column,
    how: str,
    out: str,
    *,
    inclusive: bool = True,
    position: tuple[str, str] = ("partition", "offset"),
    block_rows: int | None = None,
) -> DataFrame:
    """Add ``out``: the ``how`` (sum, count or max) of ``value`` over earlier rows of the group.

    Rows are ordered by ``position`` (partition, then offset).  With
    ``inclusive`` the row itself counts, otherwise only rows before it; a
    ``max`` over no rows is null, a ``sum`` or ``count`` over no rows is 0.
    Rows with a null group or position have no place in the order: they stay,
    count for no other row, and their ``out`` is null.
    ``block_rows`` defaults to :data:`DEFAULT_BLOCK_ROWS`.
    """
    partition, offset = position
    block_rows = DEFAULT_BLOCK_ROWS if block_rows is None else block_rows
    value_col = F.col(value) if isinstance(value, str) else value
    block_key = _unique([*group, partition, _BLOCK])
    present = F.lit(True)
    for name in _unique([*group, partition, offset]):
        present = present & F.col(name).isNotNull()
    blocked = df.where(present).withColumn(_BLOCK, F.floor(F.col(offset) / F.lit(block_rows)))

    in_block = Window.partitionBy(*block_key).orderBy(offset)
    within = blocked.withColumn(
        _UPTO, _window_aggregate(how, value_col).over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    )
    if not inclusive:
        within = within.withColumn(
            _BEFORE, _window_aggregate(how, value_col).over(in_block.rowsBetween(Window.unboundedPreceding, -1))
        )

    blocks = blocked.groupBy(*block_key).agg(_window_aggregate(how, value_col).alias(_BLOCK_TOTAL))
    earlier_blocks = Window.partitionBy(*group).orderBy(partition, _BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*block_key, _carry_aggregate(how, F.col(_BLOCK_TOTAL)).over(earlier_blocks).alias(_CARRY))

    running = F.col(_UPTO) if inclusive else F.col(_BEFORE)
    placed = (
        within.join(carry, on=block_key, how="left")
        .withColumn(out, _combine(how, F.col(_CARRY), running))
        .drop(_BLOCK, _UPTO, _BEFORE, _CARRY)
    )
    return placed.unionByName(df.where(~present).withColumn(out, F.lit(None).cast(placed.schema[out].dataType)))
