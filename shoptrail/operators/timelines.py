"""As-of joins and validity intervals over change logs.

Both use a single window partitioned by key and ordered by time. To avoid skew, each hot key is
range-partitioned into slices using a bounded sample of its timestamps. Each slice after the first
starts with a null-timestamp row that carries forward the final state of the previous slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators import skew

SPLITS_PER_SHARD = 4
_SLICE = "_slice"
_PROBE = "_probe"
# Exclusive upper bound of the tiebreaker that spreads probes with equal timestamps across slices.
_TIEBREAKER_RANGE = 2**30


@dataclass(frozen=True)
class _Slices:
    """Range boundaries per hot key, stored in ``_cuts`` as ascending (time, tiebreaker) pairs."""

    cuts: DataFrame
    most_cuts: int
    keys: list[str]
    time: str

    @classmethod
    def draw(
        cls, df: DataFrame, keys: Sequence[str], time_col: str
    ) -> "_Slices | None":
        """Sample boundaries for roughly equal-sized slices, or return None if no key needs any."""
        keys, hot_keys = list(keys), skew.find_hot_keys(df, keys)
        if hot_keys is None:
            return None
        fraction = SPLITS_PER_SHARD * F.col(skew.SHARDS) / F.col(skew.ESTIMATED_ROWS)
        sampled = (
            df.join(hot_keys, keys)
            .filter(F.rand(1) < fraction)
            .withColumn("tie", (F.rand(2**32) * _TIEBREAKER_RANGE).cast("int"))
            .groupBy(keys)
            .agg(F.sort_array(F.collect_list(F.struct(time_col, "tie"))).alias("_cuts"))
        )
        collected = sampled.toArrow()
        boundaries = F.broadcast(
            df.sparkSession.createDataFrame(collected, sampled.schema)
        )
        return (
            cls(boundaries, max(map(len, collected["_cuts"])), keys, time_col)
            if collected
            else None
        )

    def assign(self, df: DataFrame, tie: Column) -> DataFrame:
        """Add the slice index (the number of boundaries at or before the row) by binary search."""
        position = F.struct(self.time, tie.alias("tie")).alias("_position")
        indexed = df.select("*", position, F.lit(0).alias(_SLICE))
        indexed = indexed.join(self.cuts, self.keys, "left")
        for power in reversed(range(self.most_cuts.bit_length())):
            candidate = F.col(_SLICE) + 2**power
            reached = F.get("_cuts", candidate - 1) <= F.col("_position")
            indexed = indexed.withColumn(
                _SLICE, F.coalesce(F.when(reached, candidate), _SLICE)
            )
        return indexed.select(*df.columns, _SLICE)

    def uncut(self, log: DataFrame) -> DataFrame:
        """Return the log rows of non-skewed keys, all assigned to slice 0."""
        return log.join(self.cuts, self.keys, "left_anti").withColumn(_SLICE, F.lit(0))

    def cut(self, log: DataFrame, value_cols: Sequence[str]) -> DataFrame:
        """Assign the maximum values per hot key and time to slices, and add carry-forward rows."""
        states = (
            log.join(self.cuts, self.keys, "left_semi")
            .groupBy(*self.keys, self.time)
            .agg(*(F.max(name).alias(name) for name in value_cols))
        )
        states = self.assign(states, tie=F.lit(-1))
        slice_ids = self.cuts.select(
            *self.keys, skew.explode_salts(F.size("_cuts")).alias(_SLICE)
        )
        window = Window.partitionBy(self.keys).orderBy(_SLICE)

        def forward_fill(name: str) -> Column:
            last_value = F.max_by(name, F.when(F.isnotnull(name), F.col(self.time)))
            return F.last(last_value, ignorenulls=True).over(window).alias(name)

        carry_forward = (
            states.unionByName(slice_ids, allowMissingColumns=True)
            .groupBy(*self.keys, _SLICE)
            .agg(*map(forward_fill, value_cols))
            .withColumn(_SLICE, F.col(_SLICE) + 1)
        )
        return states.unionByName(carry_forward, allowMissingColumns=True)


def as_of_join(
    probes: DataFrame,
    log: DataFrame,
    keys: Sequence[str],
    time_col: str,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join each probe row to the latest values for its key at or before its timestamp.

    Both inputs must have the key and time columns. The log's other columns are value columns, and
    each log row sets one and leaves the rest null. Wrap a value in a struct if a null should
    overwrite earlier values. Timestamp ties resolve to the greatest value. Each probe is returned
    exactly once, with nulls where no value is available yet. See ``skew_join`` for ``profile``.
    """
    value_cols = [name for name in log.columns if name not in (*keys, time_col)]
    log = log.dropna(subset=[*keys, time_col])
    probe_times = (probes if profile is None else profile).select(*keys, time_col)
    slices = _Slices.draw(
        probe_times.union(log.select(*keys, time_col)), keys, time_col
    )
    salt = skew.salt_column(probes.columns, _TIEBREAKER_RANGE)
    if slices:
        sliced_probes = slices.assign(probes, salt)
        sliced_log = slices.uncut(log).unionByName(slices.cut(log, value_cols))
    else:
        sliced_probes, sliced_log = (
            df.withColumn(_SLICE, F.lit(0)) for df in (probes, log)
        )
    salted_slice = F.when(skew.has_null_key(keys), salt).otherwise(F.col(_SLICE))
    window = (
        Window.partitionBy(*keys, _SLICE)
        .orderBy(time_col, _PROBE, *value_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced_probes.withColumns({_SLICE: salted_slice, _PROBE: F.lit(True)})
        .unionByName(sliced_log, allowMissingColumns=True)
        .withColumns(
            {name: F.last(name, ignorenulls=True).over(window) for name in value_cols}
        )
        .filter(_PROBE)
        .select(*probes.columns, *value_cols)
    )


def validity_intervals(
    log: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive equal values into ``[valid_from, valid_to)`` intervals.

    Null is treated as a regular value and ranks lowest on timestamp ties. The last interval of
    each key is open-ended.
    """
    log = log.dropna(subset=[*keys, time_col]).select(
        *keys, time_col, F.struct(value_col).alias("state")
    )
    window = Window.partitionBy(*keys, _SLICE).orderBy(time_col, "state")

    def build_intervals(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(
                "outdone", F.col(time_col).eqNullSafe(F.lead(time_col).over(window))
            )
            .filter(~F.col("outdone"))
            .withColumn(
                "repeated", F.col("state").eqNullSafe(F.lag("state").over(window))
            )
            .filter(~F.col("repeated") & F.isnotnull(time_col))
            .withColumn("valid_to", F.lead(time_col).over(window))
        )

    if slices := _Slices.draw(log, keys, time_col):
        # An interval left open at the end of a slice closes at the first interval of a later slice.
        # There is at most one such end time per boundary, which bounds the broadcast size.
        hot_intervals = build_intervals(slices.cut(log, ["state"]))
        next_start = F.lead(F.min(time_col)).over(
            Window.partitionBy(*keys).orderBy(_SLICE)
        )
        slice_ends = hot_intervals.groupBy(*keys, _SLICE).agg(
            next_start.alias("slice_end")
        )
        intervals = (
            hot_intervals.join(F.broadcast(slice_ends), [*keys, _SLICE], "left")
            .withColumn("valid_to", F.coalesce("valid_to", "slice_end"))
            .unionByName(build_intervals(slices.uncut(log)), allowMissingColumns=True)
        )
    else:
        intervals = build_intervals(log.withColumn(_SLICE, F.lit(0)))
    return intervals.select(
        *keys, F.col(time_col).alias("valid_from"), "valid_to", f"state.{value_col}"
    )
