"""Exact Jaccard set similarity join using vertical partitioning (based on Rong et al., 2017).

All n-grams are sorted into a global order, rarest first, which is range partitioned into fragments
with equal numbers of postings. Each set is split into one segment per fragment. A pair's overlap is
computed independently in each fragment, and the partial overlaps are summed per pair.

Only pairs that can reach the threshold are verified: they must share an n-gram early enough in both
sets for the remaining n-grams to supply the required overlap (prefix and positional filtering).
"""

from fractions import Fraction
from itertools import count, pairwise
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.components import connected_components
from shoptrail.llm.documents import stored
from shoptrail.llm.shingles import SKETCH_WORDS
from shoptrail.operators.skew import explode_salts, salt_column, skew_join

N_FRAGMENTS = 8
# Repeat leader passes while pending comparisons per prefix entry exceed this and keep shrinking.
COMPARISONS_PER_ENTRY = 8
MIN_PROGRESS = 0.2
# Entries per side of a tile when self-joining a long posting list.
TILE_SIDE = 256
_HASH_BITS = 57
_SKETCH = [f"sketch_{word}" for word in range(SKETCH_WORDS)]


class SetSimilarityJoin:
    """Similarity self-join of a materialised table of ``node``, ``grams`` and ``sketch``."""

    def __init__(
        self,
        sets: DataFrame,
        threshold: Fraction,
        scratch_dir: str,
        n_fragments: int = N_FRAGMENTS,
    ):
        self.threshold = threshold
        self.folder = scratch_dir
        self.n_fragments = n_fragments
        ordered_sets = self._order(sets)
        segments = ordered_sets.select(
            "node", F.posexplode("segments").alias("fragment", "ranks")
        )
        self.segments = segments.filter(F.size("ranks") > 0)
        self.prefixes = stored(self._prefix_entries(ordered_sets), scratch_dir)
        sketch_cols = (F.col("sketch")[i].alias(name) for i, name in enumerate(_SKETCH))
        self.sketches = sets.select("node", *sketch_cols)

    def links(self) -> DataFrame:
        """Return all matching ``left`` and ``right`` node pairs, with ``sizes`` and ``overlap``."""
        entries = self.prefixes.withColumn("label", F.col("node"))
        return self._linked(self._open_pairs(self._open_entries(entries)))

    def components(self) -> DataFrame:
        """Return the ``connected_components`` of ``links`` without enumerating each cluster's pairs.

        Sets that share a prefix n-gram are first compared with a single leader among them, which
        connects a cluster of near-duplicates in linear time. After that, only pairs that still span
        different components are verified. All such pairs are checked, so no link is missed.
        """
        entries = self.prefixes.withColumn("label", F.col("node"))
        labels = entries.select("node", "label").limit(0)
        comparison_budget = COMPARISONS_PER_ENTRY * self.prefixes.count()
        prev_pending = inf
        for iteration in count():
            # The first leader is the set with the lowest share of unique n-grams, as it is most
            # likely the original. Later leaders are chosen pseudo-randomly.
            score = (
                F.xxhash64("node", F.lit(iteration))
                if iteration
                else F.expr("rest / size")
            )
            labels = self._merged(labels, self._leader_pairs(entries, score))
            relabelled = entries.select(self.prefixes.columns).join(
                labels, "node", "left"
            )
            label = F.coalesce("label", "node")
            entries = self._open_entries(relabelled.withColumn("label", label))
            n_pending = entries.agg(F.sum("n_outside")).first()[0]
            if not n_pending:
                return labels
            if (
                n_pending <= comparison_budget
                or n_pending > (1 - MIN_PROGRESS) * prev_pending
            ):
                return self._merged(labels, self._open_pairs(entries))
            prev_pending = n_pending

    def _order(self, sets: DataFrame) -> DataFrame:
        """Return each set's ``size`` and ``segments``, omitting n-grams unique to that set.

        An n-gram's global rank is the bit length of its frequency, followed by its hash.
        """
        sized_sets = sets.withColumn("size", F.size("grams"))
        postings = sized_sets.select("node", "size", F.explode("grams").alias("gram"))
        frequencies = stored(
            postings.groupBy("gram").count().filter("count > 1"), self.folder
        )
        band = F.floor(F.log2("count"))
        band_counts = sorted(frequencies.groupBy(band).sum("count").collect())
        rank = F.shiftleft(band, _HASH_BITS) + F.shiftrightunsigned(
            "gram", 64 - _HASH_BITS
        )
        grouped = skew_join(postings, frequencies, ["gram"]).groupBy("node", "size")
        ordered_sets = grouped.agg(F.sort_array(F.collect_list(rank)).alias("ranks"))

        def build_segment(low: int, high: int) -> Column:
            return F.filter("ranks", lambda value: (value >= low) & (value < high))

        bounds = _balanced_bucket_bounds(band_counts, self.n_fragments)
        segments = F.array(
            *(build_segment(low, high) for low, high in pairwise(bounds))
        )
        candidates = ordered_sets.filter(
            F.size("ranks") >= self._least_overlap(F.col("size"))
        )
        return stored(
            candidates.select("node", "size", segments.alias("segments")), self.folder
        )

    def _least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set of this size needs to match any other set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return F.call_function(
            "div", size.cast("long") * numerator + denominator - 1, F.lit(denominator)
        )

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether two sets with this overlap and sum of sizes meet the Jaccard threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= size_sum.cast("long") * numerator
        )

    def _prefix_entries(self, ordered_sets: DataFrame) -> DataFrame:
        """Return one row per prefix n-gram, i.e. one that could be a pair's first common n-gram.

        ``rest`` is the number of n-grams from that position onwards.
        """
        ranks = F.flatten("segments")
        # Compute the size first: in the generator's select it would be re-evaluated per output row.
        with_counts = ordered_sets.withColumn("n_shared", F.size(ranks))
        prefix_length = F.col("n_shared") - self._least_overlap(F.col("size")) + 1
        prefix = F.posexplode(F.slice(ranks, 1, prefix_length.cast("int"))).alias(
            "place", "gram"
        )
        entries = with_counts.select("node", "size", "n_shared", prefix)
        return entries.select(
            "gram", "node", "size", F.expr("n_shared - place").alias("rest")
        )

    def _candidates(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct candidate pairs among entries ``a`` and ``b`` that share an n-gram."""
        size_sum = F.expr("a.size + b.size")
        candidates = pairs.filter("a.label != b.label")
        candidates = candidates.filter(
            self._suffices(F.least("a.rest", "b.rest"), size_sum)
        )
        left = F.least("a.node", "b.node")
        right = F.greatest("a.node", "b.node")
        return (
            candidates.select(left, right, size_sum)
            .toDF("left", "right", "sizes")
            .distinct()
        )

    def _leader_pairs(self, entries: DataFrame, score: Column) -> DataFrame:
        entry_cols = ["node", "size", "rest", "label"]
        top_entry = F.max(F.struct(score.alias("merit"), *entry_cols))
        leaders = entries.groupBy("gram").agg(top_entry.alias("a"))
        members = entries.select("gram", F.struct(*entry_cols).alias("b"))
        return self._candidates(
            skew_join(members, stored(leaders, self.folder), ["gram"])
        )

    def _open_entries(self, entries: DataFrame) -> DataFrame:
        """Return entries that pass the positional filter and whose n-gram spans several components.

        Of an n-gram's ``n_entries``, the ``n_outside`` that are not in its largest component are
        flagged ``is_outside``.
        """
        entries = stored(entries, self.folder)
        component_stats = entries.groupBy("gram", "label").agg(
            F.count("*").alias("n"), F.min("size").alias("smallest")
        )
        gram_stats = component_stats.groupBy("gram").agg(
            F.sum("n").alias("n_entries"),
            (F.sum("n") - F.max("n")).alias("n_outside"),
            F.max_by("label", "n").alias("largest"),
            F.min("smallest").alias("smallest"),
        )
        cross_component = skew_join(
            entries, stored(gram_stats.filter("n_outside > 0"), self.folder), ["gram"]
        )
        candidates = cross_component.filter(
            self._suffices(F.col("rest"), F.expr("size + smallest"))
        )
        flagged = candidates.withColumn("is_outside", F.expr("label != largest"))
        return stored(flagged.drop("largest", "smallest"), self.folder)

    def _open_pairs(self, entries: DataFrame) -> DataFrame:
        """Pair each entry outside the largest component with its posting list, in bounded tiles.

        Sketches are compared in the join condition, so clearly dissimilar pairs are never emitted.
        """
        entries = entries.join(self.sketches, "node")
        entry = F.struct("node", "size", "rest", "label", *_SKETCH)
        n_rows, n_cols = (
            F.ceil(F.col(name) / TILE_SIDE) for name in ("n_outside", "n_entries")
        )
        outside_entries = entries.filter("is_outside").select(
            "gram", salt_column(["node"], n_rows), explode_salts(n_cols), entry
        )
        all_entries = entries.select(
            "gram", explode_salts(n_rows), salt_column(["node"], n_cols), entry
        )
        join_keys = ["gram", "row", "column"]
        pairs = outside_entries.toDF(*join_keys, "a").join(
            all_entries.toDF(*join_keys, "b"), join_keys
        )
        hamming_distance = sum(
            F.bit_count(F.expr(f"a.{word} ^ b.{word}")) for word in _SKETCH
        )
        size_sum = F.expr("a.size + b.size")
        max_overlap = F.shiftright(size_sum - hamming_distance, 1)
        return self._candidates(pairs.filter(self._suffices(max_overlap, size_sum)))

    def _linked(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold."""
        fragment_id = explode_salts(F.lit(self.n_fragments))
        joined = pair_fragments = stored(pairs, self.folder).withColumn(
            "fragment", fragment_id
        )
        for side in ("right", "left"):
            segments = self.segments.toDF(side, "fragment", f"{side}_ranks")
            joined = skew_join(
                joined, segments, [side, "fragment"], profile=pair_fragments
            )
        partial_overlap = F.size(F.array_intersect("left_ranks", "right_ranks"))
        overlaps = joined.groupBy(pairs.columns).agg(
            F.sum(partial_overlap).alias("overlap")
        )
        return overlaps.filter(self._suffices(F.col("overlap"), F.col("sizes")))

    def _merged(self, labels: DataFrame, pairs: DataFrame) -> DataFrame:
        edges = self._linked(pairs).select("left", "right").union(labels)
        return connected_components(edges, self.folder)


def _balanced_bucket_bounds(
    band_counts: list[tuple[int, int]], n_fragments: int
) -> list[int]:
    """Return the rank boundaries of the fragments, given each frequency band's posting count.

    Hashes are uniformly distributed within a band, so its postings are too.
    """
    bands, sizes = np.array(band_counts or [(0, 1)]).T
    cumulative = np.cumsum(sizes)
    targets = cumulative[-1] * np.arange(1, n_fragments) / n_fragments
    idx = np.searchsorted(cumulative, targets)
    split_points = (
        bands[idx] + 1 - (cumulative[idx] - targets) / sizes[idx]
    ) * 2**_HASH_BITS
    return [0, *map(int, split_points), 2**63 - 1]
