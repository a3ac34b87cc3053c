"""Detect benchmark contamination in training text, including edited or reworded items.

Each position in an item gets a seed: the shortest rare n-gram starting there, or the longest if
none is rare. Rarity is estimated from word frequencies across the corpus. Corpus n-grams are joined
to the seeds, and the passage around each hit is scored against the item by Smith-Waterman
alignment. Items are processed in blocks, so any number can share a seed or be candidates for one
document. Only a bounded-size Bloom filter is broadcast, so the benchmark can be any size.

Words are case-insensitive runs of letters and digits. Null or empty text matches nothing, nor does
an item shorter than the longest seed, since it would appear in prose by chance. Both inputs are
deduplicated by id and text, and null ids are reported as null. Texts are searched in full, other
columns are ignored, and an empty input on either side produces no matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm import alignment
from shoptrail.llm.batches import slice_batches
from shoptrail.llm.bloom import BloomFilter
from shoptrail.llm.documents import DOC_KEY, assign_doc_keys, stored
from shoptrail.llm.words import Words
from shoptrail.operators.skew import explode_salts, salt_column, skew_join
from shoptrail.session import shuffle_partitions
from shoptrail.sources.scratch import working_folder

# Controls the size of each unit of work; does not affect results.
ITEMS_PER_BLOCK = 64
_ALIGNMENT_SCHEMA = "id long, variant int, doc_id long, item long, score int, similarity double, start int, end int"


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for selecting rare seeds and accepting alignments as matches.

    A seed is rare if its probability, assuming independent words, is at most ``max_chance``. A
    passage matches if it reaches ``min_similarity`` times the item's perfect score, or the score of
    ``ample_words`` matching words. An item of up to ``few_words`` words must appear in full, and a
    longer one must reach at least the score of that many matching words.
    """

    seed_lengths: tuple[int, ...] = (2, 3, 5)
    max_chance: float = 1e-7
    min_similarity: float = 0.5
    ample_words: int = 13
    few_words: int = 8

    def least_score(self, n_words: int) -> float:
        """Return the minimum score for a passage to match an item of ``n_words`` words."""
        required_words = min(self.min_similarity * n_words, self.ample_words)
        return alignment.MATCH_SCORE * max(required_words, min(n_words, self.few_words))


DEFAULT_CRITERIA = MatchCriteria()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item.

    ``docs`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` and ``text``. Each row
    has the best passage's ``score``, its ``similarity`` (fraction of a perfect score), and its
    ``start`` and exclusive ``end`` word offsets. Ties go to the earliest passage.
    """
    with working_folder(docs.sparkSession, "decontamination") as scratch_dir:
        items = stored(_build_item_table(benchmark, criteria), scratch_dir)
        matches = stored(_copies(docs, items, criteria, scratch_dir), scratch_dir)
        with_item_ids = matches.join(items.select("item", "item_id").distinct(), "item")
        return stored(
            with_item_ids.select(
                "doc_id", "item_id", "score", "similarity", "start", "end"
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving the columns unchanged."""
    with working_folder(docs.sparkSession, "decontamination") as scratch_dir:
        items = stored(_build_item_table(benchmark, criteria), scratch_dir)
        contaminated = stored(
            _copies(docs, items, criteria, scratch_dir).select(*DOC_KEY)
        )
    return (
        assign_doc_keys(docs)
        .join(contaminated, DOC_KEY, "left_anti")
        .select("record.*")
    )


def _build_item_table(benchmark: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Hash each item's ``words`` and n-grams. Items with identical words share an ``item`` key."""
    names = [
        "item_id",
        "words",
        *(f"grams_{length}" for length in criteria.seed_lengths),
    ]

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.normalised(batch["text"])
            columns = [
                pa.ListArray.from_arrays(words.bounds, words.hashes.view(np.int64))
            ]
            for length in criteria.seed_lengths:
                starts = words.window_starts(length)
                offsets = np.searchsorted(starts, words.bounds)
                columns.append(
                    pa.ListArray.from_arrays(
                        offsets, words.window_hashes(starts, length)
                    )
                )
            yield pa.record_batch([batch["doc_id"], *columns], names)

    schema = ", ".join(["item_id long", *(f"{name} array<long>" for name in names[1:])])
    items = (
        assign_doc_keys(benchmark, "item_id")
        .select("doc_id", "text")
        .mapInArrow(hash_items, schema)
    )
    eligible_items = items.where(F.size("words") >= max(criteria.seed_lengths))
    return eligible_items.withColumn("item", F.xxhash64("words"))


def _copies(
    docs: DataFrame, items: DataFrame, criteria: MatchCriteria, scratch_dir: str
) -> DataFrame:
    texts = assign_doc_keys(docs).drop("record")
    items = stored(items.drop("item_id").dropDuplicates(["item"]), scratch_dir)
    seeds = stored(
        _select_seeds(_with_word_log_probs(items, texts, scratch_dir), criteria),
        scratch_dir,
    )
    hits = stored(
        _find_seed_hits(texts, BloomFilter(seeds.select("gram")), criteria), scratch_dir
    )
    pairs = stored(_pairs(hits, seeds, scratch_dir), scratch_dir)
    pairs = skew_join(pairs, items.select("item", "words"), ["item"])
    candidates = pairs.groupBy(*DOC_KEY, "block").agg(
        F.collect_list(F.struct("item", "words", "diagonals")).alias("suspected")
    )
    return _align_candidates(
        _with_texts(stored(candidates, scratch_dir), texts), criteria
    ).distinct()


def _pairs(hits: DataFrame, seeds: DataFrame, scratch_dir: str) -> DataFrame:
    """Return candidate document-item pairs with their ``diagonals`` and ``block`` number.

    Each seed's items are salted across shards and its hits are replicated to every shard, so no
    join key has too many items.
    """
    n_shards = F.ceil(F.count("*") / ITEMS_PER_BLOCK).alias("shards")
    shard_counts = stored(seeds.groupBy("gram").agg(n_shards), scratch_dir)
    salt = salt_column(["item", "item_place"], F.col("shards"))
    salted_seeds = stored(
        skew_join(seeds, shard_counts, ["gram"]).withColumn("shard", salt), scratch_dir
    )
    replicated_hits = skew_join(hits, shard_counts, ["gram"]).withColumn(
        "shard", explode_salts(F.col("shards"))
    )
    seed_matches = skew_join(
        replicated_hits.drop("shards"), salted_seeds.drop("shards"), ["gram", "shard"]
    )
    diagonals = F.collect_set(F.expr("place - item_place")).alias("diagonals")
    item_index = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy("item")) - 1
    pairs = seed_matches.groupBy(*DOC_KEY, "item").agg(diagonals)
    return pairs.withColumn("block", F.floor(item_index / ITEMS_PER_BLOCK))


def _with_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each block to its document text, repartitioning blocks after the first to avoid skew."""
    first_blocks = texts.join(candidates.where("block = 0"), DOC_KEY)
    extra_blocks = candidates.where("block > 0")
    if extra_blocks.isEmpty():
        return first_blocks
    n_partitions = shuffle_partitions(texts.sparkSession)
    return first_blocks.unionByName(
        texts.join(extra_blocks, DOC_KEY).repartition(n_partitions, *DOC_KEY, "block")
    )


def _with_word_log_probs(
    items: DataFrame, texts: DataFrame, scratch_dir: str
) -> DataFrame:
    """Add ``log_chances``, the log of each word's relative frequency in the corpus."""
    item_words = items.select("item", F.posexplode("words").alias("place", "word"))
    word_filter = BloomFilter(item_words.select("word"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes = Words.normalised(batch["text"]).hashes.view(np.int64)
            words, counts = np.unique(
                hashes[word_filter.passing(hashes)], return_counts=True
            )
            # Count all other words under the sentinel 0 so the counts sum to the corpus size.
            other_count = len(hashes) - counts.sum()
            yield pa.record_batch(
                {"word": np.append(words, 0), "n": np.append(counts, other_count)}
            )

    partial_counts = texts.select("text").mapInArrow(count_words, "word long, n long")
    counts = stored(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), scratch_dir
    )
    total = counts.agg(F.sum("n")).first()[0] or 0
    log_prob = F.log((F.coalesce("n", F.lit(0)) + 1) / (total + 1)).alias("value")
    log_probs = F.sort_array(F.collect_list(F.struct("place", log_prob)))["value"]
    with_counts = skew_join(item_words, counts, ["word"], "left")
    return items.join(
        with_counts.groupBy("item").agg(log_probs.alias("log_chances")), "item"
    )


def _select_seeds(items: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Select the shortest rare ``gram`` per ``item`` and ``item_place``, or else the longest."""

    def annotate_ngrams(length: int) -> Column:
        def annotate_ngram(ngram: Column, position: Column) -> Column:
            word_log_probs = F.slice("log_chances", position + 1, length)
            log_prob = F.aggregate(word_log_probs, F.lit(0.0), lambda acc, x: acc + x)
            return F.struct(
                ngram.alias("gram"),
                position.alias("item_place"),
                F.lit(length).alias("length"),
                (log_prob <= log(criteria.max_chance)).alias("is_rare"),
            )

        return F.transform(f"grams_{length}", annotate_ngram)

    all_ngrams = F.concat(*map(annotate_ngrams, criteria.seed_lengths))
    ngrams = items.select("item", F.inline(all_ngrams))
    is_longest = F.col("length") == max(criteria.seed_lengths)
    by_position = ngrams.where(F.col("is_rare") | is_longest).groupBy(
        "item", "item_place"
    )
    return by_position.agg(F.min_by("gram", "length").alias("gram"))


def _find_seed_hits(
    texts: DataFrame, seed_filter: BloomFilter, criteria: MatchCriteria
) -> DataFrame:
    """Return the document key, ``place`` and ``gram`` of each n-gram passing the seed filter."""

    def scan_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.normalised(batch["text"])
            for length in criteria.seed_lengths:
                starts = words.window_starts(length)
                ngrams = words.window_hashes(starts, length)
                hits = seed_filter.passing(ngrams)
                keys = batch.select(DOC_KEY).take(words.rows[starts[hits]])
                columns = [*keys.columns, words.places(starts[hits]), ngrams[hits]]
                yield pa.record_batch(columns, [*DOC_KEY, "place", "gram"])

    return texts.mapInArrow(scan_ngrams, "id long, variant int, place long, gram long")


def _align_candidates(candidates: DataFrame, criteria: MatchCriteria) -> DataFrame:
    schema = StructType.fromDDL(_ALIGNMENT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def score_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.normalised(batch["text"])
            matches = []
            texts = np.split(words.hashes.view(np.int64), words.bounds[1:-1])
            keys = batch.select([*DOC_KEY, "doc_id"]).to_pylist()
            for key, text, pairs in zip(keys, texts, batch["suspected"]):
                for pair in pairs:
                    item, diagonals = (
                        pair[n].values.to_numpy() for n in ("words", "diagonals")
                    )
                    if best_match := _find_best_match(item, text, diagonals, criteria):
                        matches.append(
                            {**key, "item": pair["item"].as_py(), **best_match}
                        )
            yield pa.RecordBatch.from_pylist(matches, arrow_schema)

    return candidates.mapInArrow(score_candidates, schema)


def _find_best_match(
    item: np.ndarray, text: np.ndarray, diagonals: np.ndarray, criteria: MatchCriteria
) -> dict | None:
    """Return the item's best alignment in the text, or None if it misses the minimum score.

    A diagonal is the offset where an exact copy of the item would start, given a seed hit. Each
    passage is padded by the most insertions an alignment can have while keeping a positive score.
    Overlapping passages are merged before alignment.
    """
    padding = len(item) * alignment.MATCH_SCORE // -alignment.GAP_SCORE
    diagonals = np.sort(diagonals)
    split_indices = np.flatnonzero(np.diff(diagonals) > len(item) + 2 * padding) + 1
    min_score = criteria.least_score(len(item))
    passages = []
    for cluster in np.split(diagonals, split_indices):
        offset = max(cluster[0] - padding, 0)
        passage = text[offset : cluster[-1] + len(item) + padding]
        if alignment.score_upper_bound(item, passage) >= min_score:
            passages.append((alignment.align(item, passage), offset, passage))
    if not passages:
        return None
    best, offset, passage = max(passages, key=lambda scored: scored[0].score)
    if best.score < min_score:
        return None
    return {
        "score": best.score,
        "similarity": best.score / (alignment.MATCH_SCORE * len(item)),
        "start": offset + alignment.find_passage_start(item, passage, best),
        "end": offset + best.passage_end,
    }
