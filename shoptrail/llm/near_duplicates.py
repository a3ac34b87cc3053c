"""Detect near-duplicate documents by the exact Jaccard similarity of their word n-grams.

Documents with identical shingle sets are first collapsed into one node, and nodes that provably
have no match are pruned (see ``shingles``). The rest go through the vertically partitioned join in
``set_join``. Nothing is sampled or capped, so the result equals an all-pairs comparison.

Text is split on ASCII whitespace, with A to Z lowercased. A text of fewer than n words yields one
shingle. A null or blank text has an empty set and matches nothing. Rows with the same id and text
count as one document, different texts with the same id are separate documents, and null ids sort
last. Other columns are ignored, and empty input produces no rows.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm import repeats, shingles
from shoptrail.llm.documents import DOC_KEY, assign_doc_keys, stored
from shoptrail.llm.set_join import SetSimilarityJoin
from shoptrail.operators.skew import skew_join
from shoptrail.sources.scratch import working_folder

SHINGLE_WORDS = 5
THRESHOLD = 0.8


def groups(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the minimum id in the document's connected component, including its own.
    """
    grouped = _with_group_representatives(docs, n, threshold, id_col, text_col).select(
        "doc_id", "size", "head.doc_id"
    )
    return grouped.toDF("doc_id", "n_shingles", "component_id")


def keep_one_per_group(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to the lowest-id row per group (see ``groups``), leaving columns unchanged."""
    grouped = _with_group_representatives(docs, n, threshold, id_col, text_col)
    representatives = grouped.filter("id = head.id AND variant = head.variant")
    retained_docs = assign_doc_keys(docs, id_col, text_col).join(
        representatives, DOC_KEY, "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY).orderBy(F.hash(F.to_json("record")))
    )
    return (
        retained_docs.select("record", row_number.alias("copy"))
        .filter("copy = 1")
        .select("record.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    Each set is identified by the minimum id of its documents. The schemas are (``left_id``,
    ``right_id``, ``similarity``) and (``doc_id``, ``set_id``). The pair count is quadratic in the
    number of near duplicates; ``groups`` does not need to enumerate the pairs.
    """
    with working_folder(docs.sparkSession, "similar-pairs") as scratch_dir:
        profiles, nodes, similarity_join = _prepare_similarity_join(
            docs, n, threshold, id_col, text_col, scratch_dir
        )
        edges = stored(similarity_join.links(), scratch_dir)
        for side in ("left", "right"):
            endpoints = nodes.select("node", "head").toDF(side, f"{side}_head")
            edges = skew_join(edges, endpoints, [side])
        set_ids = F.sort_array(F.array("left_head", "right_head"))["doc_id"]
        pairs = edges.select(
            set_ids[0], set_ids[1], F.expr("overlap / (sizes - overlap)")
        )
        members = skew_join(profiles, nodes.select("digest", "head"), ["digest"])
        return (
            stored(pairs.toDF("left_id", "right_id", "similarity")),
            stored(members.select("doc_id", F.col("head.doc_id").alias("set_id"))),
        )


def _prepare_similarity_join(
    docs: DataFrame,
    n: int,
    threshold: float,
    id_col: str,
    text_col: str,
    scratch_dir: str,
) -> tuple[DataFrame, DataFrame, SetSimilarityJoin]:
    """Build row profiles, a ``node`` per distinct set with its first document, and the set join."""
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word or more, and the threshold must be in (0, 1]"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = assign_doc_keys(docs, id_col, text_col).drop("record")
    profiles = stored(
        shingles.profiles(texts, n, ratio, repeats.estimate_bucket_count(docs))
    )
    distinct_sets = profiles.filter("size > 0").groupBy("digest")
    nodes = distinct_sets.agg(
        F.min(F.struct(*DOC_KEY, "doc_id")).alias("head"),
        F.bool_and("may_link").alias("may_link"),
    )
    nodes = stored(
        nodes.withColumn("node", F.monotonically_increasing_id()), scratch_dir
    )
    candidates = texts.join(
        nodes.filter("may_link").select("node", "head.id", "head.variant"), DOC_KEY
    )
    shingle_sets = shingles.build_shingle_table(
        candidates.dropDuplicates(DOC_KEY).select("node", "text"), n
    )
    return (
        profiles,
        nodes,
        SetSimilarityJoin(stored(shingle_sets, scratch_dir), ratio, scratch_dir),
    )


def _with_group_representatives(
    docs: DataFrame, n: int, threshold: float, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's profile with ``head``, the key and id of its group's first document."""
    with working_folder(docs.sparkSession, "near-duplicates") as scratch_dir:
        profiles, nodes, similarity_join = _prepare_similarity_join(
            docs, n, threshold, id_col, text_col, scratch_dir
        )
        labelled = nodes.join(similarity_join.components(), "node", "left")
        label = F.coalesce("label", "node").alias("label")
        labelled = stored(labelled.select("digest", "head", label), scratch_dir)
        first_docs = stored(
            labelled.groupBy("label").agg(F.min("head").alias("head")), scratch_dir
        )
        representatives = stored(
            skew_join(labelled.drop("head"), first_docs, ["label"]).drop("label")
        )
    grouped = skew_join(profiles, representatives, ["digest"], "left")
    return grouped.withColumn("head", F.coalesce("head", F.struct(*DOC_KEY, "doc_id")))
