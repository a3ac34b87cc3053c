"""Parse formatted conversations to verify that no text or loss flag was lost."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from shoptrail.llm.chat import INSTRUCTION_TEMPLATE, Template, parse_turn

_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 binary, loss_chars long, loss_sha256 binary,"
    " formatted_chars long, in_order boolean"
)
_ROWS_PER_BATCH = 10_000


def audit_conversations(
    formatted: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute sizes and SHA-256 digests for each conversation in the output of ``format_turns``.

    ``turns_sha256`` covers the role and text parsed from every formatted turn, each followed by a
    line feed. ``loss_sha256`` covers the unescaped text included in the loss. Hashing is
    sequential, so turns are streamed in order without collecting the conversation in memory.

    A conversation that is complete and in order within one batch is hashed map-side. Only the
    turns of the remaining conversations are shuffled again.
    """
    rendered = F.concat_ws("", "segments.text")
    loss_text = F.concat_ws(
        "", F.filter("segments", lambda segment: segment["loss"])["text"]
    )
    turn = parse_turn(rendered, template)
    audit_fields = F.struct(
        "position",
        "is_last",
        F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
        .cast("binary")
        .alias("parsed"),
        template.unescaped(loss_text).alias("trained"),
        F.length(rendered).alias("length"),
        "in_order",
    )
    turns = formatted.select("conv_id", audit_fields.alias("turn"))
    key_field = turns.schema["conv_id"]
    digests_field = StructField("digests", StructType.fromDDL(_DIGEST_SCHEMA))
    final_schema = StructType([key_field, digests_field])
    partial_schema = StructType(
        [key_field, digests_field, turns.schema["turn"]]
    ).toNullable()
    final_arrow_schema = to_arrow_schema(final_schema)
    partial_arrow_schema = to_arrow_schema(partial_schema)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(_digest_complete_conversations(batch.to_pylist())),
                partial_arrow_schema,
            )

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digest_rows = (
            _digest_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(digest_rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), final_arrow_schema)

    partial = turns.mapInArrow(pre_aggregate, partial_schema)
    ordered = partial.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn.position"
    )
    hex_digests = {
        name: F.lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")
    }
    return (
        ordered.mapInArrow(finalize_digests, final_schema)
        .select("conv_id", "digests.*")
        .withColumns(hex_digests)
    )


def _digest_complete_conversations(rows: list[dict]) -> Iterator[dict]:
    """Replace each complete, contiguous conversation with its digest row; pass other rows through."""
    for conv_id, group in groupby(rows, itemgetter("conv_id")):
        group = list(group)
        is_contiguous = all(row["turn"]["position"] == i for i, row in enumerate(group))
        yield from (
            [_digest_conversation(conv_id, group)]
            if is_contiguous and group[-1]["turn"]["is_last"]
            else group
        )


def _digest_conversation(conv_id: object, rows: Iterable[dict]) -> dict:
    """Build a conversation's digest row from its ordered turns, or return a precomputed one."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    in_order = True
    for row in rows:
        if (turn := row["turn"]) is None:
            return row
        turns_hash.update(turn["parsed"])
        loss_hash.update(turn["trained"].encode())
        n_turns += 1
        loss_chars += len(turn["trained"])
        formatted_chars += turn["length"]
        in_order &= turn["in_order"]
    digests = {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.digest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.digest(),
        "formatted_chars": formatted_chars,
        "in_order": in_order,
    }
    return {"conv_id": conv_id, "digests": digests}
