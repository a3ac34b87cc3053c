"""Format conversations for training: validate turn order and add role markers and loss masks.

A chat template defines each role's markers and which roles may follow it. This forms a
finite-state machine whose state is the previous turn's role. The data stays at one row per turn,
so no conversation has to fit in memory.

Turns are ordered by ``turn`` (nulls last), with ties broken by role and text. Duplicate rows are
separate turns. Null text is treated as empty, a null role as an unknown role with an empty name,
and rows with a null ``conv_id`` as one conversation. A turn that is out of order or has an unknown
role is flagged but still formatted, so no data is dropped. Other columns are ignored.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_SLICE = 4_096


@dataclass(frozen=True)
class Role:
    """A role's turn markers, allowed transitions and loss mask settings."""

    name: str
    opening: str
    closing: str
    followed_by: Sequence[str]
    may_begin: bool = False
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template.

    ``unknown`` holds the markers before an unknown role's name, after its name, and after its text.
    """

    roles: Sequence[Role]
    begin: str = "<s>"
    unknown: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    escape: str = "␛"

    def __post_init__(self):
        if len(self.escape) != 1 or any(
            len(m) < 2 or self.escape in m for m in self.markers
        ):
            raise ValueError(
                "Markers need two characters or more, none of them the one escape"
            )
        openings = [self.begin, self.unknown[0], *(role.opening for role in self.roles)]
        if any(
            sum(other.startswith(opening) for other in openings) > 1
            for opening in openings
        ):
            raise ValueError(
                "No opening marker may begin another, or turns could not be read back"
            )

    @property
    def markers(self) -> list[str]:
        """All distinct markers in the template, sorted."""
        role_markers = (
            marker for role in self.roles for marker in (role.opening, role.closing)
        )
        return sorted({self.begin, *self.unknown, *role_markers})

    def escaped(self, text: Column) -> Column:
        """Double each escape character and insert one after the first character of each marker."""
        pattern = "|".join(map(_escape_regex, [self.escape, *self.markers]))
        return F.regexp_replace(text, f"(?s)(?={pattern}).", f"$0\\{self.escape}")

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by ``escaped``."""
        return F.regexp_replace(text, f"(?s){_escape_regex(self.escape)}(.)", "$1")

    def by_role(
        self, name: Column, value: Callable[[Role], object], default: object
    ) -> Column:
        """Return ``value(role)`` for the role in the ``name`` column, or ``default`` if unknown."""
        cases = (F.when(name == role.name, value(role)) for role in self.roles)
        return F.coalesce(*cases, F.lit(default))


INSTRUCTION_TEMPLATE = Template(
    roles=(
        Role("system", "[SYS]", "[/SYS]", ["user"], may_begin=True),
        Role("user", "[INST]", "[/INST]", ["assistant"], may_begin=True),
        Role(
            "assistant",
            "[REPLY]",
            "</s>",
            ["user", "tool"],
            may_end=True,
            loss_on_text=True,
        ),
        Role("tool", "[TOOL]", "[/TOOL]", ["assistant", "tool"]),
    )
)


def format_turns(
    turns: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Apply the chat template, returning one row per turn.

    The columns are ``conv_id``, zero-based ``position``, ``is_last``, ``role``, ``in_order`` and
    ``segments``. Segments are structs of ``text`` and ``loss``. Concatenating their texts in
    position order gives the full conversation, whose final turn is flagged by ``is_last``.
    """
    role, prev_role = F.col("role"), F.col("state")
    is_valid_start = template.by_role(role, lambda r: r.may_begin, False)
    is_valid_transition = template.by_role(
        prev_role, lambda r: role.isin(*r.followed_by), False
    )
    before_name, after_name, after_text = template.unknown
    unknown_opening = F.concat(
        F.lit(before_name), template.escaped(role), F.lit(after_name)
    )
    bos = F.when(F.col("position") == 0, template.begin).otherwise("")

    def build_segment(text: Column, has_loss: Callable[[Role], bool]) -> Column:
        return F.struct(
            text.alias("text"), template.by_role(role, has_loss, False).alias("loss")
        )

    opening = template.by_role(role, lambda r: r.opening, unknown_opening)
    closing = template.by_role(role, lambda r: r.closing, after_text)
    segments = F.array(
        build_segment(F.concat(bos, opening), lambda r: False),
        build_segment(template.escaped(F.col("text")), lambda r: r.loss_on_text),
        build_segment(closing, lambda r: r.loss_on_closing),
    )
    in_order = F.when(prev_role.isNull(), is_valid_start).otherwise(is_valid_transition)
    formatted = _with_states(turns).withColumns(
        {"in_order": in_order, "segments": segments}
    )
    return formatted.select(
        "conv_id", "position", "is_last", "role", "in_order", "segments"
    )


def validate_conversations(
    formatted: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Return each conversation's first invalid position (``first_fault``) and ``accepted`` flag.

    A conversation is accepted if every turn is in order and the last role is allowed to end it.
    """
    first_invalid = F.min(F.when(~F.col("in_order"), F.col("position")))
    is_valid_end = template.by_role(F.col("role"), lambda r: r.may_end, False)
    accepted = first_invalid.isNull() & F.max_by(is_valid_end, "position")
    return formatted.groupBy("conv_id").agg(
        first_invalid.alias("first_fault"), accepted.alias("accepted")
    )


def parse_turn(rendered: Column, template: Template = INSTRUCTION_TEMPLATE) -> Column:
    """Parse a turn's ``role`` and original ``text`` from its concatenated segment text alone."""
    openings = "|".join(_escape_regex(role.opening) for role in template.roles)
    before_name, after_name, after_text = map(_escape_regex, template.unknown)
    closings = "|".join(
        [after_text, *(_escape_regex(role.closing) for role in template.roles)]
    )
    prefix = f"(?s)^(?:{_escape_regex(template.begin)})?(?:({openings})|{before_name}(.*?){after_name})"
    opening, name = (F.regexp_extract(rendered, prefix, group) for group in (1, 2))
    role_cases = (F.when(opening == role.opening, role.name) for role in template.roles)
    text = F.regexp_extract(rendered, rf"{prefix}(.*)(?:{closings})\z", 3)
    return F.struct(
        F.coalesce(*role_cases, template.unescaped(name)).alias("role"),
        template.unescaped(text).alias("text"),
    )


def _with_states(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` and ``state`` (the previous role, null for the first turn).

    Conversations are partitioned into slices by turn number. A slice needs only the sizes and last
    role of the preceding slices, so a very large conversation is spread over many tasks.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    slice_key = F.struct(
        "conv_id", F.floor(F.col("turn") / TURNS_PER_SLICE).alias("number")
    )
    sliced_turns = turns.select(slice_key.alias("slice"), "turn", role, text)
    last_role = F.max(F.struct(F.isnull("turn"), "turn", "role"))["role"]
    slices = sliced_turns.groupBy("slice").agg(
        F.count("*").alias("size"), last_role.alias("last_role")
    )
    conv_window = Window.partitionBy("slice.conv_id").orderBy(
        F.asc_nulls_last("slice.number")
    )
    slice_states = slices.select(
        "slice",
        (F.sum("size").over(conv_window) - F.col("size")).alias("turns_before"),
        F.lag("last_role").over(conv_window).alias("entry_state"),
        F.isnull(F.lead("size").over(conv_window)).alias("is_last_slice"),
    )
    slice_window = Window.partitionBy("slice").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    return sliced_turns.join(slice_states, "slice").select(
        "slice.conv_id",
        (F.col("turns_before") + F.row_number().over(slice_window) - 1).alias(
            "position"
        ),
        (F.col("is_last_slice") & F.isnull(F.lead("role").over(slice_window))).alias(
            "is_last"
        ),
        F.coalesce(F.lag("role").over(slice_window), "entry_state").alias("state"),
        "role",
        "text",
    )


def _escape_regex(marker: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in marker)
