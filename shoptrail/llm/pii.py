"""Finding and masking personal data with built-in functions only.

For each kind of data a regular expression proposes spans, leftmost first and without overlap. A
validator confirms or drops each proposal, and the words around it raise or lower its score.

A null or empty text has no spans and is left as it is. Rows are independent, so repeated rows get
equal results and no other column is looked at. No pattern backtracks over a long run or recurses
into one, so very long texts are searched whole.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.expressions import bind, evaluate_once, prefix_scan

MIN_SCORE = 50
CONTEXT_CHARS = 40
CONTEXT_BONUS = 30
CONTEXT_PENALTY = 20
# Words which suggest that a number identifies a thing and not a person.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "isbn",
    "order",
    "invoice",
    "serial",
    "sku",
    "tracking",
    "build",
)


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. ``score`` is from 0 to 100, before the context is weighed."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    score: int
    context_words: Sequence[str]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""

    def weighted(digit: Column, place: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (place % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), weighted)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an IBAN without spaces has the right ISO 7064 check digits."""

    def extend(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), extend) == 1


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    return F.when(
        F.length(_extract_digits(match)).between(12, 19),
        passes_luhn(_extract_digits(match)),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _is_issuable_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


_PHONE_WORDS = ("phone", "tel", "telephone", "telefon", "mobile", "call", "fax")
# The scores of these stay at MIN_SCORE or above in any context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
        90,
        ("email", "mail", "contact", "write"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ipv4_address,
        70,
        ("ip", "address", "host", "server", "client"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        80,
        ("card", "credit", "debit", "visa", "mastercard", "amex"),
    ),
    Recognizer("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 70, _PHONE_WORDS),
)
# Numbers without a checksum or a telling prefix count only where the context vouches for them.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        _is_iban,
        90,
        ("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_issuable_ssn,
        40,
        ("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(].)(?<![0-9][ .-].)[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{4}\b",
        _is_phone,
        30,
        _PHONE_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Add or replace ``pii``: the spans found, by their start and then in the recognizers' order.

    A span has its ``kind``, its ``score``, ``start`` and ``end`` in code points from 0, the end
    exclusive, and the same in UTF-8 bytes. Spans of different kinds may overlap.
    """
    return docs.withColumn(
        "pii", evaluate_once(_detect_spans(docs[text], recognizers, min_score))
    )


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Replace each span by its kind, as in ``[EMAIL]``. Overlapping spans share the first's."""
    found = F.struct(
        docs[text].cast("binary").alias("bytes"),
        _detect_spans(docs[text], recognizers, min_score).alias("spans"),
    )
    return docs.withColumn(text, evaluate_once(bind(found, _mask_spans)))


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: int
) -> Column:
    text = F.coalesce(text, F.lit(""))
    proposed = (
        _candidate_spans(text, recognizer, rank)
        for rank, recognizer in enumerate(recognizers)
    )
    return F.sort_array(
        F.filter(F.concat(*proposed), lambda span: span["score"] >= min_score)
    )


def _candidate_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """A recognizer's matches as spans. Their places follow from the lengths of the gaps between."""

    def locate(matches: Column, gaps: Column) -> Column:
        def ends(length: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                F.transform(matches, lambda m, i: length(gaps[i]) + length(m)), add
            )

        def span(match: Column, i: Column, end: Column) -> Column:
            return F.struct(
                (end["chars"][i + 1] - F.length(match)).alias("start"),
                F.lit(rank).alias("rank"),
                end["chars"][i + 1].alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score_match(recognizer, match, gaps[i], gaps[i + 1]).alias("score"),
                (end["bytes"][i + 1] - F.octet_length(match)).alias("byte_start"),
                end["bytes"][i + 1].alias("byte_end"),
            )

        both = F.struct(
            ends(F.length).alias("chars"), ends(F.octet_length).alias("bytes")
        )
        return bind(
            both, lambda end: F.transform(matches, lambda match, i: span(match, i, end))
        )

    def spans(matches: Column) -> Column:
        located = bind(
            F.split(text, recognizer.pattern), lambda gaps: locate(matches, gaps)
        )
        return F.when(F.size(matches) > 0, located).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), spans)


def _score_match(
    recognizer: Recognizer, match: Column, before: Column, after: Column
) -> Column:
    """Null unless the validator confirms the match."""
    reach = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(" ", F.right(before, reach), F.left(after, reach))

    def mentions(words: Sequence[str]) -> Column:
        choices = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
        return context.rlike(rf"(?iU)\b(?:{choices})\b").cast("int")

    bonus = CONTEXT_BONUS * mentions(recognizer.context_words)
    penalty = CONTEXT_PENALTY * mentions(NEGATIVE_CONTEXT_WORDS)
    score = F.least(recognizer.score + bonus - penalty, F.lit(100))
    return F.when(recognizer.confirm(match), score) if recognizer.confirm else score


def _mask_spans(found: Column) -> Column:
    """Cuts by bytes, as finding a code point would walk the text again for every span."""
    content, spans = found["bytes"], found["spans"]

    def between(start: Column, end: Column) -> Column:
        return F.substr(content, start + 1, end - start).cast("string")

    def assemble(masked_to: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            start = span["byte_start"]
            return F.when(
                start >= masked_to[i], F.concat(between(masked_to[i], start), label)
            )

        rest = between(F.element_at(masked_to, -1), F.length(content))
        return F.concat(F.concat_ws("", F.transform(spans, piece)), rest)

    return bind(prefix_scan(spans["byte_end"], F.greatest), assemble)
