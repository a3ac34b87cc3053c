"""Extract the main text of web pages using line-block text density.

Markup is stripped to text lines, with blank lines wherever the layout changes. Density is the sum
of text lengths over a sliding window of lines, excluding links. The page is split into segments
where density drops to zero, and the main text is located by dense segments (surges), whose density
approaches the page's peak. Prose under a title also counts as dense. A comment section heading ends
the search, however long the comments are. ``<article>`` and ``<main>`` are only used to choose
between regions with dense segments, and an article with a dense segment is kept to its end.

Null, empty and boilerplate-only pages produce empty text. Malformed markup is parsed on a
best-effort basis, and long pages are not truncated. Pages are independent, so duplicate rows get
identical results. Other columns pass through, but an existing ``text`` column is overwritten.
"""

import re
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.batches import sliced_udf
from shoptrail.llm.markup import IN_ARTICLE, IN_MAIN, Line, extract_text_lines

WINDOW_LINES = 3
SURGE_RATIO = 0.5
# In a container with a dense segment, a window with this much text counts as prose, not a notice.
PARAGRAPH_CHARS = 150
# Comment section headings in English, German, French and Spanish.
_COMMENTS = "comments?|kommentare?|commentaires?|comentarios?"
_COMMENTS_HEADING = re.compile(
    rf"(?:(?:readers?'? |user |\d+ )?(?:{_COMMENTS})(?: ?\(\d+\))?|\d+ (?:replies|responses)"
    r"|(?:leave|add|post|write) a (?:comment|reply)):?",
    re.IGNORECASE,
)

Segment = tuple[int, list[Line]]


def with_main_text(
    pages: DataFrame,
    window_size: int = WINDOW_LINES,
    surge: float = SURGE_RATIO,
    html_col: str = "html",
) -> DataFrame:
    """Add ``text``, the main text blocks in page order with whitespace collapsed to single spaces.

    ``surge`` is the fraction of the page's peak density that a segment must reach to count as dense.
    """
    if window_size < 1 or not 0 <= surge <= 1:
        raise ValueError(
            "The window needs a line or more, and the surge is a share from 0 to 1"
        )

    def extract_batch(column: pa.Array) -> pa.Array:
        texts = [
            extract_main_text(page or "", window_size, surge)
            for page in column.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn(
        "text", sliced_udf(extract_batch, "string")(pages[html_col])
    )


def extract_main_text(
    html: str, window_size: int = WINDOW_LINES, surge: float = SURGE_RATIO
) -> str:
    """Extract the main text from a single HTML page."""
    segments = list(
        _split_segments(_truncate_at_comments(extract_text_lines(html)), window_size)
    )
    if not segments:
        return ""
    region_by_segment = _find_surges(segments, surge)
    main_regions = _select_main_regions(segments, set(region_by_segment.values()))
    dense_indices = [
        index for index, region in region_by_segment.items() if region in main_regions
    ]

    main_lines = []
    for index, (peak, lines) in enumerate(segments):
        # An article interrupted by a box or link list continues without a second dense segment.
        is_in_body = (
            lines[0].emphasis == IN_ARTICLE
            or dense_indices[0] <= index <= dense_indices[-1]
        )
        if lines[0].region in main_regions and (is_in_body or peak >= PARAGRAPH_CHARS):
            main_lines += lines
        elif index == dense_indices[0] - 1:
            main_lines += [line for line in lines[-window_size:] if line.is_title]
    return " ".join(line.text for line in main_lines)


def _truncate_at_comments(lines: list[Line]) -> list[Line]:
    """Truncate at the first non-article comments heading after prose, unless a title follows it."""
    has_prose = False
    for index, line in enumerate(lines):
        can_truncate = has_prose and line.is_heading and line.emphasis < IN_ARTICLE
        if can_truncate and _COMMENTS_HEADING.fullmatch(line.text):
            is_before_title = any(later.is_title for later in lines[index + 1 :])
            return lines if is_before_title else lines[:index]
        has_prose |= len(line.text) >= PARAGRAPH_CHARS and not line.is_link
    return lines


def _find_surges(segments: list[Segment], surge: float) -> dict[int, int]:
    """Map the index of each dense segment to its region.

    The densest prose in a titled region always qualifies, so a longer comment cannot displace it.
    """
    threshold = surge * max(peak for peak, _ in segments)
    titled_peaks = {
        line.region: 0 for _, lines in segments for line in lines if line.is_title
    }
    for peak, lines in segments:
        if lines[0].region in titled_peaks and peak >= PARAGRAPH_CHARS:
            titled_peaks[lines[0].region] = max(titled_peaks[lines[0].region], peak)
    return {
        index: lines[0].region
        for index, (peak, lines) in enumerate(segments)
        if peak >= threshold or peak == titled_peaks.get(lines[0].region)
    }


def _select_main_regions(segments: list[Segment], dense_regions: set[int]) -> set[int]:
    """Return the dense regions, except untitled ones that the markup separates from the body.

    A body region has a title and, unlike a teaser or lead-in, several paragraphs or the most text.
    """
    line_lengths: dict[int, list[int]] = {}
    emphasis, titled_regions = {}, set()
    for line in (line for _, lines in segments for line in lines):
        if line.region in dense_regions and not line.is_link:
            line_lengths.setdefault(line.region, []).append(len(line.text))
            emphasis[line.region] = line.emphasis
            if line.is_title:
                titled_regions.add(line.region)
    longest = max(line_lengths, key=lambda region: sum(line_lengths[region]))
    body_regions = [
        region
        for region in titled_regions
        if region == longest
        or sum(length >= PARAGRAPH_CHARS for length in line_lengths[region]) > 1
    ]
    if body_regions:
        min_emphasis = min(emphasis[region] for region in body_regions)
        return titled_regions | {
            region
            for region in dense_regions
            if min_emphasis <= emphasis[region] < IN_ARTICLE
        }
    if emphasis[longest] == IN_MAIN:
        return titled_regions | {region for region in dense_regions if emphasis[region]}
    return dense_regions


def _split_segments(lines: list[Line], window_size: int) -> Iterator[Segment]:
    """Yield the peak density and lines of each run of windows with nonzero density."""
    padding = [None] * window_size
    padded_lines: list[Line | None] = list(padding)
    for _, region_lines in groupby(lines, lambda line: line.region):
        padded_lines += [*region_lines, *padding]
    weights = (
        len(line.text) if line and not line.is_link else 0 for line in padded_lines
    )
    prefix_sums = list(accumulate(weights, initial=0))
    densities = [
        after - before for before, after in zip(prefix_sums, prefix_sums[window_size:])
    ]
    for has_text, run in groupby(
        range(len(densities)), lambda start: densities[start] > 0
    ):
        if has_text:
            starts = list(run)
            run_start, run_end = starts[0], starts[-1] + 1
            yield max(densities[run_start:run_end]), padded_lines[
                run_start + window_size - 1 : run_end
            ]
