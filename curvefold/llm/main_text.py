"""Extract the main text of web pages using the line-block text density distribution.

Once the markup is stripped, an article is a dense run of long lines, while the rest of a page is
short lines far apart. Summing line lengths over a sliding window gives a density curve that rises
above a threshold where the article starts and drops to zero where it ends. The curve covers all
lines. Semantic containers (article and main elements) are only used as hints to interpret it.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from curvefold.functions.columns import quoted
from curvefold.llm.frames import with_computed_columns
from curvefold.llm.markup import PAGE, Line, strip_markup
from curvefold.llm.ragged import to_binary_array

_MENU_LINK_DENSITY = 0.6
_MENU_MIN_LINKS = 3

# Density weight of a label, such as a slogan, that lies outside the page's semantic containers.
_ISOLATED_LABEL_WEIGHT = 0.001


def _blank_menu_lines(lines: list[Line]) -> list[Line]:
    """Replace link-heavy menu lines with gaps. A single link in an article is kept as a paragraph."""
    is_link_heavy = [
        line.n_linked > _MENU_LINK_DENSITY * len(line.text) for line in lines
    ]
    content_lines, gap = [], 0
    for i, line in enumerate(lines):
        in_list = (
            line.n_links >= _MENU_MIN_LINKS
            or sum(is_link_heavy[max(i - 1, 0) : i + 2]) > 1
        )
        if is_link_heavy[i] and (in_list or line.zone == PAGE and line.gap):
            gap += line.gap + (line.zone == PAGE)
        else:
            line.gap, gap = line.gap + gap, 0
            content_lines.append(line)
    return content_lines


def _weighted_length(line: Line, label_weight: float) -> float:
    weight = label_weight if line.is_label and not line.mark else 1
    return weight * max(len(line.text) - line.n_linked, 1)


@dataclass(slots=True)
class _Segment:
    """A run of lines between two zero-density gaps, all in the same semantic container.

    ``height`` is the peak density, and ``surges`` is whether it reaches the density threshold.
    """

    lines: list[Line]
    height: float
    surges: bool

    @property
    def mark(self) -> int:
        return self.lines[0].mark

    @property
    def zone(self) -> int:
        return self.lines[0].zone

    @property
    def n_body_chars(self) -> int:
        return sum(
            len(line.text)
            for line in self.lines
            if not (line.is_label or line.is_heading)
        )

    def may_open_story(self) -> bool:
        return self.surges or not all(line.is_label for line in self.lines)

    def may_close_story(self) -> bool:
        return self.surges or self.n_body_chars > 0


def _split_at_gaps(densities: Sequence[float]) -> Iterator[slice]:
    start = 0
    for has_text, run in groupby(densities, bool):
        end = start + len(list(run))
        if has_text:
            yield slice(start, end)
        start = end


def _count_dense_chars(segments: Iterable[_Segment]) -> int:
    return sum(
        len(line.text)
        for segment in segments
        if segment.surges
        for line in segment.lines
    )


def _titles_by_container(lines: list[Line]) -> dict[int, Line]:
    """Map each semantic container to its first title, falling back to a title directly before it."""
    boundaries = (
        (prev, line) for prev, line in pairwise(lines) if prev.zone < line.zone
    )
    preceding = {line.mark: prev for prev, line in boundaries if prev.is_title}
    return preceding | {
        line.mark: line for line in reversed(lines) if line.is_title and line.mark
    }


def _drop_text_outside_article(
    segments: list[_Segment], titles: dict[int, Line]
) -> list[_Segment]:
    """Drop the text around a semantic container if density and titles confirm it is the article.

    The container must have the highest peak density, more dense text than its surroundings, and a
    title while its surroundings have none.
    """
    peak = max(segments, key=attrgetter("height"))
    if not (title := titles.get(peak.mark)):
        return segments
    outside = [segment for segment in segments if segment.zone < peak.zone]
    inside = (segment for segment in segments if segment.mark == peak.mark)
    other_titles = (
        line.is_title and line is not title
        for segment in outside
        for line in segment.lines
    )
    if any(other_titles) or _count_dense_chars(outside) >= _count_dense_chars(inside):
        return segments
    return [segment for segment in segments if segment.zone >= peak.zone]


def _select_article_lines(
    lines: list[Line], segments: list[_Segment], min_chars: int
) -> list[Line]:
    """Return the lines of dense segments, plus the sparser segments of articles, in page order.

    A semantic container counts as an article if it has a dense segment, at least ``min_chars`` of
    body text in total, or the page's only title. Leading and trailing labels that are separated
    from it by a gap are excluded.
    """
    titles = _titles_by_container(lines)
    has_one_title = sum(line.is_title for line in lines) == 1
    line_numbers = set()
    for container, group in groupby(
        _drop_text_outside_article(segments, titles), attrgetter("mark")
    ):
        candidates = list(group)
        selected = [segment for segment in candidates if segment.surges]
        has_article = (
            bool(selected)
            or sum(segment.n_body_chars for segment in candidates) >= min_chars
        )
        if container and has_article or container in titles and has_one_title:
            first = next(
                (i for i, segment in enumerate(candidates) if segment.may_open_story()),
                0,
            )
            ends = (
                i for i, segment in enumerate(candidates) if segment.may_close_story()
            )
            selected = candidates[first : max(ends, default=first) + 1]
            if container in titles:
                line_numbers.add(titles[container].number)
        line_numbers.update(
            line.number for segment in selected for line in segment.lines
        )
    return [line for line in lines if line.number in line_numbers]


@dataclass(frozen=True)
class LineBlockExtractor:
    """Main text extractor based on line-block density.

    Attributes:
        window: Number of lines per block. Density drops to zero after this many consecutive blank lines.
        surge_chars: Density threshold, in characters per block.
        surge_share: Caps the threshold at this fraction of the longest block, for pages with little text.
    """

    window: int = 3
    surge_chars: int = 250
    surge_share: float = 0.6

    def distribution(self, lengths: Sequence[float]) -> list[float]:
        """Return the rolling sum of line lengths over the window ending at each line."""
        return [
            sum(lengths[max(0, end - self.window) : end])
            for end in range(1, len(lengths) + 1)
        ]

    def _surge(self, densities: Iterable[float]) -> float:
        return min(self.surge_chars, self.surge_share * max(densities, default=0))

    def _surging(self, regions: Mapping[int, Sequence[float]]) -> list[int]:
        """Return the page regions that reach the density threshold when measured separately."""
        peaks = {
            region: max(self.distribution(lengths))
            for region, lengths in regions.items()
        }
        threshold = self._surge(peaks.values())
        return [region for region, peak in peaks.items() if peak >= threshold > 0]

    def dense_ranges(self, lengths: Sequence[float]) -> Iterator[slice]:
        """Return the line ranges between zero-density gaps whose peak reaches the threshold."""
        densities = self.distribution(lengths)
        threshold = self._surge(densities)
        return (
            span
            for span in _split_at_gaps(densities)
            if max(densities[span]) >= threshold
        )

    def _stretches(self, lines: list[Line]) -> list[_Segment]:
        """Split the lines into segments wherever the density drops to zero.

        Each semantic container is placed after its surrounding text, separated by a gap, so an
        embedded card neither inherits the density of the article it interrupts nor splits it in two.
        """
        after_title = {line.number for prev, line in pairwise(lines) if prev.is_title}
        rows: list[Line | None] = []
        for _, group in groupby(
            sorted(lines, key=attrgetter("mark")), attrgetter("mark")
        ):
            for line in group:
                n_blank = (
                    0 if line.number in after_title else min(line.gap, self.window)
                )
                rows += [None] * n_blank + [line]
            rows += [None] * self.window
        label_weight = _ISOLATED_LABEL_WEIGHT if any(line.mark for line in lines) else 1
        lengths = [_weighted_length(line, label_weight) if line else 0 for line in rows]
        densities = self.distribution(lengths)
        dense_spans = set(self.dense_ranges(lengths))
        return [
            _Segment(
                [line for line in rows[span] if line],
                max(densities[span]),
                span in dense_spans,
            )
            for span in _split_at_gaps(densities)
        ]

    def extract(self, page: str) -> str:
        """Extract the main text from one HTML page."""
        if not (lines := _blank_menu_lines(strip_markup(page, self._surging))):
            return ""
        article_lines = _select_article_lines(
            lines, self._stretches(lines), self.surge_chars
        )
        return "\n\n".join(line.text for line in article_lines)


def extract_main_text(
    pages: DataFrame,
    html: str = "html",
    text: str = "text",
    extractor: LineBlockExtractor = LineBlockExtractor(),
) -> DataFrame:
    """Add a column with the main text of each full HTML page, without a shuffle.

    Text blocks are separated by an empty line. Menus, headers, footers, sidebars, notices, adverts,
    forms and reader comments are removed. A page that is null or has no main text yields an empty
    string. Invalid UTF-8 is decoded as U+FFFD.

    Every dense segment is kept, except less dense ones around a titled article or main element with
    more dense text, so equally dense segments need no tie-break. Duplicate rows get the same result,
    and empty input gives empty output. Other columns are preserved, but an existing column with the
    name given by ``text`` is overwritten.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        raw_pages = to_binary_array(batch).to_numpy(zero_copy_only=False)
        return [
            [extractor.extract(page.decode(errors="replace")) for page in raw_pages]
        ]

    return with_computed_columns(pages, html, extract_batch, f"{quoted(text)} STRING")
