"""Extract the main text of web pages by their line-block distribution.

After the markup is stripped, each line is weighted by its prose length and the weights are summed
over a sliding window. Menus, link lists and other boilerplate have zero weight, and layout
containers are separated by runs of blank lines, so the nonzero sums form separate text regions.
The article runs from the first region whose peak reaches a threshold to the end of the last one.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from evenkeel.llm.batches import Columns, map_slices, sanitize_utf8
from evenkeel.llm.page_lines import Line, parse_page_lines
from evenkeel.operators.scans import ensure_parallelism

# Weight multiplier used when selecting the main container. It applies to containers with a title
# or, if there are none, to those with an article-like name.
_ARTICLE_BONUS = 10

_SENTENCE_ENDS = tuple(".!?…。")

# Common phrases in cookie and copyright notices in English, German, French and Spanish.
_BOILERPLATE_PATTERN = re.compile(
    "©|uses? cookies|all rights reserved|verwende[nt] cookies|alle rechte vorbehalten"
    "|utilis(?:e|ons) des cookies|tous droits réservés"
    "|utiliza(?:mos)? cookies|todos los derechos reservados",
    re.IGNORECASE,
)

# Untitled article elements with less than this fraction of a page's prose are treated as teasers.
_MIN_ARTICLE_RATIO = 0.2


@dataclass(frozen=True)
class LineBlockOptions:
    """Tuning parameters for line-block text extraction.

    Attributes:
        window: Sliding window size in lines. This many consecutive zero-weight lines end a region.
        surge_chars: Window sum a region must reach to start or end the article, capped at the main
            container's highest sum. Within an ``article`` element, any prose qualifies.
        rival_share: Minimum fraction of the main container's weight that another container needs
            to be included. Applies only if the main container has neither a title nor an
            article-like name.
    """

    window: int = 3
    surge_chars: int = 80
    rival_share: float = 0.5


class TextRegion(NamedTuple):
    """A line range from ``foot`` (inclusive) to ``dive`` (exclusive) with positive window sums."""

    foot: int
    dive: int
    peak: int
    weight: int


def extract_main_text(
    pages: DataFrame, options: LineBlockOptions = LineBlockOptions()
) -> DataFrame:
    """Extract each page's main text from its ``html`` column.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Blocks are joined by a single space. A
    null or boilerplate-only page yields an empty string. Other columns are ignored.
    """
    inputs = pages.select(col("page_id").cast("bigint"), "url", sanitize_utf8("html"))
    schema = "page_id bigint, url string, text string"
    extracted = map_slices(
        ensure_parallelism(inputs), partial(_extract_text_batch, options), schema
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def main_text_from_html(
    html: str | None, options: LineBlockOptions = LineBlockOptions()
) -> str:
    lines = _candidate_lines(parse_page_lines(html or ""), options.window)
    regions = find_text_regions([_line_weight(line) for line in lines], options.window)
    main_regions = _select_main_regions(regions, lines, options) if regions else []
    return " ".join(
        line.text
        for region in main_regions
        for line in lines[region.foot : region.dive]
        if line
    )


def find_text_regions(weights: list[int], window: int) -> list[TextRegion]:
    """Split the lines into regions wherever the sliding sum of ``window`` weights drops to zero."""
    prefix_sums = [0] * window + list(accumulate(weights + [0] * window))
    window_sums = [
        upper - lower for lower, upper in zip(prefix_sums, prefix_sums[window:])
    ]
    regions, start = [], 0
    for has_text, run in groupby(window_sums, bool):
        run = list(run)
        if has_text:
            end = start + len(run) - window + 1
            regions.append(TextRegion(start, end, max(run), sum(weights[start:end])))
        start += len(run)
    return regions


def _candidate_lines(lines: list[Line], window: int) -> list[Line | None]:
    """Return candidate article lines, with ``None`` for boilerplate and between containers."""
    scope = _find_main_content_tag(
        [line for line in lines if not line.block.is_furniture]
    )
    candidates, container = [None], None
    for line in lines:
        if line.block.is_furniture or (scope and _semantic_scope(line) != scope):
            candidates += [None] * (candidates[-1] is not None)
        else:
            candidates += [None] * (window * (line.block.home != container)) + [line]
            container = line.block.home
    return candidates


def _find_main_content_tag(lines: list[Line]) -> str | None:
    """Return the semantic tag that plausibly marks the page's main content, if any."""
    total_prose_chars = sum(line.prose_chars for line in lines)
    for tag in ("article", "main"):
        tag_lines = [line for line in lines if _semantic_scope(line) == tag]
        has_title = any(line.block.tag == "h1" for line in tag_lines)
        if (
            has_title
            or sum(line.prose_chars for line in tag_lines)
            > _MIN_ARTICLE_RATIO * total_prose_chars
        ):
            return tag
    return None


def _semantic_scope(line: Line) -> str | None:
    ancestor = line.block.article
    return ancestor and ("article" if ancestor.tag == "article" else "main")


def _line_weight(line: Line | None) -> int:
    """Return a line's prose length, or 0 for notices and link lists outside an article."""
    if line is None:
        return 0
    if _semantic_scope(line) == "article":
        return line.prose_chars
    text, prose_chars, block = line
    if (
        block.tag != "p"
        and not block.in_story
        and not block.is_heading
        and _BOILERPLATE_PATTERN.search(text)
    ):
        return 0
    is_sentence = block.tag == "p" and text.endswith(_SENTENCE_ENDS)
    return prose_chars if is_sentence or 2 * prose_chars >= len(text) else 0


def _select_main_regions(
    regions: list[TextRegion], lines: list[Line | None], options: LineBlockOptions
) -> list[TextRegion]:
    """Return the regions from the first to the last one that reaches the peak threshold.

    Only regions in the main container, or in one of comparable weight, are tested against it.
    """
    containers = [lines[region.foot].block.home for region in regions]
    title_flags = [
        any(
            line and line.block.tag == "h1" for line in lines[region.foot : region.dive]
        )
        for region in regions
    ]
    weights = Counter()
    titled_containers = set()
    named_containers = set()
    for region, container, has_title in zip(regions, containers, title_flags):
        weights[container] += region.weight
        if has_title and _is_article_start(lines[region.foot : region.dive], options):
            titled_containers.add(container)
        if lines[region.foot].block.in_story:
            named_containers.add(container)
    preferred = titled_containers or named_containers
    main = max(
        weights,
        key=lambda container: weights[container]
        * _ARTICLE_BONUS ** (container in preferred),
    )
    selected = {main}
    if main not in preferred:
        selected |= {
            container
            for container in weights
            if weights[container] >= options.rival_share * weights[main]
        }

    main_regions = [
        region for region, container in zip(regions, containers) if container == main
    ]
    threshold = min(options.surge_chars, max(region.peak for region in main_regions))
    if _semantic_scope(lines[main_regions[0].foot]) == "article":
        # Articles that are not siblings of the main one are teasers.
        threshold, selected = 1, {
            container for container in selected if container.parent is main.parent
        }
    qualifying = [
        i
        for i, region in enumerate(regions)
        if containers[i] in selected and region.peak >= threshold
    ]
    first, last = qualifying[0], qualifying[-1]
    if first and title_flags[first - 1] and not title_flags[first]:
        # Include the preceding title, unless links separate it from an article that has its own
        # heading. In that case it is the site title.
        previous_end = regions[first - 1].dive
        start = regions[first].foot
        first -= not (lines[start].block.is_heading and any(lines[previous_end:start]))
    return regions[first : last + 1]


def _is_article_start(
    region_lines: list[Line | None], options: LineBlockOptions
) -> bool:
    """Check whether a title is accompanied by prose, unlike a site name with a tagline."""
    body_texts = [line.text for line in region_lines if line and line.block.tag != "h1"]
    return (
        _semantic_scope(region_lines[0]) == "article"
        or any(text.endswith(_SENTENCE_ENDS) for text in body_texts)
        or sum(map(len, body_texts)) >= options.surge_chars
    )


def _extract_text_batch(options: LineBlockOptions, batch: pa.RecordBatch) -> Columns:
    texts = [main_text_from_html(html, options) for html in batch["html"].to_pylist()]
    return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
