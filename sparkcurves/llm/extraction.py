"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Pages that are close in a site's URL order share a template. The lines that a page has in common
with its neighbour, in the same order, are that template, and the rest is the page's own content.

Diffing misses boilerplate that varies between pages, such as adverts and comments, and it would
remove a sentence that appears in both articles. Markup, where available, corrects both problems.

Pages are range-partitioned evenly and sorted by host and path, so a large host spans many tasks.
Each partition also receives a page from the adjacent address on either side, which makes the result
independent of the partition boundaries. A partition is scanned once in each direction, so that no
task has to buffer all fetches of an address.
"""

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkcurves.functions.columns import ColumnOrName, as_column, quoted
from sparkcurves.llm.alignment import shared_line_mask
from sparkcurves.llm.blocks import iter_row_blocks, text_or_empty
from sparkcurves.llm.html_lines import (
    DECLARED,
    FOLLOWS_ON,
    HEADING,
    OUTSIDE,
    extract_lines,
)
from sparkcurves.workspace import get_shuffle_partitions

# An optional scheme and user, then the host, an optional port, and the path without its query.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)
_KEY_SEPARATOR = "\t"
_PARSED_SCHEMA = "key string, lines string, marks binary, range_no int, is_own boolean"
_DIFF_SCHEMA = "nearness long, kept binary, n_shared_lines long"


class _KeyRanges(NamedTuple):
    """The first key of each range and, for boundary keys, the ranges adjacent to their address."""

    firsts: list[str]
    bordering: dict[str, list[int]]


class _PageDiff(NamedTuple):
    """A page's mask of lines to keep, after a diff with a neighbour of the given ``nearness``."""

    nearness: int
    kept: bytes
    n_shared_lines: int


def url_host(url: ColumnOrName) -> Column:
    """Return the lower-cased host of a URL without user and port, or an empty string if none."""
    return F.lower(F.regexp_extract(as_column(url), _URL_PATTERN, 1))


def extract_main_text(
    pages: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    use_markup: bool = True,
) -> DataFrame:
    """Extract the article text of each page, with one HTML block per line.

    An address is a host and a path, without the query. A page's neighbour is at the previous or
    next address on the same host, whichever shares the longer path prefix; ties go to the previous
    one. Duplicate and near-duplicate neighbours are skipped. Lines in the longest common
    subsequence with the neighbour are removed, except paragraphs within the page's own prose.

    Each input row produces one output row, and identical pages at one address get identical text.
    Null html produces empty text, and pages are aligned in full regardless of length. A page with
    no neighbour, such as one with a null URL, is cleaned using only its markup. Other columns are
    ignored, and empty input produces empty output.

    Args:
        pages: A DataFrame of crawled pages.
        page_id: The page ID column.
        url: The URL column.
        html: The column containing each page's full HTML.
        use_markup: Also drop content that tags and class names place outside the article, and keep
            all prose inside an ``<article>``. If false, only diffing is used.

    Returns:
        ``page_id``, ``url``, ``text``, its ``n_chars``, and ``n_shared_lines`` with the neighbour.
    """
    url_col = text_or_empty(url)
    id_col = F.col(quoted(page_id))
    key_parts = (
        url_host(url_col),
        F.regexp_extract(url_col, _URL_PATTERN, 2),
        text_or_empty(page_id),
    )
    keyed_pages = pages.select(
        id_col.alias("page_id"),
        F.col(quoted(url)).cast("string").alias("url"),
        F.concat_ws(_KEY_SEPARATOR, *key_parts).alias("key"),
        text_or_empty(html).alias("html"),
    )
    ranges = _compute_key_ranges(keyed_pages)
    id_schema = (
        f"page_id {keyed_pages.schema['page_id'].dataType.simpleString()}, url string"
    )
    schema = f"{id_schema}, {_PARSED_SCHEMA}, {_DIFF_SCHEMA}"
    sort_cols = ["key", "lines", "marks"]
    return (
        keyed_pages.mapInArrow(
            lambda batches: _parse_pages(batches, ranges, use_markup), schema
        )
        .repartitionById(max(len(ranges.firsts), 1), "range_no")
        .sortWithinPartitions(sort_cols, ascending=False)
        .mapInArrow(_diff_adjacent_pages, schema)
        .sortWithinPartitions(sort_cols)
        .mapInArrow(_build_main_texts, f"{id_schema}, n_shared_lines long, text string")
        .selectExpr(
            "page_id",
            "url",
            "text",
            "bigint(length(text)) AS n_chars",
            "n_shared_lines",
        )
    )


def _address_from_key(key: str) -> str:
    return _KEY_SEPARATOR.join(key.split(_KEY_SEPARATOR, 2)[:2])


def _compute_key_ranges(pages: DataFrame) -> _KeyRanges:
    """Compute one key range per shuffle partition, using only the key column."""
    key = F.col("key")
    address = F.substring_index("key", _KEY_SEPARATOR, 2)
    range_window = Window.partitionBy("range_no")
    bounds = (
        pages.select("key")
        .repartitionByRange(get_shuffle_partitions(pages.sparkSession), "key")
        .withColumn("range_no", F.spark_partition_id())
        .withColumn(
            "not_first", F.when(address != F.min(address).over(range_window), key)
        )
        .withColumn(
            "not_last", F.when(address != F.max(address).over(range_window), key)
        )
        .groupBy("range_no")
        .agg(F.min(key), F.min("not_first"), F.max("not_last"), F.max(key))
        .drop("range_no")
        .collect()
    )
    bounds.sort(key=lambda row: row[0])
    boundary_keys = sorted({key for row in bounds for key in row} - {None})
    adjacent_ranges = defaultdict(list)
    for range_no, (first, _, _, last) in enumerate(bounds):
        start = bisect_left(
            boundary_keys, _address_from_key(first), key=_address_from_key
        )
        end = bisect_right(
            boundary_keys, _address_from_key(last), key=_address_from_key
        )
        for neighbour in (
            boundary_keys[max(start - 1, 0) : start] + boundary_keys[end : end + 1]
        ):
            adjacent_ranges[neighbour].append(range_no)
    return _KeyRanges([first for first, *_ in bounds], dict(adjacent_ranges))


def _parse_pages(
    batches: Iterator[pa.RecordBatch], ranges: _KeyRanges, use_markup: bool
) -> Iterator[pa.RecordBatch]:
    """Parse pages into lines, emitting a row for a page's own range and each range it borders."""
    for block in iter_row_blocks(batches, "html"):
        records, initial_diffs = [], []
        for row_idx, (key, html) in enumerate(
            zip(block["key"].to_pylist(), block["html"].to_pylist())
        ):
            lines, flags = extract_lines(html, use_markup)
            own_range = max(bisect_right(ranges.firsts, key) - 1, 0)
            for range_no in [own_range, *ranges.bordering.get(key, [])]:
                records.append(
                    (row_idx, "\n".join(lines), flags, range_no, range_no == own_range)
                )
                initial_diffs.append(
                    _PageDiff(0, bytes(not flag & OUTSIDE for flag in flags), 0)
                )
        row_indices, lines, flags, range_nos, is_own = map(pa.array, zip(*records))
        id_cols = {
            name: block[name].take(row_indices) for name in ("page_id", "url", "key")
        }
        routing_cols = {"range_no": range_nos.cast("int32"), "is_own": is_own}
        yield pa.record_batch(
            id_cols
            | {"lines": lines, "marks": flags}
            | routing_cols
            | _diffs_to_columns(initial_diffs)
        )


def _diffs_to_columns(diffs: list[_PageDiff]) -> dict[str, pa.Array]:
    return dict(zip(_PageDiff._fields, map(pa.array, zip(*diffs))))


def _diff_adjacent_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Diff each page against the closest preceding page with a different address."""
    previous = neighbour = None
    for block in iter_row_blocks(batches, "lines"):
        diffs = []
        for page in block.drop_columns(["page_id", "url"]).to_pylist():
            page["address"] = _address_from_key(page["key"])
            if previous and previous["address"] != page["address"]:
                neighbour = previous
            current_diff = _PageDiff(*map(page.get, _PageDiff._fields))
            previous = page
            diffs.append(neighbour and _diff_page(page, neighbour) or current_diff)
        yield pa.record_batch(
            dict(zip(block.column_names, block.columns)) | _diffs_to_columns(diffs)
        )


def _build_main_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _diff_adjacent_pages(batches):
        own_pages = block.filter(block["is_own"])
        texts = [
            "\n".join(
                line for line, is_kept in zip(lines.splitlines(), keep_mask) if is_kept
            )
            for lines, keep_mask in zip(
                own_pages["lines"].to_pylist(), own_pages["kept"].to_pylist()
            )
        ]
        metadata = own_pages.select(["page_id", "url", "n_shared_lines"])
        yield metadata.append_column("text", pa.array(texts, pa.string()))


def _diff_page(page: dict, other: dict) -> _PageDiff | None:
    """Diff a page against ``other``, or return ``None`` if it is ineligible or not the nearest."""
    prefix_len = len(os.path.commonprefix([page["address"], other["address"]]))
    if (
        not 0 < page["address"].index(_KEY_SEPARATOR) < prefix_len
        or prefix_len < page["nearness"]
    ):
        return None
    lines = page["lines"].splitlines()
    flags = np.frombuffer(page["marks"], np.uint8)
    is_shared = shared_line_mask(lines, other["lines"].splitlines())
    is_content = (flags & OUTSIDE) == 0
    lengths = np.array([len(line) for line in lines])
    if not is_content.any() or _is_near_duplicate(
        lengths[is_content], flags[is_content], is_shared[is_content]
    ):
        return None
    keep_mask = is_content & (
        ~is_shared
        | ((flags & DECLARED) != 0)
        | _unique_prose_mask(lengths, flags, is_shared)
    )
    return _PageDiff(prefix_len, keep_mask.tobytes(), int(is_shared.sum()))


def _is_near_duplicate(
    lengths: np.ndarray, flags: np.ndarray, is_shared: np.ndarray
) -> bool:
    """Check whether the neighbour shares most of the text, the longest line and all headings.

    If the page has no headings, the prose inside its ``<article>`` is checked instead.
    """
    required_flags = flags & (HEADING if (flags & HEADING).any() else DECLARED)
    is_mostly_shared = (
        is_shared[lengths.argmax()] and 2 * lengths[is_shared].sum() > lengths.sum()
    )
    return is_mostly_shared and is_shared[required_flags != 0].all()


def _unique_prose_mask(
    lengths: np.ndarray, flags: np.ndarray, is_shared: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines in runs of paragraphs whose text is mostly not shared."""
    run_ids = np.cumsum((flags & FOLLOWS_ON) == 0)
    return np.bincount(run_ids, np.where(is_shared, -lengths, lengths))[run_ids] > 0
