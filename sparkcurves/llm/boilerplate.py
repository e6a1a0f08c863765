"""Remove boilerplate lines that are repeated across many pages of a site.

Line frequency is computed per host. A menu on every page of a small site is removed, while a line
that is frequent only because the corpus is large is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcurves.functions.columns import ColumnOrName, quoted
from sparkcurves.operators.joins import lookup
from sparkcurves.workspace import materialize

MAX_RATIO = 0.01
MIN_PAGES = 3

_LINE_WHITESPACE = " \t\r\x0b\x0c"


def _host_column(host: ColumnOrName) -> Column:
    return (F.col(quoted(host)) if isinstance(host, str) else host).alias("host")


def _line_hash(line: Column) -> Column:
    """Return a 64-bit hash of a line, ignoring leading and trailing whitespace."""
    return F.xxhash64(F.btrim(line, F.lit(_LINE_WHITESPACE)))


def _sorted_array_contains(value: Column, array_col: str) -> Column:
    """Check whether a sorted, non-empty array contains ``value``.

    Uses binary search because every line of a long page may be boilerplate.
    """

    def search_step(index: Column, bit: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(array_col, next_index) <= value, next_index).otherwise(
            index
        )

    bits = F.sequence(F.ceil(F.log2(F.array_size(array_col))).cast("int"), F.lit(0))
    return F.get(array_col, F.aggregate(bits, F.lit(0), search_step)) == value


def find_boilerplate(
    pages: DataFrame,
    host: ColumnOrName,
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Find the lines that appear on more than ``max_ratio`` of their host's pages.

    Every row counts as a page, including duplicates and rows with null or empty text. Rows with a
    null host are treated as one site. A line counts once per page, surrounding whitespace is
    ignored, and blank lines are never boilerplate. Only line hash counts are shuffled, after
    partial aggregation in each task.

    Args:
        pages: Any DataFrame with a text column.
        host: Column or expression that identifies a page's site.
        text: Name of the column containing newline-separated text.
        max_ratio: Maximum fraction of a host's pages that a line may appear on.
        min_pages: Minimum number of pages a line must appear on to be boilerplate. Without it,
            every line on a site with only a few pages would exceed the ratio.
        count_copies: Whether to count a host's pages with identical lines separately. If false,
            they are deduplicated, so an article stored many times does not become boilerplate.

    Returns:
        A DataFrame with ``host``, ``line_hash``, ``n_pages`` (pages containing the line) and
        ``host_pages`` (total pages for the host).
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must lie above 0 and not above 1")
    # Add a blank line to every page as a sentinel, so its count is the host's total page count.
    blank_hash = _line_hash(F.lit(""))
    lines = F.split(F.coalesce(F.col(quoted(text)), F.lit("")), "\n")
    hashes = F.array_union(F.transform(lines, _line_hash), F.array(blank_hash))
    hashed = pages.select(_host_column(host), hashes.alias("hashes"))
    counts = materialize(
        (hashed if count_copies else hashed.distinct())
        .select("host", F.explode_outer("hashes").alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") >= min_pages)
    )
    is_total = F.col("line_hash") == blank_hash
    totals = counts.filter(is_total).selectExpr("host", "n_pages AS host_pages")
    line_stats = lookup(
        counts.filter(~is_total), totals, ["host"], salt=["line_hash"], how="inner"
    )
    return line_stats.filter(F.col("n_pages") / F.col("host_pages") > max_ratio)


def remove_boilerplate(
    pages: DataFrame,
    host: ColumnOrName,
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
    count_as: str | None = "n_removed_lines",
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove from each page the lines that ``find_boilerplate`` returns for the same arguments.

    The remaining lines, their order and all other columns are preserved. If ``count_as`` is set,
    the number of removed lines is written to that column, replacing any existing one. Null text
    stays null, text of any length is processed in full, and empty input gives empty output. A page
    containing only boilerplate keeps just its blank lines, or is dropped if ``drop_emptied`` is set.

    Regardless of its page count, a host has fewer boilerplate lines than its mean lines per page
    divided by ``max_ratio``, so they fit in one row. No text is shuffled as long as these rows are
    small in total. Otherwise, the join is salted to spread large hosts across many tasks.
    """
    boilerplate = find_boilerplate(
        pages, host, text, max_ratio, min_pages, count_copies
    )
    sorted_hashes = F.sort_array(F.collect_list("line_hash"))
    by_host = materialize(
        boilerplate.groupBy("host").agg(sorted_hashes.alias("listed"))
    )
    wrapped = pages.select(_host_column(host), F.struct("*").alias("page"))
    hashable_cols = [
        f"page.{quoted(name)}" for name, dtype in pages.dtypes if "map<" not in dtype
    ]
    joined = lookup(wrapped, by_host, ["host"], salt=hashable_cols)
    joined = joined.withColumn("lines", F.split(F.col(f"page.{quoted(text)}"), "\n"))
    hashes = F.transform("lines", _line_hash)
    if drop_emptied:
        non_blank = F.array_remove(hashes, _line_hash(F.lit("")))
        is_all_boilerplate = F.array_size(
            F.array_except(non_blank, "listed")
        ).eqNullSafe(0)
        joined = joined.filter(~(is_all_boilerplate & (F.array_size(non_blank) > 0)))

    content_lines = F.filter(
        "lines", lambda _, i: ~_sorted_array_contains(F.get("hashes", i), "present")
    )
    cleaned = (
        joined.withColumn("hashes", hashes)
        .withColumn("present", F.array_intersect("listed", "hashes"))
        .withColumn(
            "kept",
            F.when(F.array_size("present") > 0, content_lines).otherwise(
                F.col("lines")
            ),
        )
    )
    page = F.col("page").withField(quoted(text), F.array_join("kept", "\n"))
    if count_as:
        n_removed = F.coalesce(F.array_size("lines") - F.array_size("kept"), F.lit(0))
        page = page.withField(quoted(count_as), n_removed.cast("long"))
    return cleaned.select(page.alias("page")).select("page.*")
