"""Remove boilerplate lines repeated across a host's pages, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crankwatch.llm.columns import nest_row, let, unnest_row
from crankwatch.operators.lookup import left_join_dimension
from crankwatch.sources.scratch import materialize

MAX_PAGE_SHARE = 0.02
MIN_PAGES = 5


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column | str,
    max_share: float = MAX_PAGE_SHARE,
    min_pages: int = MIN_PAGES,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_share`` of their host's pages.

    A line must also appear on at least ``min_pages`` pages, so small sites do not lose all their
    content. Lines are split on line feeds and trimmed for comparison; blank lines are always kept.
    Each line counts once per page, and lines with a share of exactly ``max_share`` are kept.

    All rows and columns are preserved; ``count_as`` adds or replaces a column with the number of
    removed lines. Null or empty text is unchanged and counts as a page; text with every line
    removed becomes empty. Null hosts form one group, and duplicate rows count as separate pages.

    Only hashes are counted, with partial aggregation before the shuffle, so large hosts and
    frequent lines do not cause skew. A host's boilerplate line count is bounded by its average
    lines per page divided by ``max_share``, so the hashes are joined as one row per host. Text is
    not shuffled while those rows fit the broadcast threshold; above it, the join for a large host
    is split across tasks.
    """
    nested_df = nest_row(pages, host=F.xxhash64(host))

    def should_keep(line: Column) -> Column:
        return ~F.ifnull(
            _hash_set_contains(F.col("boilerplate"), _line_hash(line)), F.lit(False)
        )

    joined = left_join_dimension(
        nested_df, _find_boilerplate_hashes(nested_df, max_share, min_pages), "host"
    )
    lines_df = joined.withColumn("lines", _split_lines()).withColumn(
        "kept", F.filter("lines", should_keep)
    )
    removed_count = F.zeroifnull(F.array_size("lines") - F.array_size("kept")).cast(
        "long"
    )
    return unnest_row(
        lines_df,
        text=F.array_join("kept", "\n"),
        **({count_as: removed_count} if count_as else {})
    )


def _split_lines() -> Column:
    return F.split("row.text", "\n")


def _line_hash(line: Column) -> Column:
    return let(
        F.btrim(line, F.lit(" \t\r")),
        lambda trimmed: F.when(trimmed != "", F.xxhash64(trimmed)),
    )


def _find_boilerplate_hashes(
    df: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return the ``boilerplate`` line hashes per ``host``, omitting hosts that have none."""
    hashes = F.explode(
        F.array_distinct(F.array_compact(F.transform(_split_lines(), _line_hash)))
    )
    line_counts = (
        df.select("host", hashes.alias("hash")).groupBy("host", "hash").count()
    )
    page_counts = materialize(df.groupBy("host").agg(F.count("*").alias("pages")))
    return materialize(
        left_join_dimension(
            line_counts.filter(F.col("count") >= min_pages), page_counts, "host"
        )
        .filter(F.col("count") / F.col("pages") > max_share)
        .groupBy("host")
        .agg(_as_hash_set(F.collect_list("hash")).alias("boilerplate"))
    )


def _as_hash_set(hashes: Column) -> Column:
    """Split n hashes into sqrt(n) buckets to speed up lookups, as Spark scans arrays linearly."""
    num_buckets = F.ceil(F.sqrt(F.size(hashes)))
    return F.transform(
        F.sequence(F.lit(0), num_buckets - 1),
        lambda bucket: F.filter(hashes, lambda h: F.pmod(h, num_buckets) == bucket),
    )


def _hash_set_contains(hash_set: Column, line_hash: Column) -> Column:
    return let(
        line_hash, lambda h: F.array_contains(hash_set[F.pmod(h, F.size(hash_set))], h)
    )
