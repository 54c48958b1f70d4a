"""Extract the main text of web pages by removing boilerplate shared across pages of the same host.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings that repeat across
distinct pages. Blocks covered by those substrings are removed as boilerplate, and the remaining blocks are kept.

Repetition alone would also remove an article that was published twice, and keep a comment that appears only once. The
markup therefore sets the page-count threshold for repeats, and is then used to drop unique text labelled as non-content.

A large host is hash-partitioned into shards of about :data:`SHARD_PAGES` pages, or fewer if those would exceed
:data:`SHARD_BYTES`, each with its own suffix array. Every shard emits the hashes of its runs (token n-grams) with their
distinct page counts. The counts are summed per host and sent back to the shards, so each page is evaluated against its
whole host and sharding does not affect the result.

The hashes of all runs would be twice the size of the pages, so :mod:`tailfin.llm.run_sieve` first prunes runs whose
count cannot change a result: those on a single page, and uncommon ones that occur only inside declared articles.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.llm import run_sieve
from tailfin.llm.batches import from_blobs, to_blobs
from tailfin.llm.corpus import fill_empty_string, read_corpus_table
from tailfin.llm.html_blocks import (
    Block,
    Page,
    Zone,
    word_token_mask,
    pack_html,
    unpack_pages,
    unpack_tokens,
)
from tailfin.llm.suffix_array import (
    count_runs,
    repeat_support_from_counts,
    repeat_support,
)
from tailfin.operators.joins import lookup_join

SHARD_PAGES = 250
SHARD_BYTES = 8 << 20

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)
# A title plus its lead or byline does not count as the article, no matter how little text follows.
_MAX_TITLE_BLOCKS = 2
# Sentinel for a run present on every page, so its count is the distinct page count. Real run hashes are never negative.
_ANY_PAGE = -1
_PARSE_BATCH_SIZE = 100
_SHARD_KEYS = ("host", "shard")
_PARSED_SCHEMA = "host string, shard long, n_shards long, n_cells long, page_id long, url string, digest binary, page binary"
_DIGESTS_SCHEMA = "host string, shard long, digest binary"
_COUNTS_SCHEMA = "host string, shard long, bucket long, runs binary, counts binary"
_RESULT_SCHEMA = "page_id long, url string, n_rows long, text string, n_chars long, repeated_chars long, labelled_chars long"


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for classifying a block as boilerplate.

    A block is boilerplate when substrings of ``min_tokens`` tokens that occur on enough pages cover ``min_cover`` of
    its words. Outside the article declared by the markup, two pages are enough. Inside it, the threshold is
    ``site_wide_share`` of the host's distinct pages and at least ``min_article_pages``. If the page declares no article,
    the threshold is ``min_share``. Both cases also require twice the median page count of the page's own text, so that
    duplicates of an article do not cause each other's removal.
    """

    min_tokens: int = 8
    min_cover: float = 0.8
    min_share: float = 0.01
    site_wide_share: float = 0.8
    min_article_pages: int = 5

    def site_wide(self, n_pages: int) -> float:
        """Return the minimum number of a host's distinct pages that a text must appear on to be site-wide."""
        return max(self.site_wide_share * n_pages, 2)

    def common_above(self, n_pages: int) -> float:
        """Return the page count up to which a run can neither cover a declared article's block nor raise its threshold."""
        return self.site_wide(n_pages) / 2


def extract_main_text(
    pages: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    shard_pages: int = SHARD_PAGES,
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text``, ``n_chars`` and counts of removed characters.

    ``repeated_chars`` counts characters removed for repetition, and ``labelled_chars`` those removed based on markup.

    The HTML is parsed in full. Whitespace within a block is collapsed to one space, and blocks are joined with newlines
    in page order. Null or empty HTML yields empty text. A page whose URL is null or has no host is processed on its own.
    Duplicate rows and rows with null ids each get a result, and identical pages are counted once. Empty input yields
    empty output. The result does not depend on ``shard_pages``.
    """
    host = F.lower(F.regexp_extract(fill_empty_string("url"), _HOST_PATTERN, 1)).alias(
        "host"
    )
    host_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        fill_empty_string("html").alias("html"),
        host,
    )
    n_shards = F.ceil(
        F.greatest(
            F.count("*") / shard_pages, F.sum(F.octet_length("html")) / SHARD_BYTES
        )
    )
    n_cells = run_sieve.CELLS_PER_BYTE * F.sum(F.octet_length("html")) + 1
    host_sizes = host_pages.groupBy("host").agg(
        n_shards.alias("n_shards"), n_cells.alias("n_cells")
    )
    large_hosts = host_sizes.filter(F.col("n_shards") > 1)
    with_sizes = lookup_join(host_pages, large_hosts, "host", host_pages).fillna(
        {"n_shards": 1, "n_cells": 1}
    )
    shard_id = F.pmod(F.xxhash64("page_id", "url", "html"), F.col("n_shards")).alias(
        "shard"
    )
    parsed = with_sizes.select(
        "host", shard_id, "n_shards", "n_cells", "page_id", "url", "html"
    ).mapInArrow(_parse_batches, _PARSED_SCHEMA)
    # Collapse duplicate rows so they cannot inflate a shard. All four passes reuse this shuffle.
    shards = (
        parsed.repartition(*_SHARD_KEYS)
        .groupBy(*parsed.columns)
        .agg(F.count("*").alias("n_rows"))
        .groupBy(*_SHARD_KEYS)
    )

    duplicates = _find_cross_shard_duplicates(
        shards.applyInArrow(_list_digests, _DIGESTS_SCHEMA)
    )
    reports = shards.cogroup(duplicates.groupBy(*_SHARD_KEYS)).applyInArrow(
        lambda shard, shard_duplicates: _report_shard(shard, shard_duplicates, rules),
        run_sieve.REPORTS_SCHEMA,
    )
    sieve_results = reports.groupBy("host", "bucket").applyInArrow(
        lambda bucket: run_sieve.grade_cells(bucket, rules.common_above),
        run_sieve.ANSWERS_SCHEMA,
    )
    metadata = sieve_results.unionByName(duplicates, allowMissingColumns=True).groupBy(
        *_SHARD_KEYS
    )
    counts = shards.cogroup(metadata).applyInArrow(
        lambda shard, shard_metadata: _count_shard(shard, shard_metadata, rules),
        _COUNTS_SCHEMA,
    )
    totals = (
        counts.groupBy("host", "bucket")
        .applyInArrow(_aggregate_bucket_counts, _COUNTS_SCHEMA)
        .groupBy(*_SHARD_KEYS)
    )
    texts = shards.cogroup(totals).applyInArrow(
        lambda shard, host_totals: _extract_shard(shard, host_totals, rules),
        _RESULT_SCHEMA,
    )
    return texts.withColumn("n_rows", F.explode(F.sequence(F.lit(1), "n_rows"))).drop(
        "n_rows"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article text of every web page, without menus, ads, comments or other boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def extract_host_texts(
    pages: Sequence[Page], rules: BoilerplateRules
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(text, repeated_chars, labelled_chars)`` for each page of a single host."""
    distinct_tokens = {page.tokens.tobytes(): page.tokens for page in pages}
    support_by_page = dict(
        zip(
            distinct_tokens,
            repeat_support(list(distinct_tokens.values()), rules.min_tokens),
        )
    )
    for page in pages:
        yield _extract_page_text(
            page, support_by_page[page.tokens.tobytes()], len(distinct_tokens), rules
        )


def _extract_page_text(
    page: Page, support: np.ndarray, n_pages: int, rules: BoilerplateRules
) -> tuple[str, int, int]:
    unique = _unique_blocks(page.blocks, support, n_pages, rules)
    article = _select_article_blocks(unique, page.around_titles)
    return (
        "\n".join(block.text for block in article),
        _count_chars(page.blocks) - _count_chars(unique),
        _count_chars(unique) - _count_chars(article),
    )


def _unique_blocks(
    blocks: list[Block], support: np.ndarray, n_pages: int, rules: BoilerplateRules
) -> list[Block]:
    """Return the blocks that are not covered by text repeated on enough pages to count as boilerplate."""
    site_wide = rules.site_wide(n_pages)
    content_zone = (
        Zone.MAIN if any(block.zone >= Zone.MAIN for block in blocks) else Zone.PLAIN
    )
    content_support = np.concatenate(
        [
            [],
            *(
                support[block.start : block.end]
                for block in blocks
                if block.zone >= content_zone
            ),
        ]
    )
    if content_zone == Zone.PLAIN:
        content_support = content_support[content_support < site_wide]
    # Compute twice the median directly to avoid the per-page overhead of np.median.
    content_support.sort()
    twice_median = (
        content_support[(len(content_support) - 1) // 2]
        + content_support[len(content_support) // 2]
        if len(content_support)
        else 2
    )
    if content_zone == Zone.PLAIN:
        min_support = min(site_wide, max(twice_median, rules.min_share * n_pages))
    else:
        min_support = max(site_wide, twice_median, rules.min_article_pages)
    covered_inside = (support >= min_support).tobytes()
    covered_outside = (support >= 2).tobytes()

    def is_boilerplate(block: Block) -> bool:
        covered = (covered_inside if block.zone >= content_zone else covered_outside)[
            block.start : block.end
        ]
        return covered.count(True) >= rules.min_cover * len(covered)

    return [block for block in blocks if not is_boilerplate(block)]


def _runs_needing_exact_count(
    page: Page, may_be_common: np.ndarray, run_length: int
) -> np.ndarray:
    """Return a mask of the runs that :func:`_unique_blocks` needs exact counts for, even if they are not common.

    These are the runs that overlap a block outside the declared article. If the page declares no article, or common
    runs may cover half of it, the median support affects the result, so every run needs an exact count.
    """
    window = np.ones(run_length)
    in_article = word_token_mask(
        [block for block in page.blocks if block.zone >= Zone.MAIN], len(page.tokens)
    )
    if 2 * np.count_nonzero(
        np.convolve(may_be_common, window)[in_article]
    ) >= np.count_nonzero(in_article):
        return np.ones(len(may_be_common), bool)
    return (
        np.convolve(
            word_token_mask(page.blocks, len(page.tokens)) & ~in_article,
            window,
            "valid",
        )
        > 0
    )


def _select_article_blocks(
    unique_blocks: list[Block], around_titles: list[range]
) -> list[Block]:
    """Return the unique blocks of the narrowest declared zone that holds at least 10% of their text.

    A zone with less is treated as a teaser. If no article is declared, comments and teasers are still excluded when
    they fall outside an element that contains the title and most of the text.
    """
    blocks_by_zone = {
        zone: [block for block in unique_blocks if block.zone >= zone] for zone in Zone
    }
    if not blocks_by_zone[Zone.PLAIN]:
        return blocks_by_zone[Zone.ARTICLE_IN_FURNITURE]
    zone = next(
        zone
        for zone in reversed(Zone)
        if 10 * _count_chars(blocks_by_zone[zone])
        >= _count_chars(blocks_by_zone[Zone.PLAIN])
    )
    blocks = blocks_by_zone[zone]
    if zone < Zone.ARTICLE:
        starts = [block.start for block in blocks]
        char_offsets = [0, *accumulate(len(block.text) for block in blocks)]
        for span in sorted(around_titles, key=len):
            lo = bisect_left(starts, span.start)
            hi = bisect_left(starts, span.stop)
            if (
                hi - lo > _MAX_TITLE_BLOCKS
                and 2 * (char_offsets[hi] - char_offsets[lo]) > char_offsets[-1]
            ):
                return blocks[lo:hi]
    return blocks


def _count_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ``html`` column with a ``digest`` of its tokens and the serialised ``page``."""
    for batch in batches:
        for start in range(0, len(batch), _PARSE_BATCH_SIZE):
            sub_batch = batch.slice(start, _PARSE_BATCH_SIZE)
            digests, packed_pages = zip(
                *(pack_html(html.as_py()) for html in sub_batch["html"])
            )
            passthrough_cols = {
                name: sub_batch[name]
                for name in sub_batch.schema.names
                if name != "html"
            }
            yield pa.record_batch(
                {**passthrough_cols, "digest": digests, "page": packed_pages}
            )


def _get_shard_info(shard: pa.Table) -> run_sieve.ShardInfo:
    """Return the shard's host and partitioning info. Pages without a host are never compared with other pages."""
    shard_info = run_sieve.ShardInfo(
        *(shard[name][0].as_py() for name in run_sieve.ShardInfo._fields)
    )
    return shard_info if shard_info.host else shard_info._replace(n_shards=1, n_cells=1)


def _list_digests(shard: pa.Table) -> pa.Table:
    """Return the shard's distinct page digests, or no rows if its host has only one shard."""
    pages_to_compare = (
        shard if _get_shard_info(shard).n_shards > 1 else shard.slice(0, 0)
    )
    return pages_to_compare.group_by(
        [*_SHARD_KEYS, "digest"], use_threads=False
    ).aggregate([])


def _find_cross_shard_duplicates(digests: DataFrame) -> DataFrame:
    """Return, for each shard, the digests of pages already counted by a lower-numbered shard of the same host."""
    shards_by_digest = digests.groupBy("host", "digest").agg(
        F.collect_list("shard").alias("shards")
    )
    duplicate_shards = F.array_remove("shards", F.array_min("shards"))
    return shards_by_digest.select(
        "host", F.explode(duplicate_shards).alias("shard"), "digest"
    )


def _distinct_pages(
    shard: pa.Table, duplicates: pa.Table
) -> tuple[list[bytes], np.ndarray]:
    """Return the shard's distinct pages, still serialised, and a mask of those counted by this shard."""
    pages_by_digest = dict(zip(shard["digest"].to_pylist(), shard["page"].to_pylist()))
    counted_elsewhere = set(duplicates["digest"].to_pylist())
    return list(pages_by_digest.values()), np.array(
        [digest not in counted_elsewhere for digest in pages_by_digest]
    )


def _report_shard(
    shard: pa.Table, duplicates: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    """Report the sieve cells of all runs in the shard, or no rows if its host has only one shard."""
    shard_info = _get_shard_info(shard)
    run_length = rules.min_tokens
    if shard_info.n_shards == 1:
        return pa.table({})
    packed_pages, is_counted = _distinct_pages(shard, duplicates)
    pages = unpack_pages(packed_pages)

    def needs_exact_count(page_index: int, is_shared: np.ndarray) -> np.ndarray:
        return _runs_needing_exact_count(pages[page_index], is_shared, run_length)

    cells, marks = run_sieve.mark_cells(
        [page.tokens for page in pages],
        run_length,
        is_counted,
        shard_info.n_cells,
        needs_exact_count,
    )
    return run_sieve.report(shard_info, is_counted.sum(), cells, marks)


def _count_shard(
    shard: pa.Table, metadata: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    """Return distinct page counts for the shard's runs that pass the sieve, bucketed by hash.

    Each ``metadata`` row is either the digest of a cross-shard duplicate or a sieve result.
    """
    shard_info = _get_shard_info(shard)
    runs = counts = np.empty(0, np.int64)
    if shard_info.n_shards > 1:
        packed_pages, is_counted = _distinct_pages(
            shard, metadata.filter(metadata["digest"].is_valid())
        )
        runs, counts, anchors = count_runs(
            unpack_tokens(packed_pages), rules.min_tokens, is_counted
        )
        sieve_mask = run_sieve.passes_sieve(
            anchors % shard_info.n_cells, metadata.filter(metadata["digest"].is_null())
        )
        runs = np.append(runs[sieve_mask], _ANY_PAGE)
        counts = np.append(counts[sieve_mask], is_counted.sum())
    return _build_counts_table(
        shard_info.host,
        np.full(len(runs), shard_info.shard),
        runs % shard_info.n_buckets,
        runs,
        counts,
    )


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's run counts over the host and return, per shard, the totals of its runs that occur on multiple pages."""
    runs = from_blobs(bucket["runs"], np.int64)
    counts = from_blobs(bucket["counts"], np.int64)
    shards = np.repeat(
        bucket["shard"].to_numpy(),
        [blob.as_buffer().size // runs.itemsize for blob in bucket["runs"]],
    )
    _, run_indices = np.unique(runs, return_inverse=True)
    totals = np.bincount(run_indices, counts).astype(np.int64)[run_indices]
    selected = np.flatnonzero((totals > 1) | (runs == _ANY_PAGE))
    buckets = np.full(len(selected), bucket["bucket"][0].as_py())
    return _build_counts_table(
        bucket["host"][0].as_py(),
        shards[selected],
        buckets,
        runs[selected],
        totals[selected],
    )


def _build_counts_table(
    host: str,
    shards: np.ndarray,
    buckets: np.ndarray,
    runs: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Build a table with one row per shard and bucket. Runs are sorted by count so that the counts compress well."""
    order = np.lexsort((counts, buckets, shards))
    shards, buckets = shards[order], buckets[order]
    group_starts = np.flatnonzero(
        np.diff(shards, prepend=-1) | np.diff(buckets, prepend=-1)
    )
    group_sizes = np.diff(group_starts, append=len(order))
    key_cols = {
        "host": pa.repeat(host, len(group_starts)),
        "shard": shards[group_starts],
        "bucket": buckets[group_starts],
    }
    return pa.table(
        {
            **key_cols,
            "runs": to_blobs(runs[order], group_sizes),
            "counts": to_blobs(counts[order], group_sizes),
        }
    )


def _extract_shard(
    shard: pa.Table, totals: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    """Return the main text and character counts for each page in the shard."""
    host, _, n_shards, _ = _get_shard_info(shard)
    pages = unpack_pages(shard["page"].to_pylist())
    if n_shards > 1:
        results = _extract_texts_from_totals(pages, totals, rules)
    elif host:
        results = extract_host_texts(pages, rules)
    else:
        results = (
            result for page in pages for result in extract_host_texts([page], rules)
        )
    texts, repeated_chars, labelled_chars = map(list, zip(*results))
    passthrough_cols = {name: shard[name] for name in ("page_id", "url", "n_rows")}
    char_counts = {
        "n_chars": [len(text) for text in texts],
        "repeated_chars": repeated_chars,
        "labelled_chars": labelled_chars,
    }
    return pa.table({**passthrough_cols, "text": texts, **char_counts})


def _extract_texts_from_totals(
    pages: Sequence[Page], totals: pa.Table, rules: BoilerplateRules
) -> Iterator[tuple[str, int, int]]:
    """Extract these pages' texts from host-level counts, matching :func:`extract_host_texts` run on the whole host."""
    runs = from_blobs(totals["runs"], np.int64)
    counts = from_blobs(totals["counts"], np.int64)
    order = np.argsort(runs)
    runs, counts = runs[order], counts[order]
    n_pages = counts[runs == _ANY_PAGE].item()
    for page, support in zip(
        pages,
        repeat_support_from_counts(
            [page.tokens for page in pages], rules.min_tokens, runs, counts
        ),
    ):
        yield _extract_page_text(page, support, n_pages, rules)
