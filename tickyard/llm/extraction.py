"""Extract the main text of web pages by removing boilerplate shared across pages of the same host.

A host's pages are converted to a single stream of word and markup tokens. A suffix array finds the long shingles that
occur on multiple distinct pages, and blocks covered by them are classified as boilerplate. Repetition cannot detect a
one-off comment or advert, or anything on a single-page host, so blocks the markup marks as non-content are also dropped.

The stream is split into size-bounded parts, each with its own suffix array. Shingles that occur in multiple parts are
counted globally, so the result does not depend on the part boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    xxhash64,
)

from tickyard.llm.documents import sanitize_text
from tickyard.llm.exchange import unpack_lookup_results, shuffle_lookup, flat_map_parts
from tickyard.llm.markup import ARTICLE, UNMARKED, extract_blocks
from tickyard.llm.suffix_array import max_covering_counts, count_pages_sharing_ngrams
from tickyard.llm.tasks import flatten_lists, map_batches
from tickyard.llm.words import Words, distinct, concat_ranges, run_hashes, mix64
from tickyard.operators.lookup import join_lookup
from tickyard.session import materialize_as_parquet

GROUP_BYTES = 2 << 20
# Minimum number of bytes each page counts towards the group size limit.
_MIN_PAGE_BYTES = 4096
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
# At this bucket size, 3% of unique shingles collide on their three-byte hash and are counted unnecessarily.
_SHINGLES_PER_BUCKET = 1 << 19
_PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "host": pa.int64(),
        "texts": pa.list_(pa.string()),
        "slots": pa.list_(pa.uint64()),
        "zones": pa.list_(pa.int8()),
    }
)


@dataclass(frozen=True)
class BoilerplateConfig:
    """Boilerplate thresholds. Repeated shingles of ``run_tokens`` tokens must cover ``covered_share`` of a block's words.

    Articles are quoted and copied, so repetition alone is not sufficient. Either the shingles occur on ``site_share``
    of the host's distinct pages, or the block fills a template slot whose text is mostly repeated, such as a rotating
    advert. Inside a marked article only the first condition applies, and it requires at least ``article_pages`` pages.
    """

    run_tokens: int = 8
    covered_share: float = 0.7
    site_share: float = 0.6
    article_pages: int = 6
    trust_markup: bool = True


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateConfig = BoilerplateConfig(),
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Map each (``page_id``, ``url``, ``html``) row to ``page_id``, ``url``, ``text`` and ``n_repeated_blocks``.

    ``text`` has one line per retained block, and is empty if the page is null or has no content. ``n_repeated_blocks``
    counts the blocks flagged as boilerplate by repetition. Duplicate pages count once, and a page's content is retained
    if all of it is repeated. Pages without a url are grouped as one host, and null ids are passed through.

    Pages are parsed once and stored in parts of about ``group_bytes`` of HTML. Pages, shingles and slots are counted
    over the whole host, so the part size does not affect the result. Across parts they are compared by 64-bit hashes.
    """
    host_hash = xxhash64(
        coalesce(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    ).alias("host")
    with_host_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        host_hash,
        sanitize_text("html"),
    )
    parsed_df = map_batches(
        with_host_df,
        lambda batches: _parse_pages(batches, rule, group_bytes),
        "pages binary, tokens long",
    )
    parts_df = materialize_as_parquet(
        parsed_df.withColumn("part", monotonically_increasing_id()), "parts"
    )
    num_buckets = (
        parts_df.agg(F.sum("tokens")).first()[0] or 0
    ) // _SHINGLES_PER_BUCKET + 1

    def join_to_parts(lookup_df: DataFrame) -> DataFrame:
        return join_lookup(parts_df, lookup_df, ["part"])

    # Most shingles are unique. Prefilter on three-byte hashes so only possible duplicates are shuffled in full.
    shared_df = shuffle_lookup(
        parts_df,
        "shared",
        lambda row: _PageBatch(row, rule).short_hashes(num_buckets),
        _flag_duplicates,
        num_buckets,
    )
    page_counts_df = shuffle_lookup(
        join_to_parts(shared_df),
        "holders",
        lambda row: _PageBatch(row, rule).page_counts(),
        _totals,
        num_buckets,
    )
    with_counts_df = join_to_parts(shared_df.join(page_counts_df, "part"))
    blocks_df = flat_map_parts(
        with_counts_df,
        lambda row: ([row["part"]], [_PageBatch(row, rule).coverage()]),
        "part long, blocks binary",
    )
    blocks_df = materialize_as_parquet(blocks_df, "blocks")
    with_coverage_df = join_to_parts(
        blocks_df.join(
            shuffle_lookup(
                blocks_df, "slot_words", _build_slot_word_counts, _totals, num_buckets
            ),
            "part",
            "left",
        )
    )
    output_schema = "page_id long, url string, text string, n_repeated_blocks long"
    return flat_map_parts(
        with_coverage_df, lambda row: _PageBatch(row, rule).main_texts(), output_schema
    )


def _parse_pages(
    batches: Iterator[pa.RecordBatch], rule: BoilerplateConfig, group_bytes: int
) -> Iterator[pa.RecordBatch]:
    def build_part(pages: list[dict]) -> pa.RecordBatch:
        num_tokens = sum(
            max(text.count(" ") + 3, rule.run_tokens)
            for page in pages
            for text in page["texts"]
        )
        serialized = _serialize_table(pa.Table.from_pylist(pages, _PAGES_SCHEMA))
        return pa.record_batch(
            {"pages": [serialized], "tokens": [num_tokens + len(pages)]}
        )

    pages, buffered_bytes = [], 0
    for page in (page for batch in batches for page in batch.to_pylist()):
        html = page.pop("text")
        texts, slots, zones = list(zip(*extract_blocks(html))) or [(), (), ()]
        pages.append({**page, "texts": texts, "slots": slots, "zones": zones})
        buffered_bytes += max(len(html.encode()), _MIN_PAGE_BYTES)
        if buffered_bytes >= group_bytes:
            yield build_part(pages)
            pages, buffered_bytes = [], 0
    if pages:
        yield build_part(pages)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(serialized: bytes) -> pa.Table:
    return pa.ipc.open_stream(serialized).read_all()


def _flag_duplicates(records: np.ndarray) -> np.ndarray:
    _, key_idx, counts = np.unique(
        records @ np.array([1, 1 << 8, 1 << 16]),
        return_inverse=True,
        return_counts=True,
    )
    return counts[key_idx] > 1


def _totals(records: np.ndarray) -> np.ndarray:
    """Return the per-key total for each (key, page, amount) record. A nonzero page is counted once per key."""
    keys, pages, amounts = records.view(np.uint64).T
    is_counted = pages == 0
    is_counted[np.unique(mix64(keys) + pages, return_index=True)[1]] = True
    key_idx = np.unique(keys, return_inverse=True)[1]
    return np.bincount(key_idx, amounts * is_counted).astype(np.int64)[key_idx]


def _build_slot_word_counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Build ``_totals`` records per slot: total words keyed by its hash, and repeated words by the inverted hash."""
    slots, word_counts, is_repeated, _ = (
        column.to_numpy() for column in _deserialize_table(row["blocks"]).columns
    )
    keys, key_idx = np.unique(np.concatenate([slots, ~slots]), return_inverse=True)
    amounts = np.bincount(
        key_idx, np.concatenate([word_counts, word_counts * is_repeated])
    ).astype(np.uint64)
    return keys, np.column_stack([keys, np.zeros_like(keys), amounts])


class _PageBatch:
    """A batch of pages from any hosts. Tokens and hashes are salted with the host to prevent cross-host matches."""

    def __init__(self, row: dict, rule: BoilerplateConfig):
        self._row = row
        self._rule = rule
        self._table = _deserialize_table(row["pages"])
        self._hosts = self._table["host"].to_numpy().view(np.uint64)
        self._texts = pc.list_flatten(self._table["texts"]).combine_chunks()
        (self._pages, slots), (_, zones) = flatten_lists(
            self._table["slots"]
        ), flatten_lists(self._table["zones"])
        self._slots = mix64(mix64(slots) + self._hosts[self._pages])
        self._zones = zones if rule.trust_markup else np.full_like(zones, UNMARKED)
        best_zone = np.full(len(self._table), UNMARKED)
        np.maximum.at(best_zone, self._pages, self._zones)
        self._content = self._zones == best_zone[self._pages]

    def _per_page(self, block_mask: np.ndarray) -> np.ndarray:
        return np.bincount(self._pages[block_mask], minlength=len(self._table))

    def _joined(self, block_mask: np.ndarray) -> list[str]:
        lines = self._texts.filter(block_mask).to_pylist()
        offsets = [0, *np.cumsum(self._per_page(block_mask)).tolist()]
        return ["\n".join(lines[start:end]) for start, end in zip(offsets, offsets[1:])]

    @cached_property
    def _originals(self) -> np.ndarray:
        """The content hash of each page, used to identify duplicates."""
        digests = [
            xxhash.xxh3_64_intdigest(text.encode())
            for text in self._joined(self._content)
        ]
        return mix64(np.array(digests, np.uint64) + self._hosts)

    @cached_property
    def _words(self) -> Words:
        return Words.between_spaces(self._texts)

    @cached_property
    def _stream(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The token stream, the page index of each token, and the positions of the word tokens."""
        # Pad each block's words with slot tokens on both sides, so even "Home" forms a full shingle. Each page ends
        # with a sentinel token that is unique within the part.
        words = self._words
        is_last_block = np.diff(self._pages, append=-1) != 0
        lengths = np.maximum(words.counts + 2, self._rule.run_tokens) + is_last_block
        ends = np.cumsum(lengths)
        tokens = np.repeat(self._slots, lengths)
        pages = np.repeat(self._pages, lengths)
        word_positions = concat_ranges(ends - lengths + 1, words.counts)
        tokens[word_positions] = mix64(
            words.hashes() + self._hosts[pages[word_positions]]
        )
        tokens[ends[is_last_block] - 1] = mix64(
            ~self._pages[is_last_block].astype(np.uint64)
        )
        return tokens, pages, word_positions

    @cached_property
    def _runs(self) -> tuple[np.ndarray, np.ndarray]:
        """The start offset and hash of every shingle that ends before its page's sentinel token."""
        (tokens, pages, _), width = self._stream, self._rule.run_tokens
        starts = np.flatnonzero(pages[:-width] == pages[width:])
        return starts, run_hashes(tokens, width)[starts]

    def _hashes(self) -> np.ndarray:
        return distinct(np.concatenate([self._runs[1], self._originals]))

    def short_hashes(self, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Build ``_flag_duplicates`` records: each distinct shingle or page hash's three-byte position in its bucket."""
        hashes = self._hashes()
        return (
            hashes,
            (hashes * num_buckets).astype("<u8").view(np.uint8).reshape(-1, 8)[:, -3:],
        )

    @cached_property
    def _shared(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Offsets and hashes of shingles that may occur in other parts, and a mask of pages possibly duplicated there."""
        shared_hashes, (starts, shingles) = (
            pa.array(self._hashes()[unpack_lookup_results(self._row["shared"], bool)]),
            self._runs,
        )
        maybe_shared, maybe_duplicate = (
            np.asarray(pc.is_in(hashes, shared_hashes))
            for hashes in (shingles, self._originals)
        )
        return starts[maybe_shared], shingles[maybe_shared], maybe_duplicate

    def page_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Build ``_totals`` records of distinct pages per host and shared shingle, tagging possible duplicates by hash."""
        starts, shingles, maybe_duplicate = self._shared
        keys = np.concatenate([shingles, self._hosts])
        pages = np.concatenate([self._stream[1][starts], np.arange(len(self._table))])
        first_idx = np.unique(mix64(keys) + self._originals[pages], return_index=True)[
            1
        ]
        keys = keys[first_idx]
        dedup_hashes = (self._originals * maybe_duplicate)[pages[first_idx]]
        _, first_idx, counts = np.unique(
            mix64(keys) + dedup_hashes, return_index=True, return_counts=True
        )
        records = np.column_stack(
            [keys[first_idx], dedup_hashes[first_idx], counts.astype(np.uint64)]
        )[np.argsort(keys[first_idx])]
        return records[:, 0], records

    def coverage(self) -> bytes:
        """Serialize each block's slot, word count, and flags for coverage by repeated and by site-wide shingles."""
        rule, words, (tokens, pages, word_positions) = (
            self._rule,
            self._words,
            self._stream,
        )
        keys = self.page_counts()[0]
        page_counts = unpack_lookup_results(self._row["holders"], np.int64)
        (starts, shingles, _), counts_at_start = self._shared, np.zeros(
            len(tokens), np.int64
        )
        counts_at_start[starts] = page_counts[np.searchsorted(keys, shingles)]
        local_counts = count_pages_sharing_ngrams(
            tokens,
            np.unique(self._originals, return_inverse=True)[1][pages],
            rule.run_tokens,
        )
        word_page_counts = np.maximum(
            local_counts, max_covering_counts(counts_at_start, rule.run_tokens)
        )[word_positions]
        word_to_block = words.owners()

        def is_covered(min_pages: np.ndarray) -> np.ndarray:
            return (
                np.bincount(
                    word_to_block, word_page_counts >= min_pages, len(self._slots)
                )
                >= rule.covered_share * words.counts
            )

        host_page_counts = page_counts[np.searchsorted(keys, self._hosts)][self._pages]
        site_wide_threshold = np.maximum(
            np.where(self._zones == ARTICLE, rule.article_pages, 2),
            rule.site_share * host_page_counts,
        )
        columns = [
            self._slots,
            words.counts,
            is_covered(np.array(2)),
            is_covered(site_wide_threshold[word_to_block]),
        ]
        return _serialize_table(
            pa.table(columns, ["slot", "words", "recurs", "site_wide"])
        )

    def main_texts(self) -> tuple:
        """Remove boilerplate and return the ``page_id``, ``url``, ``text`` and ``n_repeated_blocks`` columns."""
        slots, _, is_repeated, is_site_wide = (
            column.to_numpy()
            for column in _deserialize_table(self._row["blocks"]).columns
        )
        keys = _build_slot_word_counts(self._row)[0]
        totals = unpack_lookup_results(self._row["slot_words"], np.int64)
        total_words = totals[np.searchsorted(keys, slots)]
        repeated_words = totals[np.searchsorted(keys, ~slots)]
        is_boilerplate = is_site_wide | (
            is_repeated
            & (repeated_words >= self._rule.covered_share * total_words)
            & (self._zones != ARTICLE)
        )
        is_all_boilerplate = self._per_page(self._content & ~is_boilerplate) == 0
        texts = self._joined(
            self._content & (~is_boilerplate | is_all_boilerplate[self._pages])
        )
        ids, urls = (self._table[name].combine_chunks() for name in ("page_id", "url"))
        return ids, urls, texts, self._per_page(is_boilerplate)
