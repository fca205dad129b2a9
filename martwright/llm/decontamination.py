"""Benchmark decontamination by approximate string matching with a q-gram filter (Rasmussen et al. 2006).

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least
m + 1 - q(k + 1) of its q-grams with that occurrence, all within k + 1 adjacent diagonals. Shared q-grams are
therefore counted in overlapping bands of diagonals, in a window that slides over the item one character at a
time, and only the passages that reach the threshold in a band are aligned.

The benchmark is indexed in blocks of bounded size, each of which is broadcast and matched against all documents.
Documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from martwright.functions.expressions import aliased_columns
from martwright.llm.runtime import (
    Batches,
    materialize,
    map_batches,
    make_text_udf,
    workspace,
)
from martwright.llm.texts import (
    code_points,
    all_unicode_chars,
    lower_case_table,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_run_ids,
    iter_slices,
)

# Size limits for a task's working arrays. Text that would exceed either limit is searched in parts.
MAX_HITS = 2_000_000
MAX_ALIGNMENTS = 10_000
# Long items are indexed in sections of this many passages. Sections overlap so that each passage fits within one.
SECTION_PASSAGES = 1024

_ROWS_BETWEEN_CHECKS = 12
_SPACE = ord(" ")
# Sentinel that separates documents. No character is normalized to this value.
_TEXT_SEPARATOR = 0
# The 32-bit multiplier for Fibonacci hashing.
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LeakCriteria:
    """Criteria for a leak: a benchmark passage that matches with at most ``error_rate`` edits per character.

    Texts are compared in lowercase, with each run of non-alphanumeric characters collapsed to one space.
    Every substring of ``passage_chars`` characters in an item is a passage. A shorter item is a single passage,
    but is skipped if it has fewer than ``min_chars``, as it would match by chance. Each index block holds about
    ``passages_per_block * passage_chars`` characters.
    """

    passage_chars: int = 64
    min_chars: int = 32
    error_rate: float = 0.1
    passages_per_block: int = 50_000

    def __post_init__(self) -> None:
        if not (
            0 < self.min_chars <= self.passage_chars and 0 <= self.error_rate < 0.5
        ):
            raise ValueError(
                f"{self} needs positive lengths and an error rate in [0, 0.5)"
            )

    def edit_budget(self, length):
        return np.floor(length * self.error_rate + 1e-9).astype(np.int64)

    @property
    def gram_chars(self) -> int:
        """The largest q for which the q-gram lemma guarantees a shared q-gram at every passage length."""
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        return int((lengths // (self.edit_budget(lengths) + 1)).min())


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, leak: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return a row ``(doc_id, item_id, start, end, edits)`` for each benchmark item found in a document.

    ``benchmark`` has ``item_id`` and ``text``. ``start`` and ``end`` are zero-based code point offsets spanning
    all matched passages, and ``edits`` is their minimum edit distance. Texts are never truncated. Null or empty
    texts on either side, and empty tables, produce no matches. Rows with the same id, including null, are
    treated as one document or item. Other columns are ignored.
    """
    spark = documents.sparkSession
    split_udf = make_text_udf(
        spark, partial(_split_into_sections, leak), "array<string>"
    )
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    block_matches = []
    with workspace(spark, "benchmark") as store:
        items = benchmark.select(
            col("item_id").cast("long"), split_udf("text").alias("sections")
        )
        sections = store(
            items.selectExpr("item_id", "explode(sections) AS section").distinct()
        ).rows
        (total_chars,) = sections.selectExpr(
            "coalesce(sum(length(section)), 0)"
        ).first()
        num_blocks = max(
            1, math.ceil(total_chars / (leak.passages_per_block * leak.passage_chars))
        )
        for block in range(num_blocks):
            block_sections = sections.filter(
                f"pmod(xxhash64(item_id, section), {num_blocks}) = {block}"
            ).toArrow()
            index = spark.sparkContext.broadcast(_PassageIndex(block_sections, leak))
            schema = "doc_id long, item_id long, start long, end long, edits long"
            block_matches.append(
                materialize(
                    map_batches(texts, partial(_search_passages, index), schema),
                    "benchmark-matches",
                ).rows
            )
            index.destroy()
    matches = reduce(DataFrame.union, block_matches).groupBy("doc_id", "item_id")
    return matches.agg(
        *aliased_columns(start="min(start)", end="max(end)", edits="min(edits)")
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, leak: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` (see :func:`find_benchmark_matches`) per input row."""
    by_document = find_benchmark_matches(documents, benchmark, leak).groupBy(
        col("doc_id").alias("matched_id")
    )
    match_lists = by_document.agg(
        *aliased_columns(
            matches="sort_array(collect_list(struct(item_id, start, end, edits)))"
        )
    )
    joined = documents.select("doc_id").join(
        match_lists, expr("doc_id <=> matched_id"), "left"
    )
    return joined.selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, leak: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the rows whose ``doc_id`` is reported by :func:`find_benchmark_matches`, keeping all columns."""
    contaminated_ids = materialize(
        find_benchmark_matches(documents, benchmark, leak).select("doc_id").distinct(),
        "contaminated-ids",
    )
    return documents.join(
        contaminated_ids.as_keys(),
        documents["doc_id"].eqNullSafe(contaminated_ids.rows["doc_id"]),
        "anti",
    )


class _PassageIndex:
    """An inverted index over one block of benchmark sections, from q-gram hash to sections and positions."""

    def __init__(self, sections: pa.Table, leak: LeakCriteria):
        self.item_ids = sections["item_id"].combine_chunks()
        self.gram_chars = leak.gram_chars
        self.width = leak.passage_chars
        # Diagonals are counted in bins of this size. Any k + 1 consecutive diagonals lie in two adjacent bins.
        self.bin_size = max(1, int(leak.edit_budget(np.int64(self.width))))

        texts = sections["section"].to_pylist()
        self.sizes = np.array([len(text) for text in texts], np.int64)
        self.offsets = lengths_to_offsets(self.sizes)
        self.place_bits = int(self.sizes.max(initial=0)).bit_length()
        self.symbols = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        # Per section: the passage length, the edit budget, and the minimum hit count from the q-gram lemma.
        self.lengths = np.minimum(self.sizes, self.width)
        self.budgets = leak.edit_budget(self.lengths)
        self.needed = self.lengths + 1 - self.gram_chars * (self.budgets + 1)

        gram_counts = self.sizes - self.gram_chars + 1
        positions = concat_ranges(self.offsets[:-1], gram_counts)
        self.slot_bits = min(23, (32 * len(positions) + 1).bit_length())
        slots = self._slots(self.symbols)[positions]
        slot_counts = np.bincount(slots, minlength=1 << self.slot_bits)
        self.occupied = slot_counts > 0
        self.slot_offsets = lengths_to_offsets(slot_counts).astype(np.int32)
        slot_order = np.argsort(slots)
        self.section_of = offsets_to_run_ids(lengths_to_offsets(gram_counts))[
            slot_order
        ].astype(np.int32)
        self.place_of = (positions[slot_order] - self.offsets[self.section_of]).astype(
            np.int32
        )

    def search(
        self, text: np.ndarray, base_offset: int = 0
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield section, start, end and edits arrays for the matches in ``text``, which starts at ``base_offset``."""
        slots = self._slots(text)
        positions = np.flatnonzero(self.occupied[slots])
        entry_starts = self.slot_offsets[slots[positions]]
        hit_counts = self.slot_offsets[slots[positions] + 1] - entry_starts
        max_match_length = self.width + self.bin_size
        if hit_counts.sum() > MAX_HITS and len(text) > 4 * max_match_length:
            middle = len(text) // 2
            yield from self.search(text[: middle + max_match_length], base_offset)
            yield from self.search(text[middle:], base_offset + middle)
            return

        entries = concat_ranges(entry_starts, hit_counts)
        hit_diagonals = np.repeat(positions, hit_counts) - self.place_of[entries]
        bands = self._full_bands(
            self.section_of[entries], self.place_of[entries], hit_diagonals
        )
        for sections, starts, diagonals in self._full_passages(*bands):
            matched, start, end, edits = self._align(text, sections, starts, diagonals)
            yield sections[matched], base_offset + start, base_offset + end, edits

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        num_grams = max(0, len(symbols) - self.gram_chars + 1)
        hashes = np.zeros(num_grams, np.uint32)
        for offset in range(self.gram_chars):
            hashes += symbols[offset : offset + num_grams]
            hashes *= _HASH_MULTIPLIER_32
        return hashes >> np.uint32(32 - self.slot_bits)

    def _full_bands(
        self, sections: np.ndarray, positions: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the section, first diagonal, hit count and hit positions of each two-bin band with enough hits."""
        span = 1 << self.place_bits
        keys = np.sort(
            ((sections.astype(np.int64) << 32) + (diagonals + span) // self.bin_size)
            * span
            + positions
        )
        bin_starts = np.flatnonzero(np.diff(keys >> self.place_bits, prepend=-1))
        bins = keys[bin_starts] >> self.place_bits
        hit_counts = np.diff(bin_starts, append=len(keys))
        hit_counts[:-1] += np.where(np.diff(bins) == 1, hit_counts[1:], 0)
        meets_threshold = hit_counts >= self.needed[bins >> 32]
        bins = bins[meets_threshold]
        bin_starts = bin_starts[meets_threshold]
        hit_counts = hit_counts[meets_threshold]
        return (
            bins >> 32,
            (bins & 0xFFFFFFFF) * self.bin_size - span,
            hit_counts,
            keys[concat_ranges(bin_starts, hit_counts)] % span,
        )

    def _full_passages(
        self,
        sections: np.ndarray,
        diagonals: np.ndarray,
        hit_counts: np.ndarray,
        positions: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of section, start offset and band for passages that meet the q-gram threshold."""
        band_offsets = lengths_to_offsets(hit_counts)
        bands = offsets_to_run_ids(band_offsets)
        positions = positions[np.lexsort((positions, bands))]

        # For each hit, find the passages that have it as their first hit and also cover the last required hit.
        last_hits = np.arange(len(positions)) + self.needed[sections[bands]] - 1
        first_hits = np.flatnonzero(last_hits < band_offsets[bands + 1])
        last_hits = last_hits[first_hits]
        bands = bands[first_hits]
        sizes = self.sizes[sections[bands]]
        lengths = self.lengths[sections[bands]]
        after_previous_hit = np.where(
            first_hits > band_offsets[bands], positions[first_hits - 1] + 1, 0
        )
        min_starts = np.maximum(
            after_previous_hit, positions[last_hits] + self.gram_chars - lengths
        )
        max_starts = np.minimum(positions[first_hits], sizes - lengths)

        offsets = lengths_to_offsets(np.maximum(max_starts - min_starts + 1, 0))
        for batch_start in range(0, offsets[-1], MAX_ALIGNMENTS):
            indices = np.arange(
                batch_start, min(batch_start + MAX_ALIGNMENTS, offsets[-1])
            )
            run_ids = np.searchsorted(offsets, indices, "right") - 1
            yield sections[bands[run_ids]], min_starts[run_ids] + indices - offsets[
                run_ids
            ], diagonals[bands[run_ids]]

    def _align(
        self,
        text: np.ndarray,
        sections: np.ndarray,
        starts: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the indices of passages within budget, and the start, end and edits of their best banded alignment."""
        # An alignment may extend up to one bin below the lowest diagonal on which it has a hit.
        min_diagonals = starts + diagonals - self.bin_size
        band_width = 3 * self.bin_size
        positions = min_diagonals + 1 + np.arange(self.width + band_width)[:, None]
        window = np.pad(text, 1, constant_values=_TEXT_SEPARATOR).take(
            positions, mode="clip"
        )
        passages = self.symbols.take(
            self.offsets[sections] + starts + np.arange(self.width)[:, None],
            mode="clip",
        )
        lengths = self.lengths[sections]
        cost_limits = (self.budgets[sections] + 1) * band_width

        # Costs are encoded as edits * band_width + starting diagonal, so the minimum also tracks its start.
        edit_cost = np.min_scalar_type((self.width + 2) * band_width).type(band_width)
        costs = np.repeat(
            np.arange(band_width, dtype=edit_cost.dtype)[:, None], len(sections), axis=1
        )
        active = np.arange(len(sections))
        for row in range(self.width):
            next_costs = costs + (window[:band_width] != passages[0]) * edit_cost
            np.minimum(next_costs[:-1], costs[1:] + edit_cost, out=next_costs[:-1])
            for diagonal in range(1, band_width):
                np.minimum(
                    next_costs[diagonal],
                    next_costs[diagonal - 1] + edit_cost,
                    out=next_costs[diagonal],
                )
            in_passage = row < lengths[active]
            costs = (
                next_costs
                if in_passage.all()
                else np.where(in_passage, next_costs, costs)
            )
            window, passages = window[1:], passages[1:]
            # Costs never decrease, so a passage that is over budget on every diagonal can be pruned.
            if len(passages) % _ROWS_BETWEEN_CHECKS == 0:
                within_budget = costs.min(axis=0) < cost_limits[active]
                active, costs, window, passages = (
                    array.compress(within_budget, -1)
                    for array in (active, costs, window, passages)
                )
        edits, start_diagonals = np.divmod(
            costs.min(axis=0).astype(np.int64), band_width
        )
        end = min_diagonals[active] + costs.argmin(axis=0) + lengths[active]
        return (
            active,
            np.maximum(min_diagonals[active] + start_diagonals, 0),
            np.minimum(end, len(text)),
            edits,
        )


def _search_passages(block: Broadcast, batches: Batches) -> Batches:
    index: _PassageIndex = block.value
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            symbols, source_positions, offsets = _folded(
                batch["text"][row_slice], gap=index.bin_size + 1
            )
            for sections, start, end, edits in index.search(symbols):
                rows = (
                    np.searchsorted(
                        offsets, source_positions[(start + end) // 2], "right"
                    )
                    - 1
                )
                text_lengths = offsets[rows + 1] - offsets[rows] - index.bin_size - 1
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(rows),
                        "item_id": index.item_ids.take(sections),
                        "start": np.maximum(source_positions[start] - offsets[rows], 0),
                        "end": np.minimum(
                            source_positions[end - 1] + 1 - offsets[rows], text_lengths
                        ),
                        "edits": edits,
                    }
                )


def _split_into_sections(leak: LeakCriteria, items: pa.Array) -> pa.Array:
    normalized = (
        _folded(items, gap=1)[0]
        .tobytes()
        .decode("utf-32-le")
        .split(chr(_TEXT_SEPARATOR))[:-1]
    )
    sections = []
    for item in map(str.strip, normalized):
        last_start = max(0, len(item) - leak.passage_chars)
        starts = (
            range(0, last_start + 1, SECTION_PASSAGES)
            if len(item) >= leak.min_chars
            else []
        )
        sections.append(
            [
                item[start : start + SECTION_PASSAGES + leak.passage_chars - 1]
                for start in starts
            ]
        )
    return pa.array(sections, pa.list_(pa.string()))


def _folded(texts: pa.Array, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized texts, ``gap`` separators apart, each symbol's source position, and the text offsets."""
    raw_symbols, offsets = code_points(texts, gap)
    symbols = _normalization_table().take(raw_symbols)
    symbols[concat_ranges(offsets[1:] - gap, np.full(len(texts), gap))] = (
        _TEXT_SEPARATOR
    )
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] != _SPACE
    source_positions = np.flatnonzero(keep_mask)
    return symbols.take(source_positions), source_positions, offsets


@cache
def _normalization_table() -> np.ndarray:
    return np.where(
        np.strings.isalnum(all_unicode_chars()), lower_case_table(), np.uint32(_SPACE)
    )
