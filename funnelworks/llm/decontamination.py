"""Detect benchmark items in training documents, even when their parts have been reordered.

A *seed* is a word n-gram of the minimum tile length. A single scan reduces each document to the
words covered by seeds that pass the benchmark's Bloom filter. These excerpts are joined to items
on seed, and each candidate pair is scored by greedy string tiling. Document text is never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelworks.llm.arrays import Ragged, make_struct_array
from funnelworks.llm.characters import LETTER, NUMBER, classify_characters
from funnelworks.llm.documents import (
    DOC_KEY,
    NULL_ID,
    DOC_REPARTITION_OPTIONS,
    join_results,
    select_with_key,
    exclude_documents,
)
from funnelworks.llm.tiling import greedy_string_tiling
from funnelworks.llm.words import split_words, hash_windows
from funnelworks.llm.workers import make_arrow_udf, map_batches
from funnelworks.operators.joins import lookup_join
from funnelworks.operators.relational import aggregate, with_columns, project
from funnelworks.scratch import Scratch

MIN_TILE_WORDS = 4
MIN_COVERAGE = 0.5

# Maximum number of 64-bit cells in the broadcast Bloom filter (32 MB). Beyond a few million benchmark
# seeds, more false positives reach the join, but the results are unaffected.
MAX_FILTER_CELLS = 1 << 22
_CELLS_PER_SEED, _BITS_PER_SEED = 4, 4

_TILE_TYPE = pa.struct(
    [("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32())]
)
_TILES_SCHEMA = "array<struct<item_word: int, doc_word: int, n_words: int>>"


def _hash_tokens(text: pa.Array) -> Ragged:
    """Hash lowercased alphanumeric tokens so that matching ignores case and punctuation."""
    texts = Ragged.from_text(pc.utf8_lower(text))
    classes = classify_characters(texts.values)
    return split_words(texts, (classes == LETTER) | (classes == NUMBER)).hashes()


def _as_longs(hashes: Ragged) -> pa.Array:
    return hashes.holding(hashes.values.view(np.int64)).to_list()


def _compute_bloom_bits(
    seeds: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter cell index and bitmask for each seed. ``n_cells`` must be a power of two."""
    seeds = seeds.view(np.int64)
    bits = np.zeros(len(seeds), np.int64)
    for probe in range(_BITS_PER_SEED):
        bits |= 1 << (seeds >> 6 * probe & 63)
    return seeds >> 6 * _BITS_PER_SEED & n_cells - 1, bits


def _prepare_benchmark_items(
    benchmark: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Deduplicate items and compute their ``words``, ``seeds`` and the word count ``needed`` for a match."""

    def tokenize_items(text: pa.Array) -> pa.Array:
        tokens = _hash_tokens(text)
        return make_struct_array(
            words=_as_longs(tokens), seeds=_as_longs(hash_windows(tokens, min_tile))
        )

    tokenize_udf = make_arrow_udf(
        benchmark.sparkSession,
        tokenize_items,
        "words array<bigint>, seeds array<bigint>",
    )
    distinct_items = project(
        benchmark, "item_id", text="make_valid_utf8(text)"
    ).distinct()
    items = project(
        distinct_items,
        "item_id",
        item="xxhash64(item_id, text)",
        parsed=tokenize_udf("text"),
    )
    return project(
        items,
        "item",
        "item_id",
        "parsed.*",
        needed=f"int(ceil({min_coverage!r}BD * size(parsed.words)))",
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    seeds = items.selectExpr("explode(seeds) AS seed")
    n_cells = min(1 << (_CELLS_PER_SEED * seeds.count()).bit_length(), MAX_FILTER_CELLS)

    def compute_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_compute_bloom_bits(batch["seed"].to_numpy(), n_cells)),
                ["cell", "bits"],
            )

    cell_bits = aggregate(
        map_batches(seeds, compute_bits, "cell bigint, bits bigint"),
        ["cell"],
        bits="bit_or(bits)",
    )
    table = cell_bits.toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[table["cell"].to_numpy()] = table["bits"].to_numpy()
    return cells


def _extract_candidate_excerpts(
    docs: DataFrame, bloom_filter: np.ndarray, min_tile: int
) -> DataFrame:
    """Extract the ``seeds`` that pass the Bloom filter, the ``tokens`` they cover and their positions (``places``).

    Documents with no passing seeds are omitted.
    """
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _hash_tokens(batch["text"])
            seeds = hash_windows(tokens, min_tile)
            cells, bits = _compute_bloom_bits(seeds.values, len(broadcast_filter.value))
            is_candidate = broadcast_filter.value[cells] & bits == bits
            covered = np.zeros(len(tokens.values), bool)
            covered[
                tokens.window_starts(min_tile).values[is_candidate, None]
                + np.arange(min_tile)
            ] = True
            positions = tokens.holding(tokens.places().astype(np.int32)).where(covered)
            columns = {
                "seeds": _as_longs(seeds.where(is_candidate)),
                "tokens": _as_longs(tokens.where(covered)),
                "places": positions.to_list(),
            }
            yield pa.record_batch(
                {name: batch[name] for name in DOC_KEY} | columns
            ).filter(positions.lengths > 0)

    schema = "doc bigint, version int, seeds array<bigint>, tokens array<bigint>, places array<int>"
    return map_batches(
        select_with_key(docs, text="make_valid_utf8(text)"), extract_excerpts, schema
    ).dropDuplicates(DOC_KEY)


def _select_blocking_seeds(
    items: DataFrame, doc_seeds: DataFrame, min_tile: int
) -> DataFrame:
    """Select each item's blocking seeds: a document must contain at least one to reach the required coverage.

    The item's most frequent seeds in the corpus are skipped as long as they cannot reach that
    coverage together (prefix filtering), so boilerplate phrases do not generate candidate pairs.
    """
    frequencies = aggregate(doc_seeds, ["seed"], n_docs="count(*)")
    item_seeds = lookup_join(
        items.selectExpr("item", "needed", "explode(seeds) AS seed"),
        frequencies,
        ["seed"],
        "inner",
    )
    ranked = with_columns(
        item_seeds,
        rank="row_number() OVER (PARTITION BY item ORDER BY n_docs DESC, seed)",
    )
    return (
        ranked.where(f"rank * {min_tile} >= needed").select("seed", "item").distinct()
    )


def _tile_pairs(pairs: DataFrame, min_tile: int) -> DataFrame:
    def tile_pair(
        words: list[int], tokens: list[int], positions: list[int]
    ) -> list[tuple[int, int, int]]:
        text, doc_positions = [], []
        for token, position in zip(tokens, positions):
            if doc_positions and position != doc_positions[-1] + 1:
                text.append(None)
                doc_positions.append(position)
            text.append(token)
            doc_positions.append(position)
        return sorted(
            (start, doc_positions[idx], length)
            for start, idx, length in greedy_string_tiling(words, text, min_tile)
        )

    def tile_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(tile_pair, *(column.to_pylist() for column in columns))),
            pa.list_(_TILE_TYPE),
        )

    tiles = make_arrow_udf(pairs.sparkSession, tile_batch, _TILES_SCHEMA)(
        "words", "tokens", "places"
    )
    tiled = project(
        pairs, *DOC_KEY, "item_id", "needed", item_words="size(words)", tiles=tiles
    )
    return with_columns(
        tiled,
        covered_words="aggregate(tiles, 0, (total, tile) -> total + tile.n_words)",
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a tile needs at least one word, and the coverage must be above 0 and at most 1"
        )
    with Scratch(docs.sparkSession, "decontamination") as scratch:
        items = scratch.store(
            _prepare_benchmark_items(benchmark, min_tile, min_coverage)
        )
        excerpts = scratch.store(
            _extract_candidate_excerpts(docs, _build_bloom_filter(items), min_tile)
        )
        doc_seeds = excerpts.selectExpr(
            *DOC_KEY, "explode(array_distinct(seeds)) AS seed"
        )
        blocking_seeds = scratch.store(
            _select_blocking_seeds(items, doc_seeds, min_tile)
        )
        seed_matches = lookup_join(
            doc_seeds, blocking_seeds, ["seed"], "inner", **DOC_REPARTITION_OPTIONS
        )
        candidates = scratch.store(
            seed_matches.select(*DOC_KEY, "item")
            .distinct()
            .join(excerpts.drop("seeds"), DOC_KEY)
        )
        pairs = lookup_join(
            candidates,
            items.drop("seeds"),
            ["item"],
            "inner",
            **DOC_REPARTITION_OPTIONS,
        )
        tiled = scratch.keep(
            _tile_pairs(pairs.where("size(tokens) >= needed"), min_tile)
        )
    return with_columns(
        tiled.where("covered_words >= needed"), coverage="covered_words / item_words"
    )


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_tile: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return one row per matching document and benchmark item (``item_id``, ``text``), with overlap details.

    A pair matches if greedy ``tiles`` of at least ``min_tile`` words cover at least ``min_coverage``
    of the item's words. Tile positions are zero-based word indices, and ties go to the earlier position.
    Words are case-insensitive alphanumeric sequences. Texts are never truncated; a document or item
    that is null, empty or shorter than a tile never matches. Null ids are preserved, duplicate rows
    count once, extra columns are ignored, and empty input returns no rows.
    """
    overlap_cols = ("item_id", "coverage", "covered_words", "item_words", "tiles")
    return project(
        _compute_overlaps(docs, benchmark, min_tile, min_coverage),
        f"nullif(doc, {NULL_ID}) AS doc_id",
        *overlap_cols,
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_tile: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Annotate each row with a summary of its matches from ``find_benchmark_overlaps``.

    Adds ``contaminated``, ``n_items``, and the ``coverage`` and ``item_id`` of the highest-coverage
    item, breaking ties by smallest id. Uncontaminated rows get zero coverage and a null ``item_id``.
    Existing columns with the same names are overwritten.
    """
    best_match = "min(struct(-coverage AS shortfall, item_id))"
    overlaps = _compute_overlaps(docs, benchmark, min_tile, min_coverage)
    summary = aggregate(
        overlaps,
        DOC_KEY,
        contaminated="true",
        n_items="count(*)",
        coverage=f"-{best_match}.shortfall",
        item_id=f"{best_match}.item_id",
    )
    return join_results(docs, summary).fillna(
        {"contaminated": False, "n_items": 0, "coverage": 0.0}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_tile: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_overlaps``, leaving all columns unchanged."""
    return exclude_documents(
        docs, _compute_overlaps(docs, benchmark, min_tile, min_coverage)
    )
