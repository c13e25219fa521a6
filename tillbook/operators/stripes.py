"""Per-partition steps of co-occurrence counting; see :mod:`tillbook.operators.cooccurrence`.

A *stripe* is one row that holds a product's counts for many partners: ``stock_code``, ``tile``, and
the arrays ``partners`` and ``counts`` (Lin and Dyer, "Data-Intensive Text Processing with
MapReduce", 2010). Tiles are hash buckets of the product catalogue that bound the size of a stripe.
"""

import sys
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRIPES = "stock_code string, tile long, partners array<string>, counts array<int>"
PARTNERS = "stock_code string, partner string, baskets long"

# Approximate limits on the basket items a task buffers and the matrix cells it counts per slice.
BLOCK_ITEMS, SLICE_CELLS = 4_000_000, 1_000_000
# Sorted product codes, basket items encoded as indices into those codes, and basket lengths.
_Block = tuple[pa.Array, np.ndarray, np.ndarray]


def count_stripes(
    batches: Iterator[pa.RecordBatch], tiles: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate baskets of distinct ``products`` into partial stripes, one block at a time.

    This multiplies the transpose of a sparse basket-by-product matrix by the matrix, row by row.
    """
    for codes, items, lengths in _iter_blocks(batches):
        tile_ids = np.array(
            [zlib.crc32(code) % tiles for code in codes.cast("binary").to_pylist()]
        )
        tile_order = np.argsort(tile_ids, kind="stable")
        codes, tile_ids = codes.take(tile_order), tile_ids[tile_order]
        items = np.argsort(tile_order).astype(np.int32)[items]
        basket_starts = lengths.cumsum() - lengths
        basket_ids = np.arange(len(lengths), dtype=np.int32).repeat(lengths)

        product_order = np.argsort(items).astype(np.int32)
        for item_slice in _compute_slices(lengths[basket_ids[product_order]]):
            item_indices = product_order[item_slice]
            sizes = lengths[basket_ids[item_indices]]
            pair_keys = np.repeat(
                items[item_indices].astype(np.int64) * len(codes), sizes
            )
            pair_keys += items[
                _concat_ranges(basket_starts[basket_ids[item_indices]], sizes)
            ]
            pair_keys, counts = np.unique(pair_keys, return_counts=True)
            product_ids, partner_ids = np.divmod(pair_keys, len(codes))
            product_ids, partner_ids, counts = (
                v[product_ids != partner_ids]
                for v in (product_ids, partner_ids, counts)
            )
            stripe_starts = _find_run_starts(
                product_ids * tiles + tile_ids[partner_ids]
            )
            offsets = np.append(stripe_starts, len(partner_ids))
            yield pa.record_batch(
                {
                    "stock_code": codes.take(product_ids[stripe_starts]),
                    "tile": tile_ids[partner_ids[stripe_starts]],
                    "partners": pa.ListArray.from_arrays(
                        offsets, codes.take(partner_ids)
                    ),
                    "counts": pa.ListArray.from_arrays(
                        offsets, counts.astype(np.int32)
                    ),
                }
            )


def merge_stripes(
    batches: Iterator[pa.RecordBatch], k: int | None
) -> Iterator[pa.RecordBatch]:
    """Merge stripes that are sorted by product and tile, and yield the candidate partners.

    A candidate shares at least the product's ``needed`` baskets. If ``k`` is set, it must also rank
    in the product's top ``k`` within the tile, or be able to with ``slack`` additional baskets.
    """
    pending_stripe = None
    for batch in _split_batches(batches):
        batch = batch.set_column(
            3, "counts", batch["counts"].cast(pa.list_(pa.int64()))
        )
        if pending_stripe is not None:
            (batch,) = (
                pa.Table.from_batches([pending_stripe, batch])
                .combine_chunks()
                .to_batches()
            )
        merged = _merge_stripes(batch)
        yield _select_top_k_partners(merged[:-1], k)
        pending_stripe = merged[-1:]
    if pending_stripe is not None:
        yield _select_top_k_partners(pending_stripe, k)


def _merge_stripes(stripes: pa.RecordBatch) -> pa.RecordBatch:
    """Merge consecutive stripes with the same product and tile, sorting partners by code."""
    product_ids = _encode_values(
        stripes["stock_code"], pc.unique(stripes["stock_code"])
    )
    run_starts = np.union1d(
        _find_run_starts(product_ids), _find_run_starts(stripes["tile"].to_numpy())
    )
    run_ids = run_starts.searchsorted(np.arange(len(stripes)), side="right") - 1
    codes = pc.unique(stripes["partners"].flatten()).sort()
    pair_keys = np.repeat(
        run_ids * len(codes), stripes["partners"].value_lengths().to_numpy()
    )
    pair_keys += _encode_values(stripes["partners"].flatten(), codes)

    order = np.argsort(pair_keys, kind="stable")
    key_starts = _find_run_starts(pair_keys[order])
    counts = np.add.reduceat(stripes["counts"].flatten().to_numpy()[order], key_starts)
    run_ids, partner_ids = np.divmod(pair_keys[order[key_starts]], len(codes))
    offsets = np.append(_find_run_starts(run_ids), len(run_ids))
    merged_cols = {
        "partners": pa.ListArray.from_arrays(offsets, codes.take(partner_ids)),
        "counts": pa.ListArray.from_arrays(offsets, counts),
    }
    passthrough_cols = {
        name: stripes[name].take(run_starts)
        for name in stripes.schema.names
        if name not in merged_cols
    }
    return pa.record_batch(passthrough_cols | merged_cols, schema=stripes.schema)


def _select_top_k_partners(stripes: pa.RecordBatch, k: int | None) -> pa.RecordBatch:
    lengths = stripes["counts"].value_lengths().to_numpy()
    counts = stripes["counts"].flatten().to_numpy()
    stripe_ids = np.arange(len(lengths)).repeat(lengths)
    is_candidate = counts >= stripes["needed"].to_numpy()[stripe_ids]
    if k is not None:
        rank_order = np.lexsort((-counts, stripe_ids))
        stripe_starts = lengths.cumsum() - lengths
        kth_indices = rank_order[stripe_starts + np.minimum(lengths, k) - 1][stripe_ids]
        margin = counts + stripes["slack"].to_numpy()[stripe_ids] - counts[kth_indices]
        is_candidate &= (margin > 0) | (
            (margin == 0) & (np.arange(len(counts)) <= kth_indices)
        )
    return pa.record_batch(
        {
            "stock_code": stripes["stock_code"].take(stripe_ids[is_candidate]),
            "partner": stripes["partners"].flatten().filter(is_candidate),
            "baskets": counts[is_candidate],
        }
    )


def _compute_slices(cells_per_row: np.ndarray) -> list[slice]:
    """Split rows into contiguous slices of about ``SLICE_CELLS`` cells each."""
    cumulative_cells = cells_per_row.cumsum()
    split_points = cumulative_cells.searchsorted(
        np.arange(SLICE_CELLS, cells_per_row.sum(), SLICE_CELLS)
    )
    return [
        slice(*bounds)
        for bounds in pairwise(
            np.unique([0, *split_points, len(cells_per_row)]).tolist()
        )
    ]


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split stripe batches by cell count, because Spark's batches grow with stripe length."""
    for batch in batches:
        for row_slice in _compute_slices(batch["counts"].value_lengths().to_numpy()):
            yield batch.take(np.arange(row_slice.start, row_slice.stop))


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    buffer, item_count = [], 0
    for batch in batches:
        baskets = batch["products"]
        buffer.append(
            (baskets.flatten().dictionary_encode(), baskets.value_lengths().to_numpy())
        )
        item_count += len(baskets.flatten())
        if item_count >= BLOCK_ITEMS:
            yield _flush_buffer(buffer)
            item_count = 0
    if item_count:
        yield _flush_buffer(buffer)


def _flush_buffer(buffer: list[tuple[pa.DictionaryArray, np.ndarray]]) -> _Block:
    """Combine the buffered basket items and lengths into one block and clear the buffer."""
    chunks, lengths = zip(*buffer)
    buffer.clear()
    codes = pc.unique(pa.chunked_array([chunk.dictionary for chunk in chunks])).sort()
    items = [
        pc.index_in(chunk.dictionary, codes).take(chunk.indices).to_numpy()
        for chunk in chunks
    ]
    return codes, np.concatenate(items), np.concatenate(lengths)


def _encode_values(values: pa.Array, codes: pa.Array) -> np.ndarray:
    """Return the index of each value in ``codes``."""
    return pc.index_in(values, codes).to_numpy().astype(np.int64)


def _find_run_starts(numbers: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal, non-negative numbers."""
    return np.flatnonzero(np.diff(numbers, prepend=-1))


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return np.repeat(starts - (sizes.cumsum() - sizes), sizes) + np.arange(sizes.sum())
