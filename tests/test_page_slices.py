"""Tests that page batches are sliced by byte size rather than row count to bound memory usage during parsing."""

import pyarrow as pa

from rooftally.plans.extraction import iter_first_fetch_slices, iter_page_slices


def test_large_pages_are_batched_into_size_bounded_slices():
    # Synthetic test pages.
    pages = ["<p>x</p>" * size for size in [40_000] * 30 + [400_000, 1, 0, 40_000]]
    slices = [
        page_slice["html"].to_pylist()
        for page_slice in iter_page_slices(pa.record_batch({"html": pages}))
    ]
    assert [page for page_slice in slices for page in page_slice] == pages
    assert max(sum(map(len, page_slice[:-1])) for page_slice in slices) < 2 * 2**20


def test_empty_batch_yields_no_slices():
    assert not list(
        iter_page_slices(pa.record_batch({"html": pa.array([], pa.string())}))
    )


def test_fetches_are_deduplicated_across_slices_without_copying_batch():
    urls = ["/again"] * 20 + [f"/{i}" for i in range(40)]
    batch = pa.record_batch(
        {"fetch_id": range(60, 0, -1), "url": urls, "html": ["x" * 200_000] * 60}
    )
    baseline_bytes = pa.total_allocated_bytes()
    fetch_ids = []
    for page_slice in iter_first_fetch_slices(batch):
        assert (
            len(page_slice) and pa.total_allocated_bytes() - baseline_bytes < 3 * 2**20
        )
        fetch_ids += page_slice["fetch_id"].to_pylist()
    assert fetch_ids == list(range(41, 0, -1))
