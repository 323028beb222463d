"""A stream of large pages is parsed in bounded memory. All markup is synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pricelens.functions.markup import CardReader
from pricelens.jobs.loading import Run, load_pages
from pricelens.operators import cards
from pricelens.plans.inputs import table, create_scratch_store
from pricelens.streaming.pages import PageIngest
from pricelens.streaming.replay import replay
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.tables import create_df

URL = "https://shop.example/collections/gin"
CARD = (
    '<div class="card__information"><a class="full-unstyled-link" href="/p"></a>'
    '<b class="card__product-price">$5</b><p class="card__heading">'
)
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_large_micro_batch_is_parsed_in_small_chunks(
    spark, empty_dir, tmp_path, monkeypatch
):
    class MemoryLimitedReader(CardReader):
        seen = 0

        def read(self, page: str, url: str) -> list[tuple]:
            self.seen += len(page)
            if self.seen > 1_500_000:
                raise MemoryError("One reader holds the tags of too many pages")
            return super().read(page, url)

    monkeypatch.setattr(cards, "CardReader", MemoryLimitedReader)
    monkeypatch.setattr(cards, "use_all_cores", lambda df, _: df.coalesce(1))
    page = f"<!--{'x' * 100_000}-->{CARD}"
    rows = [(i, URL, f"{page}Gin {i}", "2024-01-01") for i in range(30)]
    job = PageIngest(create_scratch_store(spark, empty_dir), str(tmp_path), "tester")
    loaded_df = replay(
        job, {"listing_pages": [create_df(spark, "listing_pages", rows)]}
    )
    assert collect_sorted_rows(loaded_df, "name") == sort_rows(
        (f"Gin {i}",) for i in range(30)
    )


@pytest.mark.parametrize("streamed", [True, False])
def test_arrow_batches_sent_to_python_workers_are_bounded(
    spark, empty_dir, tmp_path, monkeypatch, streamed
):
    # The last page exceeds the batch size limit and must not be truncated.
    paddings = [*["x" * 100_000] * 59, "x" * 1_200_000]
    rows = [
        (i, URL, f"<!--{padding}-->{CARD}Gin {i}", "2024-01-01")
        for i, padding in enumerate(paddings)
    ]
    pages_df = create_df(spark, "listing_pages", rows)
    store = create_scratch_store(spark, empty_dir)
    map_in_arrow = type(pages_df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 2_500_000:
            raise MemoryError(f"One worker holds {batch.nbytes} bytes of pages")
        return batch

    def map_with_size_check(df, parse, schema):
        return map_in_arrow(
            df, lambda batches: parse(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(pages_df), "mapInArrow", map_with_size_check)
    monkeypatch.setattr(cards, "use_all_cores", lambda df, _: df.coalesce(1))
    if streamed:
        replay(
            PageIngest(store, str(tmp_path), "tester"), {"listing_pages": [pages_df]}
        )
    else:
        load_pages(store, pages_df, Run("tester"))
    names = collect_sorted_rows(store.read("products"), "name")
    assert names == sort_rows((f"Gin {i}",) for i in range(60))
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_page_batch_limit_does_not_block_concurrent_table_read(spark, empty_dir):
    with ThreadPoolExecutor(1) as pool, cards.limit_page_batch_size(spark):
        future = pool.submit(table, spark, empty_dir, "listings", validate=True)
        assert future.result(timeout=60).isEmpty()
