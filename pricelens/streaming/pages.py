"""Load listing pages into the store as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.markup import CardLayout
from pricelens.jobs.loading import Run, load_pages
from pricelens.operators.cards import DEFAULT_LAYOUT
from pricelens.operators.history import build_product_timeline
from pricelens.operators.timeline import row_number
from pricelens.schemas import PRICES
from pricelens.sources import files
from pricelens.sources.store import Store
from pricelens.streaming.job import StreamingJob


class PageIngest(StreamingJob):
    """Loads each micro-batch of pages as a separate run, exactly once."""

    inputs = ("listing_pages",)

    def __init__(
        self,
        store: Store,
        location: str,
        username: str,
        context: str = "stream",
        layout: CardLayout = DEFAULT_LAYOUT,
    ):
        super().__init__(store.spark, location)
        self.store = store
        self.username = username
        self.context = context
        self.layout = layout

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Persist the run ID before loading, so that a replayed batch resumes the same run.
        run_id = self._run_of(batch_id)
        if run_id is None:
            run_id = self.store.next_run_id()
            files.create_marker(
                self.spark, f"{self.location}/run_ids/{batch_id}/{run_id}"
            )
        load_pages(
            self.store, batch_df, Run(self.username, self.context, run_id), self.layout
        )

    def result(self) -> DataFrame:
        """Return the history rows from this stream's first run onward, numbered per product."""
        run_filter = F.col("run_id") >= F.lit(self._run_of(0))
        timeline = (
            build_product_timeline(self.store.read("price_history").filter(run_filter))
            .compute(change_no=row_number())
            .join(self.store.read("products"))
        )
        return timeline.rows.select(
            "name", "change_no", "category", *PRICES, "observed_at", "run_id"
        )

    def _run_of(self, batch_id: int) -> int | None:
        marker_names = files.list_child_names(
            self.spark, f"{self.location}/run_ids/{batch_id}"
        )
        return int(marker_names[0]) if marker_names else None
