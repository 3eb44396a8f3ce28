"""Entry point for processing a batch through landing, bronze, silver and gold."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from terrace.lake import steps
from terrace.lake.layout import BRONZE, GOLD, LANDING, LAYERS, SILVER, Lake
from terrace.operators.reconcile import reconcile
from terrace.operators.schema import missing_fields
from terrace.operators.summary import Summary
from terrace.reporting import RunLog

BATCH_ID_COLUMN = "batch_id"


class Layers:
    """The landing, bronze, silver and gold tables of one dataset.

    Landing holds the latest raw batch. Bronze upserts batches on ``keys``; the highest
    ``order_by`` wins within a batch, and the highest ``sequence_by`` across batches. Silver applies
    ``to_silver`` to bronze, and gold aggregates silver with ``summary``. Each table commits its
    last completed batch ID with its data and this object is stateless, so a run can resume from
    any point.

    ``evolve`` enables schema evolution: new columns are added to bronze and propagate to silver
    through the change feed. Otherwise the bronze step drops them and logs ``ignored_columns``.
    """

    def __init__(
        self,
        lake: Lake,
        dataset: str,
        *,
        keys: Sequence[str],
        to_silver: steps.Transform,
        summary: Summary,
        order_by: Sequence[str] = (),
        sequence_by: Sequence[str] = (),
        evolve: bool = False,
    ):
        self.landing = lake.table(LANDING, dataset, keys)
        self.bronze = lake.table(BRONZE, dataset, keys, sequence_by=sequence_by)
        self.silver = lake.table(SILVER, dataset, keys)
        self.gold = lake.summary_table(dataset, summary)
        self._order_by = order_by
        self._to_silver = to_silver
        self._evolve = evolve

    def run(
        self,
        batch_id: int,
        read_batch: Callable[[], DataFrame],
        *,
        until: str = GOLD,
        log: RunLog | None = None,
    ) -> RunLog:
        """Process a batch through the layers up to ``until``, skipping completed work.

        Batch IDs must increase; a batch at or below landing's position is not read again. Each
        layer logs its outcome, and any failure is raised before the next layer starts.
        """
        log = log or RunLog()
        layer_steps = {
            LANDING: lambda: self._land(batch_id, read_batch),
            BRONZE: self._merge_landed,
            SILVER: self._follow_bronze,
            GOLD: self._follow_silver,
        }
        for layer in LAYERS[: LAYERS.index(until) + 1]:
            with log.step(layer, batch_id=batch_id) as metrics:
                metrics["action"] = layer_steps[layer]()
                if layer == BRONZE and (ignored_columns := self._ignored_columns()):
                    metrics["ignored_columns"] = ignored_columns
        return log

    def promote(self, log: RunLog | None = None, *, until: str = GOLD) -> RunLog:
        """Sync silver and gold with a bronze table that was loaded outside :meth:`run`."""
        log = log or RunLog()
        for layer, sync_layer in (
            (SILVER, self._follow_bronze),
            (GOLD, self._follow_silver),
        ):
            with log.step(layer) as metrics:
                metrics["action"] = sync_layer()
            if layer == until:
                break
        return log

    def verify(self, source: DataFrame | None = None) -> DataFrame:
        """Report whether each ``layer`` ``agrees`` with a full recomputation from its upstream.

        Bronze is also reconciled if its complete ``source`` data is provided.
        """
        bronze_df = self.bronze.read()
        silver_df = self.silver.read()
        comparisons = {
            **({} if source is None else {BRONZE: (bronze_df, source)}),
            SILVER: (silver_df, self._to_silver(bronze_df)),
            GOLD: (self.gold.table.read(), self.gold.summary.tallied(silver_df)),
        }
        return reconcile(comparisons, "layer")

    def _land(self, batch_id: int, read_batch: Callable[[], DataFrame]) -> str:
        if self.landing.has_reached(BATCH_ID_COLUMN, batch_id):
            return steps.UP_TO_DATE
        return self.landing.overwrite(
            read_batch(), positions={BATCH_ID_COLUMN: batch_id}
        ).operation

    def _merge_landed(self) -> str:
        """Merge all pending landing batches into bronze, including any since overwritten."""
        applied_version = self.bronze.position(self.landing.name)
        action = steps.UP_TO_DATE
        for version in self.landing.versions(
            -1 if applied_version is None else applied_version
        ):
            action = steps.load(
                self.bronze,
                self.landing.read(version.number),
                order_by=self._order_by,
                evolve=self._evolve,
                positions=steps.get_positions_at_version(self.landing, version),
            )
        return action

    def _ignored_columns(self) -> list[str]:
        extra_fields = missing_fields(
            self.bronze.head().schema, self.landing.head().schema
        )
        return [
            field.name for field in extra_fields if field.name not in self._order_by
        ]

    def _follow_bronze(self) -> str:
        return steps.sync_rows(self.bronze, self.silver, self._to_silver)

    def _follow_silver(self) -> str:
        return steps.follow_summary(self.silver, self.gold)
