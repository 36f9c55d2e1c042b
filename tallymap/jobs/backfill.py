"""Backfill elections in batches, checkpointing progress so that an interrupted run can resume."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.audits.matching import match_pairs, summarize_matches, build_match_counts
from tallymap.functions.rates import sum_counts
from tallymap.jobs.build import get_turnout_table
from tallymap.plans.buckets import (
    merge_bucket_counts,
    turnout_from_counts,
    registration_counts,
)
from tallymap.plans.dataset import Dataset
from tallymap.plans.elections import Calendar
from tallymap.session import literal_table, materialize, run_concurrently
from tallymap.sources.store import VersionedOutput, Store

log = logging.getLogger(__name__)

# Each batch scans history and roster once. Larger batches need fewer scans; smaller ones lose less work if interrupted.
ELECTIONS_PER_STEP = 8


@dataclass(frozen=True)
class Backfill:
    """Backfills a store's `turnout` and `qa` tables with all listed elections of a dataset.

    An election is marked as finished only after both tables are written. Each write overwrites the
    election's partitions, so retrying an unfinished election is idempotent.
    """

    store: Store
    data: Dataset

    @property
    def _progress(self) -> VersionedOutput:
        return self.store.output("backfill_progress")

    def finished(self) -> dict[str, int]:
        """Return a mapping from each finished election's date to the number of the run that completed it."""
        checkpoint = self._progress.current()
        return checkpoint.note if checkpoint else {}

    def pending(self) -> Calendar:
        """Return the elections that have not been backfilled yet."""
        finished = self.finished()
        return Calendar(
            election
            for election in self.data.listed_elections
            if election.date not in finished
        )

    def run(
        self,
        max_elections: int | None = None,
        elections_per_step: int = ELECTIONS_PER_STEP,
    ) -> None:
        """Backfill pending elections, oldest first, processing at most `max_elections` in this run."""
        run_no = max(self.finished().values(), default=0) + 1
        elections = self.pending()[:max_elections]
        for start in range(0, len(elections), elections_per_step):
            batch = elections[start : start + elections_per_step]
            self._write(batch)
            with self._progress.publishing() as version:
                version.note.update(
                    self.finished(), **dict.fromkeys(batch.dates, run_no)
                )
            log.info("Run %d finished %s", run_no, ", ".join(batch.dates))

    def _write(self, batch: Calendar) -> None:
        match_counts_df = build_match_counts(
            match_pairs(self.data.voters(batch), self.data.profiles())
        )
        bucket_counts_df = materialize(
            merge_bucket_counts(
                registration_counts(self.data.county_stats, batch), match_counts_df
            )
        )
        qa_table = self.store.table("qa", partition_by="election_date")
        run_concurrently(
            self.store.spark,
            lambda: get_turnout_table(self.store).replace_partitions(
                turnout_from_counts(bucket_counts_df), batch.dates
            ),
            lambda: qa_table.replace_partitions(
                summarize_matches(bucket_counts_df, batch), batch.dates
            ),
        )

    def status(self) -> DataFrame:
        """Return each finished election's run number, with its row count and totals from the turnout table."""
        spark = self.store.spark
        table = get_turnout_table(self.store)
        finished_df = literal_table(
            spark, self.finished().items(), "election_date string, run_no int"
        )
        turnout_df = table.read() if table.exists() else self.data.turnout(Calendar([]))
        totals_df = turnout_df.groupBy("election_date").agg(
            F.count("*").alias("bucket_count"), *sum_counts()
        )
        return finished_df.join(totals_df, "election_date", "left").fillna(0)
