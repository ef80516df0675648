"""Structured Streaming job that builds reports for incoming gene requests."""

from pyspark.sql import DataFrame

from nosomine.operators.genes import get_requested_ids
from nosomine.operators.joins import join_lookup, materialize_with_stats
from nosomine.plans.study import Study
from nosomine.streaming.job import StreamJob


class RequestReportsJob(StreamJob):
    """Deduplicate requests and emit one report row for each, even if its gene ID is invalid."""

    is_stateful = True

    def source(self) -> DataFrame:
        return (
            self.stream("gene_requests")
            .drop("requested_at")
            .dropDuplicates(["request_id"])
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        study = Study(
            self.corpus, get_requested_ids(batch), find_mentions=self.mentions_of
        )
        reports = join_lookup(
            batch, materialize_with_stats(study.report), ["gene_id"], "left"
        )
        missing_id_defaults = {
            "status": "unknown_gene",
            "n_candidates": 0,
            "n_matches": 0,
        }
        self.log("answers").append(reports.fillna(missing_id_defaults), batch_id)

    def result(self) -> DataFrame:
        return (
            self.log("answers").read().selectExpr("request_id", "* EXCEPT (request_id)")
        )
