"""Queries that run a streaming job over all available input files and return its result.

Rerunning with the same ``output_dir`` processes only new files. Each stream requires its own
output folder.
"""

from pyspark.sql import DataFrame, SparkSession

from nosomine.plans.corpus import Corpus
from nosomine.settings import DEFAULTS, Settings
from nosomine.streaming.links import CandidateListsJob, NovelAlertsJob
from nosomine.streaming.papers import (
    ArticleMentionsJob,
    FreshGenePapersJob,
    WeeklyDiseasesJob,
)
from nosomine.streaming.requests import RequestReportsJob


def stream_request_reports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Generate reports for incoming gene requests."""
    return RequestReportsJob(Corpus(spark, data_dir, settings), output_dir).catch_up()


def stream_article_mentions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update mentions from incoming article XML, retracting stale mentions of revised papers."""
    return ArticleMentionsJob(Corpus(spark, data_dir, settings), output_dir).catch_up()


def stream_candidate_lists(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update each gene's candidate list as higher-ranked papers replace lower-ranked ones."""
    return CandidateListsJob(Corpus(spark, data_dir, settings), output_dir).catch_up()


def stream_weekly_diseases(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute weekly disease counts for newly loaded papers."""
    return WeeklyDiseasesJob(Corpus(spark, data_dir, settings), output_dir).catch_up()


def stream_fresh_gene_papers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join newly loaded papers to their gene links, regardless of which arrives first."""
    return FreshGenePapersJob(Corpus(spark, data_dir), output_dir).catch_up()


def stream_novel_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Alert curators when a second paper supports a disease that is not curated for the gene."""
    return NovelAlertsJob(Corpus(spark, data_dir, settings), output_dir).catch_up()
