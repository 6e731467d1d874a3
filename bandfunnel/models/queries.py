"""Entry points that train and apply the standard models on a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bandfunnel.domain import STANDARD_WINDOW
from bandfunnel.models import clusters, conversion, imputation, lookalikes, offers
from bandfunnel.sources.tables import TableCatalog

STANDARD_PERIODS = conversion.TrainScoreSplit(learn_before=datetime(2014, 12, 1))


def consumer_kpi_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster consumers into five segments on all KPIs, as an alternative to a manually chosen band on one."""
    return clusters.consumer_kpi_clusters(TableCatalog(spark, data_dir).consumers)


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each recent converter, find the three never-contacted consumers with the most similar KPIs."""
    tables = TableCatalog(spark, data_dir)
    return lookalikes.lookalike_audience(
        tables.events, tables.consumers, STANDARD_WINDOW
    )


def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier campaigns and predict the conversion probability of consumers targeted later."""
    tables = TableCatalog(spark, data_dir)
    return conversion.conversion_propensity(
        tables.events, tables.consumers, STANDARD_PERIODS
    )


def conversion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much targeting raises the conversion probability of each campaign member in the scoring set."""
    tables = TableCatalog(spark, data_dir)
    return conversion.conversion_uplift(
        tables.events, tables.consumers, STANDARD_PERIODS
    )


def fill_missing_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every consumer's first KPI, so that those with a missing value can still be assigned to a band."""
    return imputation.fill_missing_kpi(TableCatalog(spark, data_dir).consumers)


def next_campaign_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the three unseen campaigns on which each consumer is most likely to convert."""
    tables = TableCatalog(spark, data_dir)
    return offers.next_campaign_offers(tables.events, tables.consumers)
