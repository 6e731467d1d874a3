"""Resumable batch processing of funnel requests, each with its own kind, band and window.

The output directory contains ``rejected/``, which lists the invalid requests, and one file
``reports/request_id=<id>/report.csv`` per valid request. A report is moved into place only when it is
complete, so rerunning the batch skips existing reports and computes the missing ones.
"""

from collections.abc import Mapping
from itertools import batched
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, when

from bandfunnel.domain import FUNNEL_KINDS, Band, Funnel, TimeWindow
from bandfunnel.functions.measures import stage_totals
from bandfunnel.operators.funnel import FUNNEL_SCHEMA, compute_multiple_funnels
from bandfunnel.sources.files import Location
from bandfunnel.sources.sinks import read_report, build_report_writer, write_report
from bandfunnel.sources.tables import create_literal_df

_PARAMETERS = ("funnel_kind", "band_min", "band_max", "start_ts", "end_ts")


def _build_funnel_from_request(request: Row) -> Funnel:
    band = Band(request.band_min, request.band_max)
    window = TimeWindow(request.start_ts, request.end_ts)
    return Funnel(FUNNEL_KINDS[request.funnel_kind], band, window)


def _rejection_reason() -> Column:
    null_checks = [when(col(name).isNull(), f"missing_{name}") for name in _PARAMETERS]
    return coalesce(
        *null_checks,
        when(~col("funnel_kind").isin(*FUNNEL_KINDS), "unknown_funnel_kind"),
    )


def request_funnels(
    events: DataFrame, consumers: DataFrame, requests: Mapping[int, Funnel]
) -> DataFrame:
    """Compute funnels for multiple requests, by ``request_id`` and campaign, in one pass over each table."""
    funnels = {str(request_id): funnel for request_id, funnel in requests.items()}
    return (
        compute_multiple_funnels(events, consumers, funnels)
        .unpivot(
            ["campaign_name", "event_type_id"], list(funnels), "request_id", "pairs"
        )
        .where(col("pairs") > 0)
        .groupBy(col("request_id").cast("bigint").alias("request_id"), "campaign_name")
        .agg(*stage_totals("pairs"))
    )


def run_requests(
    requests: DataFrame,
    events: DataFrame,
    consumers: DataFrame,
    output_path: str,
    requests_per_pass: int = 32,
) -> None:
    """Record the rejected requests and write a report for each valid request that does not have one yet.

    Args:
        requests_per_pass: Number of requests computed in each pass over the tables. An interrupted run
            loses at most one pass.
    """
    output = Location(requests.sparkSession, output_path)
    validated_requests = requests.withColumn("reason", _rejection_reason())
    _append_rejected_requests(
        validated_requests.where(col("reason").isNotNull()).select(
            "request_id", "reason"
        ),
        output,
    )

    accepted_requests = validated_requests.where(
        col("reason").isNull()
    ).toLocalIterator()
    pending_requests = (
        request
        for request in accepted_requests
        if not _get_report_location(output, request.request_id).exists()
    )
    for batch in batched(pending_requests, requests_per_pass):
        funnels = {
            request.request_id: _build_funnel_from_request(request) for request in batch
        }
        reports = request_funnels(events, consumers, funnels).repartition("request_id")
        with output.temporary_subfolder("drafts") as temp_dir:
            build_report_writer(reports, "request_id").save(f"{temp_dir.path}/reports")
            for request_id in funnels:
                _publish(
                    temp_dir / f"reports/request_id={request_id}",
                    _get_report_location(output, request_id),
                )


def read_request_reports(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all completed reports of a batch, with their ``request_id``."""
    reports = _read_published(
        Location(spark, output_path) / "reports", f"{FUNNEL_SCHEMA}, request_id bigint"
    )
    return reports.select("request_id", *reports.columns[:-1])


def read_rejected_requests(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the ``request_id`` and ``reason`` of each rejected request in a batch."""
    return _read_published(
        Location(spark, output_path) / "rejected", "request_id bigint, reason string"
    )


def _append_rejected_requests(rejected_requests: DataFrame, output: Location) -> None:
    """Append the rejected requests that an earlier run has not already recorded."""
    if (output / "rejected").exists():
        rejected_requests = rejected_requests.subtract(
            read_rejected_requests(output.spark, output.path)
        )
    with output.temporary_subfolder("drafts") as temp_dir:
        write_report(rejected_requests, f"{temp_dir.path}/rejected")
        _publish(temp_dir / "rejected", output / f"rejected/{uuid4().hex}.csv")


def _get_report_location(output: Location, request_id: int) -> Location:
    return output / f"reports/request_id={request_id}/report.csv"


def _publish(source_dir: Location, target: Location) -> None:
    """Move the single part file to ``target``, or write an empty file if Spark wrote none for an empty report."""
    match source_dir.names("part-*"):
        case [part_file]:
            (source_dir / part_file).move_to(target)
        case []:
            target.publish_text("")
        case part_files:
            raise RuntimeError(
                f"expected one report file in {source_dir.path}, found {len(part_files)}"
            )


def _read_published(directory: Location, schema: str) -> DataFrame:
    if not directory.exists():
        return create_literal_df(directory.spark, [], schema)
    return read_report(directory.spark, directory.path, schema)
