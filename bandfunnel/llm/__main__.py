"""Run a corpus operator on Parquet tables and write to a new directory: ``python -m bandfunnel.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bandfunnel.llm.cotraining import score_quality
from bandfunnel.llm.decontamination import find_contamination
from bandfunnel.llm.language_model import score_documents, train_language_model
from bandfunnel.llm.packing import pack_documents
from bandfunnel.llm.quality_rules import apply_quality_rules
from bandfunnel.llm.sharding import assign_hilbert_shards, write_shards
from bandfunnel.llm.simhash import drop_near_duplicates
from bandfunnel.llm.site_templates import extract_main_text
from bandfunnel.llm.suffix_dedup import remove_repeats
from bandfunnel.llm.token_files import write_token_files
from bandfunnel.sources.files import Location
from bandfunnel.sources.scratch import temporary_working_files


def score_by_language_model(
    documents: DataFrame, training_documents: DataFrame
) -> DataFrame:
    """Train a language model on one table and score the documents in another."""
    return score_documents(documents, train_language_model(training_documents))


def shard(
    documents: DataFrame,
    path: str,
    shards: int,
    dimensions: str = "lang,source,n_chars",
) -> None:
    """Write documents as Parquet shards clustered by a Hilbert curve over the given columns."""
    write_shards(
        assign_hilbert_shards(documents, dimensions.split(","), shards), shards, path
    )


# DataFrame, numeric and string parameters become CLI options. Operators without ``path`` return the DataFrame to write.
COMMANDS = {
    "extract-text": extract_main_text,
    "quality-rules": apply_quality_rules,
    "quality-scores": score_quality,
    "language-model": score_by_language_model,
    "drop-near-duplicates": drop_near_duplicates,
    "remove-repeats": remove_repeats,
    "find-contamination": find_contamination,
    "shard": shard,
    "pack": pack_documents,
    "write-tokens": write_token_files,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "bandfunnel.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, operator in COMMANDS.items():
        doc = inspect.getdoc(operator)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("--output", required=True, help="the folder to write")
        for parameter in inspect.signature(operator).parameters.values():
            option = f"--{parameter.name.replace('_', '-')}"
            param_type = parameter.annotation
            if param_type is DataFrame:
                subparser.add_argument(option, required=True, metavar="PARQUET")
            elif param_type in (int, float, str) and parameter.name != "path":
                is_required = parameter.default is parameter.empty
                subparser.add_argument(
                    option,
                    type=param_type,
                    required=is_required,
                    default=parameter.default,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Master, sizing and ``spark.checkpoint.dir`` come from the cluster's configuration."""
    arguments = vars(_build_parser().parse_args(argv))
    operator = COMMANDS[arguments.pop("command")]
    output = arguments.pop("output")
    parameters = inspect.signature(operator).parameters
    spark = (
        SparkSession.builder.appName("bandfunnel.llm")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    Location(spark, output).require_absent()
    for name, value in arguments.items():
        if parameters[name].annotation is DataFrame:
            arguments[name] = spark.read.parquet(value)
    with temporary_working_files(spark):
        if "path" in parameters:
            operator(**arguments, path=output)
        else:
            operator(**arguments).write.parquet(output)


if __name__ == "__main__":
    main()
