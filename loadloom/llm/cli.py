"""Run a corpus operator on a Parquet table of documents and write the result to a new table."""

import argparse
import logging
from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from loadloom.errors import LoadloomError
from loadloom.llm import mixing
from loadloom.llm.decontamination import decontaminate
from loadloom.llm.exact_dedup import DigestIndex
from loadloom.llm.line_dedup import remove_repeated_lines
from loadloom.llm.ngram_model import NgramModel, score_leave_one_out
from loadloom.llm.quality import QualityClassifier
from loadloom.llm.secret_scan import scan_secrets
from loadloom.llm.simhash import drop_near_duplicates
from loadloom.llm.substring_dedup import remove_repeated_words
from loadloom.llm.suffix_dedup import remove_repeated_bytes
from loadloom.llm.trigram_index import TrigramIndex
from loadloom.session import build_session
from loadloom.sources import filesystem
from loadloom.sources.workspace import log


def _decontaminate(docs: DataFrame, benchmark: str, **settings) -> DataFrame:
    """Drop documents that contain an item from a benchmark table (`item_id`, `text`)."""
    return decontaminate(docs, docs.sparkSession.read.parquet(benchmark), **settings)


def _exact_dedup(docs: DataFrame, index: str, **settings) -> DataFrame:
    """Deduplicate documents within the batch and against the index, and index the new texts."""
    with closing(
        DigestIndex.open(docs.sparkSession, index, **settings)
    ) as digest_index:
        return digest_index.deduplicate(docs)


def _score(docs: DataFrame, model: str | None = None, **settings) -> DataFrame:
    """Score documents with a saved n-gram model, or leave-one-out if no model is given."""
    if model is None:
        return score_leave_one_out(docs, **settings)
    return NgramModel.load(docs.sparkSession, model).score(docs, **settings)


def _filter_quality(docs: DataFrame, labels: str, **settings) -> DataFrame:
    """Filter documents with a classifier trained on a label table (`doc_id`, `quality`)."""
    classifier = QualityClassifier.fit(docs, docs.sparkSession.read.parquet(labels))
    return classifier.keep_good(docs, **settings)


def _find_secrets(docs: DataFrame, **settings) -> DataFrame:
    """Scan for passwords, keys and tokens, and optionally redact them."""
    return scan_secrets(TrigramIndex.build(docs), **settings)


def _mix(docs: DataFrame, weights: str, **settings) -> DataFrame:
    """Sample blocks of words according to source weights, such as web=3,books=1."""
    entries = (entry.rpartition("=") for entry in weights.split(","))
    weight = mixing.weights_by_name({name: float(value) for name, _, value in entries})
    return mixing.mix_sources(docs, weight, **settings).blocks()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str,
        action: Callable[..., DataFrame],
        *required_options: str,
        **settings: type,
    ) -> None:
        """Register a subcommand. Omitted settings are not passed, so the operator's defaults apply."""
        summary = action.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument("input", help="Parquet table with doc_id and text")
        subparser.add_argument(
            "--output", required=True, help="folder that does not exist yet"
        )
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True)
        for setting, arg_type in settings.items():
            flag = f"--{setting.replace('_', '-')}"
            subparser.add_argument(flag, type=arg_type, default=argparse.SUPPRESS)

    add_command("quality", _filter_quality, "labels", threshold=float)
    add_command("exact-dedup", _exact_dedup, "index", buckets=int)
    add_command("near-dedup", drop_near_duplicates, shingle_words=int, max_distance=int)
    add_command(
        "line-dedup",
        remove_repeated_lines,
        min_run=int,
        min_words=int,
        min_documents=int,
    )
    add_command("substring-dedup", remove_repeated_words, window=int)
    add_command("suffix-dedup", remove_repeated_bytes, length=int)
    add_command("decontaminate", _decontaminate, "benchmark", error_rate=float)
    add_command("secrets", _find_secrets, redact_with=str)
    add_command("score", _score, model=str, backoff=float)
    add_command(
        "mix", _mix, "weights", budget=float, max_epochs=int, block_words=int, seed=int
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    settings = vars(_build_parser().parse_args(argv))
    action, input_path, output_path = (
        settings.pop(name) for name in ("action", "input", "output")
    )

    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        # Fail fast: the write also rejects an existing path, but only after most of the work.
        if filesystem.exists(spark, output_path):
            raise FileExistsError(f"{output_path} exists already")
        action(spark.read.parquet(input_path), **settings).write.parquet(output_path)
    except (LoadloomError, PySparkException, ValueError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    return 0
