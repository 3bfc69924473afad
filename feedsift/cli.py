"""Running the collector and the cleaner from the command line or `spark-submit`."""

from __future__ import annotations

import argparse
import os
import pkgutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedsift.models.language import TrainedLanguageDetector, ProfileDetector
from feedsift.models.self_training import SelfTrainedDetector
from feedsift.models.sequence_tagger import SequenceTagger
from feedsift.operators.cleaning import ALL_STEPS, LOWERCASE
from feedsift.operators.lexicons import Counting, Lexicons
from feedsift.operators.service import DEFAULT_PACING, NO_PACING, Pacing, Service
from feedsift.plans.collect import collect_to_csv
from feedsift.plans.refine import (
    LANGUAGE_MODES,
    SPELLERS,
    Enrichment,
    RefineOptions,
    refine_files,
    refine_to_csv,
)
from feedsift.session import build_session
from feedsift.sources.csv_export import find_latest_export
from feedsift.sources.page_log import read_page_log
from feedsift.sources.tables import SCHEMAS, TEXT_COLUMN


def _read_optional_parquet(
    spark: SparkSession, path: str | None, table: str
) -> DataFrame | None:
    return spark.read.schema(SCHEMAS[table]).parquet(path) if path else None


def _run_collect(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    is_json = given.format == "json"
    page_log = (
        read_page_log(spark, given.pages)
        if is_json
        else _read_optional_parquet(spark, given.pages, "page_log")
    )
    return collect_to_csv(
        page_log, _read_optional_parquet(spark, given.feeds, "feeds"), given.output
    )


def _build_service(
    given: argparse.Namespace, name: str, pacing: Pacing
) -> Service | None:
    if not (factory := getattr(given, name)):
        return None
    if not given.replies:
        raise ValueError(
            "Calling a service needs --replies, the folder that keeps what it has answered."
        )
    credential = (
        os.environ[given.credential_variable] if given.credential_variable else None
    )
    return Service(
        pkgutil.resolve_name(factory), f"{given.replies}/{name}", credential, pacing
    )


def _refine(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    options = RefineOptions(
        steps=given.steps or (),
        language_mode=given.language_mode,
        limit=given.limit,
        tag_topic=given.tag_topic,
        label_stance=bool(given.stance_log or given.stance_model),
        text_column=given.text_column,
        key_column=given.key_column,
        speller=given.speller,
        learn_languages=given.learn_languages,
        save_languages=given.save_languages,
    )
    enrichment = Enrichment(
        translation_log=_read_optional_parquet(
            spark, given.translation_log, "translation_log"
        ),
        translator=_build_service(given, "translator", NO_PACING),
        stance_log=_read_optional_parquet(spark, given.stance_log, "stance_log"),
        stance_model=_build_service(given, "stance_model", Pacing(*given.pauses)),
    )
    lexicons = (
        Lexicons.from_folder(spark, given.lexicons)
        if given.lexicons
        else Lexicons.builtin(spark)
    )
    lexicons = lexicons.with_counting(
        Counting(given.min_term_count, given.save_dictionary)
    )
    if given.language_profiles:
        lexicons = lexicons.with_detector(
            ProfileDetector(spark.read.parquet(given.language_profiles))
        )
    if given.language_model:
        lexicons = lexicons.with_detector(
            TrainedLanguageDetector(spark, given.language_model)
        )
    if given.learned_languages:
        lexicons = lexicons.with_detector(
            SelfTrainedDetector(spark.read.parquet(given.learned_languages))
        )
    if given.tagger:
        lexicons = lexicons.with_tagger(SequenceTagger(spark, given.tagger))
    if given.format == "csv":
        return refine_files(
            spark,
            given.input,
            given.output,
            options,
            lexicons,
            enrichment,
            given.infer_types,
        )
    return refine_to_csv(
        spark.read.parquet(given.input), given.output, options, lexicons, enrichment
    )


def _add_collect_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_collect)
    parser.add_argument("--pages", required=True, help="the page log")
    parser.add_argument(
        "--format",
        choices=("parquet", "json"),
        default="parquet",
        help="of the page log",
    )
    parser.add_argument(
        "--feeds", required=True, help="Parquet table of feeds and their quotas"
    )
    parser.add_argument(
        "--output", required=True, help="folder for numbered CSV exports"
    )


def _add_refine_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_refine)
    parser.add_argument("--input", required=True, help="a file or a folder")
    parser.add_argument(
        "--format", choices=("csv", "parquet"), default="csv", help="of the input"
    )
    parser.add_argument(
        "--output", required=True, help="folder for numbered CSV exports"
    )
    parser.add_argument("--text-column", default=TEXT_COLUMN)
    parser.add_argument(
        "--key-column", default="seq", help="column that orders Parquet input"
    )
    parser.add_argument(
        "--infer-types",
        action="store_true",
        help="pass CSV flags and numbers through as such",
    )
    parser.add_argument(
        "--lexicons",
        help="folder of lexicon tables; what is missing is built in or counted",
    )
    parser.add_argument(
        "--min-term-count",
        type=int,
        default=Counting.min_count,
        help="for a counted dictionary",
    )
    parser.add_argument(
        "--save-dictionary",
        help="new folder for a counted dictionary, to give as --lexicons later",
    )
    detector_group = parser.add_mutually_exclusive_group()
    detector_group.add_argument(
        "--language-model", help="a trained detector, to use in place of the word lists"
    )
    detector_group.add_argument(
        "--language-profiles", help="stored character n-gram profiles, likewise"
    )
    detector_group.add_argument(
        "--learn-languages",
        action="store_true",
        help="learn a detector from the input itself",
    )
    detector_group.add_argument(
        "--learned-languages", help="such a detector, as an earlier run saved it"
    )
    parser.add_argument(
        "--save-languages", help="new folder for the detector of --learn-languages"
    )
    parser.add_argument(
        "--speller",
        choices=SPELLERS,
        default=SPELLERS[0],
        help="how --fix-spelling chooses",
    )
    parser.add_argument("--tagger", help="a trained sequence tagger, for --lemmatize")
    parser.add_argument(
        "--language-mode",
        choices=LANGUAGE_MODES,
        default="drop",
        help="for rows not in English",
    )
    parser.add_argument(
        "--limit",
        type=int,
        default=0,
        help="keep the first rows left after language handling",
    )
    parser.add_argument("--tag-topic", action="store_true", help="add subject_tag")

    steps_group = parser.add_argument_group(
        "cleaning steps", "They run in this order, however they are given."
    )
    for step in ALL_STEPS:
        if step != LOWERCASE:
            steps_group.add_argument(
                "--" + step.replace("_", "-"),
                dest="steps",
                action="append_const",
                const=step,
            )

    service_group = parser.add_argument_group(
        "translation and stance", "Either stance option adds stance_category."
    )
    service_group.add_argument(
        "--translation-log", help="Parquet table of recorded translations"
    )
    service_group.add_argument(
        "--stance-log", help="Parquet table of recorded model calls"
    )
    service_group.add_argument(
        "--translator",
        metavar="MODULE:FUNCTION",
        help="connects to a translation service",
    )
    service_group.add_argument(
        "--stance-model", metavar="MODULE:FUNCTION", help="connects to a language model"
    )
    service_group.add_argument(
        "--replies", help="folder that keeps the services' replies between runs"
    )
    service_group.add_argument(
        "--credential-variable",
        help="environment variable that holds the services' key",
    )
    service_group.add_argument(
        "--pauses",
        nargs=2,
        type=float,
        default=(DEFAULT_PACING.after_success, DEFAULT_PACING.after_rate_limit),
        metavar="SECONDS",
        help="after a model reply, and after a rate limit",
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    _add_collect_arguments(
        subparsers.add_parser(
            "collect", help="turn landed timeline pages into CSV files of posts"
        )
    )
    _add_refine_arguments(
        subparsers.add_parser(
            "refine", help="filter or translate, clean and label posts"
        )
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result_df = args.run(spark, args)
    except ValueError as exc:
        parser.error(str(exc))
    print(
        f"{result_df.count()} rows in {find_latest_export(spark, args.output) or args.output}"
    )
