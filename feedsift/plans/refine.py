"""Refinement pipeline: language handling, row limit, text cleaning, topic tagging and stance labelling, in order."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.columns import text_digest, named, quoted
from feedsift.functions.stance import DEFAULT_STANCE_PROMPT, StanceQuestion
from feedsift.functions.topics import DEFAULT_TOPICS, TopicRules
from feedsift.models.context_spelling import ContextSpeller
from feedsift.models.lattice_spelling import LatticeSpeller
from feedsift.models.self_training import self_train
from feedsift.operators.cleaning import (
    DEFAULT_STEPS,
    clean_text,
    needs_derived_dictionary,
    resolve_step_order,
    requires_materialization,
    with_topic,
)
from feedsift.operators.lexicons import Lexicons
from feedsift.operators.ordering import limit_by_key
from feedsift.operators.service import Service
from feedsift.operators.stance import request_stance_labels, with_recorded_stance
from feedsift.operators.translation import (
    apply_translations,
    get_latest_translations,
    translate_texts,
)
from feedsift.sources.csv_export import find_latest_export, write_csv
from feedsift.sources.csv_reader import CELLS_COLUMN, CsvFolder
from feedsift.sources.scratch import materialize, new_scratch_path, temporary_workspace
from feedsift.sources.tables import TEXT_COLUMN

LANGUAGE_MODES = ("drop", "translate")

_TRAINABLE_SPELLERS = {"context": ContextSpeller, "lattice": LatticeSpeller}
SPELLERS = ("nearest", *_TRAINABLE_SPELLERS)

_STALE_LANGUAGE_COLUMN = "lang"
_RESULT_KEY = "_result_key"


@dataclass(frozen=True)
class RefineOptions:
    """Refinement pipeline configuration. The defaults keep English rows and only lowercase the text.

    `steps` are names from `feedsift.operators.cleaning.ALL_STEPS`, in any order. `limit` keeps the
    first N rows by `key_column` after language handling; 0 means no limit.
    `snapshots` adds debug columns with the text after selected steps; they are not exported.

    `speller` selects the strategy for the 'fix_spelling' step: the 'nearest' term, the most likely term
    in 'context', or the best path through a 'lattice', which also corrects longer word sequences and
    preserves names. The last two are trained on the input. With `learn_languages`, the language
    detector is also trained on the input, and saved to the new directory `save_languages` if set.
    """

    steps: Collection[str] = ()
    language_mode: str = "drop"
    limit: int = 0
    tag_topic: bool = False
    label_stance: bool = False
    text_column: str = TEXT_COLUMN
    key_column: str = "seq"
    topics: TopicRules = DEFAULT_TOPICS
    question: StanceQuestion = DEFAULT_STANCE_PROMPT
    snapshots: Mapping[str, str] = field(default_factory=dict)
    speller: str = SPELLERS[0]
    learn_languages: bool = False
    save_languages: str | None = None

    def __post_init__(self) -> None:
        resolve_step_order(self.steps)
        if self.language_mode not in LANGUAGE_MODES:
            raise ValueError(
                f"Unknown language mode '{self.language_mode}'; expected one of {LANGUAGE_MODES}."
            )
        if self.speller not in SPELLERS:
            raise ValueError(
                f"Unknown speller '{self.speller}'; expected one of {SPELLERS}."
            )
        if self.limit < 0:
            raise ValueError(f"The limit must not be negative, got {self.limit}.")


DEFAULT_OPTIONS = RefineOptions(steps=DEFAULT_STEPS, tag_topic=True)


@dataclass(frozen=True)
class Enrichment:
    """Sources for translations and stance labels: a log of previous calls, a service, or both.

    If both are provided, the service is called only for texts missing from the log.
    """

    translation_log: DataFrame | None = None
    translator: Service | None = None
    stance_log: DataFrame | None = None
    stance_model: Service | None = None


NO_ENRICHMENT = Enrichment()


def has_cross_row_dependency(options: RefineOptions, lexicons: Lexicons) -> bool:
    """Return whether a row's result depends on the other rows in the same batch."""
    trains_speller = (
        "fix_spelling" in options.steps and options.speller in _TRAINABLE_SPELLERS
    )
    return (
        options.learn_languages
        or trains_speller
        or needs_derived_dictionary(options.steps, lexicons)
    )


def _validate_options(
    df: DataFrame, options: RefineOptions, enrichment: Enrichment
) -> None:
    for column in (options.text_column, options.key_column):
        if column not in df.columns:
            raise ValueError(
                f"The input has no column '{column}'; its columns are {df.columns}."
            )
    if (
        options.language_mode == "translate"
        and enrichment.translation_log is None
        and enrichment.translator is None
    ):
        raise ValueError("Translating needs a translation log or a translator.")
    if (
        options.label_stance
        and enrichment.stance_log is None
        and enrichment.stance_model is None
    ):
        raise ValueError("Labelling stance needs a stance log or a stance model.")


def _apply_limit(df: DataFrame, options: RefineOptions) -> DataFrame:
    if not options.limit:
        return df
    # Materialize because ties on the key are nondeterministic, so recomputing could select different rows.
    return materialize(
        limit_by_key(df, options.key_column, options.limit, "_place").drop("_place")
    )


def _translate_rows(
    df: DataFrame, column: str, lexicons: Lexicons, enrichment: Enrichment
) -> DataFrame:
    if enrichment.translator is None:
        translations = get_latest_translations(enrichment.translation_log)
    else:
        results = translate_texts(
            df,
            column,
            lexicons.detector,
            enrichment.translator,
            enrichment.translation_log,
        )
        translations = results.filter(F.col("origin") != "failed").select(
            "source_text", F.col("result").alias("translated")
        )
    return apply_translations(
        df, column, translations, lexicons.detector, "_changed"
    ).drop("_changed")


def _with_stance(
    df: DataFrame, source_df: DataFrame, options: RefineOptions, enrichment: Enrichment
) -> DataFrame:
    stance_log = enrichment.stance_log
    model = enrichment.stance_model
    column = options.text_column
    prompt = options.question
    if model is None:
        return with_recorded_stance(df, stance_log, column, prompt, source=source_df)
    if stance_log is None:
        return request_stance_labels(materialize(df), model, column, prompt)
    df = materialize(
        with_recorded_stance(
            df, stance_log, column, prompt, call_id="_call", source=source_df
        )
    )
    newly_labelled_df = request_stance_labels(
        df.filter(F.col("_call").isNull()), model, column, prompt
    )
    return (
        df.filter(F.col("_call").isNotNull())
        .unionByName(newly_labelled_df)
        .drop("_call")
    )


def _result_key(options: RefineOptions) -> Column:
    """Build the non-null join key for results. Rows with the same key have the same text and results."""
    digest = text_digest(named(options.text_column).cast("string"))
    return F.struct(named(options.key_column).alias("key"), digest.alias("text")).alias(
        _RESULT_KEY
    )


def _compute_keyed_results(
    df: DataFrame,
    source_df: DataFrame,
    options: RefineOptions,
    lexicons: Lexicons,
    enrichment: Enrichment,
) -> DataFrame:
    """Compute `_RESULT_KEY`, `stance_category` (if enabled) and `final_text` from the key and text columns only."""
    join_key = _result_key(options)
    text = named(options.text_column)
    texts = df.select(join_key, text.alias("final_text"))
    results = clean_text(
        texts, "final_text", options.steps, lexicons, snapshots=options.snapshots
    )
    results = results.dropDuplicates([_RESULT_KEY])
    if not options.label_stance:
        return results
    # Looking up a logged label is cheaper than rerunning language detection; the join discards labels of filtered rows.
    stance_input_df = (
        source_df
        if options.language_mode == "drop" and enrichment.stance_model is None
        else df
    )
    labels = _with_stance(
        stance_input_df.select(join_key, text), source_df, options, enrichment
    )
    return (
        labels.select(_RESULT_KEY, "stance_category")
        .dropDuplicates([_RESULT_KEY])
        .join(results, _RESULT_KEY)
    )


def annotate(
    df: DataFrame,
    options: RefineOptions,
    lexicons: Lexicons,
    enrichment: Enrichment = NO_ENRICHMENT,
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Add `subject_tag` and `stance_category` (if enabled) and `final_text`. Labels use the uncleaned text.

    `source_df` is the input before language handling, and is read instead of `df` where possible.

    Steps that materialize their input, such as spelling correction and model calls, receive only the
    key and text columns. Their results are attached with a single join. Keys may be null or duplicated.
    """
    source_df = source_df or df
    column = options.text_column
    if options.speller in _TRAINABLE_SPELLERS:
        lexicons = lexicons.with_learning_speller(_TRAINABLE_SPELLERS[options.speller])

    def tag_topic_if_enabled(input_df: DataFrame) -> DataFrame:
        return (
            with_topic(input_df, column, options.topics)
            if options.tag_topic
            else input_df
        )

    if (
        requires_materialization(options.steps, lexicons)
        or options.label_stance
        and enrichment.stance_model
    ):
        results = _compute_keyed_results(df, source_df, options, lexicons, enrichment)
        # The language filter does not modify rows, so the inner join can reapply it without rerunning detection.
        base_df = tag_topic_if_enabled(
            source_df if options.language_mode == "drop" and not options.limit else df
        )
        base_df = base_df.withColumn(_RESULT_KEY, _result_key(options)).drop(
            *results.drop(_RESULT_KEY).columns
        )
        return base_df.join(results, _RESULT_KEY).drop(_RESULT_KEY)
    df = clean_text(
        tag_topic_if_enabled(df),
        column,
        options.steps,
        lexicons,
        snapshots=options.snapshots,
    )
    if not options.label_stance:
        return df
    df = _with_stance(df, source_df, options, enrichment)
    return df.select(*map(named, df.drop("final_text").columns), "final_text")


def refine(
    df: DataFrame,
    options: RefineOptions,
    lexicons: Lexicons,
    enrichment: Enrichment = NO_ENRICHMENT,
) -> DataFrame:
    """Run the pipeline and return the input columns except `lang`, followed by those added by `annotate`.

    Language filtering, topic tagging and all cleaning steps except spelling run in one stage, without a shuffle.
    """
    _validate_options(df, options, enrichment)
    source_df = df.select(
        *(named(name) for name in df.columns if name != _STALE_LANGUAGE_COLUMN)
    )
    if options.learn_languages:
        model_path = options.save_languages or new_scratch_path(
            df.sparkSession, "languages"
        )
        lexicons = lexicons.with_detector(
            self_train(
                source_df, options.text_column, lexicons.table("stop_words"), model_path
            )
        )
    if options.language_mode == "drop":
        df = _apply_limit(
            lexicons.detector.keep_english(source_df, options.text_column), options
        )
    else:
        # Translation never drops rows, so applying the limit first gives the same result with fewer calls.
        df = _translate_rows(
            _apply_limit(source_df, options), options.text_column, lexicons, enrichment
        )
    return annotate(df, options, lexicons, enrichment, source_df)


def refine_to_csv(
    df: DataFrame,
    output: str,
    options: RefineOptions,
    lexicons: Lexicons,
    enrichment: Enrichment = NO_ENRICHMENT,
) -> DataFrame:
    """Run `refine` and overwrite the CSV export at `output`, even if the result is empty.

    The export is sorted by the key column but omits it. Returns the refined table, including the key.
    """
    refined_df = materialize(refine(df, options, lexicons, enrichment))
    export_columns = [
        name
        for name in refined_df.columns
        if name not in (options.key_column, *options.snapshots.values())
    ]
    write_csv(refined_df, output, export_columns, order_by=[options.key_column])
    return refined_df


def refine_files(
    spark: SparkSession,
    source: str,
    output: str,
    options: RefineOptions,
    lexicons: Lexicons,
    enrichment: Enrichment = NO_ENRICHMENT,
    infer_types: bool = False,
) -> DataFrame:
    """Refine a CSV file, a directory of CSV files, or another job's export into a CSV export at `output`.

    The output includes every column of the accepted files and preserves file and record order. Columns
    remain strings unless `infer_types` is set, which casts those that are entirely boolean or numeric.
    Rejected files do not fail the job; they are listed with their verdicts, as JSON Lines, in the
    export's `_rejected` report. Returns the refined table with each record's `_path` and `_row_no`.
    """
    with temporary_workspace(spark, "csv-records") as workspace:
        folder = CsvFolder(
            spark,
            find_latest_export(spark, source) or source,
            options.text_column,
            workspace,
        )
        packed_df, headers = folder.packed_records()
        column_types = (
            folder.column_types(packed_df, headers)
            if infer_types
            else ["string"] * len(headers)
        )
        text = F.col(CELLS_COLUMN)[headers.index(options.text_column)].alias(
            options.text_column
        )
        records = packed_df.select(
            F.struct("_path", "_row_no").alias("_origin"), CELLS_COLUMN, text
        )
        refined_df = materialize(
            refine(
                records, replace(options, key_column="_origin"), lexicons, enrichment
            )
        )
        rejected_df = materialize(folder.rejected())

    # Unpack the cell array into separate columns only in the final projection.
    added_columns = refined_df.columns[len(records.columns) :]
    excluded_columns = {
        _STALE_LANGUAGE_COLUMN,
        *(name for name in headers if name.lower() in added_columns),
    }
    column_exprs = {
        name: f"CAST({CELLS_COLUMN}[{i}] AS {column_types[i]})"
        for i, name in enumerate(headers)
        if name not in excluded_columns
    }
    column_exprs |= {
        name: quoted(name) for name in (options.text_column, *added_columns)
    }
    select_exprs = [f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items()]
    export_columns = [
        name for name in column_exprs if name not in options.snapshots.values()
    ]
    write_csv(
        refined_df.orderBy("_origin").selectExpr(*select_exprs),
        output,
        export_columns,
        [],
        reports={"_rejected": rejected_df},
    )
    return refined_df.selectExpr("_origin.*", *select_exprs)
