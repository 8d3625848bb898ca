"""From raw documents to the token ids of a training mixture, in five stages.

Every stage takes (spark, docs, sf_dir), where sf_dir is the directory of the Parquet tables. All
but the last preserve the input columns, including extra columns with any name. All stages process
texts of any length without truncation and return an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvefold.functions.columns import unique_column_name
from curvefold.llm import jobs
from curvefold.llm.jaccard import JaccardJoin
from curvefold.llm.language import filter_by_language, fit_language_model
from curvefold.llm.mixing import estimate_tokens
from curvefold.llm.quality import (
    MIN_SCORE,
    UNTRAINED_SCORE,
    filter_by_quality,
    fit_quality_model,
)
from curvefold.llm.tokens import round_trip
from curvefold.plans.workspace import resolve_output_folder
from curvefold.session import build_session
from curvefold.sources.folders import Folder

_ROWS_DIR = "rows"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``documents`` table.

    Null texts and texts without letters are dropped. If that table has no language labels, all
    rows are dropped. A document's own lang is ignored and may be null. Duplicate rows are kept or
    dropped together.
    """
    return filter_by_language(
        docs, fit_language_model(jobs.read(spark, sf_dir, "documents"))
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with too much text in low-quality lines.

    The classifier is trained on the labelled ``documents``. Null and blank texts are dropped. If
    there are no usable labels, all other rows are kept. Duplicate rows are kept or dropped
    together.
    """
    model = fit_quality_model(
        *(jobs.read(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return filter_by_quality(
        docs, model, MIN_SCORE if model.weights.any() else UNTRAINED_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Null and blank texts never match other documents. Rows are also deduplicated by id, and rows
    with a null id are dropped.
    """
    return JaccardJoin().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample domains, languages and sources to match their mixture weights.

    Underrepresented documents are upsampled to appear twice. The weights are token shares,
    estimated from byte counts so that the stage needs no Python worker. A null language or source
    forms its own stratum. Texts without words are dropped, and rows with the same id are sampled
    together.
    """
    epoch_col = unique_column_name(docs, "epoch")
    return (
        jobs.default_mixture()
        .sample(docs, estimate_tokens("text"), epoch=epoch_col)
        .drop(epoch_col)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they round-trip. Null text is treated as empty."""
    return round_trip(docs, jobs.load_piece_model()).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("jaccard_near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_tokens", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages in order, materializing each output as the input of the next stage.

    Each stage commits a new version to its own subdirectory of ``output``, which defaults to an
    empty directory under ``spark.checkpoint.dir``.

    Args:
        resume: Resume an interrupted run, assuming the input tables are unchanged. A stage is
            skipped if its latest version was built from the latest version of the previous stage.
    """
    root = resolve_output_folder(spark, output, "corpus_pipeline")
    docs = jobs.read(spark, sf_dir, "documents")
    upstream = Folder(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = root / name
        lineage = {"made_from": upstream.uri}
        if not (
            resume
            and stage_dir.has_version()
            and stage_dir.latest_version().commit_note() == lineage
        ):
            with stage_dir.new_version(lineage) as version:
                version.write_table(_ROWS_DIR, stage(spark, docs, sf_dir))
        upstream = stage_dir.latest_version()
        docs = upstream.read_table(_ROWS_DIR)
    return docs


def read_stage_result(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the latest committed output of a stage."""
    return (Folder(spark, output) / name).latest_version().read_table(_ROWS_DIR)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the results of all stages")
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that are done"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, options.tables, options.output, options.resume)
    for name, _ in STAGES:
        print(f"{name}\t{read_stage_result(spark, options.output, name).count()}")


if __name__ == "__main__":
    main()
