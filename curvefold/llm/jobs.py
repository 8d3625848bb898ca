"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding, label), ``benchmark`` (item_id,
text) and ``conversations`` (conv_id, turn, role, text).
"""

import os
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvefold.llm.count_models import score_texts
from curvefold.llm.digests import EMPTY_DIGEST, compute_id_digests
from curvefold.llm.embedding_dedup import find_near_duplicate_vectors
from curvefold.llm.jaccard import JaccardJoin
from curvefold.llm.language import fit_language_model, identify_language
from curvefold.llm.lexical import LexicalSearch
from curvefold.llm.main_text import extract_main_text
from curvefold.llm.mixing import MixtureLevel, Mixture, count_words, map_column_values
from curvefold.llm.neighbours import GraphIndex
from curvefold.llm.piece_model import PieceModel
from curvefold.llm.ppm import PpmConfig
from curvefold.llm.prefix_trie import PrefixTrie
from curvefold.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from curvefold.llm.reputation import HostReputation, classify_urls
from curvefold.llm.sharding import HistogramSort, stored_bytes
from curvefold.llm.tokens import round_trip
from curvefold.llm.unigrams import fit_unigrams
from curvefold.llm.urls import ALLOW, BLOCK, UrlRule
from curvefold.plans.concurrency import run_concurrently
from curvefold.plans.skew import repartition_small_scan
from curvefold.plans.workspace import new_output_version
from curvefold.sources.folders import Folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule(BLOCK, "net/"),
    UrlRule(ALLOW, "example.net/en/"),
    UrlRule(BLOCK, "example.com/de/"),
    UrlRule(ALLOW, "org/fr/"),
)

# If no rule matches, allow a host when most of its pages are good at this credibility level.
URL_CREDIBILITY = 0.95

# Default mixture settings. Sources are numbered; unlisted sources fall into the web domain.
SOURCES_BY_DOMAIN = {
    "news": range(10, 15),
    "books": range(15, 18),
    "reference": range(18, 20),
}
DOMAIN_WEIGHTS = {"web": 0.4, "news": 0.2, "books": 0.25, "reference": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.02

QUERY_ID_MODULUS = 50
N_NEIGHBOURS = 5
N_MATCHES = 10

# Conversations are grouped into families of FAMILY_SIZE consecutive ids. Each takes a prefix of
# up to MAX_HEAD_TURNS turns from the first conversation in its family.
FAMILY_SIZE, MAX_HEAD_TURNS = 100, 5


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return Folder(spark, data_dir).read_table(f"{table_name}.parquet")


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the default tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return PieceModel.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / PIECE_MODEL_FILE
    )


def default_mixture() -> Mixture:
    """Return the default mixture: 80% of the corpus token count, at most 2 epochs per document."""
    domains = {
        f"src{n}": domain
        for domain, numbers in SOURCES_BY_DOMAIN.items()
        for n in numbers
    }
    levels = (
        MixtureLevel(
            "domain", DOMAIN_WEIGHTS, value=map_column_values("source", domains, "web")
        ),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    )
    return Mixture(levels, corpus_share=0.8, max_epochs=2)


def _is_held_out(n_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read(spark, data_dir, "documents").select("doc_id", "text"), ["doc_id"]
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the default mixture, returning one row per sampled document and epoch."""
    mixture = default_mixture()
    documents = read(spark, data_dir, "documents").withColumn(
        "n_tokens", count_words("text")
    )
    return mixture.sample(documents, "n_tokens").select(
        "doc_id",
        "epoch",
        mixture.levels[0].column.alias("domain"),
        "lang",
        "source",
        F.col("n_tokens").cast("bigint"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document's quality, holding out a quarter of the labels."""
    held_out = _is_held_out(4, 2)
    labels = read(spark, data_dir, "labels").filter(~held_out)
    model = fit_quality_model(read(spark, data_dir, "documents"), labels)
    return score_quality(_texts(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, component and keep flag within its label."""
    return find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), within="label"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests for comparing runs."""
    return round_trip(_texts(spark, data_dir), load_piece_model(tokenizer_dir)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("ARRAY<STRING>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    pages = extract_main_text(read(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to 16 shards of near-equal byte size and return the shard assignments.

    Rows are sorted by text checksum, so duplicate texts are adjacent.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    size = stored_bytes("text")
    with new_output_version(spark, output, "balanced_shards") as folder:
        documents = read(spark, data_dir, "documents")
        sharded_df = HistogramSort().write(
            documents, [checksum, "doc_id"], size, folder
        )
    return sharded_df.select(
        "doc_id",
        size.alias("size"),
        checksum.alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to host reputation.

    A page counts as good if the quality classifier accepts its main text. Pages with no text do
    not affect their host's reputation.
    """
    pages = read(spark, data_dir, "pages")
    model = fit_quality_model(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    scored_df = score_quality(extract_main_text(pages), model)
    is_good = F.when(F.col("text") != "", F.col("score") >= MIN_SCORE)
    reputation = HostReputation.fit(scored_df, good=is_good)
    verdicts_df = classify_urls(
        pages, reputation, URL_RULES, credibility=URL_CREDIBILITY
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "reputation", "bound"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and component at Jaccard similarity >= 0.75."""
    return JaccardJoin().components(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = _is_held_out(3, 1)
    model = fit_language_model(read(spark, data_dir, "documents").filter(~held_out))
    predictions_df = identify_language(_texts(spark, data_dir), model)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index all vectors and find the 5 nearest neighbours of those with an id divisible by 50."""
    embeddings = read(spark, data_dir, "embeddings")
    with new_output_version(spark, output, "nearest_embeddings") as folder:
        index = GraphIndex.build(embeddings, folder)
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return index.search(queries, N_NEIGHBOURS).withColumnRenamed("id", "vec_id")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prefix trie of all conversations and return its nodes.

    Each conversation's leading turns are replaced with those of the first conversation in its
    family. The length of that prefix comes from a hash of the conversation id. ``ends_sha256`` is
    a digest of the ids of the conversations that end at a node.
    """
    turns = read(spark, data_dir, "conversations")
    grafts = turns.selectExpr(
        "conv_id",
        f"conv_id - conv_id % {FAMILY_SIZE}",
        f"crc32(string(conv_id)) % {MAX_HEAD_TURNS + 1}",
    )
    trie = PrefixTrie.build(turns, grafts)
    nodes_df = trie.nodes.join(
        compute_id_digests(trie.ends, "node_id", "conv_id"), "node_id", "left"
    )
    digest = F.coalesce("sha256", F.lit(EMPTY_DIGEST))
    return nodes_df.withColumn("ends_sha256", digest).drop(
        "node_id", "reference", "sha256"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    documents, items = (
        read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    matches = LexicalSearch().search(documents, items, N_MATCHES, query_id="item_id")
    return matches.toDF("item_id", "rank", "doc_id", "score")


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a PPM model and a unigram baseline.

    A seventh of the documents are held out from training.
    """
    held_out = _is_held_out(7, 2)
    train_df = _texts(spark, data_dir).filter(~held_out)
    fit_tasks = (partial(fit, train_df) for fit in (fit_unigrams, PpmConfig().fit))
    scored_df = score_texts(
        read(spark, data_dir, "documents"), run_concurrently(spark, fit_tasks)
    )
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), *scored_df.columns[1:]
    )
