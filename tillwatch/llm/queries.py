"""Corpus operators with their production settings, each run on a full table in a data folder.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, substring_index

from tillwatch.llm import (
    block_max,
    jaccard,
    mixing,
    neighbours,
    packing,
    pseudo_likelihood,
    site_templates,
    token_counts,
    toxicity,
    warc,
)
from tillwatch.llm.parity import SimilarityConfig
from tillwatch.llm.vocabularies import vocabulary_path
from tillwatch.sources.scratch import workspace

COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
MIXING_CONFIG = mixing.MixConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)
HITS_PER_QUERY = 10


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a data folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents, excluding the labels of the one-third holdout."""
    return toxicity.train(
        docs, read_table(spark, folder, "labels").filter(~_is_holdout())
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents, linking pairs with at least 90% Jaccard similarity on 3-word shingles."""
    docs = read_table(spark, folder, "documents")
    return jaccard.cluster_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, percent=90)
    )


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document's lead sentence and paragraphs."""
    docs = read_table(spark, folder, "documents")
    rank_file = vocabulary_path(COUNTING_VOCABULARY)
    return token_counts.count_tokens(docs, token_counts.prose_sections(), rank_file)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    with workspace(spark, "archives") as archive_dir:
        warc.write_archives(
            read_table(spark, folder, "pages"), archive_dir, datetime.now(UTC)
        )
        records = warc.resolve_revisits(
            warc.read_archives(spark, archive_dir, payloads=False)
        )
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in a packed sequence and its token id checksum."""
    docs = read_table(spark, folder, "documents")
    chunks = packing.chunk_documents(
        docs, vocabulary_path(PACKING_VOCABULARY), SEQUENCE_TOKENS
    )
    checksummed = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_chunks(
        checksummed, SEQUENCE_TOKENS, packing.estimate_num_shards(docs)
    )


def exact_top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding, find the ten others with the highest inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    return block_max.top_inner_products(
        embeddings, _select_query_embeddings(embeddings), HITS_PER_QUERY, scale=1024
    )


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding, find ten approximate nearest neighbours by tree search."""
    embeddings = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, _select_query_embeddings(embeddings), HITS_PER_QUERY
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, with its site template removed."""
    return site_templates.extract_main_text(read_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents; ``predicted`` uses the default threshold, ``toxic`` the per-language one."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.score_documents(docs, train_toxicity_model(spark, docs, folder))
    predicted = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    held_out = _is_holdout().alias("held_out")
    return scored.select("doc_id", held_out, "score", predicted, "threshold", "toxic")


def fluency_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a model trained on all documents."""
    docs = read_table(spark, folder, "documents")
    return pseudo_likelihood.score_documents(docs, pseudo_likelihood.train(docs))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the data mix."""
    return mixing.build_mix_report(
        read_table(spark, folder, "documents"), MIXING_CONFIG
    )


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _select_query_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(col("vec_id") % 100 == 0)
