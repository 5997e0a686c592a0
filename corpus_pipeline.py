"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Its result
is materialized as Parquet in shared storage, so that losing an executor recomputes at most part
of one stage. See the docstring of each stage's operator for how edge-case rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm import jaccard, mixing, packing, queries, toxicity
from tillwatch.llm.parity import SimilarityConfig
from tillwatch.llm.steps import stored_steps
from tillwatch.llm.vocabularies import vocabulary_path
from tillwatch.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold for their language."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return jaccard.drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their ID."""
    return mixing.mix_documents(docs, queries.MIXING_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning chunks with their token IDs and sequence positions."""
    tokenizer_path = vocabulary_path(queries.PACKING_VOCABULARY)
    return packing.pack_documents(docs, tokenizer_path, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, retaining only the final output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with stored_steps(spark) as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
