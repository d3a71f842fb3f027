"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last returns a subset of its input documents with all columns preserved.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import recipes
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.jobs import write_and_verify_tokens
from riskloom.llm.mixing import sample_documents
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.quality import drop_low_quality
from riskloom.scratch import discarding_scratch, fresh_folder
from riskloom.sources.inputs import read_raw_input


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (5-word shingles, 0.8 similarity).

    Null IDs sort last, duplicate rows are kept once, and a text with no words is its own cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_raw_input(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the standard mixture of sources, languages and topics.

    A null source or language is a separate category. Texts with no tokens are never sampled.
    """
    return sample_documents(docs, recipes.standard_margins(), recipes.term_count())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return a listing of the rows read back. Null text encodes as EOS only."""
    return write_and_verify_tokens(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each result is checkpointed to shared storage, so losing an executor only recomputes tasks of
    the current stage. A stage's intermediate tables are deleted as soon as it finishes.
    """
    docs = read_raw_input(spark, sf_dir, "documents")
    checkpoint_dir = fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        with discarding_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
