"""Job entry points that run the corpus operators on full input tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from riskloom.llm import chat_template, recipes
from riskloom.llm.chat import TokenBudget, format_conversations, format_segments
from riskloom.llm.corpus import split_words
from riskloom.llm.decontamination import OverlapConfig, find_contamination
from riskloom.llm.extraction import extract_articles
from riskloom.llm.line_templates import TemplateTreeConfig, drop_template_lines
from riskloom.llm.mixing import RakingConfig, compute_sampling_probabilities
from riskloom.llm.near_duplicates import group_near_duplicates
from riskloom.llm.quality import QualityRules, evaluate_quality
from riskloom.llm.sketching import SimilarityConfig
from riskloom.llm.substrings import SubstringDedupConfig, remove_duplicate_substrings
from riskloom.llm.token_files import TokenStore
from riskloom.llm.url_filter import ALLOW, BLOCK, Rule, evaluate_urls
from riskloom.scratch import fresh_folder
from riskloom.sources.inputs import Inputs, read_raw_input

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def strip_boilerplate(
    spark: SparkSession, inputs: Inputs, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return drop_template_lines(read_raw_input(spark, inputs, "documents"), tree)


def check_quality(
    spark: SparkSession, inputs: Inputs, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the quality rules."""
    return evaluate_quality(read_raw_input(spark, inputs, "documents"), rules).drop(
        "repeat_spans"
    )


def pack_tokens(
    spark: SparkSession,
    inputs: Inputs,
    tokenizer_file: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Write documents as bit-packed token ids, then read them back and summarise each one."""
    return write_and_verify_tokens(
        read_raw_input(spark, inputs, "documents"), tokenizer_file, store
    )


def mix_sources(
    spark: SparkSession, inputs: Inputs, raking: RakingConfig = RakingConfig()
) -> DataFrame:
    """Sample documents to match the standard token proportions by source, language and topic."""
    docs = read_raw_input(spark, inputs, "documents")
    return compute_sampling_probabilities(
        docs, recipes.standard_margins(), recipes.term_count(), raking
    )


def dedup_passages(
    spark: SparkSession,
    inputs: Inputs,
    repeats: SubstringDedupConfig = SubstringDedupConfig(),
) -> DataFrame:
    """Remove passages that appear in an earlier document, and hash the remaining words."""
    remaining_text = array_join(split_words("text"), " ")
    return remove_duplicate_substrings(
        read_raw_input(spark, inputs, "documents"), repeats
    ).select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def find_benchmark_leaks(
    spark: SparkSession, inputs: Inputs, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs, benchmark = (
        read_raw_input(spark, inputs, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, overlap)


def find_near_duplicates(
    spark: SparkSession,
    inputs: Inputs,
    similarity: SimilarityConfig = SimilarityConfig(shingle_words=4),
) -> DataFrame:
    """Group near-duplicate documents and keep the first in each group."""
    return group_near_duplicates(read_raw_input(spark, inputs, "documents"), similarity)


def format_chats(
    spark: SparkSession, inputs: Inputs, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Format the conversations as training windows with a loss mask."""
    return format_conversations(read_raw_input(spark, inputs, "conversations"), budget)


def extract_pages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the article text from each web page."""
    return extract_articles(read_raw_input(spark, inputs, "pages"))


def filter_urls(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Allow or block each web page based on its URL."""
    return evaluate_urls(read_raw_input(spark, inputs, "pages"), URL_RULES)


def write_and_verify_tokens(
    docs: DataFrame, tokenizer_file: str | None = None, store: str | None = None
) -> DataFrame:
    """Write a token store and read back each document's offset, length and checksum.

    By default, the tokenizer is loaded from ``TOKENIZER_DIR`` and a new store is created in the
    cluster's shared directory. Every output row includes the store path.
    """
    spark = docs.sparkSession
    token_store = TokenStore(spark, store or fresh_folder(spark, "tokens"))
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    token_store.write(docs, tokenizer_file, END_ID)
    return token_store.documents(as_bytes=True).select(
        "doc_id",
        "start",
        "n_tokens",
        crc32("ids").alias("ids_crc32"),
        lit(token_store.path).alias("store"),
    )


def format_and_verify_chats(
    conversations: DataFrame, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Format conversations, parse the windows back, and hash each conversation's turns and targets.

    The hashes match the input's if every turn is new in exactly one window and the loss mask covers
    every assistant text exactly once. Single-segment conversations are hashed in the task that
    formatted them. SHA-256 cannot be partially aggregated, so unlike the formatting step, this check
    collects each multi-segment conversation into one row.
    """

    def serialize_new_turns(window: Column) -> Column:
        new_turns = F.slice(
            chat_template.parse_turns(window.text),
            window.n_repeated + 1,
            window.n_turns,
        )
        return transform(
            new_turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
        )

    def extract_window_targets(window: Column) -> Column:
        return chat_template.extract_targets(window.text, window.loss_spans)

    def build_segment_struct(text: Column) -> Column:
        content = when(col("is_whole"), sha2(text, 256)).otherwise(text)
        return struct("segment", content.alias("content"))

    def hash_segments(text: Column) -> Column:
        concatenated = array_join(
            sort_array(collect_list(build_segment_struct(text))).content, ""
        )
        return when(col("is_whole"), concatenated).otherwise(sha2(concatenated, 256))

    parsed_segments = format_segments(conversations, budget).withColumns(
        {
            "lines": flatten(transform("windows", serialize_new_turns)),
            "loss": array_join(
                flatten(transform("windows", extract_window_targets)), ""
            ),
        }
    )
    summaries = parsed_segments.groupBy("conv_id", "is_whole").agg(
        F.sum(size("lines")).alias("n_turns"),
        hash_segments(array_join("lines", "")).alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        hash_segments(col("loss")).alias("loss_sha256"),
        F.sum(length(array_join("windows.text", ""))).alias("formatted_chars"),
        F.sum(size("windows")).alias("n_windows"),
    )
    return summaries.drop("is_whole")
