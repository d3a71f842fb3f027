"""Remove boilerplate lines, including those whose dates, names or numbers vary between pages.

Lines are routed through a fixed-depth tree by token count and then by leading tokens, as in the
Drain log parser (He, Zhu, Zheng and Lyu, 2017). Within a leaf, variable fields are replaced with a
wildcard. Drain finds them by comparing lines sequentially. This implementation instead counts
tokens by leaf and position, which needs only aggregations and salted joins: no leaf has to fit in a
single task, and the templates do not depend on line order.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.llm.corpus import (
    ROW_KEY_COLUMNS,
    WORD_PATTERN,
    select_keyed_texts,
    salted_join,
    join_on_row_key,
    split_words,
)
from riskloom.scratch import materialize

WILDCARD = "<*>"

# Obviously variable tokens: those containing a digit, email addresses and URLs.
_VARIABLE_PATTERN = "[0-9@]|://"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for grouping lines into templates and classifying templates as boilerplate.

    The first ``depth`` tokens determine the leaf, so they can vary within a template only if they
    match the variable pattern (digits, email addresses, URLs). All of a line's tokens, including
    the leading ones, are ranked by frequency in the leaf. The top ``similarity`` fraction is kept,
    ties included, and the rest become wildcards. If more than two thirds of a line's tokens match
    the variable pattern, as in a row of numbers, they are compared literally instead of masked.
    """

    depth: int = 2
    similarity: float = 0.6
    min_documents: int = 5

    def __post_init__(self):
        if self.depth < 0 or not 0 < self.similarity <= 1 or self.min_documents < 2:
            raise ValueError(
                "Needs depth >= 0, 0 < similarity <= 1 and min_documents >= 2."
            )


def drop_template_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Remove every line whose template occurs in at least ``config.min_documents`` documents.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_lines``,
    ``n_dropped`` and ``dropped_lines`` (zero-based line numbers). All occurrences are removed, so
    deduplicate whole documents first.

    Lines are split on ``\\n``, and blank lines are always kept. Null text is treated as one empty
    line. Rows with the same id, or with null ids, count as one document but are returned
    separately. Other columns are ignored, and empty input produces an empty result.
    """
    line_numbers = array_sort(collect_set("line_no")).alias("dropped_lines")
    dropped_by_row = (
        find_template_lines(docs, config).groupBy(*ROW_KEY_COLUMNS).agg(line_numbers)
    )
    annotated = join_on_row_key(select_keyed_texts(docs), dropped_by_row)
    lines = col("lines")
    dropped_indices = coalesce("dropped_lines", array())
    kept_indices = array_except(sequence(lit(0), size(lines) - 1), dropped_indices)
    return annotated.withColumn("lines", split("text", "\n")).select(
        "doc_id",
        array_join(transform(kept_indices, lambda line_no: lines[line_no]), "\n").alias(
            "text"
        ),
        size(lines).cast("bigint").alias("n_lines"),
        size(dropped_indices).cast("bigint").alias("n_dropped"),
        dropped_indices.alias("dropped_lines"),
    )


def find_template_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return each boilerplate line's row key, ``line_no``, ``template`` and ``n_documents``."""
    leaf_lines = _assign_leaves(select_keyed_texts(docs), config.depth)
    candidates = salted_join(
        leaf_lines, _filter_recurring(leaf_lines, "leaf", config), ["leaf"], "id_order"
    )
    tokenized = candidates.withColumn("tokens", split_words("line"))
    normalized = tokenized.select(
        *ROW_KEY_COLUMNS,
        "line_no",
        "leaf",
        _normalize_line(col("tokens")).alias("form")
    )
    lines = materialize(normalized).withColumn("form_hash", xxhash64("form"))

    templated = salted_join(
        lines, _infer_templates(lines, config), ["leaf", "form_hash"], "id_order"
    )
    boilerplate = salted_join(
        templated,
        _filter_recurring(templated, "template", config),
        ["template"],
        "id_order",
    )
    return boilerplate.select(*ROW_KEY_COLUMNS, "line_no", "template", "n_documents")


def _assign_leaves(texts: DataFrame, depth: int) -> DataFrame:
    """Assign a ``leaf`` to each ``line`` with a word. Tokens are dropped to reduce shuffle size."""
    leading_tokens = [
        _mask_variable(get("tokens", position)) for position in range(depth)
    ]
    return (
        texts.select(
            *ROW_KEY_COLUMNS, posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .filter(col("line").rlike(WORD_PATTERN))
        .withColumn("tokens", split_words("line"))
        .withColumn("leaf", xxhash64(size("tokens"), *leading_tokens))
        .drop("tokens")
    )


def _mask_variable(token: Column) -> Column:
    return when(token.rlike(_VARIABLE_PATTERN), WILDCARD).otherwise(token)


def _normalize_line(tokens: Column) -> Column:
    """Join tokens with spaces, masking variable ones unless they exceed two thirds of the line."""
    n_variables = size(F.filter(tokens, lambda token: token.rlike(_VARIABLE_PATTERN)))
    masked = when(
        3 * n_variables <= 2 * size(tokens), transform(tokens, _mask_variable)
    )
    return array_join(masked.otherwise(tokens), " ")


def _filter_recurring(
    lines: DataFrame, key: str, config: TemplateTreeConfig
) -> DataFrame:
    doc_counts = lines.groupBy(key).agg(count_distinct("id_order").alias("n_documents"))
    return doc_counts.filter(col("n_documents") >= config.min_documents)


def _infer_templates(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Infer each distinct normalized line's ``template`` from field frequencies in its leaf."""
    form_counts = materialize(lines.groupBy("leaf", "form_hash", "form").count())
    fields = form_counts.select(
        "leaf",
        "form_hash",
        "count",
        posexplode(split("form", " ")).alias("position", "token"),
    ).withColumn("field", xxhash64("leaf", "position", "token"))
    field_support = fields.groupBy("field").agg(F.sum("count").alias("support"))
    # A rarer field cannot be part of a recurring template, so its exact count does not matter.
    frequent_fields = field_support.filter(col("support") >= config.min_documents)

    field_struct = struct("position", "token", zeroifnull("support").alias("support"))
    n_retained = ceil(size("fields") * lit(Decimal(str(config.similarity)))).cast("int")
    min_support = get(sort_array("fields.support", asc=False), n_retained - 1)
    template_tokens = transform(
        "fields", lambda f: when(f.support >= col("least"), f.token).otherwise(WILDCARD)
    )
    return (
        salted_join(fields, frequent_fields, ["field"], "form_hash", "left")
        .groupBy("leaf", "form_hash")
        .agg(sort_array(collect_list(field_struct)).alias("fields"))
        # Use explode to evaluate this once per line; a plain column would be inlined per token.
        .select("*", explode(array(min_support)).alias("least"))
        .select("leaf", "form_hash", array_join(template_tokens, " ").alias("template"))
    )
