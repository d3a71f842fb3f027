"""Detect benchmark items in documents, including variants with different numbers, names or units.

Texts are normalised to templates: those values become typed placeholders, and the rest is
lowercased and stripped of punctuation. Sliding windows over the templates are hash-joined. Windows
that match an item at the same offset form an alignment, which is accepted if its placeholders are
substituted consistently. Each text also has a literal variant without placeholders, so verbatim
quotes match regardless of case or changes to the surrounding text. Only built-in Spark functions
are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    flatten,
    forall,
    get,
    isnotnull,
    least,
    lit,
    lower,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from riskloom.llm.corpus import (
    ROW_KEY_COLUMNS,
    select_keyed_texts,
    salted_join,
    text_or_empty,
    join_on_row_key,
    drop_rows_by_key,
)
from riskloom.scratch import materialize

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"

_ITEM_COLUMNS = ("item_id", "item_hash", "item_tokens")
# Scripts without spaces between words. Each letter, with its combining marks, is one token.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"  # Thai, Lao, Myanmar, Khmer
    r"\x{1950}-\x{19DF}\x{1A20}-\x{1AAF}\x{AA60}-\x{AADF}"  # Tai
    r"\x{1B00}-\x{1B7F}\x{A980}-\x{A9FF}"  # Balinese, Javanese
    r"\x{3000}-\x{312F}\x{31A0}-\x{31FF}\x{FF66}-\x{FF9F}"  # Kana, Bopomofo
    r"\x{3400}-\x{A4CF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"  # Han, Yi
)
_SPACED_WORD = r"[a-zA-Z[\p{L}\p{M}&&[^" + _UNSPACED_SCRIPT_RANGES + "]]]+"
_TOKEN = _SPACED_WORD + r"|\p{L}\p{M}*|[0-9]+(?:[.,][0-9]+)*+|[$€£¥%°]"

# English number words, measurement and currency units, and common sentence starters.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
    fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
    ninety hundred thousand million billion dozen""".split()
_UNITS = """$ € £ ¥ % ° percent degree degrees cent cents dollar dollars euro euros pound pounds
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ounce ounces lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years""".split()
_SENTENCE_STARTERS = """a after all an and are as at before but by calculate can compute did do does each
    every find for from given he her his how i if in is it its let of on she so suppose that the
    their then there they this to was we what when where which who why with you""".split()

# Each Bloom filter block has 64 bits. Capping the block count keeps the filter safe to broadcast.
_MAX_BLOOM_BLOCKS = 2**20
_BLOOM_BITS_PER_KEY = 3


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds for flagging a document as contaminated.

    A document must match ``min_tokens`` tokens in one alignment, or the fraction ``min_coverage``
    of an item across several. Matching uses sliding windows of ``window`` tokens. A shorter item is
    a single window, but items with fewer than ``shortest_item`` tokens are skipped as too common to
    be informative. In scripts without spaces, such as Chinese, Japanese and Thai, every letter
    counts as a token.

    An alignment may have up to ``max_conflicts`` conflicts: one item value mapped to two different
    values, or two item names mapped to the same name. An alignment with fewer than ``min_literals``
    literal tokens is too generic to identify the item, so it counts only if its values are
    unchanged. Literal matches within a rejected alignment still count.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.7
    shortest_item: int = 4
    min_literals: int = 4
    max_conflicts: int = 0

    def __post_init__(self):
        if self.window < 1 or self.shortest_item < 1:
            raise ValueError("Windows and items have at least one token.")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Check every document against the benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated`` and ``n_items`` for each row, plus the ``item_id``,
    ``coverage`` and ``reparameterised`` flag of the best match (highest coverage, then lowest id).

    Null and empty texts on either side match nothing, as does an empty benchmark. Items with a null
    id are matched normally, and duplicate items count once. Documents with null or duplicate ids
    each get an output row. Other columns are ignored, and empty input produces an empty result.
    """
    sort_key = struct(-col("coverage"), "item_id", "reparameterised")
    best_match = min_by(
        struct("item_id", "coverage", "reparameterised"), sort_key
    ).alias("best")
    leaks = find_leaked_items(docs, benchmark, config)
    leaks_per_doc = leaks.groupBy(*ROW_KEY_COLUMNS).agg(
        count("*").alias("n_items"), best_match
    )
    return join_on_row_key(select_keyed_texts(docs), leaks_per_doc).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop contaminated documents, preserving all columns regardless of name."""
    return drop_rows_by_key(docs, find_leaked_items(docs, benchmark, config))


def find_leaked_items(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the row key, ``item_id``, ``coverage`` and ``reparameterised`` for each match."""
    index = materialize(_build_benchmark_index(benchmark, config))
    index_size, lengths = index.agg(count("*"), collect_set(size("template"))).first()
    variants = _explode_variants(
        _with_tokens(select_keyed_texts(docs)),
        ROW_KEY_COLUMNS,
        _build_template(with_names=True),
    )
    window_length = explode(lit(lengths or [config.window])).alias("length")
    windows = _hash_windows(variants.select("*", window_length), config)
    candidates = materialize(
        _slice_to_window(_apply_bloom_filter(windows, index, index_size)).drop(
            "reading"
        )
    )

    items = index.withColumnsRenamed({"at": "item_at", "values": "item_values"})
    matches = salted_join(candidates, items, ["window", "template"], "id_order")
    n_covered = size(_collect_array_union(col("positions")))
    has_long_match = col("longest") >= config.min_tokens
    return (
        _find_consistent_alignments(matches, config)
        .groupBy(*ROW_KEY_COLUMNS, *_ITEM_COLUMNS)
        .agg(
            (n_covered / col("item_tokens")).alias("coverage"),
            F.max(size("positions")).alias("longest"),
            bool_or("changed").alias("reparameterised"),
        )
        .filter(has_long_match | (col("coverage") >= config.min_coverage))
        .select(*ROW_KEY_COLUMNS, "item_id", "coverage", "reparameterised")
    )


def _with_tokens(df: DataFrame) -> DataFrame:
    tokenized = df.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN), 0))
    return tokenized.withColumn("values", transform("tokens", lower))


def _build_template(with_names: bool) -> Column:
    """Replace numbers, units and optionally names with placeholders.

    A name is a mixed-case word that is not a common sentence starter.
    """

    def to_template_token(token: Column, lowered: Column) -> Column:
        starts_with_digit = (lowered >= "0") & (lowered < ":")
        is_name = (
            (token != lowered)
            & (token != upper(token))
            & ~lowered.isin(_SENTENCE_STARTERS)
        )
        return (
            when(starts_with_digit | lowered.isin(_NUMBER_WORDS), NUMBER)
            .when(lowered.isin(_UNITS), UNIT)
            .when(lit(with_names) & is_name, NAME)
            .otherwise(lowered)
        )

    return zip_with("tokens", "values", to_template_token)


def _is_placeholder(token: Column) -> Column:
    return token.startswith("<")


def _explode_variants(
    tokenized: DataFrame, keys: Sequence[str], *templates: Column
) -> DataFrame:
    """Explode each text into one row per variant: ``reading`` 0 is literal, then the templates."""
    with_variants = tokenized.select(
        *keys, "values", array("values", *templates).alias("readings")
    )
    # With a non-outer explode, Spark would infer a filter that evaluates every template twice.
    variant = posexplode_outer("readings").alias("reading", "template")
    return with_variants.select(*keys, "values", variant)


def _hash_windows(variants: DataFrame, config: OverlapConfig) -> DataFrame:
    """Hash the window of ``length`` tokens at each position ``at``, without copying the tokens."""
    n_windows = size("template") - col("length") + 1
    starts = explode(when(n_windows > 0, sequence(lit(1), n_windows))).alias("at")
    tokens = [
        when(col("length") > offset, get("template", col("at") + (offset - 1)))
        for offset in range(config.window)
    ]
    is_literal = col("reading") == 0
    return variants.select("*", starts).withColumn(
        "window", xxhash64(is_literal, *tokens)
    )


def _slice_to_window(windows: DataFrame) -> DataFrame:
    """Slice the full-text ``template`` and ``values`` arrays down to each window."""
    slices = {name: F.slice(name, "at", "length") for name in ("template", "values")}
    return windows.withColumns(slices).drop("length")


def _build_benchmark_index(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Index each item with and without name placeholders, so single-case copies also match.

    A placeholder-only window would match any numeric table, so only its literal variant is kept.
    """
    items = (
        _with_tokens(
            benchmark.select("item_id", text_or_empty().alias("text")).distinct()
        )
        .withColumns({"item_hash": xxhash64("text"), "item_tokens": size("tokens")})
        .filter(col("item_tokens") >= config.shortest_item)
    )
    variants = _explode_variants(
        items,
        _ITEM_COLUMNS,
        _build_template(with_names=True),
        _build_template(with_names=False),
    )
    with_length = variants.withColumn(
        "length", least("item_tokens", lit(config.window))
    )
    return _slice_to_window(_hash_windows(with_length, config)).filter(
        ~forall("template", _is_placeholder)
    )


def _apply_bloom_filter(
    windows: DataFrame, index: DataFrame, index_size: int
) -> DataFrame:
    """Use a blocked Bloom filter to drop nearly all unindexed windows before any shuffle."""
    # Unlike modulo, a bitmask is never null, so the join needs no null check that would rehash.
    n_blocks = min(2 ** index_size.bit_length(), _MAX_BLOOM_BLOCKS)
    block_id = col("window").bitwiseAND(n_blocks - 1).alias("slot")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(window, {58 - 6 * bit}) & 63))"
        for bit in range(_BLOOM_BITS_PER_KEY)
    )
    blocks = index.groupBy(block_id).agg(expr(f"bit_or({mask}) AS bits"))
    probed = windows.select("*", block_id).join(broadcast(blocks), "slot")
    return probed.filter(f"({mask}) & ~bits = 0").drop("slot", "bits")


def _find_consistent_alignments(matches: DataFrame, config: OverlapConfig) -> DataFrame:
    """Group matches by offset and keep the groups with consistent placeholder substitutions."""
    positions = sequence("item_at", col("item_at") + size("template") - 1)
    pairs = arrays_zip(
        positions.alias("position"),
        col("template").alias("kind"),
        col("item_values").alias("was"),
        col("values").alias("now"),
    )
    offset = (col("at") - col("item_at")).alias("offset")
    alignments = matches.groupBy(
        *ROW_KEY_COLUMNS, *_ITEM_COLUMNS, "reading", offset
    ).agg(
        sort_array(_collect_array_union(positions)).alias("positions"),
        _collect_array_union(
            F.filter(pairs, lambda pair: _is_placeholder(pair.kind))
        ).alias("slots"),
    )

    slots = col("slots")
    name_slots = F.filter(slots, lambda slot: slot.kind == NAME)
    n_conflicts = _count_mapping_conflicts(
        slots.was, slots.now
    ) + _count_mapping_conflicts(name_slots.now, name_slots.was)
    has_enough_literals = size("positions") - size(slots) >= config.min_literals
    return (
        alignments.withColumn(
            "changed", exists(slots, lambda slot: slot.was != slot.now)
        )
        .filter(n_conflicts <= config.max_conflicts)
        .filter(has_enough_literals | ~col("changed"))
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _count_mapping_conflicts(keys: Column, values: Column) -> Column:
    """Return the number of distinct key-value pairs minus the number of distinct keys."""
    pairs = zip_with(keys, values, lambda key, value: concat_ws(" ", key, value))
    return size(array_distinct(pairs)) - size(array_distinct(keys))
