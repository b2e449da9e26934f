"""Corpus-wide exact and near-duplicate line removal, using only DataFrame operations.

Each line is normalised to lowercase alphanumeric tokens. Its SimHash (Charikar, 2002) is the
bitwise majority vote of its distinct word hashes, so similar lines have a small Hamming distance.
The SimHash is split into blocks; by the pigeonhole principle, lines that differ in fewer bits than
there are blocks match on at least one block. This finds the closest variants, but no Hamming
threshold corresponds to a bound on word edit distance. Lines are therefore also bucketed by word
shingles, a minimum number of which must survive the allowed edits. A line whose total overlap with
all other lines is below that minimum cannot have a match. The remaining lines skip their
``minimum - 1`` most frequent shingles and are bucketed by the rest (prefix filtering; Chaudhuri et
al., 2006), so there are no false negatives.

Many candidate pairs are false positives, which small word bitsets filter out. The remaining pairs
are linked if their word edit distance is within the threshold. One occurrence is kept per connected
component.

Normalised lines are represented by a 64-bit hash, and words by a 20-bit hash for edit distance.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    bit_count,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    decode,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from shelfcast.llm import linking
from shelfcast.llm.companies import companies
from shelfcast.llm.components import with_component
from shelfcast.llm.scratch import (
    MaterializedTable,
    ScratchSpace,
    skew_safe_join,
    save,
    unique_column_name,
)

# Matches words and the spaces between them. Listing a-z avoids a Unicode category lookup for them.
_PHRASE_PATTERN = rf"(?:[{ascii_lowercase} ]+|[\p{{L}}\p{{N}}\p{{M}}])++"

# A single sum counts four hash bits at once, each in a 16-bit lane of a long.
_LANE_BITS = 16
_LANE_ONES = 0x0001_0001_0001_0001
_LANE_LIMIT = 2**15 - 1

# Small batches of words are pre-aggregated in 4-bit lanes. The top lane has only three usable bits.
_NIBBLE_ONES = 0x1111_1111_1111_1111
_WORDS_PER_ROW = 7

_SHINGLE_WORDS = 4
_SHINGLE_PARTS = 2

# Frequent words and shingles are estimated from a sample. This affects performance, never results.
_SAMPLED_LINES = 20_000
_MAX_SAMPLE_STEP = 10_000
_FREQUENCY_THRESHOLDS = (4, 16, 64, 256)
_MAX_FREQUENT_VALUES = 20_000

_SYMBOL_MASK = 2**20 - 1

# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33

_WORD_SET_COLUMNS = [f"word_set{index}" for index in range(8)]

# Above both limits a line's bitset is too dense to filter well, so the words are compared directly.
_WORD_SET_WORDS = 400
_WORD_SET_BITS = 128

type _Fields = Callable[[str], Column]


@dataclass(frozen=True)
class LineDedupConfig:
    """Similarity threshold and SimHash settings for line deduplication.

    ``min_percent`` is the minimum edit similarity, ``1 - word edits / words in the longer line``,
    as a percentage. All pairs that meet it are found, regardless of the block settings. Once a
    corpus has ``2**block_bits`` distinct lines, unrelated lines start to collide on blocks, which
    causes unnecessary comparisons.
    """

    min_percent: int = 80
    simhash_bits: int = 256
    block_bits: int = 32

    def __post_init__(self) -> None:
        if self.simhash_bits % 64 or 64 % self.block_bits:
            raise ValueError(
                "simhash_bits must be a multiple of 64, and block_bits a divisor"
            )
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")

    @property
    def edit_percent(self) -> int:
        return 100 - self.min_percent

    @property
    def run_words(self) -> int:
        """Shingle width in words, small enough that some shingle survives the allowed edits."""
        return min(_SHINGLE_WORDS, 99 // max(self.edit_percent, 1))

    @property
    def longs(self) -> range:
        return range(self.simhash_bits // 64)

    def blocks(self, simhash: Column) -> Column:
        """Split the SimHash into blocks and hash each block with its position."""
        mask = lit(-1 if self.block_bits == 64 else 2**self.block_bits - 1)
        blocks = [
            shiftrightunsigned(simhash[index], shift).bitwiseAND(mask)
            for index in self.longs
            for shift in range(0, 64, self.block_bits)
        ]
        return array(*(xxhash64(lit(pos), block) for pos, block in enumerate(blocks)))

    def spoiled(self, width: int) -> Column:
        """Return how many of a line's ``n_words`` shingles of this width a match may be missing."""
        return expr(f"bigint(n_words) * {width * self.edit_percent} div 100")

    def likely(self, left_alias: str, right_alias: str) -> Column:
        """Check whether two aliased lines could match, based on their lengths and word bitsets."""
        return self._close(
            partial(_qualified_col, left_alias), partial(_qualified_col, right_alias)
        )

    def alike(self, left: Column, right: Column) -> Column:
        max_edits = self._allowed(left.n_words, right.n_words)
        left_only_words = array_except(
            split(left.symbols, ""), split(right.symbols, "")
        )
        is_candidate = self._close(left.getField, right.getField)
        n_set_bits = sum(bit_count(left[name]) for name in _WORD_SET_COLUMNS)
        is_sparse = (left.n_words <= _WORD_SET_WORDS) | (n_set_bits <= _WORD_SET_BITS)
        is_candidate &= is_sparse | (size(left_only_words) <= max_edits)
        edit_distance = call_function(
            "levenshtein", left.symbols, right.symbols, max_edits
        )
        return when(is_candidate, edit_distance >= 0)

    def _allowed(self, *n_words: Column) -> Column:
        scaled_edits = greatest(*n_words).cast("long") * self.edit_percent
        return call_function("div", scaled_edits, lit(100)).cast("int")

    def _close(self, left: _Fields, right: _Fields) -> Column:
        max_edits = self._allowed(left("n_words"), right("n_words"))
        has_similar_length = F.abs(left("n_words") - right("n_words")) <= max_edits
        return (
            has_similar_length
            & (_edit_distance_lower_bound(left, right) <= max_edits)
            & (_edit_distance_lower_bound(right, left) <= max_edits)
        )


@dataclass(frozen=True)
class _CorpusStats:
    """Line and word counts for a corpus, and an upper bound on its node IDs."""

    lines: int
    words: int
    nodes: int


def _qualified_col(alias: str, name: str) -> Column:
    return col(f"{alias}.{name}")


def _edit_distance_lower_bound(left: _Fields, right: _Fields) -> Column:
    """Count one edit per word found only in ``left``, plus one per word by which it is shorter."""
    left_only_bits = (
        left(name).bitwiseAND(bitwise_not(right(name))) for name in _WORD_SET_COLUMNS
    )
    return sum(
        map(bit_count, left_only_bits),
        greatest(right("n_words") - left("n_words"), lit(0)),
    )


def dedup_lines(
    documents: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    numbers_column: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate lines from each document and list their line numbers in ``numbers_column``.

    Every input row is returned. Lines are split on line feeds and numbered from 0. In each
    duplicate cluster, the first line of the document with the smallest ID is kept verbatim; null
    IDs sort last.

    Lines with no letters or digits are always kept. Null text stays null, and text with all its
    lines removed becomes empty. Rows with the same ID and text are treated as one document and get
    the same result. Empty input returns no rows. Lines are never truncated, and comparison time is
    quadratic in their word count.
    """
    document_key = xxhash64("doc_id", "text")
    texts = documents.select(document_key.alias("document"), "doc_id", "text")

    with ScratchSpace() as scratch:
        lines = scratch.save(
            compute_line_simhashes(texts, config), "lines", dictionary=False
        ).rows
        lines, stats = _assign_node_ids(lines, scratch)
        # Shorter lines can only match their exact duplicates.
        is_long = (
            col("n_words").cast("long") * config.edit_percent >= config.min_percent
        )
        distinct_lines = lines.filter((col("node") == col("number")) & is_long)
        encoded_lines, members = _bucket_by_shingles(
            distinct_lines, stats, config, scratch
        )
        members = members.unionByName(
            _bucket_by_simhash_blocks(distinct_lines, stats, config, scratch)
        )
        word_sets = scratch.save(_build_word_bitsets(encoded_lines), "word-sets").rows
        members = linking.prune_bucket_members(
            members, word_sets, config.likely, scratch
        )
        weights = word_sets.select("node", linking.node_weight(4.0 * col("n_words")))
        members = scratch.save(members.join(weights, "node"), "line-candidates").rows
        load_payloads = partial(_encode_candidate_lines, encoded_lines, word_sets)
        verify_pairs = partial(linking.confirm_where, alike=config.alike)
        lines = with_component(
            lines, linking.link_buckets(members, load_payloads, verify_pairs, scratch)
        )
        removals = save(
            _find_duplicate_line_numbers(lines, scratch), "removed-lines"
        ).rows

    key_column = unique_column_name(documents, "document")
    removals_column = unique_column_name(documents, "numbers")
    df = documents.withColumn(key_column, document_key)
    df = df.join(
        removals.toDF(key_column, removals_column).hint("shuffle_hash"),
        key_column,
        "left",
    )
    deduped_text = _remove_lines(col("text"), col(removals_column))
    output_columns = {
        "text": when(isnull(removals_column), col("text")).otherwise(deduped_text),
        numbers_column: coalesce(removals_column, array().cast("array<int>")),
    }
    return df.withColumns(output_columns).drop(key_column, removals_column)


def compute_line_simhashes(texts: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return ``document, doc_id, line_no, n_words, simhash`` for each line with at least one word.

    Also includes the hash-encoded ``words``, the line's ``digest`` and a unique ``occurrence`` ID.

    The input is repartitioned by document first, so tokenisation and aggregation run in the same
    partition and neither the words nor their wide partial sums are shuffled.
    """
    lines = _explode_lines(texts.repartition("document")).select(
        "document",
        "doc_id",
        "line_no",
        monotonically_increasing_id().alias("occurrence"),
        _word_hashes(col("line")).alias("words"),
    )
    words = col("words")
    n_features = size("features")
    symbols = expr(f"transform(words, word -> int(word & {_SYMBOL_MASK}L))").alias(
        "words"
    )
    line = struct("doc_id", "line_no", xxhash64(words).alias("digest"), symbols)
    lines = lines.withColumns({"line": line, "features": _simhash_features(words)})
    # Bias each lane so that bit 14 is set when its count exceeds half of the votes.
    half_votes = coalesce(shiftright(n_features, 1), lit(0))
    lines = lines.withColumn("bias", (_LANE_LIMIT // 2 - half_votes) * _LANE_ONES)

    # An extra row (index -1) carries the line through the aggregation, so it is tokenised once.
    lines = lines.withColumn(
        "index", explode(when(n_features > 0, lit([-1, *config.longs])))
    )
    is_payload_row = col("index") < 0
    last_offset = when(is_payload_row, 0).otherwise(n_features - 1)
    lines = lines.withColumn(
        "first", explode(sequence(lit(0), last_offset, lit(_WORDS_PER_ROW)))
    )
    group_keys = ["document", "occurrence", "bias", "index", "line"]
    votes = _count_bit_votes(
        lines.withColumn("line", when(is_payload_row, col("line"))), group_keys
    )
    segments = votes.groupBy(*group_keys).agg(_simhash_majority_vote().alias("bits"))
    simhash = array(
        *(expr(f"max(if(index = {index}, bits, NULL))") for index in config.longs)
    )
    lines = segments.groupBy("occurrence", "document").agg(
        first("line", ignorenulls=True).alias("line"), simhash.alias("simhash")
    )
    n_words = size("line.words").alias("n_words")
    return lines.select("document", "line.*", n_words, "simhash", "occurrence")


def _simhash_majority_vote() -> Column:
    """Aggregate the output of :func:`_count_bit_votes` into one 64-bit SimHash segment."""

    def build_majority_expr(bit: int) -> str:
        votes = f"shiftright(nibbles{bit % 4}, {bit - bit % 4}) & {0xF * _LANE_ONES}"
        return f"shiftleft(shiftright(coalesce(sum({votes}), 0L) + bias, 14) & {_LANE_ONES}, {bit})"

    return expr(" | ".join(map(build_majority_expr, range(_LANE_BITS))))


def _count_bit_votes(lines: DataFrame, group_keys: list[str]) -> DataFrame:
    """Count per-bit votes for the batch of words starting at offset ``first``.

    Batching is cheaper than one row per word. Each row covers only the 64-bit segment at its
    ``index``. Counting all segments in one row would generate very large methods, which the JVM
    compiles slowly and in off-heap memory.
    """
    offsets = range(_WORDS_PER_ROW)
    words = (f"get(features, first + {i}) AS word{i}" for i in offsets)
    hashes = (
        f"if(word{i} IS NULL, 0L, xxhash64(index, word{i})) AS hash{i}" for i in offsets
    )
    nibbles = (
        " + ".join(f"(shiftright(hash{i}, {bit}) & {_NIBBLE_ONES})" for i in offsets)
        + f" AS nibbles{bit}"
        for bit in range(4)
    )
    return (
        lines.selectExpr(*group_keys, *words)
        .selectExpr(*group_keys, *hashes)
        .selectExpr(*group_keys, *nibbles)
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    numbered_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    return texts.select("document", "doc_id", numbered_lines)


def _word_hashes(line: Column) -> Column:
    # A regex match costs several times as much as a split on spaces, so match whole phrases first.
    phrases = regexp_extract_all(lower(line), lit(_PHRASE_PATTERN), 0)
    words = array_remove(split(concat_ws(" ", phrases), " "), "")
    return transform(words, lambda word: xxhash64(word))


def _assign_node_ids(
    lines: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, _CorpusStats]:
    """Assign each line a compact ``number``, with the smallest among exact duplicates as ``node``."""
    partition_id = shiftright("occurrence", _ROW_BITS)
    row_index = col("occurrence") % 2**_ROW_BITS
    totals = lines.agg(
        F.count("*"), F.sum("n_words"), F.max(partition_id) + 1, F.max(row_index) + 1
    ).first()
    n_lines, n_words, n_partitions, max_partition_rows = (
        total or 0 for total in totals
    )
    numbered_lines = lines.withColumns(
        {
            "owner": col("doc_id"),
            "doc_id": partition_id * max_partition_rows + row_index,
        }
    )
    lines = linking.with_canonical_node(numbered_lines, scratch).drop("first")
    lines = lines.withColumnRenamed("doc_id", "number").withColumnRenamed(
        "owner", "doc_id"
    )
    return lines, _CorpusStats(n_lines, n_words, n_partitions * max_partition_rows)


def _bucket_by_simhash_blocks(
    distinct_lines: DataFrame,
    stats: _CorpusStats,
    config: LineDedupConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``bucket, node`` for lines that share a SimHash block with another line."""
    blocks = distinct_lines.select(
        explode(config.blocks(col("simhash"))).alias("bucket"), "node"
    )
    n_blocks = stats.lines * config.simhash_bits // config.block_bits
    node_groups = companies(
        blocks.withColumn("lot", lit(0)), n_blocks, stats.nodes, scratch
    )
    return _explode_bucket_members(node_groups).select("bucket", "node")


def _bucket_by_shingles(
    distinct_lines: DataFrame,
    stats: _CorpusStats,
    config: LineDedupConfig,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return candidate lines, and ``bucket, node`` rows where every matching pair shares a bucket.

    Each line counts its shared shingles in the same global order: common shingles first, then by
    descending line frequency. It emits them as bucket keys, starting from the shingle at which the
    running count reaches the minimum required overlap. Two matching lines have both reached that
    point by the last shingle they share, so both emit it.

    Common shingles are never emitted, so that quoting the same passage need not make lines
    candidates. A line that reaches the minimum on common shingles alone also emits its rarest words.
    """
    sample_step = min(stats.lines // _SAMPLED_LINES + 1, _MAX_SAMPLE_STEP)
    sample = distinct_lines.filter(pmod("digest", lit(sample_step)) == 0).select(
        "node", "words"
    )
    sample = scratch.save(sample, "line-sample").rows
    common_shingles = scratch.save(
        _find_common_shingles(sample, config), "common-runs"
    ).rows
    shingles = _explode_shingles(distinct_lines, config).join(
        broadcast(common_shingles), "run", "left"
    )
    shingles = shingles.selectExpr("if(common, NULL, run) AS bucket", "node", "lot")
    members = _explode_bucket_members(
        companies(shingles, stats.words, stats.nodes, scratch, _SHINGLE_PARTS)
    )

    candidates = scratch.save(
        _filter_by_shingle_overlap(distinct_lines, members, config), "hopeful-lines"
    )
    encoded_lines = distinct_lines.select("node", "n_words", "words")
    encoded_lines = skew_safe_join(
        encoded_lines, candidates.rows, "node", "inner", at_most=candidates.count
    )
    encoded_lines = scratch.save(encoded_lines, "line-words", dictionary=False).rows

    running_count = F.sum("times").over(
        Window.partitionBy("node").orderBy(desc("size"), "bucket")
    )
    shingle_keys = skew_safe_join(
        members.filter("NOT loose"),
        candidates.rows,
        "node",
        "inner",
        at_most=candidates.count,
    )
    shingle_keys = shingle_keys.withColumn("so_far", running_count).filter(
        "so_far >= needed"
    )["bucket", "node"]
    rare_word = explode(_select_rare_words(sample, config)).alias("word")
    word_keys = (
        encoded_lines.filter("needed <= 0")
        .select(rare_word, "node")
        .select(xxhash64("word"), "node")
    )
    return (
        encoded_lines,
        scratch.save(shingle_keys.distinct().union(word_keys), "line-keys").rows,
    )


def _explode_shingles(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return one row per word, with its ``node`` and the surrounding shingle's hash as ``run``.

    Identical shingles share the batch key ``lot``, which is much cheaper to compute than the hash.
    """
    offsets = (i - config.run_words // 2 for i in range(config.run_words))
    word_exprs = [
        f"coalesce(get(words, place + {offset}), 0)" if offset else "word"
        for offset in offsets
    ]
    words = lines.select("node", "words", posexplode("words").alias("place", "word"))
    return words.selectExpr(
        "node", f"xxhash64({', '.join(word_exprs)}) AS run", "word AS lot"
    )


def _find_frequent_values(df: DataFrame, name: str) -> DataFrame:
    """Return the most frequent values of column ``name``, each with its row ``count``."""
    frequent_values = (
        df.groupBy(name).count().filter(col("count") >= _FREQUENCY_THRESHOLDS[0])
    )
    return frequent_values.orderBy(desc("count"), name).limit(_MAX_FREQUENT_VALUES)


def _find_common_shingles(sample: DataFrame, config: LineDedupConfig) -> DataFrame:
    return _find_frequent_values(_explode_shingles(sample, config), "run").selectExpr(
        "run", "true AS common"
    )


def _explode_bucket_members(node_groups: DataFrame) -> DataFrame:
    """Explode :func:`companies` groups into one row per ``node``, with ``bucket`` and ``size``."""
    buckets = node_groups.withColumns(
        {"bucket": xxhash64("nodes"), "size": size("nodes")}
    )
    # Explode the bucket to stop Spark from rehashing the whole node array for every node.
    buckets = buckets.withColumn("bucket", explode(array("bucket")))
    return buckets.withColumn("node", explode("nodes")).drop("nodes")


def _filter_by_shingle_overlap(
    distinct_lines: DataFrame, members: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Return each ``node`` with enough overlap, and the overlap ``needed`` beyond common shingles."""
    min_overlap = col("n_words") - config.spoiled(config.run_words)
    required = distinct_lines.select(
        "node", min_overlap.alias("needed"), lit(0).alias("found")
    )
    observed = members.selectExpr("node", "if(loose, -times, 0)", "if(loose, 0, times)")
    totals = (
        required.union(observed)
        .groupBy("node")
        .sum("needed", "found")
        .toDF(*required.columns)
    )
    return totals.filter("found >= needed").drop("found")


def _build_word_bitsets(lines: DataFrame) -> DataFrame:
    """Return ``node, n_words`` and a word bitset for each line."""
    index = f"shiftright(word, 6) % {len(_WORD_SET_COLUMNS)}"
    bit = "shiftleft(1L, word & 63)"
    bitset_exprs = (
        f"bit_or(if({index} = {i}, {bit}, 0L)) AS {name}"
        for i, name in enumerate(_WORD_SET_COLUMNS)
    )
    words = lines.select("node", "n_words", explode("words").alias("word"))
    return words.groupBy("node", "n_words").agg(*map(expr, bitset_exprs))


def _select_rare_words(sample: DataFrame, config: LineDedupConfig) -> Column:
    """Select a line's rarest ``words`` by sample frequency, one more than the edits can change."""
    words = sample.select(explode(array_distinct("words")).alias("word"))
    word_counts = _find_frequent_values(words, "word").collect()
    rank_expr = "word"
    for threshold in reversed(_FREQUENCY_THRESHOLDS):
        if in_list := ", ".join(
            str(word) for word, count in word_counts if count >= threshold
        ):
            rank_expr = (
                f"if(word IN ({in_list}), {rank_expr} - {_SYMBOL_MASK + 1}, word)"
            )
    ranks = expr(f"transform(words, word -> {rank_expr})")
    prefix_length = config.spoiled(1).cast("int") + 1
    return array_distinct(F.slice(sort_array(ranks), -prefix_length, prefix_length))


def _simhash_features(words: Column) -> Column:
    """Return the distinct word hashes, keeping only the smallest if a lane would overflow."""
    distinct_hashes = array_distinct(words)
    smallest_hashes = F.slice(sort_array(distinct_hashes), 1, _LANE_LIMIT)
    return when(size(words) <= _LANE_LIMIT, distinct_hashes).otherwise(smallest_hashes)


def _encode_candidate_lines(
    coded: DataFrame, word_sets: DataFrame, nodes: MaterializedTable
) -> DataFrame:
    """Encode candidate lines as one character per word, so Levenshtein counts word edits."""
    hex_code_points = transform(
        "words", lambda word: lpad(F.hex(0x10000 + word), 8, "0")
    )
    symbols = decode(unhex(array_join(hex_code_points, "")), "UTF-32").alias("symbols")
    lines = skew_safe_join(coded, nodes.rows, "node", "semi", at_most=nodes.count)
    return lines.select("node", symbols).join(word_sets.hint("merge"), "node")


def _find_duplicate_line_numbers(lines: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each document's duplicate line numbers, excluding the first line of each component."""
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", "document", "line_no"
    )
    clusters = lines.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("size")
    )
    duplicate_clusters = scratch.save(
        clusters.filter(col("size") > 1), "repeated-lines"
    )
    duplicates = skew_safe_join(
        lines,
        duplicate_clusters.rows,
        "component",
        "inner",
        at_most=duplicate_clusters.count,
    )
    duplicates = duplicates.filter(sort_key != col("first"))
    return duplicates.groupBy("document").agg(
        sort_array(collect_set("line_no")).alias("numbers")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the lines to a lambda variable so the text is split once rather than once per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]
