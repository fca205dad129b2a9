"""Near-duplicate line removal using an exact set-similarity join (Xiao et al. 2008).

Each line is treated as a set of words. With words sorted in a global order, rarest first, two similar lines must
share one of their first few words (prefix filter), have enough words remaining from that position (positional
filter) and be of similar size (length filter). Sizes are bucketed into classes that are part of the join key, so
lines of very different size are never compared. A parity bitmap per line prunes most remaining false positives
(Sandes et al. 2020), and candidates are verified with exact Jaccard similarity. No filter causes false negatives.

A line needs only one earlier match to be a duplicate. Lines that share a hot word are therefore compared with a
few of the earliest lines first, and only those still unmatched are compared with the rest.

Implemented entirely with built-in Spark functions.
"""

from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct

from martwright.functions.expressions import aliased_columns
from martwright.llm.runtime import Store, materialize, settings, workspace

# Word frequencies are counted in a fixed number of hash buckets, so the rarity table is 1 MB for any corpus.
RARITY_BITS = 20
RARITY_BUCKETS = 1 << RARITY_BITS

# Size Spark's fast hash map to fit every bucket (about 20 MB per task) so it never falls back to the slower map.
_VECTORIZED_AGG_CONF = {
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(RARITY_BITS),
}

# A word is hot if at least this many lines of the same size are indexed under it, as in a near-duplicate cluster.
# Its lines are first compared with up to NUM_EARLIEST_CANDIDATES of the earliest ones.
HOT_WORD_MIN_LINES = 32
NUM_EARLIEST_CANDIDATES = 4

_OTHER_WHITE_SPACE = (r"\t", r"\u000B", r"\u000C", r"\r")
_POSITION_COLUMNS = ["doc_id", "line_no"]
_SIGNATURE_COLUMNS = ["n_words", "low_bits", "high_bits"]
_IS_LATER = (
    "(doc_id > other_doc_id OR doc_id = other_doc_id AND line_no > other_line_no)"
)
_IS_LONGER = (
    "(n_words > other_n_words OR n_words = other_n_words AND line_id > other_line_id)"
)

# The upper 32 bits of a line number distinguish texts that share a doc_id; the lower 32 bits hold the line index.
_FIRST_LINE_NO = "shiftleft(bigint(hash(text)), 32)"


def drop_repeated_lines(
    documents: DataFrame, threshold: float = 0.8, *, drop_emptied: bool = False
) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line is at least ``threshold``.

    A line is earlier if it has a smaller ``doc_id`` or comes first in the same document, whether or not it is
    itself retained. Lines are split on line feeds; words are lowercased and split on ASCII whitespace. Texts and
    lines are never truncated.

    Returns every row with its input columns, the deduplicated ``text``, the original line count ``n_lines`` and
    ``n_removed``; input columns with those two names are overwritten. Blank lines are always retained. A null text
    stays null and has zero lines, and rows with a null id pass through without being compared. Rows with the same
    id and text are treated as one document and get the same result. Different texts with the same id are ordered
    arbitrarily but deterministically. Empty input gives an empty result. With ``drop_emptied``, rows that lose all
    their words are dropped.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1]")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = documents.select("doc_id", "text").filter("doc_id IS NOT NULL")

    with workspace(documents.sparkSession, "line-dedup") as store:
        with settings(documents.sparkSession, _VECTORIZED_AGG_CONF):
            lines = _distinct_lines(texts, min_similarity, store)
        probes = _build_prefix_entries(lines, "size(prefix)", min_similarity)
        index_length = _prefix_length(2 * min_similarity / (1 + min_similarity))
        hot_words = store(
            _find_hot_words(_build_prefix_entries(lines, index_length, min_similarity))
        ).as_keys()
        hot_entries = store(probes.join(hot_words, "word", "semi")).rows

        first_pass_candidates = _find_candidate_pairs(
            hot_entries,
            _explode_size_classes(_get_earliest_entries(hot_entries), min_similarity),
            _IS_LATER,
            min_similarity,
        )
        first_pass_matches = store(
            _verify_pairs(
                _join_texts(first_pass_candidates, lines, texts, store), min_similarity
            )
        ).as_keys()

        index_entries = _build_prefix_entries(
            _explode_size_classes(lines, min_similarity, longer_only=True),
            index_length,
            min_similarity,
        )
        index_entries = index_entries.filter(
            "longest_match >= shiftleft(1L, size_class - 1)"
        )
        non_hot_entries = [
            entries.join(hot_words, "word", "anti")
            for entries in (probes, index_entries)
        ]
        unmatched = hot_entries.join(first_pass_matches, "line_id", "anti")
        second_pass_candidates = _find_candidate_pairs(
            *non_hot_entries, _IS_LONGER, min_similarity
        ).union(
            _find_candidate_pairs(
                unmatched,
                _explode_size_classes(hot_entries, min_similarity),
                _IS_LATER,
                min_similarity,
            )
        )
        unverified_pairs = _join_texts(
            second_pass_candidates, lines, texts, store
        ).join(first_pass_matches, "line_id", "anti")
        second_pass_matches = store(
            _verify_pairs(unverified_pairs, min_similarity)
        ).as_keys()

        retained_lines = lines.join(first_pass_matches, "line_id", "anti").join(
            second_pass_matches, "line_id", "anti"
        )
        # A text's lines are spread across partitions, so map-side aggregation would cost more than it saves.
        by_text = retained_lines.withColumn(
            "first_line_no", expr("line_no & shiftleft(-1L, 32)")
        )
        by_text = by_text.repartition("doc_id", "first_line_no").groupBy(
            "doc_id", "first_line_no"
        )
        retained_positions = materialize(
            by_text.agg(
                *aliased_columns(places="collect_list(int(line_no & 2147483647))")
            ),
            "staying-lines",
        )
    return _rebuild_documents(documents, retained_positions.rows, drop_emptied)


def _words(line: str) -> str:
    # These characters are rare, and checking for them is much cheaper than always running the replacement.
    has_other_whitespace = " OR ".join(
        f"contains({line}, '{whitespace}')" for whitespace in _OTHER_WHITE_SPACE
    )
    normalized = f"if({has_other_whitespace}, regexp_replace({line}, '[{''.join(_OTHER_WHITE_SPACE)}]', ' '), {line})"
    # Splitting on one character is twice as fast as a regex, but consecutive spaces produce empty strings.
    return f"split(lower({normalized}), ' ')"


def _explode_lines(texts: DataFrame) -> DataFrame:
    numbered = texts.selectExpr("doc_id", "text", f"{_FIRST_LINE_NO} AS first_line_no")
    lines = numbered.selectExpr(
        "doc_id", "first_line_no", r"posexplode(split(text, '\n')) AS (place, line)"
    )
    return lines.selectExpr("doc_id", "first_line_no + place AS line_no", "line")


def _distinct_lines(
    texts: DataFrame, min_similarity: Fraction, store: Store
) -> DataFrame:
    """Return the first occurrence of each line with its ``line_id``, position, size, prefix and parity bitmap.

    The prefix holds the rarest words, each encoded as rarity * 2^32 + hash. Words with colliding hashes remain
    separate entries within a line, so a collision can only add candidates.
    """
    hashes = f"transform(array_except({_words('line')}, array('')), word -> hash(word))"
    lines = _explode_lines(texts).selectExpr(
        *_POSITION_COLUMNS, "xxhash64(line) AS fingerprint", f"{hashes} AS hashes"
    )
    # These arrays are read twice, and encoding them as Parquet costs more than recomputing a lost partition.
    lines.persist(StorageLevel.DISK_ONLY)
    try:
        # Spark sorts an array much faster when its elements are non-nullable.
        sort_key = f"coalesce(shiftleft(bigint(rarities[word & {RARITY_BUCKETS - 1}]), 32) + word, 0L)"
        non_blank = lines.filter("size(hashes) > 0").withColumn(
            "rarities", _build_rarity_array(lines)
        )
        with_sorted_words = non_blank.selectExpr(
            *_POSITION_COLUMNS,
            "fingerprint",
            "size(hashes) AS n_words",
            f"sort_array(transform(hashes, word -> {sort_key})) AS words",
            "sort_array(concat(hashes, array(0))) AS around_zero",
        )
        # A hash's sign selects its half of the bitmap, so splitting the sorted hashes at zero visits each only once.
        zero_position = "int(array_position(around_zero, 0))"
        signatures = with_sorted_words.selectExpr(
            *_POSITION_COLUMNS,
            "fingerprint",
            "n_words",
            f"{_parity_bitmap(f'slice(around_zero, 1, {zero_position} - 1)')} AS low_bits",
            f"{_parity_bitmap(f'slice(around_zero, {zero_position} + 1, n_words)')} AS high_bits",
            f"slice(words, 1, {_prefix_length(min_similarity)}) AS prefix",
        )
        first_occurrences = signatures.groupBy(
            "fingerprint", *_SIGNATURE_COLUMNS, "prefix"
        ).agg(*aliased_columns(first="min(struct(doc_id, line_no))"))
        with_ids = first_occurrences.selectExpr(
            "monotonically_increasing_id() AS line_id",
            "first.*",
            *_SIGNATURE_COLUMNS,
            "prefix",
        )
        return store(
            with_ids.selectExpr("*", f"{_size_class('n_words')} AS size_class")
        ).rows
    finally:
        lines.unpersist(blocking=True)


def _parity_bitmap(hashes: str) -> str:
    """Return SQL for a 64-bit bitmap in which each hash toggles the bit indexed by its lowest six bits."""
    return f"aggregate({hashes}, 0L, (bits, word) -> bits ^ shiftleft(1L, word))"


def _build_rarity_array(lines: DataFrame) -> Column:
    """Build an array of the log-scaled number of lines that contain the words of each hash bucket."""
    buckets = lines.selectExpr("explode(hashes) AS word").groupBy(
        expr(f"word & {RARITY_BUCKETS - 1} AS bucket")
    )
    all_buckets = lines.sparkSession.range(RARITY_BUCKETS).selectExpr(
        "int(id) AS bucket"
    )
    bucket_counts = all_buckets.join(
        buckets.agg(*aliased_columns(uses="count(*)")), "bucket", "left"
    )
    packed = bucket_counts.selectExpr(
        f"bucket * 128 + {_rarity('coalesce(uses, 1)')} AS entry"
    )
    return packed.selectExpr(
        "transform(sort_array(collect_list(entry)), entry -> tinyint(entry % 128))"
    ).scalar()


def _rarity(frequency: str) -> str:
    return f"int(2 * log2({frequency}))"


def _prefix_length(min_overlap: Fraction) -> str:
    """Return SQL for the prefix length guaranteed to intersect any ``min_overlap`` fraction of a line's words."""
    return f"int(n_words + 1 - (n_words * {min_overlap.numerator}L + {min_overlap.denominator - 1}) DIV {min_overlap.denominator})"


def _size_class(n_words: str) -> str:
    """Return SQL for the size class, where class c covers sizes in [2^(c - 1), 2^c)."""
    return f"length(bin({n_words}))"


def _explode_size_classes(
    lines: DataFrame, min_similarity: Fraction, *, longer_only: bool = False
) -> DataFrame:
    """Replicate each row for every ``size_class`` that could contain a match for its line."""
    num = min_similarity.numerator
    den = min_similarity.denominator
    min_size = "n_words" if longer_only else f"(n_words * {num}L + {den - 1}) DIV {den}"
    classes = f"sequence({_size_class(min_size)}, {_size_class(f'n_words * {den}L DIV {num}')})"
    return lines.withColumn("size_class", explode(expr(classes)))


def _build_prefix_entries(
    lines: DataFrame, prefix_length: str, min_similarity: Fraction
) -> DataFrame:
    """Return one row per prefix word, with the maximum size of a match that has it as the first shared word.

    This bound is the length filter at the first word and the positional filter at later words.
    """
    columns = (*_POSITION_COLUMNS, "line_id", "size_class", *_SIGNATURE_COLUMNS)
    words = lines.selectExpr(
        *columns, f"posexplode(slice(prefix, 1, {prefix_length})) AS (place, word)"
    )
    num = min_similarity.numerator
    den = min_similarity.denominator
    return words.selectExpr(
        "word",
        *columns,
        f"(n_words * {den}L - place * {den + num}L) DIV {num} AS longest_match",
    )


def _find_hot_words(index_entries: DataFrame) -> DataFrame:
    frequent_entries = index_entries.filter(
        f"shiftright(word + {1 << 31}, 32) >= {_rarity(str(HOT_WORD_MIN_LINES))}"
    )
    line_counts = frequent_entries.groupBy("word", "n_words").agg(
        *aliased_columns(lines="count(*)")
    )
    return (
        line_counts.filter(f"lines >= {HOT_WORD_MIN_LINES}").select("word").distinct()
    )


def _get_earliest_entries(entries: DataFrame) -> DataFrame:
    """Hash each word's lines into a few buckets and return the earliest entry per bucket."""
    bucket = expr(f"pmod(xxhash64(word, doc_id, line_no), {NUM_EARLIEST_CANDIDATES})")
    earliest = F.min(struct(*entries.drop("word").columns)).alias("first")
    return entries.groupBy("word", bucket).agg(earliest).select("word", "first.*")


def _find_candidate_pairs(
    entries: DataFrame,
    other_entries: DataFrame,
    order_filter: str,
    min_similarity: Fraction,
) -> DataFrame:
    """Return the id pairs of lines that share a prefix word and pass all filters."""
    num = min_similarity.numerator
    den = min_similarity.denominator
    size_filter = "n_words <= other_longest_match AND other_n_words <= longest_match"
    # Each word that occurs in only one of the two lines toggles one bit.
    hamming_distance = "(bit_count(low_bits ^ other_low_bits) + bit_count(high_bits ^ other_high_bits))"
    bitmap_filter = f"{hamming_distance} * {den + num}L <= (bigint(n_words) + other_n_words) * {den - num}L"
    # Pack the join key into one number, which Spark sorts much faster than two columns.
    join_key = expr("word + shiftleft(bigint(size_class), 40)")
    pairs = entries.withColumn("key", join_key).join(
        _add_other_prefix(other_entries.withColumn("key", join_key)),
        expr("key = other_key"),
    )
    # Apply the bitmap filter first: it rejects nearly every pair, so branch prediction is far better than for size.
    return pairs.filter(f"{bitmap_filter} AND {size_filter} AND {order_filter}").select(
        "line_id", "other_line_id"
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _join_texts(
    candidates: DataFrame, lines: DataFrame, texts: DataFrame, store: Store
) -> DataFrame:
    """Return each distinct pair as the later line's ``line_id``, both texts and their total word count ``sizes``."""
    pairs = store(candidates.distinct())
    line_ids = pairs.as_keys().selectExpr(
        "explode(array(line_id, other_line_id)) AS line_id"
    )
    candidate_lines = store(
        lines.select("line_id", *_POSITION_COLUMNS, "n_words").join(
            line_ids, "line_id", "semi"
        )
    ).as_keys()
    candidate_docs = texts.join(
        candidate_lines.select("doc_id"), "doc_id", "semi"
    ).filter(lit(pairs.count > 0))
    line_texts = store(
        _explode_lines(candidate_docs)
        .join(candidate_lines, _POSITION_COLUMNS)
        .distinct()
    ).rows
    pair_texts = pairs.rows.join(_add_other_prefix(line_texts), "other_line_id").join(
        line_texts, "line_id"
    )
    later_id = f"if({_IS_LATER}, line_id, other_line_id)"
    return pair_texts.selectExpr(
        f"{later_id} AS line_id",
        "line",
        "other_line",
        "bigint(n_words) + other_n_words AS sizes",
    )


def _verify_pairs(pairs: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return the ids of lines whose exact Jaccard similarity meets the threshold in at least one pair."""
    num = min_similarity.numerator
    den = min_similarity.denominator
    overlap = f"size(array_remove(array_intersect({_words('line')}, {_words('other_line')}), ''))"
    match_flags = pairs.groupBy("line_id").agg(
        *aliased_columns(match=f"bool_or({overlap} * {den + num}L >= sizes * {num}L)")
    )
    return match_flags.filter("match").drop("match")


def _rebuild_documents(
    documents: DataFrame, retained_positions: DataFrame, drop_emptied: bool
) -> DataFrame:
    """Rebuild each document from its blank lines and the retained lines listed in ``places``."""
    keyed_docs = documents.selectExpr(
        "doc_id", f"{_FIRST_LINE_NO} AS first_line_no", "struct(*) AS row"
    )
    joined = keyed_docs.join(retained_positions, ["doc_id", "first_line_no"], "left")
    if drop_emptied:
        joined = joined.filter(
            r"places IS NOT NULL OR doc_id IS NULL OR (row.text RLIKE r'\S') IS NOT TRUE"
        )
    with_lines = joined.selectExpr(
        "row", "coalesce(places, array()) AS places", r"split(row.text, '\n') AS lines"
    )
    other_positions = "array_except(sequence(0, array_size(lines) - 1), places)"
    exempt_positions = rf"filter({other_positions}, place -> row.doc_id IS NULL OR lines[place] NOT RLIKE r'\S')"
    with_positions = with_lines.selectExpr(
        "row", "lines", f"sort_array(concat(places, {exempt_positions})) AS places"
    )
    derived_columns = {
        "text": expr(r"array_join(transform(places, place -> lines[place]), '\n')"),
        "n_lines": expr("bigint(coalesce(array_size(lines), 0))"),
        "n_removed": expr(
            "bigint(coalesce(array_size(lines) - array_size(places), 0))"
        ),
    }
    columns = {name: col("row")[name] for name in documents.columns} | derived_columns
    return with_positions.select(
        *(column.alias(name) for name, column in columns.items())
    )
