"""Order MinHash fingerprints (Marcais, DeBlasio, Pandey and Kingsford, 2019) as column expressions.

Standard MinHash treats a text as a set of k-mers. Here each k-mer is tagged with its occurrence
number to capture repetition, and the k-mers with the smallest hashes are listed in text order to
capture reordering. The fraction of matching tuples therefore decreases with edit distance.

The permutations are cyclic rotations of a single 36-bit hash space. Each is a uniformly random
ordering, and all of them share one sort.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    call_function,
    from_json,
    get,
    length,
    lit,
    log2,
    lpad,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyweir.functions.columns import let, null_to_empty

# A word, or one character of Thai, Lao, Chinese, Japanese or Korean.
_TOKEN_PATTERN = r"[^\s฀-໿⺀-퟿]+|\S"
# Pack the hash and position into one bigint so that arrays of them sort quickly.
_POSITION_BITS = 28
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_HEX_DIGITS_PER_TUPLE = 8


def fingerprint(
    text: Column | str, *, kmer_words: int = 2, tuple_size: int = 2, tuples: int = 64
) -> Column:
    """Compute the fingerprint of the full text: eight hex digits for each of `tuples` permutations.

    A k-mer is a word plus the `kmer_words - 1` words before it. Texts with the same word sequence
    have the same fingerprint, as do all null, empty and blank texts. If a text has fewer k-mers
    than `tuple_size`, some are reused. The expression is evaluated per row, does not depend on
    other rows or columns, and needs no shuffle.
    """
    if min(kmer_words, tuple_size, tuples) < 1:
        raise ValueError("k-mers, tuples and fingerprints need at least one part each")

    def hash_kmers(words: Column) -> Column:
        def hash_kmer(word: Column, position: Column) -> Column:
            preceding_words = (
                get(words, position - offset) for offset in range(1, kmer_words)
            )
            return _embed_position(xxhash64(word, *preceding_words), position)

        return sort_array(transform(words, hash_kmer))

    def hash_occurrences(entries: Column) -> Column:
        def hash_occurrence(entry: Column, index: Column) -> Column:
            kmer = entry.bitwiseAND(~_POSITION_MASK)
            is_repeat = get(entries, index - 1) >= kmer
            occurrence = when(is_repeat, index - _bisect_left(entries, kmer)).otherwise(
                0
            )
            return _embed_position(
                xxhash64(kmer, occurrence), entry.bitwiseAND(_POSITION_MASK)
            )

        return sort_array(transform(entries, hash_occurrence))

    def build_signature(sorted_hashes: Column) -> Column:
        def select_min_hashes_in_text_order(start: Column) -> Column:
            selected = (
                sorted_hashes[(start + offset) % size(sorted_hashes)]
                for offset in range(tuple_size)
            )
            unpacked = (
                struct(
                    entry.bitwiseAND(_POSITION_MASK).alias("place"),
                    shiftright(entry, _POSITION_BITS).alias("kmer"),
                )
                for entry in selected
            )
            return sort_array(array(*unpacked))["kmer"]

        def hash_tuple(origin: Column) -> Column:
            min_hashes = let(
                _bisect_left(sorted_hashes, origin), select_min_hashes_in_text_order
            )
            return lpad(
                F.hex(xxhash64(min_hashes).bitwiseAND(16**_HEX_DIGITS_PER_TUPLE - 1)),
                _HEX_DIGITS_PER_TUPLE,
                "0",
            )

        origins = [
            (2 * rotation + 1) * 2**63 // tuples - 2**63 for rotation in range(tuples)
        ]
        tuple_digests = transform(
            from_json(lit(str(origins)), "array<bigint>"), hash_tuple
        )
        empty_signature = "0" * (_HEX_DIGITS_PER_TUPLE * tuples)
        return when(size(sorted_hashes) > 0, array_join(tuple_digests, "")).otherwise(
            empty_signature
        )

    words = regexp_extract_all(null_to_empty(text), lit(_TOKEN_PATTERN), 0)
    return let(let(let(words, hash_kmers), hash_occurrences), build_signature)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching tuples (0 to 1), or null if either fingerprint is null."""
    starts = sequence(lit(1), length(left), lit(_HEX_DIGITS_PER_TUPLE))
    matches = F.filter(
        starts,
        lambda start: substring(left, start, _HEX_DIGITS_PER_TUPLE)
        == substring(right, start, _HEX_DIGITS_PER_TUPLE),
    )
    return when(right.isNotNull(), array_size(matches) / array_size(starts))


def _embed_position(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _bisect_left(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than `value` in an ascending array using binary search."""

    def advance(index: Column, bit: Column) -> Column:
        candidate = index + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            index
        )

    highest_bit = log2(size(sorted_array) + 0.5).cast("int")
    return aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), advance)
