"""A compact digest of one ledger's references, for membership tests from another ledger.

The digest is a blocked Bloom filter stored as a table: each reference sets a few bits in one 64-bit
word, and each row holds a page of words. No node holds the whole filter, so it scales with the data.
"""

from pyspark.sql import DataFrame

from ledgermatch.distributed.skew import join_lookup
from ledgermatch.functions.expressions import aggregate, literal

# Two bytes per reference, which gives a false positive rate of about 0.4%.
REFERENCES_PER_WORD = 4
BITS_PER_REFERENCE = 6
WORDS_PER_PAGE = 64

_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(xxhash64('bits', utr), {6 * bit}) & 63))"
    for bit in range(BITS_PER_REFERENCE)
)


def _with_word_and_mask(ledger: DataFrame, total_words: int) -> DataFrame:
    return ledger.filter("utr IS NOT NULL").selectExpr(
        "*",
        f"pmod(xxhash64(utr), {literal(total_words)}) AS word_no",
        f"{_BIT_MASK_EXPR} AS bits",
    )


def build_digest(ledger: DataFrame) -> DataFrame:
    """Build a Bloom filter of a ledger's references, sized by their approximate distinct count."""
    reference_count = ledger.selectExpr(
        "hll_sketch_estimate(hll_sketch_agg(utr))"
    ).first()[0]
    total_words = max(reference_count // REFERENCES_PER_WORD, 1)
    words = aggregate(
        _with_word_and_mask(ledger, total_words), ["word_no"], "bit_or(bits) AS word"
    )
    pages = aggregate(
        words,
        [f"word_no DIV {WORDS_PER_PAGE} AS page_no"],
        f"map_from_entries(collect_list(struct(word_no % {WORDS_PER_PAGE}, word))) AS filled",
    )
    return pages.selectExpr(
        "page_no",
        f"transform(sequence(0L, {WORDS_PER_PAGE - 1}), i -> coalesce(filled[i], 0L)) AS words",
        f"{literal(total_words)} AS total_words",
    )


def find_absent_from_digest(ledger: DataFrame, digest: DataFrame) -> DataFrame:
    """Return rows whose reference is definitely not in the digest; false positives hide a few."""
    metadata = digest.selectExpr("total_words").first()
    words = digest.selectExpr(
        "page_no", "posexplode(words) AS (slot, word)"
    ).selectExpr(f"page_no * {WORDS_PER_PAGE} + slot AS word_no", "word")
    probes = _with_word_and_mask(ledger, metadata.total_words if metadata else 1)
    return (
        join_lookup(probes, words, ["word_no"], "left")
        .filter("coalesce(word, 0) & bits <> bits")
        .selectExpr(*ledger.columns)
    )
