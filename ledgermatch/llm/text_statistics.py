"""Basic per-text statistics for a batch: size, symbol counts, repetition and script."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgermatch.llm.words import Ragged, Words, mix64, count_pairs, window_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# (first code point, script) for each range of Unicode blocks.
SCRIPT_RANGES = (
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "other"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0700, "other"),
    (0x0900, "indic"),
    (0x0E00, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "latin"),
    (0x2E80, "cjk"),
    (0xA000, "other"),
    (0xAC00, "hangul"),
    (0xD800, "latin"),
)
SCRIPTS = tuple(dict.fromkeys(script for _, script in SCRIPT_RANGES))


def count_symbols(texts: pa.StringArray) -> np.ndarray:
    """Count occurrences of `SYMBOLS` characters in each text."""
    utf8 = Ragged.of_bytes(texts, "u1")
    is_symbol = utf8.values.tobytes().translate(
        bytes(byte in SYMBOLS for byte in range(256))
    )
    return np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(is_symbol, bool)), utf8.offsets)
    )


def count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    is_nonblank = ~pc.ascii_is_space(lines.distinct).to_numpy(zero_copy_only=False)
    text_indices, codes, counts = count_pairs(lines.codes.owners, lines.codes.values)
    return np.bincount(
        text_indices, (counts - 1) * is_nonblank[codes], len(texts)
    ).astype(np.int64)


def count_repeated_words(codes: Ragged) -> np.ndarray:
    """Count the words in each text covered by a `REPEAT_WINDOW`-gram that repeats in that text."""
    word_keys = codes.owners << 32 | codes.values
    hashes = window_hashes(mix64(word_keys.view(np.uint64)), REPEAT_WINDOW)
    starts = np.flatnonzero(
        codes.owners[: len(hashes)] == codes.owners[REPEAT_WINDOW - 1 :]
    )
    starts = starts[np.argsort(hashes[starts])]
    sorted_hashes = hashes[starts]
    hash_matches = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    left, right = (
        starts[hash_matches + offset, None] + np.arange(REPEAT_WINDOW)
        for offset in (0, 1)
    )
    is_exact_match = (word_keys[left] == word_keys[right]).all(axis=1)
    is_repeated = np.zeros(len(word_keys), bool)
    is_repeated[left[is_exact_match]] = is_repeated[right[is_exact_match]] = True
    return codes.sums(is_repeated)


def detect_dominant_scripts(
    texts: pa.StringArray, char_counts: np.ndarray
) -> pa.StringArray:
    """Return each text's top non-Latin script if it exceeds a third of `char_counts`, else latin."""
    utf8 = Ragged.of_bytes(texts, "u1")
    lead_offsets = np.flatnonzero(utf8.values >= 0xCD)
    lead_offsets = lead_offsets[utf8.values[lead_offsets] < 0xF0]
    byte1, byte2, byte3 = (
        utf8.values.take(lead_offsets + i, mode="clip").astype(int) for i in range(3)
    )
    two_byte_codes = (byte1 & 31) << 6 | byte2 & 63
    three_byte_codes = (byte1 & 15) << 12 | (byte2 & 63) << 6 | byte3 & 63
    range_starts, names = zip(*SCRIPT_RANGES)
    range_indices = (
        np.searchsorted(
            range_starts,
            np.where(byte1 < 0xE0, two_byte_codes, three_byte_codes),
            "right",
        )
        - 1
    )
    counts = np.zeros((len(texts), len(SCRIPTS)), np.int64)
    text_indices = np.searchsorted(utf8.offsets, lead_offsets, "right") - 1
    np.add.at(
        counts,
        (
            text_indices,
            np.array([SCRIPTS.index(name) for name in names])[range_indices],
        ),
        1,
    )
    counts[:, SCRIPTS.index("latin")] = char_counts // 3
    return pa.array(SCRIPTS).take(counts.argmax(axis=1))
