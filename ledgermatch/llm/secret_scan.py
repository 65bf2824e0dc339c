"""Detect secrets in text: known formats by regex, unknown ones by sliding-window Shannon entropy.

The scan is a single projection of built-in SQL functions. It requires no shuffle, and its cost is
nearly linear in the text length, regardless of the number of matches.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log2
from string import ascii_letters, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import literal, is_in, quote_identifier
from ledgermatch.llm.rows import pack_rows, unpack_rows


class SecretPattern(NamedTuple):
    """A rule that reports the full `regex` match if `group` has at least `min_length` characters."""

    kind: str
    regex: str
    group: int
    min_length: int


class CharacterClass(NamedTuple):
    """A rule that flags strings over `alphabet` if any `window` reaches `min_bits` per character."""

    name: str
    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 0, 24),
)

# Smallest alphabet first. Each threshold is met by 99% of random strings of the window length.
CHARACTER_CLASSES = (
    CharacterClass("hex", digits + "abcdefABCDEF", 20, 2.9),
    CharacterClass("base36", digits + ascii_uppercase, 20, 3.35),
    CharacterClass("base64", digits + ascii_letters + "+/_-", 20, 3.6),
)

# Known false positives: candidates that may have high entropy but are not secrets.
ALLOWED_PATTERNS = (
    r"^(?:[A-Z]?[a-z]{3,}+|[A-Z]{3,}+|[a-z]++|[0-9]{1,4}+(?![A-Za-z])|[/_-])++$",  # words, paths
    r"^[0-9+/_-]++$",  # numbers and dates
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"(?i)example|placeholder|abcdefgh|01234567",  # placeholders and sequential characters
)


@dataclass(frozen=True)
class SecretRules:
    """Detection rules. Allowlists suppress entropy findings only, never matches of `patterns`."""

    patterns: Sequence[SecretPattern] = PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed_patterns: Sequence[str] = ALLOWED_PATTERNS
    allowed_values: Sequence[str] = ()


def scan_secrets(
    docs: DataFrame,
    rules: SecretRules = SecretRules(),
    text_col: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end), and `redacted`, the text with secrets masked.

    Offsets are 0-based code point positions, and `end` is exclusive. Spans are sorted by start,
    then by rule order. An entropy candidate is a maximal run of characters from the configured
    classes. It is evaluated against the first class that matches it and reported as
    "entropy_<class>" unless a pattern match covers it. Overlapping or adjacent spans share one mask.

    Null or empty text has no secrets and is returned unchanged. Long texts are not truncated. All
    rows are preserved, including duplicates, and empty input returns an empty result. Other columns
    are preserved unless they share a name with an output column.
    """
    span_exprs = [
        _pattern_spans(pattern, rank) for rank, pattern in enumerate(rules.patterns)
    ]
    span_exprs.append(_entropy_spans(rules, len(rules.patterns)))
    # `reach[i]` is the maximum end offset, in bytes, of the spans before span i.
    running_max_end = _prefix_scan(
        "greatest({}, {})", "array_prepend(spans.byte_end, 0)"
    )
    should_report = f"span.rank < {len(rules.patterns)} OR span.byte_end > reach[i]"
    scanned = (
        pack_rows(docs, text=quote_identifier(text_col))
        .selectExpr(
            "*",
            f"coalesce(sort_array(concat({', '.join(span_exprs)})), array()) AS spans",
        )
        .selectExpr("*", f"{running_max_end} AS reach")
    )
    reported_spans = _let(
        "reach", "reach", f"filter(spans, (span, i) -> {should_report})"
    )
    output_struct = "struct(span.kind AS kind, span.start AS start, span.end AS end)"
    result = scanned.selectExpr(
        "row",
        f"transform({reported_spans}, span -> {output_struct}) AS secrets",
        f"if(size(spans) = 0, text, {_let('reach', 'reach', _mask_spans(mask))}) AS redacted",
    )
    return unpack_rows(result, "secrets", "redacted")


def max_window_entropy(candidate: str, char_class: CharacterClass) -> str:
    """Return SQL for the maximum entropy (bits per character) over all windows of an ASCII string.

    For character counts c in a window of size w, entropy is log2(w) - sum(c * log2(c)) / w. Sliding
    the window changes only two counts, so the sum is updated incrementally. The result is null if
    the string is shorter than the window.
    """

    def symbol_index(position: str) -> str:
        return f"instr({literal(char_class.alphabet)}, get(chars, {position})) - 1"

    def sum_delta(count: str) -> str:
        """Return SQL for the change in sum(c * log2(c)) when `count` is incremented."""
        deltas = (
            (c + 1) * log2(c + 1) - c * log2(c or 1)
            for c in range(char_class.window + 1)
        )
        return f"array({', '.join(f'{value!r}D' for value in deltas)})[{count}]"

    window_steps = f"""transform(chars, (_, i) -> struct(
        {symbol_index("i")} AS enters,
        coalesce({symbol_index(f"i - {char_class.window}")}, -1) AS leaves,
        i + 1 >= {char_class.window} AS is_full))"""
    new_sum = f"""state.total + CASE
        WHEN move.enters = move.leaves THEN 0D
        WHEN move.leaves < 0 THEN {sum_delta("state.counts[move.enters]")}
        ELSE {sum_delta("state.counts[move.enters]")} - {sum_delta("state.counts[move.leaves] - 1")} END"""
    new_state = """struct(
        transform(state.counts, (n, s) -> n + int(s = move.enters) - int(s = move.leaves))
            AS counts,
        total AS total,
        if(move.is_full, least(state.lowest, total), state.lowest) AS lowest)"""
    initial_state = f"""struct(
        array_repeat(0, {len(char_class.alphabet)}) AS counts, 0D AS total, double(NULL) AS lowest)"""
    max_entropy = f"""aggregate({window_steps}, {initial_state}, (state, move) -> {_let("total", new_sum, new_state)},
        state -> log2({char_class.window}) - state.lowest / {char_class.window})"""
    return _let("chars", f"split({candidate}, '')", max_entropy)


def _pattern_spans(pattern: SecretPattern, rank: int) -> str:
    meets_min_length = f"length(found.value) >= {pattern.min_length}"
    return _match_spans(
        pattern.regex,
        pattern.group,
        rank,
        f"if({meets_min_length}, {literal(pattern.kind)}, NULL)",
    )


def _entropy_spans(rules: SecretRules, rank: int) -> str:
    allowlist_checks = [
        f"found.value RLIKE {literal(regex)}" for regex in rules.allowed_patterns
    ]
    allowlist_checks.append(is_in("found.value", rules.allowed_values))
    class_branches = (
        f"""WHEN found.value RLIKE {literal(f"^{_regex_char_class(char_class.alphabet)}+$")} THEN if(
            {max_window_entropy("found.value", char_class)} >= {char_class.min_bits}, 'entropy_{char_class.name}', NULL)"""
        for char_class in rules.classes
    )
    kind_expr = f"CASE WHEN {' OR '.join(allowlist_checks)} THEN NULL {' '.join(class_branches)} END"
    char_regex = _regex_char_class(
        "".join(char_class.alphabet for char_class in rules.classes)
    )
    min_window = min(char_class.window for char_class in rules.classes)
    return _match_spans(
        f"(?<!{char_regex}){char_regex}{{{min_window},}}", 0, rank, kind_expr
    )


def _match_spans(regex: str, group: int, rank: int, kind_expr: str) -> str:
    """Return SQL for the match spans in `text` where `kind_expr` (over `found.value`) is not null.

    Spark has no function that returns all match offsets, so they are derived from the cumulative
    lengths of the matches and the gaps between them. These are extracted only for texts with at
    least one finding.
    """
    pattern = literal(regex)
    values = f"transform(regexp_extract_all(text, {pattern}, {group}), v -> struct(v AS value))"

    def end_offsets(length_func: str) -> str:
        lengths = (
            f"transform(matches, (m, i) -> {length_func}(gaps[i]) + {length_func}(m))"
        )
        return _prefix_scan("{} + {}", lengths)

    spans = f"""filter(transform(matches, (m, i) -> struct(
        ends[i] - length(m) AS start, {rank} AS rank, ends[i] AS end, kinds[i] AS kind,
        byte_ends[i] - octet_length(m) AS byte_start, byte_ends[i] AS byte_end
    )), span -> span.kind IS NOT NULL)"""
    spans = _let(
        "ends",
        end_offsets("length"),
        _let("byte_ends", end_offsets("octet_length"), spans),
    )
    spans = _let("gaps", f"split(text, {pattern}, -1)", spans)
    spans = _let("matches", f"regexp_extract_all(text, {pattern}, 0)", spans)
    spans_or_empty = f"if(exists(kinds, name -> name IS NOT NULL), {spans}, array())"
    return _let("kinds", f"transform({values}, found -> {kind_expr})", spans_or_empty)


def _mask_spans(mask: str) -> str:
    """Return SQL that masks `spans` in `text`. Slicing bytes avoids rescanning from the start."""
    gap = "string(substring(bytes, reach[i] + 1, span.byte_start - reach[i]))"
    starts_new_mask = "i = 0 OR span.byte_start > reach[i]"
    segments = f"transform(spans, (span, i) -> if({starts_new_mask}, concat({gap}, {literal(mask)}), ''))"
    tail = "string(substring(bytes, reach[size(spans)] + 1))"
    return _let("bytes", "binary(text)", f"concat(array_join({segments}, ''), {tail})")


def _prefix_scan(combine_template: str, values: str) -> str:
    """Return SQL for an inclusive prefix scan of non-negative integers, using stride doubling."""
    previous = "coalesce(get(totals, at - shiftleft(1, pass)), 0)"
    scan_pass = (
        f"transform(totals, (own, at) -> {combine_template.format('own', previous)})"
    )
    passes = "sequence(0, int(log2(greatest(size(terms), 1))))"
    return _let(
        "terms", values, f"aggregate({passes}, terms, (totals, pass) -> {scan_pass})"
    )


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that binds `name` to `value` in `body`, so lambdas do not re-evaluate `value`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _regex_char_class(alphabet: str) -> str:
    return (
        "["
        + "".join(f"\\x{code:02x}" for code in sorted(set(alphabet.encode("ascii"))))
        + "]"
    )
