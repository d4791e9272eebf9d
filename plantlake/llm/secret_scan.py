"""Detect and redact credentials in text, using only built-in SQL functions and no shuffle.

Known formats are matched by regex. In addition, any long string of key characters is a candidate, and is
flagged if one of its windows has entropy comparable to a random key of the same character class.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    col,
    concat,
    decode,
    element_at,
    encode,
    exists,
    explode,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from plantlake.llm.corpus import sanitized_text

MASK = "[REDACTED]"


class SecretPattern(NamedTuple):
    """A regex rule. ``group`` captures the secret, which must end the match and have at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """An entropy rule that flags ``window`` consecutive ``characters`` with Shannon entropy of at least ``min_bits``."""

    name: str
    characters: str
    window: int
    min_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{20,}"

# Smallest alphabet first. Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("hex", "0-9A-Fa-f", 24, 3.1),
    CharacterClass("base32", "A-Z0-9", 20, 3.45),
    CharacterClass("base64", "A-Za-z0-9+/_-", 20, 3.75),
)

# Candidates matching any of these patterns are treated as false positives, regardless of entropy.
ALLOW_LIST = (
    r"\A[A-Z]?[a-z+/_-]+\z|\A[A-Z+/_-]+\z",  # single-case words, paths and names
    r"\A(?!.*[A-Z][a-z]?[A-Z][a-z]?[A-Z][a-z]?[A-Z])[A-Za-z/_-]+\z",  # camelCase identifiers
    r"\A(?!.*\d[a-z]+\d)[a-z0-9/_-]+\z",  # slugs, dates and paths without interleaved digits and letters
    r"(?i)\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z",  # UUIDs
    r"\Asha(1|256|384|512)-",  # integrity checksums
    r"(?i)example|sample|dummy|placeholder|changeme|xxxxxx",  # placeholders
    r"(?i)abcdefgh|01234567|12345678",  # sequential characters
)

_SPAN_TYPE = "struct<start int, rank int, end int, kind string, secret_start int>"
_ASCII_SIZE = 128
_PREFIX_SCAN_BLOCK_SIZE = 256
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return transform(array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of an integer array, with a leading 0. Runs in blocks because appending copies the array."""

    def scan_value(acc: Column, value: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), value))

    def scan_block(acc: Column, offset: Column) -> Column:
        block = aggregate(
            F.slice(values, offset + 1, _PREFIX_SCAN_BLOCK_SIZE),
            F.slice(acc, -1, 1),
            scan_value,
        )
        return concat(acc, F.slice(block, 2, _PREFIX_SCAN_BLOCK_SIZE))

    return aggregate(
        sequence(lit(0), size(values), lit(_PREFIX_SCAN_BLOCK_SIZE)),
        array(lit(0)),
        scan_block,
    )


def _spans(
    text: Column,
    regex: str,
    group: int,
    rank: int,
    classify: Callable[[Column], Column],
) -> Column:
    """Return the spans of the leftmost non-overlapping matches whose ``group`` gets a non-null kind from ``classify``.

    No built-in function returns all match offsets, so they are computed as a cumulative sum of match
    and gap lengths, and only for texts with at least one finding.
    """

    def build_spans(secrets: Column, kinds: Column, matches: Column) -> Column:
        def build_span(ends: Column, idx: Column) -> Column:
            end = ends[idx + 1]
            fields = (
                end - F.length(matches[idx]),
                lit(rank),
                end,
                kinds[idx],
                end - F.length(secrets[idx]),
            )
            return struct(*fields).cast(_SPAN_TYPE)

        lengths = zip_with(
            split(text, regex),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        ends = _let(
            lengths,
            lambda lengths: _prefix_scan(lengths, lambda acc, length: acc + length),
        )
        spans = _let(
            ends, lambda ends: transform(matches, lambda _, idx: build_span(ends, idx))
        )
        return F.filter(spans, lambda span: span["kind"].isNotNull())

    def build_spans_if_any(secrets: Column, kinds: Column) -> Column:
        spans = _let(
            regexp_extract_all(text, lit(regex), 0),
            lambda matches: build_spans(secrets, kinds, matches),
        )
        return when(exists(kinds, lambda kind: kind.isNotNull()), spans).otherwise(
            array()
        )

    def classify_and_locate(secrets: Column) -> Column:
        return _let(
            transform(secrets, classify),
            lambda kinds: build_spans_if_any(secrets, kinds),
        )

    return _let(regexp_extract_all(text, lit(regex), group), classify_and_locate)


def max_window_entropy(string: Column, window: int) -> Column:
    """Return the maximum entropy, in bits per character, of any ``window`` consecutive characters of an ASCII string.

    Given a window's character counts ``c``, its entropy is ``log2(window) - sum(c * log2(c)) / window``.
    Each slide updates two counts and adjusts the sum by two precomputed deltas. Returns null for a
    string shorter than the window.
    """
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    deltas = array(*(lit(higher - lower) for lower, higher in zip(terms, terms[1:])))

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def update_count(state: Column, code: Column, change: int) -> Column:
        counts = state["counts"]
        count = state["counts"][code]
        counts = concat(
            F.slice(counts, 1, code),
            array(count + change),
            F.slice(counts, code + 2, _ASCII_SIZE),
        )
        if change > 0:
            return make_state(counts, state["total"] + deltas[count], state["least"])
        return make_state(
            counts,
            state["total"] - deltas[count - 1],
            least(state["least"], state["total"]),
        )

    def find_min_total(codes: Column) -> Column:
        def advance_window(state: Column, idx: Column) -> Column:
            window_start = idx - window + 1
            return _let(
                update_count(state, codes[idx], 1),
                lambda state: when(
                    window_start >= 0, update_count(state, codes[window_start], -1)
                ).otherwise(state),
            )

        initial_state = make_state(
            array_repeat(lit(0), _ASCII_SIZE), lit(0.0), lit(None).cast("double")
        )
        return aggregate(
            transform(codes, lambda _, idx: idx), initial_state, advance_window
        )["least"]

    return (
        math.log2(window)
        - _let(transform(split(string, ""), lambda char: F.ascii(char)), find_min_total)
        / window
    )


def _classify_by_entropy(
    candidate: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """Return ``entropy_<class>`` for the first class that flags the candidate, or null if none does or it is allow-listed."""

    def has_high_entropy(char_class: CharacterClass) -> Column:
        runs = regexp_extract_all(
            candidate, lit(f"[{char_class.characters}]{{{char_class.window},}}"), 0
        )
        return exists(
            runs,
            lambda run: max_window_entropy(run, char_class.window)
            >= char_class.min_bits,
        )

    is_allowed = (
        candidate.rlike("|".join(f"(?:{regex})" for regex in allow_list))
        if allow_list
        else lit(False)
    )
    kind = when(is_allowed, lit(None).cast("string"))
    for char_class in classes:
        kind = kind.when(has_high_entropy(char_class), f"entropy_{char_class.name}")
    return kind


def find_secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secret spans in a non-null text, sorted by ``start`` and ``rank`` (``PATTERNS`` order, then entropy).

    Offsets are in code points and ``end`` is exclusive. ``secret_start`` is where the secret value
    begins, after any prefix such as ``password =``. Spans of different kinds may overlap. The allow
    list only suppresses entropy-based findings.
    """

    def find_pattern_spans(text: Column, rank: int, pattern: SecretPattern) -> Column:
        kind, regex, group, min_length = pattern
        return _spans(
            text,
            regex,
            group,
            rank,
            lambda secret: when(F.length(secret) >= min_length, kind),
        )

    def find_all_spans(text: Column) -> Column:
        entropy_spans = _spans(
            text,
            CANDIDATE_PATTERN,
            0,
            len(PATTERNS),
            lambda match: _classify_by_entropy(match, classes, allow_list),
        )
        return concat(
            *(
                find_pattern_spans(text, rank, pattern)
                for rank, pattern in enumerate(PATTERNS)
            ),
            entropy_spans,
        )

    return sort_array(_let(text, find_all_spans))


def scan_secrets(
    documents: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add or replace the ``secrets`` column by applying :func:`find_secret_spans` to each full text.

    Null or empty texts have no findings. All rows and other columns are preserved, regardless of
    ids or duplicates. Empty input produces empty output.
    """
    # The optimizer doesn't inline generators, so downstream filters and projections don't rescan the text.
    return documents.withColumn(
        "secrets",
        explode(array(find_secret_spans(sanitized_text(), classes, allow_list))),
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each secret with ``mask``, merging overlapping or adjacent secrets."""

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        # Unlike UTF-8, UTF-32 is fixed-width, so it can be sliced by code point without scanning from the start.
        return decode(
            concat(
                lit(_BYTE_ORDER_MARK), utf32.substr(4 * start + 1, 4 * (end - start))
            ),
            "UTF-32",
        )

    def extract_gaps(utf32: Column, secrets: Column, max_ends: Column) -> Column:
        """Return the text before each secret (null if it overlaps or adjoins an earlier one), then the trailing text."""

        def get_gap_before(secret: Column, idx: Column) -> Column:
            return when(
                (idx == 0) | (secret.start > max_ends[idx]),
                slice_text(utf32, max_ends[idx], secret.start),
            )

        return array_append(
            transform(secrets, get_gap_before),
            slice_text(utf32, element_at(max_ends, -1), F.length(text)),
        )

    def join_gaps(utf32: Column, secrets: Column) -> Column:
        max_ends = _let(secrets.end, lambda ends: _prefix_scan(ends, greatest))
        return array_join(
            _let(max_ends, lambda max_ends: extract_gaps(utf32, secrets, max_ends)),
            mask,
        )

    secrets = transform(
        spans,
        lambda span: struct(span.secret_start.alias("start"), span.end.alias("end")),
    )
    return _let(
        encode(text, "UTF-32"),
        lambda utf32: _let(
            sort_array(secrets), lambda sorted_secrets: join_gaps(utf32, sorted_secrets)
        ),
    )


def redact_secrets(documents: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace the secrets in ``text`` with ``mask``. Null texts, texts without secrets and other columns are unchanged."""

    def redact(spans: Column) -> Column:
        return when(
            size(spans) > 0, _mask_spans(sanitized_text(), spans, mask)
        ).otherwise(col("text"))

    return documents.withColumn(
        "text", _let(find_secret_spans(sanitized_text()), redact)
    )
