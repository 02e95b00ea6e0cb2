"""Spark SQL expressions that detect and redact personal identifiers (PII) in time linear in the text length.

A span is a struct of ``start``, ``end`` and ``kind``. Offsets are zero-based code points, and ``end`` is exclusive.
"""

import codecs
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtarn.llm.columns import let, prefix_scan

SPANS_SCHEMA = "array<struct<start:int,end:int,kind:string>>"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def is_valid_card_number(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term), F.lit(0), _add
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), is_valid_card_number)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _add(one: Column, other: Column) -> Column:
    return one + other


@dataclass(frozen=True)
class Recogniser:
    """The regex and validator for one kind of identifier. Texts without the ``marker`` substring are skipped."""

    pattern: str
    marker: str = ""
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


# The possessive quantifiers and lookbehinds do not change what matches. Without them, Java's regex engine takes
# quadratic time on a long run of letters or digits, and overflows its stack on a long match.
RECOGNISERS = {
    "email": Recogniser(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": Recogniser(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_ip),
    "card": Recogniser(r"[0-9](?:[\x20-]?[0-9]){11,}+", "", _is_card),
    "phone": Recogniser(r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone),
}


def find_matches(
    text: Column,
    pattern: str,
    map_match: Callable[[Column, Column, Column, Column], Column],
) -> Column:
    """Return ``map_match(value, end, before, after)`` for each leftmost non-overlapping match, or null if none.

    ``before`` and ``after`` are the substrings between the match and the adjacent matches.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            prefix_scan(lengths, _add),
            lambda ends: F.transform(
                matches,
                lambda value, i: map_match(value, ends[i], gaps[i], gaps[i + 1]),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            let(F.split(text, pattern), lambda gaps: locate_matches(matches, gaps)),
        ),
    )


def find_identifier_spans(text: Column) -> Column:
    """Return the valid spans of all ``RECOGNISERS``, sorted by start and then by recogniser order.

    Spans of different kinds may overlap.
    """

    def find_spans(rank: int, kind: str) -> Column:
        recogniser = RECOGNISERS[kind]

        def build_span(value: Column, end: Column, *_: Column) -> Column:
            fields = {
                "start": end - F.length(value),
                "rank": F.lit(rank),
                "end": end,
                "kind": F.lit(kind),
            }
            return F.when(
                recogniser.is_valid(value),
                F.struct(*(field.alias(name) for name, field in fields.items())),
            )

        return F.when(
            text.contains(recogniser.marker),
            find_matches(text, recogniser.pattern, build_span),
        )

    spans = F.flatten(
        F.array_compact(
            F.array(
                *(find_spans(*ranked_kind) for ranked_kind in enumerate(RECOGNISERS))
            )
        )
    )
    return F.transform(
        F.sort_array(F.array_compact(spans)), lambda span: span.dropFields("rank")
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``, merging overlapping spans. ``spans`` must be sorted by start."""

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing does not have to scan the preceding text.
        def substr(start: Column, end: Column) -> Column:
            byte_slice = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")

        def redact(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= max_ends[i],
                F.concat(substr(max_ends[i], span.start), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(spans, redact), ""),
            substr(F.element_at(max_ends, -1), F.length(text)),
        )

    max_ends = prefix_scan(
        F.array_prepend(spans["end"], 0), lambda one, other: F.greatest(one, other)
    )
    utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
    redacted_text = let(
        utf32,
        lambda utf32: let(max_ends, lambda max_ends: replace_spans(utf32, max_ends)),
    )
    return F.when(F.size(spans) > 0, redacted_text).otherwise(text)
