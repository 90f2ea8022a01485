"""Column expression helpers that run in near-linear time in the length of the text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SubstringFn = Callable[[Column, Column], Column]

_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it, even inside a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers with a Hillis-Steele scan."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - offset), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1), array, scan_step
        )

    return let(values.cast("array<int>"), scan)


def extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def extract_match_spans(text: Column, pattern: str) -> Column:
    """Return the ``start`` and ``end`` code point offsets and the ``value`` of each regex match."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            matches,
            prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(extract_matches(text, pattern), build_spans)


def with_fast_substring(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """Call ``body`` with a function that slices ``text`` by start and end offset.

    ``substring`` rescans the text from the start on every call; UTF-32 bytes allow random access.
    """

    def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
        byte_slice = F.substring(encoded, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(_UTF32_BOM), byte_slice), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda encoded: body(lambda start, end: slice_utf32(encoded, start, end)),
    )
