"""Column expressions for spans of a text, in code points with exclusive ends. All are built-ins."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 32

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once. Named inside a lambda, it would be computed for every element."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums or maxima of an array of natural numbers.

    The reach doubles in every step, since appending in a fold would take quadratic time.
    """

    def double(so_far: Column, step: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            so_far,
            lambda own, at: combine(
                own, F.coalesce(F.get(so_far, at - reach), F.lit(0))
            ),
        )

    def steps(array: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))

    return let(
        numbers.cast("array<int>"),
        lambda array: F.aggregate(steps(array), array, double),
    )


def find_matches(text: Column, pattern: str) -> Column:
    """The ``values`` that a pattern matches, none of them empty, and the ``gaps`` around them."""
    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.struct(
            values.alias("values"),
            F.when(F.size(values) > 0, F.split(text, pattern)).alias("gaps"),
        ),
    )


def locate_matches(matches: Column) -> Column:
    """Each ``value`` of :func:`find_matches` with its ``start``, its ``end`` and its context.

    The text ``before`` and ``after`` a match reaches no further than the neighbouring match.
    """
    values, gaps = matches["values"], matches["gaps"]

    def describe(value: Column, at: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
            F.substring(gaps[at], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
            F.substring(gaps[at + 1], 1, CONTEXT_CHARS).alias("after"),
        )

    advances = F.transform(
        values, lambda value, at: F.length(gaps[at]) + F.length(value)
    )
    return let(
        running(advances, lambda left, right: left + right),
        lambda ends: F.transform(
            values, lambda value, at: describe(value, at, ends[at])
        ),
    )


def running_max_end(spans: Column) -> Column:
    """For spans in order of their starts: how far those before each one reach, and then all."""
    return running(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def replace_spans(
    text: Column, spans: Column, mark: Callable[[Column], Column]
) -> Column:
    """Replace spans, in order of their starts, by marks. Overlapping spans share one mark."""

    def rebuild(wide: Column, covered: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # Four bytes to a character let a piece be cut without scanning up to it. The mark
            # keeps the decoder from taking a piece's first character for one.
            piece = F.substring(wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), piece), "UTF-32")

        def up_to_mark(span: Column, at: Column) -> Column:
            lead = F.concat(between(covered[at], span["start"]), mark(span))
            return F.when(span["start"] >= covered[at], lead)

        rest = between(F.element_at(covered, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, up_to_mark), ""), rest)

    rebuilt = let(
        F.encode(text, "UTF-32"),
        lambda wide: let(
            running_max_end(spans), lambda covered: rebuild(wide, covered)
        ),
    )
    return F.when(F.size(spans) == 0, text).otherwise(rebuilt)
