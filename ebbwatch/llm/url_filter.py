"""URL filtering by host and path, for allow/block rule lists too large to broadcast.

With its labels reversed, a domain is a prefix of its subdomains (e.g. ``com.example.`` and
``com.example.www.``), so its pages form a contiguous range in sort order, and these ranges nest.
One prefix join matches URLs to rule domains, and a second matches rule paths within those domains.
"""

import string
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import ConfigurationError
from ebbwatch.llm.documents import materialise, text_or_empty
from ebbwatch.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Slice boundaries are serialised with each task, so limit their number and length.
_SLICES_PER_PARTITION = 8
_BOUND_CHARS = 200


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    ``pages`` must have ``page_id`` and ``url`` columns. The host runs from the first ``://`` to the
    next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs from there to the next
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest match takes precedence, with ties broken by the longer
    host and then by "block". If no rule matches, ``rule`` is null and the verdict is ``default``.
    A null rule path matches any path. Rules with no host, or with a verdict other than "allow" or
    "block", are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ConfigurationError(f"The default verdict must be {ALLOW} or {BLOCK}")
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_pages = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    rules = materialise(_deduplicate_rules(rules), "url-rules")

    urls = parsed_pages.select("host", "path").distinct()
    urls = urls.select(
        _join_key(_reverse_host("host"), "path"), F.struct("host", "path").alias("row")
    )
    domains = rules.select(_reverse_host("host").alias("key")).distinct()
    domain_matches = prefix_join(urls, domains.withColumn("value", F.col("key")))

    rule_name = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule_name), F.length("host"), rule_name.alias("rule"), "verdict"
    )
    rule_matches = prefix_join(
        domain_matches.select(_join_key("value", "row.path"), "row"),
        rules.select(
            _join_key(_reverse_host("host"), "path"), precedence.alias("value")
        ),
    )
    best_matches = rule_matches.groupBy("row.host", "row.path").agg(
        F.max("value").alias("winner")
    )
    # Force a sort-merge join: URLs compress so well that Spark could underestimate the table from
    # its file size and broadcast it.
    best_matches = materialise(best_matches, "url-verdicts").hint("merge")
    return parsed_pages.join(best_matches, ["host", "path"], "left").select(
        *parsed_pages.columns,
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def prefix_join(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each ``row`` in ``df`` to the ``value`` of every prefix that its ``key`` starts with.

    This is a sort-merge range join. Keys are range-partitioned into roughly equal slices, and each
    prefix is replicated to every slice it overlaps, so a prefix matching most rows causes no skew.
    Keys must be non-null, and unique within ``prefixes``.
    """
    combined = prefixes.select("key", "value").unionByName(
        df.select("key", "row"), allowMissingColumns=True
    )
    combined = materialise(
        combined.withColumn("is_row", F.col("value").isNull()), "prefix-keys"
    )
    slice_count = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    sample = combined.orderBy(F.xxhash64("key")).limit(slice_count)
    bounds = sorted(
        {key for (key,) in sample.select(F.left("key", F.lit(_BOUND_CHARS))).collect()}
    )

    @F.arrow_udf("array<int>")
    def assign_slices(keys: pa.Array, is_row_flags: pa.Array) -> pa.Array:
        def find_slices(key: str, is_row: bool) -> list[int]:
            first = bisect_right(bounds, key)
            last = (
                first
                if is_row
                else bisect_right(bounds, key, key=lambda bound: bound[: len(key)])
            )
            return list(range(first, last + 1))

        slices = map(find_slices, keys.to_pylist(), is_row_flags.to_pylist())
        return pa.array(slices, pa.list_(pa.int32()))

    return (
        combined.withColumn("slice_no", F.explode_outer(assign_slices("key", "is_row")))
        .repartition("slice_no")
        .sortWithinPartitions("slice_no", "key", "is_row")
        .mapInArrow(_match_sorted_prefixes, combined.select("row", "value").schema)
    )


def _match_sorted_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match rows to prefixes in one pass over sorted keys, using a stack of nested prefixes."""
    stack: list[tuple[int, str, pa.Scalar]] = []
    for batch in batches:
        row_indices, values = [], []
        entries = zip(
            *(batch[name].to_pylist() for name in ("slice_no", "key", "is_row"))
        )
        for row_index, (slice_no, key, is_row) in enumerate(entries):
            while stack and not (
                stack[-1][0] == slice_no and key.startswith(stack[-1][1])
            ):
                stack.pop()
            if is_row:
                row_indices += [row_index] * len(stack)
                values += [value for _, _, value in stack]
            else:
                stack.append((slice_no, key, batch["value"][row_index].as_py()))
        rows = batch["row"].take(pa.array(row_indices, pa.int64()))
        yield pa.record_batch(
            {"row": rows, "value": pa.array(values, batch["value"].type)}
        )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    group_keys = _ascii_lower(F.col("host")).alias("host"), text_or_empty("path").alias(
        "path"
    )
    verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    return valid_rules.groupBy(*group_keys).agg(verdict.alias("verdict"))


def _join_key(reversed_host: Column | str, path: str) -> Column:
    """Build a join key from host and path, delimited by ``#`` since hosts cannot contain it."""
    return F.concat(reversed_host, F.lit("#"), path).alias("key")


def _reverse_host(host: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
