"""URL allow and block rules, applied with a sort-merge range join.

Hosts are keyed by their reversed labels (``blog.example.net`` becomes ``net.example.blog.``), so a
host and its subdomains form one contiguous key range, and rule ranges nest. URLs and rules are
sorted together and scanned in one pass, with a stack of the rule hosts whose ranges contain the
current key. Neither side is broadcast: a task holds only the rules for the hosts on its stack.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    split,
    translate,
    when,
    xxhash64,
)

from tidegate.llm.ranges import build_range_lookup
from tidegate.operators.frames import union_all
from tidegate.session import get_shuffle_partitions

ALLOW = "allow"
BLOCK = "block"
SAMPLES_PER_PARTITION = 50

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return page_id, url, host, path, rule and verdict for each row of ``pages_df``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest match takes precedence; ties go to the longer host, then
    to a block rule. If no rule matches, ``rule`` is null and the verdict is ``default``. Rules with
    a null or empty host never match, a null path is treated as empty, and any verdict other than
    ``allow`` blocks.

    Duplicate rows and null ids are evaluated like any other row. Other columns are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    urls_df = _parse_urls_with_sort_key(pages_df)
    partition_bounds = _sample_partition_bounds(urls_df)
    get_partition_id = build_range_lookup(pages_df.sparkSession, partition_bounds)
    # Replicate each rule to every partition that its key range overlaps.
    intervals_df = _build_rule_intervals(rules_df).select(
        "*",
        get_partition_id("position").alias("first"),
        get_partition_id("end").alias("last"),
    )
    replicated_rules_df = intervals_df.select(
        "position", "path", "blocks", explode(sequence("first", "last")).alias("slice")
    )
    merged_df = (
        union_all(
            [
                urls_df.withColumn("slice", get_partition_id("position")),
                replicated_rules_df,
            ]
        )
        .repartitionById(len(partition_bounds), col("slice").cast("int"))
        .sortWithinPartitions("position")
    )
    schema = f"{urls_df.drop('position').schema.toNullable().toDDL()}, rule string, blocks boolean"
    verdict = when(col("blocks"), BLOCK).when(~col("blocks"), ALLOW).otherwise(default)
    return (
        merged_df.mapInArrow(_match_sorted_urls, schema)
        .withColumn("verdict", verdict)
        .drop("blocks")
    )


def _parse_urls_with_sort_key(pages_df: DataFrame) -> DataFrame:
    """Parse URLs and add a salted host key as ``position``, so a hot host can span partitions."""
    url = make_valid_utf8(coalesce("url", lit("")))
    parsed_df = pages_df.select(
        "page_id",
        "url",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    # Hosts never contain "#", so the salt cannot be mistaken for a host label.
    sort_key = concat(
        _reversed_host_key(col("host")), lit("#"), F.hex(xxhash64("page_id", "url"))
    )
    return parsed_df.withColumn("position", sort_key)


def _build_rule_intervals(rules_df: DataFrame) -> DataFrame:
    """Map each rule to the half-open key range from its host key to ``end``."""
    host_key = _reversed_host_key(_ascii_lower(col("host")))
    return rules_df.filter(col("host").rlike(r"\A[^/?#]+\z")).select(
        host_key.alias("position"),
        regexp_replace(host_key, r"\.\z", "/").alias("end"),
        coalesce("path", lit("")).alias("path"),
        (~col("verdict").eqNullSafe(ALLOW)).alias("blocks"),
    )


def _sample_partition_bounds(urls_df: DataFrame) -> list[str]:
    """Estimate bounds for evenly sized range partitions. Sampling affects balance, not results."""
    sample_size = SAMPLES_PER_PARTITION * get_shuffle_partitions(urls_df.sparkSession)
    sample_df = urls_df.sample(
        sample_size / max(urls_df.count(), sample_size), seed=0
    ).select("position")
    sort_keys = sorted(sort_key for (sort_key,) in sample_df.collect())
    return sorted({"", *sort_keys[SAMPLES_PER_PARTITION::SAMPLES_PER_PARTITION]})


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


@dataclass
class _HostRules:
    """Rules for a single host: a block flag per path prefix, and the distinct prefix lengths."""

    key: str
    blocks: dict[str, bool] = field(default_factory=dict)
    lengths: set[int] = field(default_factory=set)

    def add(self, path: str, is_blocked: bool) -> None:
        self.blocks[path] = is_blocked or self.blocks.get(path, False)
        self.lengths.add(len(path))

    def fitting(self, host: str, path: str) -> list[tuple[str, bool]]:
        rule_host = host[1 - len(self.key) :]
        prefixes = (path[:length] for length in self.lengths)
        return [
            (rule_host + prefix, self.blocks[prefix])
            for prefix in prefixes
            if prefix in self.blocks
        ]


def _match_sorted_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stack: list[_HostRules] = []
    for batch in batches:
        best_matches = []
        columns = (
            batch[name].to_pylist() for name in ("position", "host", "path", "blocks")
        )
        for sort_key, host, path, is_blocked in zip(*columns, strict=True):
            while stack and not sort_key.startswith(stack[-1].key):
                stack.pop()
            if is_blocked is None:
                matches = (
                    rule
                    for host_rules in reversed(stack)
                    for rule in host_rules.fitting(host, path)
                )
                best_matches.append(
                    max(matches, key=lambda rule: len(rule[0]), default=(None, None))
                )
                continue
            if not stack or stack[-1].key != sort_key:
                stack.append(_HostRules(sort_key))
            stack[-1].add(path, is_blocked)
        yield (
            batch.filter(batch["blocks"].is_null())
            .select(["page_id", "url", "host", "path"])
            .append_column(
                "rule", pa.array([rule for rule, _ in best_matches], pa.string())
            )
            .append_column(
                "blocks",
                pa.array([is_blocked for _, is_blocked in best_matches], pa.bool_()),
            )
        )
