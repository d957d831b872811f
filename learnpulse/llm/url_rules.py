"""Blocking and allowing web addresses by rules on host and path."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules sent to all executors at once; more are taken in blocks of as many.
BLOCK_RULES = 200_000


class Rule(NamedTuple):
    """What to do with addresses under ``host`` (and its subdomains) whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def reversed_host(host: str) -> str:
    """``m.example.com`` as ``com.example.m.``: a prefix covers a host and its subdomains."""
    return ".".join(reversed(host.split("."))) + "."


def _host_and_path(url: Column) -> tuple[Column, Column]:
    mark = F.instr(url, "://")
    rest = F.coalesce(F.when(mark > 0, F.substring(url, mark + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def _sweep(rules: Sequence[Rule]):
    """Pass over addresses sorted by reversed host with a stack of the rule hosts around them."""
    by_host: dict[str, dict[str, Rule]] = {}
    for rule in rules:
        by_host.setdefault(reversed_host(rule.host), {})[rule.path] = rule
    intervals = sorted(by_host.items())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead, stack = 0, []
        for batch in batches:
            hosts, paths, old, verdicts = (batch.column(c).to_pylist() for c in ("key", "path", "rule", "verdict"))
            for i, (key, path) in enumerate(zip(hosts, paths, strict=True)):
                while ahead < len(intervals) and intervals[ahead][0] <= key:
                    while stack and not intervals[ahead][0].startswith(stack[-1][0]):
                        stack.pop()
                    host, of_host = intervals[ahead]
                    stack.append((host, of_host, sorted({len(p) for p in of_host})))
                    ahead += 1
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                for _, of_host, lengths in stack:
                    for n in lengths:
                        rule = of_host.get(path[:n])
                        if rule and len(rule.host + rule.path) >= len(old[i] or ""):
                            old[i], verdicts[i] = rule.host + rule.path, rule.verdict
            changed = {"rule": pa.array(old, pa.string()), "verdict": pa.array(verdicts, pa.string())}
            yield pa.RecordBatch.from_arrays(
                [changed.get(c, batch.column(c)) for c in batch.schema.names], batch.schema.names
            )

    return judge


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page by its ``url``.

    A rule fits its host and all subdomains where the path starts with the
    rule's. The longest rule that fits decides, ``otherwise`` if none does
    (``rule`` is then null). A null url or one without ``://`` has an empty
    host and path. Of two rules for the same host and path the later holds.

    Reversed hosts turn each rule into an interval of the sorted addresses, and
    intervals nest. Addresses are range-partitioned by host, then path and page,
    so a host with very many pages spans several tasks; each task sweeps its
    range once per block of ``BLOCK_RULES`` rules.
    """
    host, path = _host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).select(
        "*",
        F.concat(F.array_join(F.reverse(F.split("host", r"\.", -1)), "."), F.lit(".")).alias("key"),
        F.lit(None).cast("string").alias("rule"),
        F.lit(otherwise).alias("verdict"),
    )
    judged = urls.repartitionByRange("key", "path", "page_id").sortWithinPartitions("key")
    for first in range(0, len(rules), BLOCK_RULES):
        judged = judged.mapInArrow(_sweep(rules[first : first + BLOCK_RULES]), urls.schema)
    return judged.drop("key")
