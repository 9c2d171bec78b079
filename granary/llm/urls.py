"""URL filters: allow and block rules for hosts and paths, the most specific one deciding.

The rules form a trie over reversed host labels (``org``, ``example``, ...) and, below a
host, over path segments. The trie travels with the function: rules come from the caller as
a list, so its size is the caller's, not the data's. A URL walks down the trie once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.sources.tables import read_table

UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PARTS = re.compile(r"://([^/?#]*)([^?#]*)")


class Rule(NamedTuple):
    """``allow`` or ``block`` for a host with its subdomains, where the path starts so."""

    action: str
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, text: str) -> Rule:
        """Read ``block example.org/es/``."""
        action, place = text.split(" ", 1)
        host, slash, path = place.partition("/")
        return cls(action, host.translate(UPPER_TO_LOWER), slash + path)


CORPUS_RULES = tuple(map(Rule.parse, (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)))


class Node:
    """A host label or path segment: what may follow it, and the rules that end here.

    The last segment of a rule's path may be the mere beginning of a URL's segment, so
    ``ends`` maps beginnings to rules.
    """

    __slots__ = ("below", "ends", "lengths", "paths")

    def __init__(self):
        self.below: dict[str, Node] = {}
        self.ends: dict[str, Rule] = {}
        self.paths: Node | None = None
        self.lengths: set[int] = set()

    def down(self, steps: Iterable[str]) -> Node:
        node = self
        for step in steps:
            node = node.below.setdefault(step, Node())
        return node


def build_trie(rules: Iterable[Rule]) -> Node:
    """The trie of all rules; of two rules for the same place, the later one holds."""
    root = Node()
    for rule in rules:
        if rule.action not in ("allow", "block"):
            raise ValueError(f"{rule.action!r} is neither allow nor block")
        host = root.down(reversed(rule.host.split(".")))
        host.paths = host.paths or Node()
        *whole, last = rule.path.split("/")
        place = host.paths.down(whole)
        place.ends[last] = rule
        place.lengths.add(len(last))
    return root


def _in_path(node: Node | None, path: str) -> Rule | None:
    """The rule with the longest path that ``path`` starts with."""
    best = None
    for segment in path.split("/"):
        if node is None:
            break
        if node.ends:
            # Only beginnings as long as some rule's last segment can be one.
            best = next((node.ends[segment[:k]] for k in sorted(node.lengths, reverse=True) if segment[:k] in node.ends), best)
        node = node.below.get(segment)
    return best


def longest_match(trie: Node, host: str, path: str) -> Rule | None:
    """The rule with the longest host that fits, and of those the longest path."""
    best, node = None, trie
    for label in reversed(host.split(".")):
        node = node.below.get(label)
        if node is None:
            break
        best = _in_path(node.paths, path) or best
    return best


def judged(url: Column, rules: Iterable[Rule], default: str = "allow") -> Column:
    """A struct of a URL's host, path, deciding rule (``host/path`` or null) and verdict.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, the path from
    there to ``?``, ``#`` or the end. A null URL, or one without ``://``, has an empty host
    and path. Where no rule fits, the verdict is ``default``.
    """
    trie = build_trie(rules)
    names = ["host", "path", "rule", "verdict"]

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def judge(urls: pa.Array) -> pa.Array:
        rows = []
        for url in urls.to_pylist():
            parts = PARTS.search(url or "")
            host, path = (parts[1].translate(UPPER_TO_LOWER), parts[2]) if parts else ("", "")
            rule = longest_match(trie, host, path)
            rows.append((host, path, rule and rule.host + rule.path, rule.action if rule else default))
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], names)

    return judge(url)


def filter_pages(pages: DataFrame, rules: Iterable[Rule] = CORPUS_RULES) -> DataFrame:
    """The verdict on every page's URL: page_id, host, path, rule, verdict."""
    return pages.select("page_id", judged(F.col("url"), rules).alias("found")).select("page_id", "found.*")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored page judged by the corpus rules."""
    return filter_pages(read_table(spark, folder, "pages"))
