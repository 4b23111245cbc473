"""Allowing and blocking pages by long lists of hosts and path prefixes, without a shuffle.

A rule such as ``example.com/de/`` fits its host and all subdomains, if the URL's path starts with
the rule's path. The rules lie in a :class:`DigestArray`, along with an entry for each of their
hosts that lists the lengths of its paths. A URL thus costs one probe per label of its host, and
one more for each length of path that a listed host has. Only a list that is too large for an
executor's disk stays a table, in which the same keys are looked up by joins.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    left,
    lit,
    make_valid_utf8,
    max_by,
    regexp_extract,
    right,
    sequence,
    size,
    split,
    struct,
    substring_index,
    translate,
)

from starloom.llm.digest_array import DigestArray, SizeLimitExceededError
from starloom.llm.documents import get_temp_column_name
from starloom.operators.skew import repartition_for_skew_join
from starloom.sources.scratch import materialize

VERDICTS = ("allow", "block")

# Ends the key of a host's own entry. No host or path holds this character.
_HOST_MARKER = "?"
_RULE_MATCH_TYPE = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


@dataclass(frozen=True)
class UrlRules:
    """Rules that are ready for :func:`judge_urls`, for as long as the application runs."""

    entries: DigestArray | DataFrame
    longest_host: int

    @classmethod
    def build(cls, rules: DataFrame, max_bytes: int = 8 << 30) -> "UrlRules":
        """Index rows with a ``rule`` (a host, then perhaps a path) and a ``verdict``.

        Hosts are taken without regard to case. Rows with a null, an unknown verdict, no host, or a
        ``?`` or ``#`` that no path could match are passed over. A rule with both verdicts blocks.
        An index of up to ``max_bytes`` goes to every executor's disk; no verdict depends on that.
        """
        is_sound = col("verdict").isin(*VERDICTS) & col("rule").rlike(r"^(?!/)[^?#]+\z")
        parsed = rules.filter(is_sound).select(
            _lower_ascii(substring_index("rule", "/", 1)).alias("host"),
            regexp_extract("rule", "(?s)/.*", 0).alias("path"),
            "verdict",
        )
        verdicts = parsed.groupBy(concat("host", "path").alias("key")).agg(
            F.max("verdict").alias("verdict")
        )
        hosts = parsed.groupBy(concat("host", lit(_HOST_MARKER)).alias("key")).agg(
            collect_set(F.length("path")).alias("path_lengths")
        )
        entries = verdicts.unionByName(hosts, allowMissingColumns=True).select(
            "key", struct("verdict", "path_lengths").alias("value")
        )
        (longest_host,) = parsed.agg(F.max(F.length("host"))).first()
        try:
            return cls(DigestArray.build(entries, max_bytes), longest_host or 0)
        except SizeLimitExceededError:
            return cls(materialize(entries), longest_host or 0)

    def rulings(
        self, hosts: Sequence[str], paths: Sequence[str]
    ) -> Iterator[tuple | None]:
        """Within a task, the winning rule and its verdict for each URL that some rule fits."""
        domains = {host: self._domains(host) for host in set(hosts)}
        listed = self.entries.look_up(
            list(
                {
                    domain + _HOST_MARKER
                    for found in domains.values()
                    for domain in found
                }
            )
        )
        candidates = [
            [
                domain + path[:length]
                for domain in domains[host]
                if (entry := listed.get(domain + _HOST_MARKER))
                for length in entry["path_lengths"]
                if length <= len(path)
            ]
            for host, path in zip(hosts, paths)
        ]
        rules = self.entries.look_up(list({key for keys in candidates for key in keys}))
        for keys in candidates:
            rule = max(filter(rules.__contains__, keys), key=len, default=None)
            yield rule and (rule, rules[rule]["verdict"])

    def _domains(self, host: str) -> list[str]:
        """The host and the domains above it, longest first, as far as a rule might name them."""
        starts = range(max(len(host) - self.longest_host, 0), len(host))
        return [
            host[start:] for start in starts if start == 0 or host[start - 1] == "."
        ]


def classify_urls(
    pages: DataFrame, rules: UrlRules, default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the ``rule`` that decides, and its ``verdict``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased; the
    path goes on from there up to ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. The longest rule that fits wins, and of equally long ones that with the longer host.
    If none fits, the rule is null and the verdict is ``default``. Every row is judged, repeated or
    not, and URLs may have any length.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")

    @arrow_udf("rule string, verdict string")
    def ruling(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            list(rules.rulings(hosts.to_pylist(), paths.to_pylist())), _RULE_MATCH_TYPE
        )

    url = make_valid_utf8(coalesce("url", lit("")))
    host, path = (regexp_extract(url, "://([^/?#]*)([^?#]*)", part) for part in (1, 2))
    pages = pages.withColumns({"host": _lower_ascii(host), "path": path})
    name = get_temp_column_name(pages)
    found = col(name)
    if isinstance(rules.entries, DigestArray):
        pages = pages.withColumn(name, ruling("host", "path"))
    else:
        same_url = (col("host") == found["host"]) & (col("path") == found["path"])
        pages = pages.join(
            repartition_for_skew_join(_join_matching_rules(pages, rules).toDF(name)),
            same_url,
            "left",
        )
    verdict = coalesce(found["verdict"], lit(default))
    return pages.withColumns({"rule": found["rule"], "verdict": verdict}).drop(name)


def _join_matching_rules(pages: DataFrame, rules: UrlRules) -> DataFrame:
    """A struct of ``host``, ``path``, ``rule`` and ``verdict`` for each URL that some rule fits."""
    most_labels = size(split(right("host", lit(rules.longest_host)), r"\."))
    domain = expr("substring_index(host, '.', -labels)")
    fitting = (
        pages.select("host", "path")
        .distinct()
        .withColumn("labels", explode(sequence(lit(1), most_labels)))
        .withColumn("key", concat(domain, lit(_HOST_MARKER)))
        .join(
            rules.entries.select("key", explode("value.path_lengths").alias("length")),
            "key",
        )
        .filter(col("length") <= F.length("path"))
        .withColumn("rule", concat(domain, left("path", "length")))
        .join(rules.entries.select(col("key").alias("rule"), "value.verdict"), "rule")
    )
    ruling = struct("host", "path", "rule", "verdict")
    winner = max_by(ruling, struct(F.length("rule"), "labels"))
    return fitting.groupBy("host", "path").agg(winner).drop("host", "path")


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
