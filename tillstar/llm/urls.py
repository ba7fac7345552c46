"""Allowing and blocking URLs by rules on hosts and paths, in built-in functions only.

A URL is expanded into expressions, each a suffix of its host followed by a prefix of its path. These meet the
rules in an equi-join on four bytes of their SHA-256, a table far smaller than the rules themselves. The few
hits are then confirmed on the full digest. The work per URL does not depend on the number of rules.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import left_join_lookup
from tillstar.operators.joins import skew_join

ALLOW, BLOCK = "allow", "block"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the ``rule`` that decides it, and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains, if the path starts
    with its own. The longest rule wins, of equally long ones a block, and without any the ``default`` holds.
    The host is all between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased.

    A null URL, or one without ``://``, has an empty host and path and fits no rule. A rule with a null path fits
    every path, one without host or verdict fits nothing, and any other verdict than the two is an error. Repeated
    rules count once, repeated pages each get their verdict, and either table may be empty. The added columns
    replace those of the same names.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", part) for part in (1, 2)
    )
    located = pages.withColumns({"host": _ascii_lower(host), "path": path})
    usable = _filter_valid_rules(rules)
    listed = _with_digest(
        usable.select(F.concat("host", "path").alias("rule"), "verdict"), prefix_bytes
    ).distinct()
    expressions = _with_digest(
        _generate_candidate_rules(located.select("host", "path").distinct(), usable),
        prefix_bytes,
    )

    hits = skew_join(
        expressions.drop("rule"),
        listed.select("prefix").distinct(),
        "prefix",
        "left_semi",
    )
    confirmed = skew_join(hits, listed.drop("prefix"), "digest", "inner")
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    decided = confirmed.groupBy("host", "path").agg(F.max(precedence).alias("best"))
    judged = left_join_lookup(
        located,
        decided.select("host", "path", "best.rule", "best.verdict"),
        ["host", "path"],
    )
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    """The rules that can fit a URL, whose path is empty or starts with a slash."""
    verdict = F.col("verdict")
    unknown = F.raise_error(F.concat(F.lit("Unknown verdict: "), verdict))
    return (
        rules.dropna(subset="verdict")
        .select(
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
            F.when(verdict.isin(ALLOW, BLOCK), verdict)
            .otherwise(unknown)
            .alias("verdict"),
        )
        .filter(F.col("host").rlike("^[^/]+$") & F.col("path").rlike("^(/|$)"))
    )


def _generate_candidate_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Every ``rule`` that would fit each place, among those with a number of labels and a path length in use.

    Those numbers are collected. There are no more of them than the longest rule has characters.
    """
    depths, lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    suffixes = F.array_distinct(
        F.array(*[F.substring_index("host", ".", -depth) for depth in sorted(depths)])
    )
    fitting = F.filter(
        F.lit(sorted(lengths)).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )
    expanded = places.withColumn("suffix", F.explode(suffixes)).withColumn(
        "length", F.explode(fitting)
    )
    return expanded.select(
        "host", "path", F.concat("suffix", F.left("path", "length")).alias("rule")
    )


def _with_digest(rows: DataFrame, prefix_bytes: int) -> DataFrame:
    digested = rows.withColumn("digest", F.unhex(F.sha2("rule", 256)))
    return digested.withColumn("prefix", F.substring("digest", 1, prefix_bytes))
