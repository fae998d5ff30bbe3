"""Allow or block pages by URL, using a list of host and path rules first and then rules mined from labelled URLs.

Token combinations are extended within their conditional pattern bases, as in FP-growth, but one level at a time in
Spark, so that those that cannot yield a better rule are pruned early. Each mined rule is indexed by its rarest token,
so a URL is compared only with the few rules indexed by one of its own tokens.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    length,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
)

from tillwise.llm.columns import ascii_lower, unique_column_name
from tillwise.scratch import (
    materialize_with_count,
    prepare_lookup_table,
    materialize_with_metrics,
    spool,
)
from tillwise.thresholds import Thresholds

ALLOW, BLOCK = "allow", "block"
DEFAULT_THRESHOLDS = Thresholds(min_support=0.002, min_confidence=0.8, min_freq=5)

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first ``://``, up to ``/``, ``?`` or ``#``. Empty if there is none."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the sorted, distinct alphabetic tokens of the host, path and query, prefixed as in ``host:casino``."""

    def tokenize_part(prefix: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return sort_array(
        array_distinct(
            concat(
                tokenize_part("host", 1),
                tokenize_part("path", 2),
                tokenize_part("query", 3),
            )
        )
    )


def mine_url_rules(
    labelled: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Mine classification rules from rows with ``url`` and ``verdict`` columns.

    Returns ``tokens``, ``verdict``, ``freq``, ``support``, ``confidence`` and ``anchor`` for every rule that meets the
    thresholds and has higher confidence than all simpler rules for its verdict. Counts cover all rows and tokens.
    Rows with a null verdict are ignored; duplicate rows each count.
    """
    examples = labelled.filter("verdict IS NOT NULL").select(
        tokenize_url(col("url")).alias("tokens"), "verdict"
    )
    examples, num_examples = materialize_with_count(
        examples.withColumn("row", monotonically_increasing_id()), spool
    )
    min_freq = thresholds.min_count(num_examples)
    # A rule's confidence is bounded by the highest purity among the groups of equivalent URLs it covers.
    purity = col("purity")
    may_improve = (purity >= thresholds.min_confidence) & (
        purity > greatest("confidence", "to_beat")
    )

    bases = _build_initial_base(examples, min_freq)
    frontier = None
    levels = []
    while True:
        level = _count_frequent_extensions(bases, min_freq)
        level = (
            level.withColumn("to_beat", lit(0.0))
            if frontier is None
            else _prune_redundant_combinations(level, frontier)
        )
        level, metrics = materialize_with_metrics(
            level, spool, growing=count_if(may_improve)
        )
        levels.append(level)
        if not metrics["growing"]:
            break
        frontier = level.filter(may_improve)
        bases = _build_conditional_bases(bases, frontier)

    is_rule = (col("confidence") >= thresholds.min_confidence) & (
        col("confidence") > col("to_beat")
    )
    rules = reduce(DataFrame.unionByName, levels).filter(is_rule)
    support = (col("freq") / num_examples).alias("support")
    anchor = col("tokens")[0].alias("anchor")
    return spool(
        rules.select(
            sort_array("tokens").alias("tokens"),
            "verdict",
            "freq",
            support,
            "confidence",
            anchor,
        )
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    url_col: str = "url",
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` columns.

    ``listed_rules`` has ``host``, ``path`` and ``verdict`` columns. A listed rule matches its host and all subdomains
    if its path is a prefix of the URL's path. The longest match becomes ``rule`` and sets the verdict. The fallback is
    ``mined_rule``: of the mined rules whose tokens are all in the URL, the one with the highest confidence, then
    frequency. Ties resolve to block. A page is allowed if no rule matches, or if its URL is null or has no ``://``.
    """
    join_key_col, listed_col, mined_col = (
        unique_column_name(pages, name) for name in ("address", "listed", "mined")
    )
    urls = pages.select(col(url_col).alias("url")).distinct()
    rule = col("rule")
    best_rule = max_by(
        rule, struct(rule["confidence"], rule["freq"], rule["verdict"], rule["tokens"])
    )
    matched = (
        _join_matching_rules(
            urls.withColumn("tokens", tokenize_url(col("url"))), mined_rules
        )
        .groupBy("url")
        .agg(best_rule)
    )
    verdicts = spool(
        _match_longest_listed_rule(urls, listed_rules)
        .join(matched, "url", "full")
        .toDF(join_key_col, listed_col, mined_col)
    )
    columns = {
        "host": extract_host(col(url_col)),
        "path": extract_path(col(url_col)),
        "rule": col(listed_col)["rule"],
        "verdict": coalesce(
            col(listed_col)["verdict"], col(mined_col)["verdict"], lit(ALLOW)
        ),
        "mined_rule": array_join(col(mined_col)["tokens"], " "),
        "confidence": col(mined_col)["confidence"],
    }
    return (
        pages.join(verdicts, col(url_col) == col(join_key_col), "left")
        .withColumns(columns)
        .drop(join_key_col, listed_col, mined_col)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _match_longest_listed_rule(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Find each URL's longest matching rule by joining on its host and parent domains, up to the maximum rule depth."""
    rules = listed_rules.dropna(subset=["host", "verdict"]).select(
        ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    rules = prepare_lookup_table(rules.distinct())
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    parts = urls.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    matches = (
        parts.withColumn("domain", explode(domains))
        .join(rules, "domain")
        .filter(startswith("path", "prefix"))
    )
    rule = concat("domain", "prefix")
    return matches.groupBy("url").agg(
        F.max(struct(length(rule), "verdict", rule.alias("rule")))
    )


def _build_initial_base(examples: DataFrame, min_freq: int) -> DataFrame:
    """Build the pattern base for empty ``tokens``, grouping URLs by ``rest``: their frequent tokens, rarest first.

    ``purity`` is the fraction of URLs with identical frequent tokens that have the row's verdict.
    """
    occurrences = examples.select("row", "verdict", explode("tokens").alias("token"))
    frequent = prepare_lookup_table(
        occurrences.groupBy("token")
        .agg(count("*").alias("freq"))
        .filter(col("freq") >= min_freq)
    )
    suffix = sort_array(collect_list(struct("freq", "token")))["token"].alias("rest")
    counts = (
        occurrences.join(frequent, "token")
        .groupBy("row", "verdict")
        .agg(suffix)
        .groupBy("rest", "verdict")
        .count()
    )
    purity = col("count") / F.sum("count").over(Window.partitionBy("rest"))
    return spool(
        counts.withColumns({"tokens": array().cast("array<string>"), "purity": purity})
    )


def _count_frequent_extensions(bases: DataFrame, min_freq: int) -> DataFrame:
    """Count the frequent one-token extensions of ``tokens`` per ``verdict``. ``misses`` counts the other verdicts."""
    extended = bases.withColumn("token", explode("rest")).withColumn(
        "tokens", array_append("tokens", col("token"))
    )
    counts = extended.groupBy("tokens", "verdict").agg(
        F.sum("count").alias("freq"), F.max("purity").alias("purity")
    )
    total = F.sum("freq").over(Window.partitionBy("tokens"))
    metrics = {"misses": total - col("freq"), "confidence": col("freq") / total}
    return counts.withColumns(metrics).filter(col("freq") >= min_freq)


def _prune_redundant_combinations(level: DataFrame, frontier: DataFrame) -> DataFrame:
    """Keep combinations in which every token reduces ``misses``, adding the best subset confidence as ``to_beat``.

    A token that removes no misses here removes none in any superset either, so dropping it never lowers confidence.
    """
    best = greatest("confidence", "to_beat").alias("best")
    parents = frontier.select(
        col("tokens").alias("part"), "verdict", col("misses").alias("part_misses"), best
    )
    subsets = level.withColumn("token", explode("tokens")).withColumn(
        "part", array_remove("tokens", col("token"))
    )
    grouped = (
        subsets.join(parents, ["part", "verdict"])
        .filter("misses < part_misses")
        .groupBy(*level.columns)
    )
    candidates = grouped.agg(F.max("best").alias("to_beat"), count("*").alias("parts"))
    return candidates.filter(col("parts") == size("tokens")).drop("parts")


def _build_conditional_bases(bases: DataFrame, frontier: DataFrame) -> DataFrame:
    """Build each frontier combination's conditional base. ``rest`` has the more frequent tokens that can extend it."""
    by_prefix = frontier.groupBy(
        F.slice("tokens", 1, size("tokens") - 1).alias("tokens")
    )
    branches = prepare_lookup_table(
        by_prefix.agg(collect_set(element_at("tokens", -1)).alias("branches"))
    )
    pruned = (
        bases.join(branches, "tokens")
        .withColumn("rest", array_intersect("rest", "branches"))
        .drop("branches")
    )
    exploded = pruned.select("*", posexplode("rest").alias("place", "token")).filter(
        "place + 1 < size(rest)"
    )
    tokens = array_append("tokens", col("token"))
    suffix = F.slice("rest", col("place") + 2, size("rest"))
    grouped = exploded.groupBy(tokens.alias("tokens"), suffix.alias("rest"), "verdict")
    return spool(
        grouped.agg(F.sum("count").alias("count"), F.max("purity").alias("purity"))
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``df`` to every ``rule`` whose tokens are a subset of the row's ``tokens``."""
    index = prepare_lookup_table(
        rules.select(col("anchor").alias("token"), struct("*").alias("rule"))
    )
    candidates = (
        df.withColumn("token", explode("tokens")).join(index, "token").drop("token")
    )
    return candidates.filter(size(array_except("rule.tokens", "tokens")) == 0)
