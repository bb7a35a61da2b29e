"""URL filtering with allow and block patterns, using only built-in Spark SQL functions.

Each rule is indexed by its literal token that appears in the fewest URLs. A URL's tokens look up
candidate rules, and only those rules' regular expressions are evaluated. Rules are stored in a
table and equi-joined to the URLs, so this scales to millions of rules.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    struct,
)

from linernotes.llm.columns import ascii_lower, literal_table, matches, text_or_empty
from linernotes.operators.joins import skew_join
from linernotes.sources.scratch import stage

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Exclude tokens next to a wildcard, since they may be part of a longer token in the URL.
_LITERAL_TOKEN_PATTERN = f"(?<![A-Za-z0-9*]){_TOKEN_PATTERN}(?![A-Za-z0-9*])"

# Rules without a literal token are indexed by the empty token, which joins to every URL.
_MAX_RULES_WITHOUT_TOKEN = 32


class Rule(NamedTuple):
    """A rule that matches URLs on `host` or its subdomains whose path starts with `path`.

    In both patterns, `*` is a wildcard. A trailing `$` in `path` anchors the end of the path.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0


# Site sections to include in or exclude from the corpus.
SITE_RULES = (
    Rule("allow", "com", "/", priority=1),
    Rule("block", "example.com", "/en/", priority=1),
    Rule("allow", "www.example.com", "/en/", priority=1),
    Rule("block", "net", "/es/", priority=1),
    Rule("block", "net", "/fr/", priority=1),
)

# Patterns for spam, account pages and downloads. They apply only when no site rule matches.
JUNK_RULES = (
    Rule("block", "*-pills.*"),
    Rule("block", "casino.*"),
    Rule("block", "casino-*"),
    Rule("block", "*-casino.*"),
    Rule("block", "ads.*"),
    Rule("block", "xxx"),
    Rule("block", "*", "*/wp-admin/"),
    Rule("block", "*", "*/login$"),
    Rule("block", "*", "*.exe$"),
)


def build_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert `Rule` objects to the DataFrame that `filter_urls` expects."""
    schema = "verdict string, host string, path string, priority int"
    return literal_table(spark, [rule._asdict() for rule in rules], schema)


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule into its literal `tokens`, a `regex` over host and path, and a `decision`."""
    host = ascii_lower(coalesce("host", lit("*")))
    path = text_or_empty("path")
    path_pattern = regexp_replace(concat(path, lit("*")), r"\$\*\z", "")
    regex = format_string(
        r"(?s)\A(?:[^/]*\.)?%s(?![^/])%s\z",
        _wildcard_to_regex(host, "[^/]*"),
        _wildcard_to_regex(path_pattern, ".*"),
    )
    rule_name = concat(host, path)
    decision = struct(
        coalesce("priority", lit(0)).alias("priority"),
        length(rule_name).alias("length"),
        "verdict",
        rule_name.alias("rule"),
    )
    tokens = matches(concat_ws(" ", host, path_pattern), _LITERAL_TOKEN_PATTERN)
    return rules.filter(col("verdict").isNotNull()).select(
        tokens.alias("tokens"), regex.alias("regex"), decision.alias("decision")
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its rarest literal `token` in `url_tokens`, preferring the longest on ties."""
    token_counts = url_tokens.groupBy("token").count()
    rule_tokens = _compile_rules(rules).select(
        "regex", "decision", explode_outer("tokens").alias("token")
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    index = stage(
        skew_join(rule_tokens.fillna({"token": ""}), token_counts, "token", "left")
        .groupBy("regex", "decision")
        .agg(F.min(sort_key)["token"].alias("token"))
    )
    if index.filter(col("token") == "").count() > _MAX_RULES_WITHOUT_TOKEN:
        raise ValueError(
            f"at most {_MAX_RULES_WITHOUT_TOKEN} rules may lack a literal token"
        )
    return index


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `priority` and `verdict` per `(page_id, url)` row.

    Matching rules are ranked by highest priority, then longest pattern, then `block` over `allow`.
    If no rule matches, `rule` is null and the verdict is `default`. A null URL or one without `://`
    has an empty host and path. Duplicate rows are preserved.

    In `rules`, a null host or path matches everything, and rules with a null verdict are ignored.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_urls = pages.select(
        "page_id", ascii_lower(host).alias("host"), path.alias("path")
    )
    host_and_path = concat("host", "path")
    tokens = array_append(array_distinct(matches(host_and_path, _TOKEN_PATTERN)), "")
    url_tokens = stage(parsed_urls.select("host", "path").distinct()).withColumn(
        "token", explode(tokens)
    )
    decisions = (
        skew_join(url_tokens, index_rules(rules, url_tokens), "token")
        .filter(regexp_like(host_and_path, col("regex")))
        .groupBy("host", "path")
        .agg(F.max("decision").alias("decision"))
    )
    verdict = coalesce("decision.verdict", lit(default)).alias("verdict")
    return skew_join(parsed_urls, decisions, ["host", "path"], "left").select(
        "page_id", "host", "path", "decision.rule", "decision.priority", verdict
    )
