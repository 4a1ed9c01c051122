"""Blocking web addresses by host rules and a weighted vocabulary.

Explicit (host, path) rules come first; the longest one that fits decides. Any
other address is searched once for all terms of the vocabulary with an
Aho-Corasick automaton. A term counts only where it is not part of a longer run
of letters and digits. One strict term or several different soft terms block it.

Addresses without ``://``, empty and null ones have an empty host and path, fit
no rule and are allowed unless their text holds blocked terms. Repeated rows are
judged alike. Input columns with the names of results are replaced.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.exprs import ascii_lower, read_table
from bizlens.session import ship_package

#: Terms that block an address on their own.
STRICT_TERMS = ("porn", "xxx", "hardcore", "camgirls", "sexcam", "escorts", "hentai", "torrentz", "warez", "viagra")
#: Terms that block an address when several different ones meet.
SOFT_TERMS = (
    "adult", "bet", "bonus", "casino", "cheap", "crack", "dating", "download", "free", "hot", "jackpot", "keygen", "loan",
    "nude", "pills", "poker", "pharmacy", "replica", "sex", "slots", "teen", "torrent", "webcam", "win",
)
#: Rules of the crawl: action, host (with its subdomains) and beginning of the path.
CRAWL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


@lru_cache(maxsize=8)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    import ahocorasick

    machine = ahocorasick.Automaton()
    for term in soft:
        machine.add_word(term, (term, False))
    for term in strict:
        machine.add_word(term, (term, True))
    machine.make_automaton()
    return machine


def count_terms(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Number of different strict and soft terms that stand alone in ``url`` (lower case)."""
    found = set()
    for end, (term, is_strict) in _automaton(strict, soft).iter(url):
        start = end - len(term) + 1
        if (start == 0 or not url[start - 1].isalnum()) and (end + 1 == len(url) or not url[end + 1].isalnum()):
            found.add((term, is_strict))
    n_strict = sum(is_strict for _, is_strict in found)
    return n_strict, len(found) - n_strict


def longest_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as struct(rule, action); null if none fits."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = [
        F.when(
            ((host == h) | host.endswith("." + h)) & path.startswith(p),
            F.struct(F.lit(h + p).alias("rule"), F.lit(action).alias("action")),
        )
        for action, h, p in ordered
    ]
    return reduce(lambda a, b: F.coalesce(a, b), fits, F.lit(None).cast("struct<rule:string,action:string>"))


def judge_urls(
    pages: DataFrame,
    url: str = "url",
    rules: Iterable[tuple[str, str, str]] = CRAWL_RULES,
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    soft_needed: int = 2,
) -> DataFrame:
    """Add host, path, the deciding ``rule``, the numbers of terms found and the ``verdict`` (allow or block)."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("n_strict int, n_soft int")
    def terms(urls: pd.Series) -> pd.DataFrame:
        found = [count_terms(u, strict, soft) for u in urls.fillna("")]
        return pd.DataFrame(found, columns=["n_strict", "n_soft"], dtype="int32")

    address = F.coalesce(F.col(url), F.lit(""))
    after = F.when(F.instr(address, "://") > 0, F.substring(address, F.instr(address, "://") + 3, F.length(address))).otherwise("")
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(after, F.length(host) + 1, F.length(after)), r"^[^?#]*", 0)
    judged = pages.withColumns({"host": ascii_lower(host), "path": path, "_terms": terms(F.lower(address))})
    judged = judged.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    blocked = (F.col("_terms.n_strict") >= 1) | (F.col("_terms.n_soft") >= soft_needed)
    return judged.withColumns(
        {
            "rule": F.col("_rule.rule"),
            "verdict": F.coalesce(F.col("_rule.action"), F.when(blocked, "block").otherwise("allow")),
            "n_strict": F.col("_terms.n_strict"),
            "n_soft": F.col("_terms.n_soft"),
        }
    ).drop("_terms", "_rule")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the address of every crawled page."""
    judged = judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "n_strict", "n_soft")
