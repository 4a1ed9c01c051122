"""Profile essays: cleaning, tokens, term counts, text features and keyword screens.

Text work is JVM-side regular expressions over whole essays (no prefixes);
tokens are exploded and counted with ordinary aggregates. Only the Fisher
exact tests run in Python, vectorised per batch of tokens.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators.ordering import running_totals
from bizlens.sources import read_table
from bizlens.session import result_path, ship_package, store

# Stop words removed from the token table.
STOP_WORDS = [
    "a", "about", "also", "am", "an", "and", "are", "at", "be", "can", "for", "get", "have", "i", "in", "is", "it",
    "just", "me", "most", "my", "not", "of", "on", "out", "that", "the", "to", "we", "what", "when", "who", "with", "you",
]

# Keywords flagged as model features.
KEYWORDS = ["code", "data", "engineer", "science", "math", "software", "art", "teacher", "music", "travel"]

TAG = r"<[^>]*>"
URL = r"https?://\S+"


def load_essays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "essays")


def clean_text(col) -> F.Column:
    """Remove HTML tags and URLs, then lower-case."""
    return F.lower(F.regexp_replace(F.regexp_replace(col, TAG, ""), URL, ""))


def tokens(essays: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(clean_text(F.col("essays")), F.lit(r"\p{L}+"), 0)
    exploded = essays.where(F.col("essays").isNotNull()).select("profile", "class", F.explode(words).alias("token"))
    kept = exploded.where((F.length("token") > 1) & ~F.col("token").isin(STOP_WORDS))
    return kept.groupBy("profile", "class", "token").agg(F.count(F.lit(1)).alias("n"))


def essay_tokens(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Lower-case word tokens per profile without stop words, HTML, links or digits, written as a table."""
    return store(tokens(load_essays(spark, data_dir)), output or result_path(spark, data_dir, "essay_tokens"))


def essay_hashed_terms(spark: SparkSession, data_dir: str, buckets: int = 1024) -> DataFrame:
    """Signed word counts of every profile in a fixed number of hash buckets; each word's bucket and sign are written."""
    words = tokens(load_essays(spark, data_dir))
    digest = F.md5(F.col("token").cast("binary"))
    bucket = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % buckets).cast("int")
    sign = F.when(F.substring(digest, 9, 1) < "8", 1).otherwise(-1)
    hashed = words.withColumns({"bucket": bucket, "sign": sign})
    store(hashed.select("token", "bucket", "sign").distinct(), result_path(spark, data_dir, "essay_term_buckets"))
    return hashed.groupBy("profile", "bucket").agg(F.sum(F.col("sign") * F.col("n")).alias("value"), F.count_distinct("token").alias("n_tokens"))


def term_counts(tok: DataFrame, top: int = 100) -> DataFrame:
    df = tok.groupBy("token").agg(F.count(F.lit(1)).alias("doc_freq"))
    best = df.orderBy(F.col("doc_freq").desc(), F.col("token")).limit(top)
    ranked = running_totals(best, [F.col("doc_freq").desc(), F.col("token")], {"term_rank": None}, partitions=1)
    return tok.join(F.broadcast(ranked), "token").select(
        "profile", F.col("token").alias("term"), "n", "doc_freq", F.col("term_rank").cast("int").alias("term_rank")
    )


def essay_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile-by-term counts for the 100 terms used in most profiles."""
    return term_counts(tokens(load_essays(spark, data_dir)))


PUNCT = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""


def essay_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters, words, links, digits, punctuation, shouted words, tags and non-ASCII per essay."""
    e = load_essays(spark, data_dir)
    t = F.col("essays")
    words = F.filter(F.split(t, r"\s+"), lambda w: F.length(w) > 0)
    caps = F.filter(words, lambda w: (F.length(w) >= 2) & w.rlike(r"\p{L}") & ~w.rlike(r"\p{Ll}"))

    def count(p):
        return F.regexp_count(t, F.lit(p)).cast("bigint")

    return e.select(
        "profile",
        F.char_length(t).cast("bigint").alias("n_chars"),
        F.size(words).cast("bigint").alias("n_words"),
        count(r"https?://").alias("n_urls"),
        count(r"[0-9]").alias("n_digits"),
        count(PUNCT).alias("n_punct"),
        F.size(caps).cast("bigint").alias("n_caps_words"),
        count(r"<[^<>]*>").alias("n_tags"),
        count(r"[^\x00-\x7F]").alias("n_non_ascii"),
    ).select(
        "profile", *[F.when(F.col("n_chars").isNotNull(), F.col(c)).alias(c) for c in
                     ["n_chars", "n_words", "n_urls", "n_digits", "n_punct", "n_caps_words", "n_tags", "n_non_ascii"]]
    )


def keyword_flags(essays: DataFrame, keywords=KEYWORDS) -> DataFrame:
    t = F.coalesce(F.col("essays"), F.lit(""))
    pairs = [F.struct(F.lit(k).alias("keyword"), F.regexp_count(t, F.lit(rf"(?i)(?<!\p{{L}}){k}(?!\p{{L}})")).cast("bigint").alias("n")) for k in keywords]
    return essays.select("profile", F.explode(F.array(*pairs)).alias("_k")).select(
        "profile", "_k.keyword", "_k.n", (F.col("_k.n") > 0).alias("present")
    )


def essay_keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-word, case-insensitive keyword counts per profile."""
    return keyword_flags(load_essays(spark, data_dir))


def _log_hyper(k, n1, n2, t):
    """log P(X = k) for the hypergeometric table with row sums n1, n2 and first column t."""
    lg = np.vectorize(math.lgamma)
    return (lg(n1 + 1) - lg(k + 1) - lg(n1 - k + 1) + lg(n2 + 1) - lg(t - k + 1) - lg(n2 - t + k + 1)
            - lg(n1 + n2 + 1) + lg(t + 1) + lg(n1 + n2 - t + 1))


def fisher_exact(a: int, b: int, c: int, d: int) -> tuple[float, float]:
    """Two-sided Fisher p-value and conditional MLE odds ratio of [[a, b], [c, d]]."""
    n1, n2, t = a + b, c + d, a + c
    lo, hi = max(0, t - n2), min(t, n1)
    ks = np.arange(lo, hi + 1)
    logp = _log_hyper(ks, n1, n2, t)
    obs = logp[a - lo]
    p = float(np.exp(logp[logp <= obs + 1e-7 * abs(obs) + 1e-12]).sum())
    if a == lo:
        odds = 0.0
    elif a == hi:
        odds = math.inf
    else:
        def mean_at(log_or):
            w = logp + ks * log_or
            w = np.exp(w - w.max())
            return float((ks * w).sum() / w.sum())

        left, right = -50.0, 50.0
        for _ in range(200):
            mid = (left + right) / 2
            if mean_at(mid) < a:
                left = mid
            else:
                right = mid
        odds = math.exp((left + right) / 2)
    return min(p, 1.0), odds


def _fisher_batches(batches):
    for pdf in batches:
        res = [fisher_exact(int(r.a), int(r.b), int(r.c), int(r.d)) for r in pdf.itertuples(index=False)]
        yield pdf.assign(p_value=[x[0] for x in res], odds_ratio=[x[1] for x in res])


def keyword_screen(tok: DataFrame, essays: DataFrame, min_docs: int = 50) -> DataFrame:
    ship_package(tok.sparkSession)
    docs = essays.where(F.col("essays").isNotNull())
    sizes = docs.agg(F.count_if(F.col("class") == "stem").alias("_ns"), F.count_if(F.col("class") != "stem").alias("_no"))
    per = tok.groupBy("token").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(F.col("class") == "stem").alias("a"), F.count_if(F.col("class") != "stem").alias("c")
    ).where(F.col("n_docs") >= min_docs)
    t = per.crossJoin(F.broadcast(sizes)).select(
        "token", "n_docs", "a", (F.col("_ns") - F.col("a")).alias("b"), "c", (F.col("_no") - F.col("c")).alias("d"), "_ns", "_no"
    )
    schema = "token string, n_docs bigint, a bigint, b bigint, c bigint, d bigint, _ns bigint, _no bigint, p_value double, odds_ratio double"
    tested = t.mapInPandas(_fisher_batches, schema).cache()
    m = tested.count()
    ranked = running_totals(tested, ["p_value", "token"], {"_rank": None})
    ranked = ranked.withColumn("_adj", F.least(F.lit(1.0), (F.lit(m) - F.col("_rank") + 1) * F.col("p_value")))
    holm = running_totals(ranked, ["p_value", "token"], {"p_holm": "_adj"}, how="max")
    return holm.select(
        "token", "n_docs", (F.col("a") / F.col("_ns")).alias("stem_share"), (F.col("c") / F.col("_no")).alias("other_share"),
        "odds_ratio", "p_value", "p_holm",
        ((F.col("p_holm") < 1e-5) & ((F.col("odds_ratio") > 2) | (F.col("odds_ratio") < 0.5))).alias("selected"),
    )


def essay_keyword_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fisher exact tests of word use between stem and other profiles, Holm-adjusted."""
    e = load_essays(spark, data_dir)
    return keyword_screen(tokens(e), e)


TOKENS_SQL = """
WITH e AS (SELECT profile, class, lower(regexp_replace(regexp_replace(essays, '<[^>]*>', '', 'g'),
                                   'https?://\\S+', '', 'g')) AS t FROM essays WHERE essays IS NOT NULL),
w AS (SELECT profile, class, unnest(regexp_extract_all(t, '\\p{L}+')) AS token FROM e)
SELECT profile, class, token, count(*) AS n FROM w
WHERE length(token) > 1 AND token NOT IN ('a', 'about', 'also', 'am', 'an', 'and', 'are', 'at', 'be', 'can', 'for',
  'get', 'have', 'i', 'in', 'is', 'it', 'just', 'me', 'most', 'my', 'not', 'of', 'on', 'out', 'that', 'the', 'to', 'we',
  'what', 'when', 'who', 'with', 'you')
GROUP BY ALL
"""

TERM_COUNTS_SQL = f"""
WITH t AS ({TOKENS_SQL}),
d AS (SELECT token, count(*) AS doc_freq FROM t GROUP BY token),
r AS (SELECT token, doc_freq, CAST(row_number() OVER (ORDER BY doc_freq DESC, token) AS INTEGER) AS term_rank FROM d)
SELECT profile, t.token AS term, n, doc_freq, term_rank FROM t JOIN r USING (token) WHERE term_rank <= 100
"""
