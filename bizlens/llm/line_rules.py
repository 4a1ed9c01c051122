"""Line-first text cleaning.

Every line is judged on its own: its closing punctuation, menu-like navigation,
page boilerplate, symbol noise and shouting. Lines that fail are removed, and a
document that loses too much of its text that way is rejected, as is one that is
too short or mostly repeats itself. All work is done per row by built-in
functions, so cleaning never shuffles.

Null and empty texts have no words and are rejected. Repeated rows are judged
alike, each on its own. Input columns with the names of results are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.exprs import BLANK_CHARS, WORD, let, read_table, whole, word_count

#: A sentence may end in closing quotes or brackets; looked for in a line's last characters.
SENTENCE_END = r"""[.!?:;…。！？؟।]["'’”»)\]]*$"""
#: Marks between the clauses of running text.
CLAUSE_MARK = r"[.,;:!?]\s"
#: Bars, chevrons or dots between the items of a menu.
SEPARATOR = r"[|»›·>](?=\s|$)"
BOILERPLATE = (
    r"(?i)\b(?:enable javascript|javascript is (?:disabled|required)|accept (?:all )?cookies|uses? cookies|cookie policy"
    r"|privacy policy|terms of (?:use|service)|all rights reserved|lorem ipsum|sign up for our newsletter"
    r"|click here to|share on (?:facebook|twitter)|skip to (?:main )?content|log ?in to (?:comment|reply))\b"
)
SYMBOL_RUN = r"[#*$%&<>=~^]{2}"


def line_passes(line: Column) -> Column:
    """Whether a line with words stays in the text.

    It has to end like a sentence or hold two marks between clauses, have fewer than three menu separators, no
    page boilerplate and fewer than three runs of symbols, and must not be all
    capitals over four words or more. Each pattern needs one pass over the line.
    """
    shouting = line.rlike(r"\p{Lu}") & ~line.rlike(r"\p{Ll}") & (F.regexp_count(line, F.lit(WORD)) >= 4)
    ended = F.right(F.btrim(line, F.lit(BLANK_CHARS)), F.lit(6)).rlike(SENTENCE_END)
    return (
        (ended | (F.regexp_count(line, F.lit(CLAUSE_MARK)) >= 2))
        & (F.regexp_count(line, F.lit(SEPARATOR)) < 3)
        & (F.regexp_count(line, F.lit(SYMBOL_RUN)) < 3)
        & ~shouting
        & ~line.rlike(BOILERPLATE)
    )


def repeated_words(text: Column, window: int = 3) -> Column:
    """Number of words inside word windows that occur twice or more in the text.

    Windows are compared by 64-bit hash. Sorted (hash, position) pairs put equal
    windows side by side, so the cost is near linear in the words of one text.
    """

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            same = F.filter(
                s,
                lambda e, i: F.coalesce(e["h"] == F.get(s, i - 1)["h"], F.lit(False))
                | F.coalesce(e["h"] == F.get(s, i + 1)["h"], F.lit(False)),
            )
            at = F.sort_array(F.transform(same, lambda e: e["i"]))
            start = F.struct(F.lit(-window).alias("last"), F.lit(0).cast("long").alias("n"))
            return F.aggregate(
                at,
                start,
                lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(i - a["last"], F.lit(window))).alias("n")),
                lambda a: a["n"],
            )

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(let(pairs, repeats))

    def hashed(words: Column) -> Column:
        windows = F.greatest(F.size(words) - (window - 1), F.lit(0))
        return F.transform(
            F.slice(words, F.lit(1), windows),
            lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, window)]),
        )

    words = F.split(F.btrim(text, F.lit(BLANK_CHARS)), r"[\x20\x09-\x0D]+")
    return let(words, lambda w: let(hashed(w), covered))


def judge_lines(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeated: int = 50, max_lost: float = 0.3) -> DataFrame:
    """Add the text statistics, ``clean_text`` and the verdict ``kept`` to every row.

    ``max_repeated`` is the most percent of words that may stand in repeated
    three-word windows, ``max_lost`` the largest share of the characters in
    lines that may be removed. ``clean_text`` holds the lines that passed.
    """
    body = whole(text)
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    stats = docs.withColumns(
        {
            "n_words": word_count(body),
            "word_chars": F.length(F.translate(body, BLANK_CHARS, "")).cast("long"),
            "n_symbols": (F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": repeated_words(body),
            "_lines": let(
                lines,
                lambda x: F.struct(F.length(F.array_join(x, "")).alias("chars"), F.filter(x, line_passes).alias("passed")),
            ),
        }
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.length(F.array_join(F.col("_lines.passed"), ""))
    return stats.withColumns(
        {
            "base_failed": failed,
            "lost_share": F.when(F.col("_lines.chars") > 0, 1 - left / F.col("_lines.chars")).otherwise(F.lit(0.0)),
            "clean_text": F.array_join(F.col("_lines.passed"), "\n"),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost)).drop("_lines")


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the keep-or-reject verdict for every document."""
    judged = judge_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share"
    )
