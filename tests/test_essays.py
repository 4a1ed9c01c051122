import math
import re

import numpy as np
import pytest
from conftest import assert_same_rows, duck

from bizlens.plans import essays


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_tokens_and_terms_match_reference(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(essays.essay_tokens(spark, d), duck(d, essays.TOKENS_SQL))
    assert_same_rows(essays.essay_term_counts(spark, d), duck(d, essays.TERM_COUNTS_SQL))


def test_text_features_and_keywords_match_python(spark, mid_dir):
    raw = duck(mid_dir, "SELECT profile, essays FROM essays").set_index("profile")
    feats = essays.essay_text_features(spark, mid_dir).toPandas().set_index("profile")
    flags = essays.essay_keyword_flags(spark, mid_dir).toPandas()
    for p, text in raw.essays.head(60).items():
        f = feats.loc[p]
        if text is None:
            assert math.isnan(f.n_chars) or f.n_chars is None
            continue
        words = text.split()
        assert f.n_chars == len(text)
        assert f.n_words == len(words)
        assert f.n_digits == sum(ch in "0123456789" for ch in text)
        assert f.n_non_ascii == sum(ord(ch) > 127 for ch in text)
        caps = [w for w in words if len(w) >= 2 and any(ch.isalpha() for ch in w) and not any(ch.islower() for ch in w)]
        assert f.n_caps_words == len(caps)
        for k in essays.KEYWORDS:
            n = len(re.findall(rf"(?i)(?<![^\W\d_]){k}(?![^\W\d_])", text))
            got = flags[(flags.profile == p) & (flags.keyword == k)].n.iloc[0]
            assert got == n, (p, k)


def test_fisher_exact_known_values():
    p, odds = essays.fisher_exact(3, 1, 1, 3)
    assert math.isclose(p, 0.4857142857, rel_tol=1e-6)
    assert math.isclose(odds, 6.408309, rel_tol=1e-4)


def test_keyword_screen_holm(spark, mid_dir):
    got = essays.essay_keyword_screen(spark, mid_dir).toPandas().sort_values("p_value")
    if len(got):
        assert (got.p_holm >= got.p_value - 1e-15).all()
        assert (np.diff(got.p_holm.to_numpy()) >= -1e-15).all()
        assert (got.n_docs >= 50).all()


def test_hashed_terms_equal_a_plain_loop(spark, small_dir):
    import hashlib
    from collections import Counter, defaultdict

    from bizlens.session import result_path

    value, terms = Counter(), defaultdict(set)
    for r in essays.tokens(essays.load_essays(spark, small_dir)).collect():
        digest = hashlib.md5(r["token"].encode()).hexdigest()
        key = r["profile"], int(digest[:8], 16) % 1024
        value[key] += r["n"] if int(digest[8], 16) < 8 else -r["n"]
        terms[key].add(r["token"])
    got = {(r["profile"], r["bucket"]): (r["value"], r["n_tokens"]) for r in essays.essay_hashed_terms(spark, small_dir).collect()}
    assert got == {k: (value[k], len(t)) for k, t in terms.items()}
    written = spark.read.parquet(result_path(spark, small_dir, "essay_term_buckets"))
    assert written.count() == len(set().union(*terms.values()))
