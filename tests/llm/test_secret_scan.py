"""Test the trigram-indexed scan against a full scan. All credentials here are fake."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from waymark.llm import queries
from waymark.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query

HEX = "0123456789abcdef" * 2
KEY = "AKIA" + "MADEUP00" * 2
PEM = "-----BEGIN RSA PRIVATE KEY-----\nmade-up\n-----END RSA PRIVATE KEY-----"

CASES = {
    f'😀 ToKeN" = "{HEX}" é': [("assign", f'ToKeN" = "{HEX}'), ("hex", HEX)],
    "password=short passwd:longer API_KEY='a+b/c=' apikey: token=hidden": [
        ("assign", "passwd:longer"),
        ("assign", "API_KEY='a+b/c="),
        ("assign", "apikey: token=hidden"),
    ],
    "ſecret=lookalike toKen\t=notspace": [],
    f"{KEY} {KEY[:-1]} {KEY.lower()} {HEX[:23]} x{HEX[:24]}": [
        ("access", KEY),
        ("hex", HEX[:24]),
    ],
    f"see {PEM} and db://me:madeup@host/": [
        ("private_key", PEM),
        ("url_password", "madeup"),
    ],
    "ghp_"
    + "Zz" * 18
    + " Bearer "
    + "Q"
    * 20: [
        ("github_token", "ghp_" + "Zz" * 18),
        ("bearer", "Q" * 20),
    ],
}


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    index = TrigramIndex(pa.array(texts, pa.large_string()), query.trigrams())
    return index.candidates(query).tolist()


def test_index_returns_only_texts_with_required_trigrams():
    texts = ["PASSWD", "my password", "passw", "pass", "word", "", "swd passw"]
    assert candidates("(?i)passw(or)?d", texts) == [0, 1, 6]
    assert candidates(r"my\s+.*word", texts) == [1, 4]


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "ab", "abc|d", "(abc)*", "a.c", "[^a][^b][^c]"]
)
def test_pattern_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL
    assert candidates(pattern, ["", "xyz"]) == [0, 1]


ATOMS = st.sampled_from(
    ["a", "B", "é", "abc", "Cab", "[ab]", "[a-c]", "[^ab]", ".", r"\d", "(?:a|)"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+?", "{2}", "{4}", "{1,2}"]),
        ),
        inner.map("(?i:{})".format),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.data(), PATTERNS)
def test_index_has_no_false_negatives(data, pattern):
    match = data.draw(
        st.from_regex(re.compile(pattern), fullmatch=True, alphabet="abcABCé1 ")
    )
    if re.search(pattern, match, re.ASCII):
        assert 1 in candidates(pattern, ["other", f"<{match}>", "texts"])
