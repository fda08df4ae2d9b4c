import re

from hypothesis import given
from hypothesis import strategies as st

from ledgerlens.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    split_alphanumeric_words,
    split_words,
)

PATTERNS = {
    WHITESPACE_SPLIT_TABLE: rb"[^\x20\x09-\x0D]+",
    PUNCTUATION_SPLIT_TABLE: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
TEXT_FRAGMENTS = st.sampled_from(
    [b"a", b"A", b"aaaaaaaa", b"bbbbbbbb", b"\0", b" ", b"\v", b".", b"\xc3\xa9"]
)


@given(
    st.lists(st.lists(TEXT_FRAGMENTS).map(b"".join)), st.sampled_from(list(PATTERNS))
)
def test_hashes_match_iff_words_match(texts, split_table):
    expected = [re.findall(PATTERNS[split_table], text.lower()) for text in texts]
    words = split_words(texts, split_table)
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    all_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


def test_alphanumeric_words_ignore_unicode_case_and_punctuation():
    words = split_alphanumeric_words(["“ÉTÉ”—Привет…".encode(), "été привет".encode()])
    assert words.hashes[:2].tolist() == words.hashes[2:].tolist()
