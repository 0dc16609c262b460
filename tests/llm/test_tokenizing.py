import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split_on_whitespace
from tillhouse.llm.arrays import RaggedArray, rebatch_by_key
from tillhouse.llm.tokenizing import JsonTokenizer, WordCache, tokenizer_path
from tillhouse.llm.words import as_strings, ngram_hashes, split_words

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \t\n\u00a0'sStTlL.,!?aàÀßÞíİ1éJ\u0301\u030c<|>-", max_size=30
)
TEXT_BATCH_STRATEGY = st.lists(
    st.one_of(st.none(), EDGE_CASE_TEXT_STRATEGY, st.text(max_size=30)),
    min_size=1,
    max_size=8,
)


def as_lists(rows):
    return [row.tolist() for row in rows]


@given(TEXT_BATCH_STRATEGY)
@settings(deadline=None, database=None)
def test_split_words_matches_regex_and_hashes_by_content(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string()).slice(1))
    strings = as_strings(words.take(np.arange(len(words.starts))))
    assert as_lists(RaggedArray(np.array(strings, object), words.offsets)) == [
        split_on_whitespace(text) for text in texts
    ]
    hashes = words.hashes().values.tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


def test_ngram_hashes_are_order_sensitive_and_respect_row_boundaries():
    first_row, short_row, last_row = as_lists(
        ngram_hashes(
            RaggedArray.of_rows([[1, 2, 3, 1, 2], [7], [2, 1, 2]], np.uint64), 2
        )
    )
    assert first_row[0] == first_row[3] == last_row[1] != last_row[0]
    assert (len(first_row), short_row) == (4, [])


def test_rebatch_by_key_never_splits_a_key_across_batches():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1, 2], [2, 2], [2, 3], [4], [4, 5])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1],
        [2] * 4,
        [3],
        [4, 4],
        [5],
    ]


def test_token_ids_match_reference_tokenizer(word_tokenizer, library_ids, sample_texts):
    texts = [*EDGE_CASE_TEXTS, *list(sample_texts.values())[:200]]
    for _ in ("new words", "remembered words"):
        assert as_lists(word_tokenizer.encode(pa.array(texts))) == [
            library_ids(text) for text in texts
        ]


@given(texts=TEXT_BATCH_STRATEGY)
@settings(deadline=None, database=None, max_examples=300)
def test_token_ids_match_reference_tokenizer_on_arbitrary_text(
    word_tokenizer, library_ids, texts
):
    assert as_lists(word_tokenizer.encode(pa.array(texts, pa.string()))) == [
        library_ids(text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = tokenizer_path("byte_bpe_50k.json")
    reference_tokenizer = Tokenizer.from_file(str(path))
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        as_lists(JsonTokenizer.from_file(path).encode(pa.array(EDGE_CASE_TEXTS)))
        == expected
    )


def test_word_cache_encodes_correctly_after_eviction():
    cache = WordCache(lambda word_bytes: word_bytes, slots=64)
    for seed in range(30):
        text = generate_text(5 + 20 * (seed % 4), seed % 7)
        assert bytes(
            cache.encode(split_words(pa.array([text]))).values.tolist()
        ).decode() == text.replace(" ", "")
