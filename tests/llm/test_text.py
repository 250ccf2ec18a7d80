import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm.text import TextBlock, shingles, iter_batch_slices
from tests.llm.corpus import words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\x00é \n\t\u00a0", max_size=40), max_size=6
)


@given(TEXTS_STRATEGY, st.integers(1, 4))
@settings(database=None, deadline=None)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    block = TextBlock.of(pa.array(texts, pa.string()))
    actual = shingles(block.hashes(*block.words), width)
    expected = [
        (
            [
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, 1))
            ]
            if words
            else []
        )
        for words in map(words_of, texts)
    ]
    assert actual.sizes.tolist() == [len(doc_shingles) for doc_shingles in expected]
    assert actual.as_sets().sizes.tolist() == [
        len(set(doc_shingles)) for doc_shingles in expected
    ]
    all_shingles = [shingle for doc_shingles in expected for shingle in doc_shingles]
    assert (
        len(set(zip(all_shingles, actual.values)))
        == len(set(all_shingles))
        == len(set(actual.values))
    )


def test_long_word_hashes_depend_on_chunk_order():
    block = TextBlock.of(pa.array(["a" * 8 + "b" * 8 + " " + "b" * 8 + "a" * 8]))
    assert len(set(block.hashes(*block.words).values)) == 2


def test_batch_slices_cover_all_rows_without_splitting_any():
    batch_slices = list(iter_batch_slices(np.array([3, 3, 50, 0, 2]), 5))
    assert batch_slices == [slice(0, 2), slice(2, 3), slice(3, 5)]
