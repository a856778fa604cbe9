import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.arrays import WordBatch
from tests.llm.texts import split_words

PIECES = st.sampled_from(["abcdefgh", "12345678", *"aé\0 \n"])


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.lists(PIECES).map("".join), min_size=1))
def test_word_hashes_are_consistent_and_collision_free(texts):
    words = [word for text in texts for word in split_words(text)]
    hashes = WordBatch(pa.array(texts)).hashes().tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
