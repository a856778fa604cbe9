from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm.packing import (
    assemble_sequences,
    default_tokenizer_file,
    pack_documents,
)
from ledgerloom.llm.tokenization import TextEncoder
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS

PIECES = [*"ab  \n\t'.1é中😀 \u0085　", "'s", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(default_tokenizer_file()))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (
        default_tokenizer_file().with_name(request.param).read_text(encoding="utf-8")
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES), max_size=30).map("".join),
        min_size=2,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    batches = encoder.encode([pa.array(texts[:1]), pa.array(texts)[1:]])
    actual = [
        token_ids.tolist()
        for ids, offsets in batches
        for token_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_chunks_fill_sequences_and_reconstruct_documents(
    documents, tokenizer, sample_rows
):
    rows = sample_rows + EDGE_CASE_ROWS
    chunks_df = pack_documents(
        documents(rows, "start", "ids", *CONFLICTING_COLUMN_NAMES), sequence_length=100
    )
    position, reconstructed = 0, []
    for chunk in sorted(
        chunks_df.collect(), key=lambda row: (row.sequence_id, row.offset)
    ):
        assert divmod(position, 100) == (chunk.sequence_id, chunk.offset)
        assert (
            0 < chunk.length == len(decode_token_ids(chunk.ids)) <= 100 - chunk.offset
        )
        if chunk.start == 0:
            reconstructed.append([chunk.doc_id, chunk.doc_tokens])
        assert chunk.start == len(reconstructed[-1]) - 2
        reconstructed[-1] += decode_token_ids(chunk.ids)
        position += chunk.length
    encoded = (
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in rows
    )
    assert Counter(map(tuple, reconstructed)) == Counter(
        (n, len(ids) + 1, *ids, 1) for n, ids in encoded
    )


@pytest.mark.parametrize("count, last", [(9, [1, 1, 1, 7, 7, 7]), (10, [1, 1, 1, 1])])
def test_last_sequence_is_padded_unless_length_is_power_of_two(documents, count, last):
    chunks_df = pack_documents(
        documents([(n, "") for n in range(count)]), sequence_length=6
    )
    full, partial = (
        assemble_sequences(chunks_df, 6, pad_id=7).orderBy("sequence_id").collect()
    )
    assert [(boundary.offset, boundary.doc_id) for boundary in full.boundaries] == [
        (n, n) for n in range(6)
    ]
    assert (decode_token_ids(full.ids), decode_token_ids(partial.ids)) == (
        [1] * 6,
        last,
    )


def test_empty_input(documents):
    assert pack_documents(documents([])).collect() == []
