import os

import numpy as np
import pytest
import tiktoken

from tracelens.llm import byte_bpe

#: Made-up texts with odd characters, special-token strings and long runs.
TEXTS = [None, "", "Hello world's 12 tokens, it's fine!", "<|endoftext|> <unk> ▁", " \n\n\t x  y　z \x1c\x85a ", "a" * 5000,
         "日本語 🙂🙂 ñandú", "\x00\x01", " " * 700, "tab\tand  two  spaces "]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_equal_tiktoken_and_decode_back(documents, vocabulary):
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks={entry: rank for rank, entry in enumerate(vocabulary)})
    encoded = byte_bpe.encode_texts(documents(enumerate(TEXTS)), vocabulary)
    for row in byte_bpe.decode_ids(encoded, vocabulary).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode() and row.n_tokens == len(row.token_ids) // 4


def test_empty_table_and_broken_vocabulary(documents, vocabulary):
    assert byte_bpe.encode_texts(documents([(1, "a")]).limit(0), vocabulary).count() == 0
    with pytest.raises(ValueError):
        byte_bpe.sentencepiece_model([b"a", b"b"])
