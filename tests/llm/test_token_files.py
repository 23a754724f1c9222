"""Token files: every id comes back, from anywhere in the corpus."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from pennant.llm import token_files
from pennant.llm.jobs import byte_bpe_json

SCHEMA = "doc_id long, text string, start long, part long"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_codes_give_any_token():
    rng = np.random.default_rng(5)
    for ids in (rng.integers(0, 50257, 5000), rng.integers(0, 256, 64), rng.integers(0, 1 << 32, 200), np.zeros(0), np.array([0, 255, 256, 65536])):
        ids = ids.astype(np.uint32)
        f = token_files.TokenFile(token_files.TokenFile.build(3, 4, [(8, ids[:10]), (None, ids[10:])]))
        assert (f.part, f.number, f.known.tolist()) == (3, 4, [True, False])
        at = rng.permutation(len(ids))
        assert f.tokens(at).tolist() == ids[at].tolist()
    with pytest.raises(ValueError):
        token_files.TokenFile(bytes(100))


def test_pieces_are_encoded_as_the_whole_text(tokenizer):
    encoder = token_files.Encoder(byte_bpe_json())
    spaces = [" ", "  ", "\n", " \n ", "\t\t x", " ", " 　", "\x85", "\x1c ", " ", "\x0b", ""]
    words = ["it's", "don't 'll", "a1b", "1 234", "été", "漢字", "\U0001f600!", "<|endoftext|>", "...", "_x_", "'", "\x00"]
    texts = [a + x + b + y + c for x in spaces for y in spaces for a, b, c in zip(words, words[3:] + words[:3], words[7:] + words[:7])]
    texts += [" ".join(texts), "x" * 20_000, " " * 5_000, ""]
    for text, ids in zip(texts, encoder.ids(texts)):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.ids([""])[0].tolist() == []


def test_a_word_is_encoded_once_whatever_follows_it(tokenizer):
    encoder = token_files.Encoder(byte_bpe_json())
    texts = ["a word, a word. a word's a word1 a wordé", "it don't a  word;\n word!"]
    for text, ids in zip(texts, encoder.ids(texts)):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert [piece for piece in encoder.known if piece.startswith(" word")] in ([" word", " wordé"], [" wordé", " word"])


def test_files_hold_all_documents_in_order(spark, tokenizer, tmp_path):
    texts = [(5, "five words are in here"), (3, None), (4, ""), (None, "no id"), (9, "twice"), (9, "twice"), (9, "thrice"),
             (1 << 60, "a far id " * 3000), *((i, f"number {i}") for i in range(100, 160))]
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(spark.createDataFrame([(*t, 1, 2) for t in texts], SCHEMA), byte_bpe_json(), folder, file_tokens=50)
    found = sorted(token_files.read_documents(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in texts), key=lambda i: -1 if i is None else i)
    encoded = sorted((-1 if i is None else i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in texts)
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in found]
    assert sorted((-1 if r.doc_id is None else r.doc_id, x) for r, x in zip(found, ids)) == encoded
    assert [r.start for r in found] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    corpus = [x for doc in ids for x in doc]
    for start, length in ((0, 10), (45, 300), (len(corpus) - 5, 100), (len(corpus), 5)):
        assert token_files.read_range(spark, folder, start, length).tolist() == corpus[start:start + length]


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(spark.createDataFrame([], SCHEMA), byte_bpe_json(), folder)
    assert token_files.read_documents(spark, folder).count() == 0


def test_a_range_holds_the_same_tokens_as_single_reads():
    ids = np.random.default_rng(5).choice(np.array([0, 7, 255, 256, 50_000, 70_000, 1 << 31], "<u4"), 1000)
    f = token_files.TokenFile(token_files.TokenFile.build(0, 0, [(1, ids)]))
    for first, end in ((0, 1000), (0, 0), (63, 64), (64, 65), (1, 129), (640, 1000), (999, 1000), (1000, 1000)):
        assert f.between(first, end).tolist() == f.tokens(np.arange(first, end)).tolist() == ids[first:end].tolist()
