"""Token counts, pieces and packing against the vocabularies' own libraries."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from tests.llm.rows import documents, empty, odd_documents, prose
from tokenizers import Tokenizer

from eventmart.llm import piece_encoding
from eventmart.llm.packing import packed, piece_lengths
from eventmart.llm.piece_encoding import decoded, encoded
from eventmart.llm.token_counts import token_counts


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def scrambled(n):
    """Made-up texts of letters, marks and white space that exercise every splitting rule."""
    random_ = random.Random(5)
    return ["".join(random_.choice("abthein's1é É\n\t  !▁.日") for _ in range(random_.randint(0, 60))) for _ in range(n)]


def texts_of(df):
    return [(r["doc_id"], r["text"] or "") for r in df.collect()]


def test_token_counts_are_the_librarys(spark):
    docs = odd_documents(spark).union(documents(spark, scrambled(400), 100))
    library = Tokenizer.from_file(file("word_bpe_49k.json"))
    want = sorted((i or -1, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts_of(docs))
    got = token_counts(docs, file("word_bpe_49k.json"), limit=100).collect()
    assert sorted((r["doc_id"] or -1, r["n_bytes"], r["n_tokens"]) for r in got) == want
    assert all(r["over_limit"] == (r["n_tokens"] > 100) for r in got)
    assert token_counts(empty(spark), file("word_bpe_49k.json")).count() == 0


def test_pieces_without_dropout_are_the_librarys(spark):
    docs = documents(spark, [t.replace("▁", "") for t in scrambled(300)])
    library = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    got = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in encoded(docs, file("piece_bpe_32k.model"), 0.0).collect()}
    assert got == {i: library.encode(t) for i, t in texts_of(docs)}


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_pieces_vary_with_the_seed_and_decode_to_the_text(spark, dropout):
    docs, model = odd_documents(spark).union(documents(spark, scrambled(100) + [prose(i) for i in range(20)], 100)), file("piece_bpe_32k.model")
    rows = decoded(encoded(docs, model, dropout, seed=1), model)
    assert sorted((r["doc_id"] or -1, r["text"]) for r in rows.collect()) == sorted((i or -1, t) for i, t in texts_of(docs))
    checked = encoded(docs, model, dropout, seed=1, verify=True)
    assert checked.count() == docs.count() and checked.filter("lossless").count() == docs.count()
    one, again, other = ({r["doc_id"]: r["ids"] for r in encoded(docs, model, dropout, seed=s).collect()} for s in (1, 1, 2))
    assert one == again
    assert (one != other) == (dropout < 1)
    assert encoded(empty(spark), model).count() == 0


def test_every_use_of_a_word_has_its_own_skips(spark):
    docs, model = documents(spark, ["understanding " * 2000] * 2), file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    one, other = (np.frombuffer(r["ids"], "<u4").tolist() for r in encoded(docs, model, 0.1).orderBy("doc_id").collect())
    assert one != other
    ways = {" ".join(library.id_to_piece(ids)).replace(" ▁", "\n▁") for ids in (one, other)}
    assert len({word for text in ways for word in text.split("\n")}) > 20


def test_remembered_words_change_no_pieces(monkeypatch):
    with open(file("piece_bpe_32k.model"), "rb") as model:
        model = model.read()
    texts, names = [prose(i) for i in range(40)] + scrambled(40), np.arange(80).astype(np.uint64)
    for dropout in (0.0, 0.1, 0.6):
        monkeypatch.setattr(piece_encoding, "SHORT", 16)
        warm = piece_encoding.PieceEncoder(model, dropout, 3)
        warm.encode(texts[::-1], names)
        want = warm.encode(texts, names)
        monkeypatch.setattr(piece_encoding, "SHORT", 0)
        assert piece_encoding.PieceEncoder(model, dropout, 3).encode(texts, names) == want


def test_packing_holds_every_token_once(spark):
    docs = odd_documents(spark).filter("doc_id is not null").distinct().union(documents(spark, scrambled(300), 100))
    library = Tokenizer.from_file(file("byte_bpe_50k.json"))
    rows = packed(docs, file("byte_bpe_50k.json"), end_id=1, longest=256).collect()
    parts = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == len(parts.setdefault(r["doc_id"], [])) and r["length"] == len(ids) and r["offset"] == 0
        parts[r["doc_id"]] += ids
    assert parts == {i: [*library.encode(t, add_special_tokens=False).ids, 1] for i, t in texts_of(docs)}
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert packed(empty(spark), file("byte_bpe_50k.json")).count() == 0


def test_piece_lengths_are_powers_of_two():
    for n in range(1, 300):
        lengths = piece_lengths(n, 64)
        assert sum(lengths) == n and all(x & (x - 1) == 0 and x <= 64 for x in lengths)
        assert len(lengths) == n // 64 + bin(n % 64).count("1")
