import os
import random
from array import array

import pytest
import sentencepiece

from keycount.llm import sentencepieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(documents, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(6)
    pieces = [library.id_to_piece(rng.randrange(259, 32000)).replace("▁", " ") for _ in range(3000)]
    odd = [" ", "  ", " " * 15, " " * 40, "\n", "\t", "é", "字", "▁", "<s>", "<0x0A>", "😀", "\x00", "=", "́", "ß"]
    texts = [None, "", " ", "a", "a" * 5000, "=" * 3000, " " * 1000 + "x", "the " * 4000]
    for _ in range(1500):
        source = rng.choice([odd, pieces, "aeinrst ", "-=*#/ "])
        texts.append("".join(rng.choices(source, k=rng.randint(0, 40))))
    encoded = sentencepieces.encode_texts(documents(texts), model_file)
    rows = sentencepieces.decode_ids(encoded, model_file).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "")
        assert r.ids == ids, repr(texts[r.doc_id])
        assert r.text == library.decode(ids)


def test_any_ids_decode_as_in_the_library(spark, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(7)
    rows = [(i, [rng.randrange(3, rng.choice([259, 32000])) for _ in range(rng.randint(0, 12))]) for i in range(400)]
    rows.append((400, None))
    found = sentencepieces.decode_ids(spark.createDataFrame(rows, "doc_id bigint, ids array<int>"), model_file)
    for r in found.collect():
        assert r.text == library.decode(r.ids or [])


def test_empty_table(documents, model_file):
    assert sentencepieces.encode_texts(documents(["x"]).limit(0), model_file).collect() == []


def test_long_words_are_not_remembered(model_file):
    encode = sentencepieces.text_encoder(sentencepieces.PieceTable(model_file))
    rng = random.Random(8)
    encode(" ".join(["short", *("".join(rng.choices("abcdefgh", k=20_000)) for _ in range(3))]))
    remembered = [word for cell in encode.__closure__ if isinstance(cell.cell_contents, dict) for word in cell.cell_contents]
    assert remembered == ["short"]


def test_new_words_of_many_texts_are_encoded_together(model_file, monkeypatch):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(9)
    words = ["".join(rng.choices("aeinrst.,éè", k=rng.randint(1, 30))) for _ in range(3000)]
    texts = [rng.choice([" ", "  ", "\n"]).join(rng.choices(words, k=40)) for _ in range(300)]
    single = []

    def counted(table, encoder=sentencepieces.word_encoder):
        encode = encoder(table)
        return lambda word: single.append(word) or encode(word)

    monkeypatch.setattr(sentencepieces, "word_encoder", counted)
    table = sentencepieces.PieceTable(model_file)
    encode = sentencepieces.batch_encoder(table, sentencepieces.Merges(table))
    found = [array("i", ids).tolist() for ids in encode(texts)]
    assert found == library.encode(texts)
    assert set(single) <= {"▁", "\n"}
