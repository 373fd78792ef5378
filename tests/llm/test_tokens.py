"""Token counts and packing against the tokenizer library itself."""

import struct
import zlib

import pytest
from tokenizers import Tokenizer

from salesmart.llm.packing import closest_fill, pack_documents, plan_sequences
from salesmart.llm.token_counts import with_token_counts
from salesmart.llm.word_encoder import default_vocabulary, whole_tokens, word_encoder

# Made-up texts with odd characters, special strings and long words.
TEXTS = [
    None,
    "",
    " \n\t ",
    "It's WE'LL ... 123 45.6!?",
    "a<|endoftext|>b <|startoftext|>",
    "x\x1cy\x00z\x7f a\xa0b",
    "Straße Éçeau Σας İ ﬁ é 日本語 текст",
    "z" * 5000,
    "the quick brown fox " * 3000,
    "the quick brown fox " * 3000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def test_encoder_equals_library_on_documents(spark, odd, library):
    texts = [row.text or "" for row in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    texts += [text or "" for text in TEXTS]
    encoder = word_encoder(default_vocabulary())
    for text, whole in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert encoder.encode(text) == struct.pack(f"<{len(whole.ids)}I", *whole.ids)


def test_counts_keep_rows_and_replace_clashing_columns(spark, library):
    rows = [(n % 9, text, "kept", -1) for n, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, note string, n_tokens long")
    counted = with_token_counts(documents, default_vocabulary()).collect()
    expected = sorted(
        (key, len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids))
        for key, text, _, _ in rows
    )
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in counted) == expected
    assert all(r.over_limit == (r.n_tokens > 2048) and r.note == "kept" for r in counted)
    assert with_token_counts(documents.limit(0), default_vocabulary()).count() == 0


def test_closest_fill_is_the_best_subset_with_the_longest_piece():
    assert closest_fill({7: 1, 5: 2, 4: 1, 2: 1}, 12) == {7: 1, 5: 1}
    assert sum(n * c for n, c in closest_fill({9: 3, 8: 3, 3: 5}, 20).items()) == 20
    assert closest_fill({30: 2}, 20) == {}
    places = plan_sequences({1500: 10, 548: 10, 2048: 3}, 2048)
    assert {place[0] for place in places} == {1500, 548, 2048}
    assert max(first + (end - begin) // copies for _, begin, end, copies, first, _ in places) == 13


@pytest.mark.parametrize("texts", [TEXTS, ["the quick brown fox " * 275] * 60, []])
def test_packing_places_every_id_once(spark, library, texts):
    documents = spark.createDataFrame([(n, t, 0) for n, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = [row.asDict() for row in pack_documents(documents, default_vocabulary()).collect()]
    ids = {n: [*library.encode(t or "", add_special_tokens=False).ids, 1] for n, t in enumerate(texts)}
    ends = dict.fromkeys(ids, 0)
    for piece in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        own = ids[piece["doc_id"]]
        assert piece["start"] == ends[piece["doc_id"]] and piece["doc_tokens"] == len(own)
        ends[piece["doc_id"]] += piece["length"]
        part = own[piece["start"] : ends[piece["doc_id"]]]
        assert piece["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
    assert ends == {n: len(own) for n, own in ids.items()}
    filled = {}
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert piece["offset"] == filled.get(piece["sequence_id"], 0)
        filled[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert all(length <= 2048 for length in filled.values())
    if len(texts) == 60:
        assert sum(filled.values()) > 0.95 * 2048 * len(filled)


def test_documents_are_cut_only_where_that_saves_sequences(spark):
    # Two documents fill most of one sequence each, and no cut makes do with fewer than two.
    for texts in (["the quick brown fox " * 275], ["the quick brown fox " * 400] * 2):
        documents = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
        assert pack_documents(documents, default_vocabulary()).count() == len(texts)


def test_whole_tokens_are_found_in_small_batches():
    """The library's answers for all words at once would stay in the memory of a Python worker."""
    tokenizer, sizes = Tokenizer.from_file(default_vocabulary()), []

    class Counting:
        get_vocab = tokenizer.get_vocab

        def encode_batch_fast(self, words, **options):
            sizes.append(len(words))
            return tokenizer.encode_batch_fast(words, **options)

    whole = whole_tokens(Counting())
    assert max(sizes) <= 1000 < len(whole) <= sum(sizes)
    assert all(tokenizer.encode(word, add_special_tokens=False).ids == [int.from_bytes(whole[word], "little")] for word in whole)
