"""Tokenizing jobs against the public libraries."""

from __future__ import annotations

import hashlib
import os
import struct
import zlib

import pytest
from pyspark.sql import functions as F

from skyledger.llm import token_files
from skyledger.llm.byte_pairs import PATTERN, BytePairs, decode_ids, encode_texts, merged_parts
from skyledger.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def documents(spark, odd_texts):
    rows = [(i * 3, text, "extra") for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_byte_pairs_match_the_library_and_decode(spark, documents, odd_texts, tokenizers_dir):
    import tiktoken

    path = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=BytePairs.load(path).ranks, special_tokens={})
    rows = decode_ids(encode_texts(documents, path), path).orderBy("doc_id").collect()
    assert [row.ids for row in rows] == [library.encode_ordinary(text or "") for text in odd_texts]
    assert [bytes(row.decoded).decode() for row in rows] == [text or "" for text in odd_texts]


def test_equal_ranks_merge_from_left_to_right():
    pairs = BytePairs({b"a": 0, b"b": 1, b"aa": 2, b"aab": 3, b"ab": 4})
    assert pairs.encode("aaab") == [2, 4]
    assert pairs.encode("aaaaa") == [2, 2, 0]


def test_token_counts_match_the_library(documents, odd_texts, tokenizers_dir):
    import sentencepiece

    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = count_tokens(documents, path, limit=50).orderBy("doc_id").collect()
    for row, text in zip(rows, odd_texts):
        expected = len(library.encode(text or ""))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((text or "").encode()), expected, expected > 50)
        assert len(library.encode((text or "")[: row.fitting_chars])) <= 50


def test_record_files_hold_every_id_in_order(spark, documents, odd_texts, tokenizers_dir, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    token_files.write_records(documents, path, 2, str(tmp_path / "records"), documents_per_file=4)
    index = token_files.read_index(spark, str(tmp_path / "records"))
    rows = token_files.token_positions(index).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(path), 0
    for i, (row, text) in enumerate(zip(rows, odd_texts, strict=True)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (i * 3, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    assert len({row.file for row in rows}) > 1


def test_a_damaged_record_is_reported():
    data = bytearray(token_files.frame(7, b"\x01\x00\x02\x00", 2) + token_files.END_MARK)
    assert [(doc_id, ids.tolist()) for _, _, doc_id, ids in token_files.records(memoryview(data))] == [(7, [1, 2])]
    data[22] ^= 1  # made-up damage
    with pytest.raises(token_files.DamagedRecord):
        list(token_files.records(memoryview(data)))


def test_empty_tables(spark, documents, tokenizers_dir, tmp_path):
    none = documents.where("false")
    ranks, pieces = (os.path.join(tokenizers_dir, name) for name in ("byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"))
    assert encode_texts(none, ranks).count() == count_tokens(none, pieces).count() == 0
    token_files.write_records(none, os.path.join(tokenizers_dir, "byte_bpe_50k.json"), 2, str(tmp_path / "none"))
    assert token_files.token_positions(token_files.read_index(spark, str(tmp_path / "none"))).count() == 0


def test_files_are_in_order_of_their_documents_whatever_their_names(spark):
    rows = [("part-100000-x", 30, 0, 5), ("part-99999-x", 10, 0, 2), ("part-99999-x", 20, 40, 3), ("part-100001-x", 40, 0, 1)]
    index = spark.createDataFrame(rows, "file string, doc_id long, offset long, n_tokens long")
    found = token_files.token_positions(index).select("doc_id", "start").collect()
    assert sorted(map(tuple, found)) == [(10, 0), (20, 2), (30, 5), (40, 10)]


def test_digest_of_ids_is_of_decimal_numbers(spark):
    row = spark.createDataFrame([([5, 12],)], "ids array<int>").select(F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)).first()
    assert row[0] == hashlib.sha256(b"5,12").hexdigest()


def test_corpus_records_can_be_read_at_their_offsets(spark, tokenizers_dir, tmp_path):
    spark.createDataFrame([(i, f"text {i} " * i) for i in range(6)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = token_files.tokenized_corpus(spark, str(tmp_path)).collect()
    assert len(rows) == 6
    for row in rows:
        with open(row.file.removeprefix("file:"), "rb") as file:
            file.seek(row.offset)
            _, _, doc_id, ids = next(token_files.records(memoryview(file.read())))
        assert (doc_id, len(ids), zlib.crc32(ids.astype("<u4"))) == (row.doc_id, row.n_tokens, row.ids_crc32)


def test_words_merged_together_equal_the_library(tokenizers_dir):
    import random

    import tiktoken

    pairs = BytePairs.load(os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    draw = random.Random(2)
    letters = ["etaoin", "abcdefghijklmnopqrstuvwxyz", "aab", "éàçêü", "abАБвг龘\U0001f600"]
    words = ["", *("".join(draw.choices(draw.choice(letters), k=draw.choice([1, 2, 5, 9, 40, 300]))) for _ in range(4000))]
    found = [list(memoryview(ids).cast("i")) for ids in pairs.merge(words)]
    assert found == [library._encode_single_piece(word) if word else [] for word in words]


def test_digests_are_those_of_the_ids_and_the_text(documents, odd_texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")
    rows = encode_texts(documents, path, results=("ids", "n_tokens", "ids_sha256", "decoded_sha256")).orderBy("doc_id").collect()
    for row, text in zip(rows, odd_texts, strict=True):
        assert row.n_tokens == len(row.ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, row.ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_parts_are_joined_as_the_library_encodes_whole_texts(odd_texts, tokenizers_dir):
    import tiktoken
    from tokenizers import Tokenizer

    texts = [
        *odd_texts, "Été, là. Élan\nNew line, Ġwise Ċ.\n\nTwo \n lines\n", "\nFirst", "end\n", "a.\n'll be, no\tb \r c", "ĳssel ǅ ʰ 12,5 x,y it's.",
        "long " + "龘" * 150 + " long " + "龘" * 150, "▁ a\n▁b", "",
    ]
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library, parts = Tokenizer.from_file(path), token_files._encoded_parts(path, 2)
    pairs = BytePairs.load(os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken"))
    other, merged = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=pairs.ranks, special_tokens={}), merged_parts(pairs, limit=20)
    for _ in range(3):  # with empty, filled and restarted tables
        assert [list(memoryview(ids).cast("H")) for ids in parts.encode(texts)] == [library.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert [list(memoryview(ids).cast("i")) for ids in merged.encode(texts)] == [other.encode_ordinary(text or "") for text in texts]


def test_encoding_a_block_of_texts_takes_little_memory(tokenizers_dir):
    import random
    import tracemalloc

    merged = merged_parts(BytePairs.load(os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken")))
    draw = random.Random(5)
    words = ["".join(draw.choices("etaoinshrdlu", k=6)) for _ in range(2000)]
    texts = [" ".join(draw.choices(words, k=1000)) for _ in range(500)]
    merged.encode(texts[:20])
    tracemalloc.start()
    found = merged.encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Beyond the result: less than three bytes for each one of the texts.
    assert peak - sum(map(len, found)) < 3 * sum(map(len, texts))
