"""Test BPE and token files against the `tokenizers` library, using synthetic text and deliberately corrupted files."""

import hashlib
import io
import os
import random
import struct
import zlib
from dataclasses import replace
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.comparison import as_tuples, sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_last,
    make_edge_case_documents,
    prose,
)
from tillbook.llm import bpe, jobs, seekable, word_memory
from tillbook.llm.encoder import Encoder
from tillbook.llm.merge_trees import MergeTable
from tillbook.llm.token_files import read_token_files, write_token_files

CHARACTERS = " \n\t\r\x1c\x85\xa0\u2003\u3000.,'!aé\u0301字1٣😀\0"
ASSIGNED_UNICODE_PLANES = (0, 1, 2, 3, 14)
TEXT_FRAGMENTS = [*CHARACTERS, "  ", "'s", "'ll", "the", "<|endoftext|>", "<|end"]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(
    st.characters(max_codepoint=0x52F)
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(jobs.get_default_tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load(jobs.get_default_tokenizer_path())


@pytest.fixture(scope="module")
def encoders() -> list:
    path = jobs.get_default_tokenizer_path()
    return [bpe.Vocabulary.load(path), Encoder(Path(path).read_text(encoding="utf-8"))]


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_merge_table_merges_leftmost_lowest_rank_pair_first():
    rng = random.Random(1)
    pairs = list(
        dict.fromkeys(
            (rng.randrange(3 + n // 3), rng.randrange(3 + n // 3)) for n in range(60)
        )
    )
    merges = MergeTable(
        {pair: rank for rank, pair in enumerate(pairs)}, list(range(3, 3 + len(pairs)))
    )
    words = [
        rng.choices(range(3), k=length)
        for length in [*range(1, 70), 500]
        for _ in range(5)
    ]
    expected = []
    for word in map(list, words):
        while candidates := [
            (merges.ranks[pair], index)
            for index, pair in enumerate(pairwise(word))
            if pair in merges.ranks
        ]:
            rank, index = min(candidates)
            word[index : index + 2] = [merges.results[rank]]
        expected += word
    assert (
        merges.apply(np.concatenate(words), np.cumsum([0, *map(len, words)])).tolist()
        == expected
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.none() | TEXTS, min_size=1, max_size=6))
@example(["a" * 50_001, "=" * 9999, " " * 999 + "x", "\n" * 77])
def test_both_encoders_match_reference(library, encoders, texts):
    for encoder in encoders:
        actual = encoder.encode(pa.array(["unseen", *texts], pa.string())[1:])
        assert actual.to_pylist() == [
            reference_token_ids(library, text) for text in texts
        ]


@pytest.mark.parametrize("neighbour", ["a", "1"])
def test_pre_tokenization_matches_reference_for_every_character(
    library, vocabulary, neighbour
):
    for plane in ASSIGNED_UNICODE_PLANES:
        text = neighbour.join(
            chr(code)
            for code in range(plane << 16, (plane + 1) << 16)
            if code not in bpe.SURROGATES
        )
        expected = [
            text[start:end]
            for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert vocabulary.piece.findall(text) == expected


def test_encoding_matches_reference_for_letters_newer_than_its_unicode_tables(
    library, encoders
):
    texts = [
        f"x{letter}'s {letter}'ll" for letter in "\u088f\ua7ce\U000323b0\U00011de0"
    ]
    for encoder in encoders:
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            reference_token_ids(library, text) for text in texts
        ]


def test_full_word_cache_with_hash_collisions_does_not_affect_encoding(
    library, monkeypatch
):
    monkeypatch.setattr(word_memory, "SLOT_BITS", 2)
    monkeypatch.setattr(word_memory, "MAX_REMEMBERED_BYTES", 5000)
    small_cache_vocabulary = bpe.Vocabulary.load(jobs.get_default_tokenizer_path())
    for text in map(prose, range(10)):
        assert small_cache_vocabulary.encode(pa.array([text])).to_pylist() == [
            reference_token_ids(library, text)
        ]


def test_edge_case_rows_round_trip_through_bpe(spark, library, vocabulary):
    decoded_df = bpe.with_decoded_text(
        bpe.with_token_ids(make_edge_case_documents(spark), vocabulary), vocabulary
    )
    expected = [
        (doc_id, reference_token_ids(library, text), text or "", "extra")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted_tuples(
        decoded_df.select("doc_id", "ids", "decoded", "name")
    ) == sort_nulls_last(expected)
    assert bpe.with_token_ids(documents(spark, []), vocabulary).collect() == []


def test_verify_raises_when_decoded_text_differs_from_input(spark, vocabulary):
    zeroed_spellings = replace(
        vocabulary.spellings, content=np.zeros_like(vocabulary.spellings.content)
    )
    with pytest.raises(PythonException, match="does not decode its own tokens"):
        bpe.with_token_ids(
            documents(spark, [(1, "a")]),
            replace(vocabulary, spellings=zeroed_spellings),
            verify=True,
        ).collect()


def test_decoding_arbitrary_ids_matches_reference(spark, library, vocabulary):
    rng = random.Random(2)
    id_sequences = [
        rng.choices([*range(90, 260), 50_256, 99_999], k=20) for _ in range(100)
    ]
    tokens_df = documents(
        spark,
        enumerate([*id_sequences, None, [None, -1, 64]]),
        "doc_id BIGINT, ids ARRAY<INT>",
    )
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_sequences),
        "",
        "a",
    ]
    assert sorted_tuples(
        bpe.with_decoded_text(tokens_df, vocabulary).drop("ids")
    ) == list(enumerate(expected))


def test_non_byte_level_tokenizer_is_rejected_by_vocabulary_but_supported_by_encoder():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.load(str(path))
    actual = Encoder(path.read_text(encoding="utf-8")).encode(
        pa.array([prose(1), None])
    )
    assert actual.to_pylist() == [
        reference_token_ids(Tokenizer.from_file(str(path)), prose(1)),
        [],
    ]


def test_round_trip_reports_match_reference_on_sample_corpus(spark, library, data_dir):
    source = str(data_dir / "sf0.001")
    rows = sorted_tuples(
        pq.read_table(f"{source}/documents.parquet", columns=["doc_id", "text"])
    )
    encoded = [reference_token_ids(library, text) for _, text in rows]
    assert sorted_tuples(jobs.bpe_round_trip(spark, source)) == [
        (
            doc_id,
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(rows, encoded)
    ]
    offsets = accumulate((len(ids) + 1 for ids in encoded), initial=0)
    assert sorted_tuples(jobs.token_files_round_trip(spark, source)) == [
        (doc_id, offset, len(ids) + 1, zlib.crc32(packed([*ids, 0])))
        for (doc_id, _), ids, offset in zip(rows, encoded, offsets)
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("end_id", [0, 70_000], ids=["two bytes", "four bytes"])
def test_edge_case_rows_round_trip_through_token_files_in_order(
    spark, library, target, end_id
):
    manifest_df = write_token_files(
        make_edge_case_documents(spark),
        target,
        jobs.get_default_tokenizer_path(),
        end_id,
        tokens_per_file=3,
    )
    Path(target, "tokens-00000000-00000000-of-a-lost-task.zst").write_bytes(
        b"unfinished"
    )
    offsets, doc_ids, ids = zip(
        *sorted_tuples(read_token_files(spark, target).select("start", "doc_id", "ids"))
    )
    assert sort_nulls_last(zip(doc_ids, ids)) == sort_nulls_last(
        (doc_id, [*reference_token_ids(library, text), end_id])
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert list(offsets) == list(accumulate(map(len, ids[:-1]), initial=0))
    assert manifest_df.count() > 8

    requested_ids_df = documents(
        spark, [(6,), (6,), (1,), (None,), (404,)], "doc_id BIGINT"
    )
    expected = [row for row in zip(doc_ids, offsets, ids) if row[0] in (1, 6)]
    assert sorted_tuples(read_token_files(spark, target, requested_ids_df)) == expected


def test_lookup_by_doc_id_supports_full_bigint_range(spark, target):
    doc_ids = [-(2**63), -5, 0, 1, 2, 2**20, 2**40, 2**63 - 1]
    docs_df = documents(spark, [(doc_id, "tea") for doc_id in doc_ids])
    write_token_files(
        docs_df, target, jobs.get_default_tokenizer_path(), end_id=0, tokens_per_file=6
    )
    requested_ids_df = documents(
        spark, list(zip([*doc_ids[:3], 3, *doc_ids[5:]])), "doc_id BIGINT"
    )
    result_df = read_token_files(spark, target, requested_ids_df).select("doc_id")
    assert sorted_tuples(result_df) == list(zip(doc_ids[:3] + doc_ids[5:]))


def test_empty_corpus_can_be_read_but_not_overwritten(spark, target):
    empty_df = documents(spark, [])
    write_token_files(empty_df, target, jobs.get_default_tokenizer_path(), end_id=0)
    assert (
        as_tuples(read_token_files(spark, target))
        == as_tuples(read_token_files(spark, target, empty_df))
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, target, jobs.get_default_tokenizer_path(), end_id=0)


def serialize_three_documents() -> bytes:
    stream = io.BytesIO()
    writer = seekable.Writer(stream, id_bytes=4)
    for doc_id in (None, 0, 9):
        writer.add(doc_id, np.array([doc_id or 0, 1234, 56789]))
    writer.finish()
    return stream.getvalue()


def test_standard_zstd_reader_returns_only_token_ids():
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(serialize_three_documents()), read_across_frames=True
    )
    assert reader.read() == packed([0, 1234, 56789, 0, 1234, 56789, 9, 1234, 56789])


def test_corrupt_frame_is_detected_without_affecting_other_frames():
    content = serialize_three_documents()
    reader = seekable.Reader(
        io.BytesIO(content.replace(packed([56789]), packed([56788]), 1))
    )
    assert (reader.doc_ids, reader.read(2)) == ([None, 0, 9], packed([9, 1234, 56789]))
    with pytest.raises(seekable.CorruptFileError, match="frame 0"):
        reader.read(0)
    wrong_id_content = content.replace(
        struct.pack("<q?", 9, True), struct.pack("<q?", 8, True)
    )
    for corrupt_content in (b"", content[:-1], content[1:], wrong_id_content):
        with pytest.raises(seekable.CorruptFileError):
            seekable.Reader(io.BytesIO(corrupt_content))
