"""Test byte-pair encoding against tiktoken, and token records against the tokenizers library."""

import base64
import hashlib
import json
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyhouse.llm import byte_pairs, queries, records
from tallyhouse.llm.texts import TextBatch
from tallyhouse.llm.tokenizing import TextEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_text,
)

RANKS_PATH = queries.tokenizer_path(queries.RANKS_FILE)
TOKENIZER_PATH = queries.tokenizer_path(queries.TOKENIZER_FILE)
TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 　'sa1.é—",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
    "漢",
    "🙂",
]

tricky_texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
    | st.text(max_size=20),
    min_size=1,
    max_size=8,
)


def build_tiktoken_encoding(ranks):
    pattern = byte_pairs.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def by_ranks():
    lines = map(bytes.split, Path(RANKS_PATH).read_bytes().splitlines())
    return build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    ).encode_ordinary


@pytest.fixture(scope="module")
def by_definition():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.Vocabulary.load(RANKS_PATH)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(TOKENIZER_PATH).read_text())


def encode_texts(vocabulary, texts):
    token_ids, offsets = vocabulary.encode(
        TextBatch.of([text.encode() for text in texts])
    )
    assert [text.decode() for text in vocabulary.decode(token_ids, offsets)] == texts
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]


@settings(deadline=None, max_examples=100, database=None)
@given(tricky_texts)
def test_vectorized_bpe_matches_tiktoken(vocabulary, by_ranks, texts):
    assert encode_texts(vocabulary, texts) == list(map(by_ranks, texts))


def test_bpe_matches_tiktoken_at_bucket_boundaries(vocabulary, by_ranks):
    rng = random.Random(0)
    lengths = [
        width + extra for width in (*byte_pairs.BUCKET_WIDTHS, 9000) for extra in (0, 1)
    ]
    alphabets = ("a", "theinr", "=-", "яé漢")
    texts = [
        "".join(rng.choices(alphabet, k=n)) for n in lengths for alphabet in alphabets
    ]
    assert encode_texts(vocabulary, texts) == list(map(by_ranks, texts))


def test_exact_vocabulary_match_is_single_token_without_merge_path():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"aa": 257}
    texts = ["abc", "abcd", "aaa"]
    expected = list(map(build_tiktoken_encoding(ranks).encode_ordinary, texts))
    assert encode_texts(byte_pairs.Vocabulary(ranks), texts) == expected


def test_dataframe_encode_decode_round_trips_each_row(spark, vocabulary, by_ranks):
    docs_df = documents(spark, EDGE_CASE_TEXTS).withColumn("ids", lit("mine"))
    result_df = byte_pairs.decode(
        byte_pairs.encode(docs_df.union(docs_df), vocabulary), vocabulary
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS for _ in range(2)]
    assert collect_column_by_id(result_df, "ids") == list(map(by_ranks, texts))
    assert collect_column_by_id(result_df, "decoded") == [
        text.encode() for text in texts
    ]
    assert byte_pairs.encode(documents(spark, []), vocabulary).collect() == []


def test_decode_rejects_unknown_token_ids(vocabulary):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode(np.array([1, -1]), np.array([0, 2]))


@settings(deadline=None, max_examples=300, database=None)
@given(tricky_texts)
def test_distinct_word_encoding_matches_full_text_encoding(
    encoder, by_definition, texts
):
    token_ids = encoder.encode(TextBatch.of([text.encode() for text in texts]))
    assert [doc_tokens.tolist() for doc_tokens in token_ids] == list(
        map(by_definition, texts)
    )


def test_trailing_space_does_not_cross_document_boundary():
    tokenizer_config = json.loads(Path(TOKENIZER_PATH).read_text())
    model = tokenizer_config["model"]
    model["vocab"]["ĠĠ"], model["merges"] = len(model["vocab"]), [["Ġ", "Ġ"]]
    token_ids = TextEncoder(json.dumps(tokenizer_config)).encode(
        TextBatch.of([b"a  ", b"b"])
    )
    assert token_ids[0].tolist() == [model["vocab"]["a"], model["vocab"]["ĠĠ"]]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = queries.tokenizer_path("word_bpe_49k.json")
    text = "Two  Words, again"
    (token_ids,) = TextEncoder(Path(path).read_text()).encode(
        TextBatch.of([text.encode()])
    )
    assert (
        token_ids.tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


def test_records_round_trip_with_and_without_shuffling(spark, tmp_path, by_definition):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(30, seed) for seed in range(60)),
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(500, 500 - len(texts) + 3, -1), -3, -3, None]
    docs_df = documents(spark, texts, doc_ids)
    output_dir = str(tmp_path / "token ids [1]")
    docs_df = docs_df.withColumn("start", lit(1))
    records.write_records(docs_df, output_dir, TOKENIZER_PATH, 7, shard_bytes=500)
    expected, start = [], 0
    for doc_id, text in sorted(zip(doc_ids[:-1], texts)):
        token_ids = [*by_definition(text), 7]
        expected.append((doc_id, start, len(token_ids), token_ids))
        start += len(token_ids)

    # Simulate a partial shard left behind by a failed task.
    Path(output_dir, "abandoned.records").write_bytes(b"half a record")
    assert (
        sorted(map(tuple, records.read_records(spark, output_dir).collect()))
        == expected
    )
    first_read, second_read = (
        records.read_records(spark, output_dir, shuffle_seed=1).collect()
        for _ in range(2)
    )
    assert sorted(map(tuple, first_read)) == expected != list(map(tuple, first_read))
    assert first_read == second_read
    with pytest.raises(FileExistsError):
        records.write_records(docs_df, output_dir, TOKENIZER_PATH, 7)


def test_detects_corrupt_and_truncated_records(spark, tmp_path):
    # The corruption is injected deliberately.
    record = records.frame_record(b"payload")
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + b"\xee" + record[offset + 1 :],
        ):
            with pytest.raises(records.CorruptRecord):
                records.unframe_record(corrupted)
    records.write_records(
        documents(spark, ["some text"]), str(tmp_path), TOKENIZER_PATH, 1 << 20
    )
    assert records.read_records(spark, str(tmp_path)).first().ids[-1] == 1 << 20
    (shard,) = tmp_path.glob("*.records")
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        records.read_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    records.write_records(documents(spark, []), str(tmp_path), TOKENIZER_PATH, 0)
    assert records.read_records(spark, str(tmp_path)).collect() == []


def test_query_checksums_match_reference_tokenizers(
    spark, data_root, by_ranks, by_definition
):
    data_dir = data_root / "sf0.01"
    expected_round_trips = []
    expected_records = []
    start = 0
    for row in (
        pq.read_table(data_dir / "documents.parquet").sort_by("doc_id").to_pylist()
    ):
        token_ids = by_ranks(row["text"])
        hash_inputs = (",".join(map(str, token_ids)), row["text"])
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs]
        expected_round_trips.append((row["doc_id"], len(token_ids), *digests))
        token_ids = np.array([*by_definition(row["text"]), 0], "<u4")
        expected_records.append(
            (row["doc_id"], start, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        start += len(token_ids)
    assert (
        sorted(queries.byte_pair_round_trip(spark, str(data_dir)).collect())
        == expected_round_trips
    )
    assert (
        sorted(queries.token_records(spark, str(data_dir)).collect())
        == expected_records
    )
