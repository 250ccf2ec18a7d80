import hashlib
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer, decoders

from barwright.llm import bpe, queries
from tests.building import values
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_row_occurrences,
    documents,
    generate_text,
    make_documents_from_texts,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "It's 2024, isn't it?  WE'LL see...",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "e\u0301 \u0301e ΟΔΟΣ \u3000\u00a0 \x1c\x1f \u200b 漢字",
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return queries.load_word_tokenizer(spark)


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("block_words", [bpe.BLOCK_WORDS, 50])
def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(
    spark, tokenizer, block_words
):
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(EDGE_CASE_TEXTS, 100)]
    docs = with_conflicting_columns(documents(spark, rows)).coalesce(2)
    encoded = bpe.encode(docs, tokenizer, block_words).selectExpr(
        "*", "token_ids as ids"
    )
    expected = Counter(
        (doc_id, tuple(ids), tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in (
            (row[0], encode_token_ids(tokenizer, row[1])) for row in rows
        )
    )
    assert (
        count_row_occurrences(
            bpe.decode(encoded, tokenizer), "doc_id", "ids", "decoded"
        )
        == expected
    )


@pytest.mark.parametrize("distinct", [20_000, 80_000])
def test_shard_size_is_independent_of_corpus_size(
    spark, tokenizer, monkeypatch, distinct
):
    texts = [" ".join(map(str, range(n, n + 200))) for n in range(0, distinct, 100)]
    docs = make_documents_from_texts(spark, texts)
    repartition_inputs = []
    original_repartition = type(docs).repartition
    monkeypatch.setattr(
        type(docs),
        "repartition",
        lambda *args: repartition_inputs.append(args[0]) or original_repartition(*args),
    )
    encoded = bpe.encode(docs, tokenizer, shard_words=1000)
    words_by_shard = defaultdict(set)
    for _, shard, compressed_words in repartition_inputs[0].collect():
        words_by_shard[shard].update(zstandard.decompress(compressed_words).split())
    assert 800 < max(map(len, words_by_shard.values())) < 1250
    assert sum(map(len, words_by_shard.values())) == distinct + 100
    assert values(encoded, "token_ids", by=["doc_id"]) == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_null_and_blank_texts_produce_no_tokens(spark, tokenizer):
    encoded = bpe.encode(make_documents_from_texts(spark, [None, " "]), tokenizer)
    assert values(encoded, "token_ids", by=["doc_id"]) == [[], []]


def test_shuffles_only_by_block_and_shard(spark, tokenizer):
    decoded = bpe.decode(
        bpe.encode(make_documents_from_texts(spark, [generate_text(20, 0)]), tokenizer),
        tokenizer,
    )
    plan = decoded._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["block", "shard"]
    assert spark.catalog.listTables() == []


def test_decode_skips_unknown_ids_and_applies_decoder(spark, tokenizer):
    tokenizer_with_decoder = Tokenizer.from_str(tokenizer.to_str())
    tokenizer_with_decoder.decoder = decoders.BPEDecoder()
    rows = [
        (0, [None, 10**6, *encode_token_ids(tokenizer, "kalomire tu")]),
        (1, []),
        (2, None),
    ]
    encoded = with_conflicting_columns(
        spark.createDataFrame(rows, "id int, token_ids array<int>")
    )
    decoded = bpe.decode(encoded, tokenizer_with_decoder)
    assert decoded.columns == [*encoded.drop("token_ids").columns, "decoded"]
    assert values(decoded, "decoded", by=["id"]) == ["kalomire tu", "", ""]


def test_decode_handles_chunk_boundaries_and_consecutive_unknown_ids(spark, tokenizer):
    id_sequences = [
        list(range(size)) for size in (1, 12, 13, 3071, 3072, 3073, 6144, 7000)
    ]
    id_sequences += [[10**6] * 30, [5, *[10**6] * 4000, 6]]
    encoded = spark.createDataFrame(
        list(enumerate(id_sequences)), "id int, token_ids array<int>"
    )
    expected = tokenizer.decode_batch(id_sequences, skip_special_tokens=False)
    assert values(bpe.decode(encoded, tokenizer), "decoded", by=["id"]) == expected


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        bpe.load_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_token_round_trip_hashes_token_ids_and_decoded_text(spark, dataset, tokenizer):
    expected = []
    for document in pq.read_table(f"{dataset}/documents.parquet").to_pylist():
        ids = encode_token_ids(tokenizer, document["text"])
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected.append((document["doc_id"], len(ids), *digests))
    assert sorted(queries.token_round_trip(spark, dataset).collect()) == sorted(
        expected
    )
