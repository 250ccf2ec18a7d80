"""Byte-pair encoding and decoding using lookup tables of distinct words and vocabulary pieces."""

import math
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    replace,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, models

from barwright.llm.memory import release_memory, releasing
from barwright.llm.rows import materialize_by_block
from barwright.llm.text import (
    WHITESPACE,
    Lists,
    TextBlock,
    sizes_to_offsets,
    iter_batch_slices,
)
from barwright.plans.scratch import materialize
from barwright.sources.storage import Location

# Approximate number of words that a task dictionary-encodes at a time.
BLOCK_WORDS = 4_000_000

# Approximate limit on the distinct words whose ids a task caches, regardless of corpus size.
SHARD_WORDS = 200_000

_SKETCH_HASHES = 1024
_BATCH_WORDS = 2**16

# Sending a row to Python costs far more than joining an id, so each row carries several ids.
_IDS_PER_ROW = 12
_ROWS_PER_RUN = 256


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a ``tokenizers`` file with truncation and padding disabled.

    Words are encoded independently, so a tokenizer that spans or preserves whitespace is rejected.
    """
    tokenizer = Tokenizer.from_buffer(Location(spark, path).read())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    words = ["It's", "a", "word,", "by", "42", "word."]
    if (
        list(chain(*_encode(tokenizer, words)))
        != _encode(tokenizer, [WHITESPACE.join(words)])[0]
    ):
        raise ValueError(f"{path} does not encode a text word by word")
    return tokenizer


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per row, as if ``tokenizer`` encoded the full text.

    No special tokens are added. Null and blank texts have no tokens. Every row is encoded, even if
    its id is null or duplicated. Other columns are ignored, and an empty table gives an empty
    result.

    Spark splits the texts into words. Each block of documents is dictionary-encoded: it stores its
    distinct words, and each document as indices into them. The dictionaries are sharded by word
    hash, with the shard count scaled to the number of distinct words, and a shard encodes each of
    its words once for the whole corpus. The ids are regrouped by block and joined to the documents
    by position. So even the most frequent word is shuffled only once per block, and the documents,
    which are bucketed by block, are never shuffled.
    """
    spark = docs.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer.to_str())
    ((_, id_type),) = docs.select("doc_id").dtypes

    @releasing
    def dictionary_encode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for index, block in enumerate(_iter_blocks(batches, block_words)):
            yield from _dictionary_encode_block(
                block, TaskContext.get().partitionId() << 32 | index
            )

    @releasing
    def split_into_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, words in zip(batch["block"], batch["words"]):
                yield _shard_words(
                    block_id.as_py(), zstandard.decompress(words.as_py()), num_shards
                )

    @releasing
    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        local_tokenizer = _load_uncached_tokenizer(tokenizer_broadcast.value)
        cache = {}
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            words = zstandard.decompress(row["words"][0].as_py()).decode().split("\n")
            uncached = [word for word in words if word not in cache]
            for word, encoded in zip(uncached, _encode(local_tokenizer, uncached)):
                cache[word] = array("i", encoded).tobytes()
            packed_ids = [cache[word] for word in words]
            sizes = np.fromiter(map(len, packed_ids), int) // 4
            ids = Lists(
                np.frombuffer(b"".join(packed_ids), np.int32), sizes_to_offsets(sizes)
            )
            yield row.drop_columns("words").append_column(
                "ids", pa.array([_compress_lists(ids)])
            )

    # Splitting on one literal character is fastest. The tokenizer drops any other whitespace.
    words = split(replace(col("text").cast("string"), lit("\n"), lit(" ")), " ")
    block_schema = f"""block long, words binary, sketch array<long>,
        doc_ids array<{id_type}>, positions binary"""
    blocks = materialize_by_block(
        docs.select("doc_id", words.alias("words")).mapInArrow(
            dictionary_encode_partition, block_schema
        )
    )
    num_shards = max(
        math.ceil(_estimate_vocabulary_size(blocks) / shard_words), num_partitions
    )
    encoded_shards = (
        blocks.where("words is not null")
        .select("block", "words")
        .mapInArrow(split_into_shards, "block long, shard int, words binary")
        .repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(encode_shard, "block long, shard int, ids binary")
    )
    documents = blocks.where("positions is not null").select(
        "block", "doc_ids", "positions"
    )
    return (
        documents.groupBy("block")
        .cogroup(encoded_shards.groupBy("block"))
        .applyInArrow(_join_by_position, f"doc_id {id_type}, token_ids array<int>")
    )


def decode(
    encoded: DataFrame,
    tokenizer: Tokenizer,
    postprocess: Callable[[str], str] | None = None,
) -> DataFrame:
    """Replace ``token_ids`` with ``decoded``, the text that ``tokenizer`` decodes them to.

    Special tokens are kept. Null and out-of-vocabulary ids are skipped, and a row without ids
    decodes to an empty string. All rows and other columns are preserved, except an existing
    ``decoded``. ``postprocess`` can reduce each text, e.g. to a digest, before it leaves Python.

    Each id is joined to its piece. The lookup table has one row per vocabulary entry and is
    broadcast, so a document's tokens stay contiguous and in order, and nothing is shuffled.
    """
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    entries = pa.table(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
    )
    pieces = materialize(encoded.sparkSession.createDataFrame(entries).coalesce(1))
    passthrough = encoded.drop("token_ids", "decoded")
    decoder = tokenizer.decoder
    # A row's pieces are sent as one string: split again for a decoder, otherwise left space-joined.
    separator = " " if decoder is None else _find_unused_character(vocabulary)

    @releasing
    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _rebatch_by_document(batches):
            starts = np.append(np.flatnonzero(tokens["record"].is_valid()), len(tokens))
            offsets = sizes_to_offsets(np.asarray(tokens["pieces"].is_valid()))[starts]
            doc_pieces = pa.LargeListArray.from_arrays(
                offsets, tokens["pieces"].drop_null()
            )
            texts = pc.binary_join(doc_pieces, separator)
            if decoder is not None:
                piece_lists = (
                    text.split(separator) if text else [] for text in texts.to_pylist()
                )
                texts = pa.array(map(decoder.decode, piece_lists), pa.string())
            if postprocess:
                texts = pa.array(map(postprocess, texts.to_pylist()), pa.string())
            yield pa.record_batch(
                {"record": tokens["record"].drop_null(), "decoded": texts}
            )

    record = struct(lit(0), *(encoded[f"`{name}`"] for name in passthrough.columns))
    tokens = _split_token_ids_into_rows(
        encoded.select(record.alias("record"), "token_ids")
    )
    piece_cols = [f"piece_{i}" for i in range(_IDS_PER_ROW)]
    for i, name in enumerate(piece_cols):
        lookup = broadcast(pieces).toDF("id", name)
        tokens = tokens.join(lookup, expr(f"get(ids, start + {i}) = id"), "left").drop(
            "id"
        )
    joined = when(coalesce(*piece_cols).isNotNull(), concat_ws(separator, *piece_cols))
    tokens = tokens.select("record", joined.alias("pieces"))
    schema = StructType([tokens.schema["record"]]).add("decoded", "string")
    passthrough_cols = (col("record")[name].alias(name) for name in passthrough.columns)
    return tokens.mapInArrow(decode_partition, schema).select(
        *passthrough_cols, "decoded"
    )


def _split_token_ids_into_rows(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per ``_IDS_PER_ROW`` ids, at offset ``start`` in ``ids``.

    Only a document's first row has the ``record``. Codegen lets the rows share their array. Long
    documents are chunked first, so the cost stays linear even when Spark does copy the array.
    """
    chunk_size = _IDS_PER_ROW * _ROWS_PER_RUN
    slice_expr = f"if(size(token_ids) > {chunk_size}, slice(token_ids, start, {chunk_size}), token_ids)"
    chunks_expr = f"""inline(transform(
        sequence(1, greatest(size(token_ids), 1), {chunk_size}),
        start -> struct(if(start = 1, record, null), {slice_expr}))) as (record, ids)"""
    starts_expr = (
        f"explode(sequence(0, greatest(size(ids), 1) - 1, {_IDS_PER_ROW})) as start"
    )
    rows = documents.selectExpr(chunks_expr).selectExpr("*", starts_expr)
    return rows.withColumn("record", expr("if(start = 0, record, null)"))


def _find_unused_character(pieces: Iterable[str]) -> str:
    used = set().union(*pieces)
    return next(character for character in map(chr, count(1)) if character not in used)


def _load_uncached_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Deserialize a tokenizer with its BPE word cache disabled.

    A shard encodes each word only once, and the cache would outlive the shard in the worker.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    if isinstance(tokenizer.model, models.BPE):
        tokenizer.model._resize_cache(0)
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_words: int
) -> Iterator[pa.Table]:
    pending, num_words = [], 0
    for batch in batches:
        sizes = np.asarray(pc.list_value_length(batch["words"]).fill_null(0)) + 1
        for row_slice in iter_batch_slices(sizes, min(block_words, _BATCH_WORDS)):
            pending.append(batch[row_slice])
            num_words += sizes[row_slice].sum()
            if num_words >= block_words:
                yield pa.Table.from_batches(pending)
                pending, num_words = [], 0
    if num_words:
        yield pa.Table.from_batches(pending)


def _dictionary_encode_block(
    block: pa.Table, block_id: int
) -> Iterator[pa.RecordBatch]:
    """Return a row of distinct words in hash order, then the documents as indices into it."""
    encoded = pc.list_flatten(block["words"]).dictionary_encode().combine_chunks()
    release_memory()
    hashes, _ = _hash_lines(_serialize_words(encoded.dictionary))
    order = np.argsort(hashes, kind="stable")
    sizes = np.asarray(pc.list_value_length(block["words"]).fill_null(0))
    indices = pc.take(np.argsort(order).astype(np.int32), encoded.indices)
    positions = Lists(np.asarray(indices), sizes_to_offsets(sizes))
    slices = list(iter_batch_slices(sizes + 1, _BATCH_WORDS))
    offsets = [*(row_slice.start for row_slice in slices), len(sizes)]
    words = {
        "words": [zstandard.compress(_serialize_words(encoded.dictionary.take(order)))],
        "sketch": [hashes[order[:_SKETCH_HASHES]]],
    }
    documents = {
        "doc_ids": pa.ListArray.from_arrays(offsets, block["doc_id"].combine_chunks()),
        "positions": [
            _compress_lists(positions.take(np.r_[row_slice])) for row_slice in slices
        ],
    }
    rows = pa.concat_tables(
        [pa.table(words), pa.table(documents)], promote_options="default"
    )
    return rows.add_column(0, "block", pa.repeat(block_id, len(rows))).to_batches()


def _serialize_words(words: pa.Array) -> bytes:
    terminated = pa.concat_arrays([words, pa.array([""], words.type)])
    word_list = pa.LargeListArray.from_arrays([0, len(terminated)], terminated)
    return pc.binary_join(word_list, "\n")[0].as_buffer().to_pybytes()


def _hash_lines(lines: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 63-bit hash of each line, and the line offsets."""
    offsets = np.append(
        0, np.flatnonzero(np.frombuffer(lines, np.uint8) == ord("\n")) + 1
    )
    chunks = (
        offsets[n : n + _BATCH_WORDS + 1] for n in range(0, len(offsets), _BATCH_WORDS)
    )
    blocks = (
        TextBlock(lines[chunk[0] : chunk[-1]], chunk - chunk[0]) for chunk in chunks
    )
    hashes = [
        block.hashes(block.bounds[:-1], block.bounds[1:]).values for block in blocks
    ]
    return (np.concatenate(hashes) >> 1).view(np.int64), offsets


def _estimate_vocabulary_size(blocks: DataFrame) -> float:
    """Estimate the number of distinct words in the corpus with a k-minimum values (KMV) sketch."""
    hashes = blocks.select(explode("sketch").alias("hash")).distinct()
    min_hashes = hashes.orderBy("hash").take(_SKETCH_HASHES)
    if len(min_hashes) < _SKETCH_HASHES:
        return len(min_hashes)
    return _SKETCH_HASHES * 2**63 / min_hashes[-1].hash


def _shard_words(block_id: int, lines: bytes, num_shards: int) -> pa.RecordBatch:
    """Range-partition a block's words by hash, so that their order is preserved across shards."""
    hashes, line_offsets = _hash_lines(lines)
    shard_ids, counts = np.unique((hashes >> 31) * num_shards >> 32, return_counts=True)
    shard_offsets = line_offsets[sizes_to_offsets(counts)].tolist()
    compressed = [
        zstandard.compress(lines[start : end - 1])
        for start, end in pairwise(shard_offsets)
    ]
    columns = [
        np.full(len(shard_ids), block_id),
        shard_ids.astype(np.int32),
        pa.array(compressed, pa.binary()),
    ]
    return pa.record_batch(columns, ["block", "shard", "words"])


def _compress_lists(lists: Lists) -> bytes:
    """Compress integer lists, which would otherwise dominate storage and shuffle size."""
    payload = np.concatenate([[len(lists.sizes)], lists.sizes, lists.values])
    return zstandard.compress(payload.astype("<i4").tobytes())


def _decompress_lists(compressed: bytes) -> Lists:
    payload = np.frombuffer(zstandard.decompress(compressed), "<i4")
    sizes, values = np.split(payload[1:], payload[:1])
    return Lists(values, sizes_to_offsets(sizes))


def _join_by_position(documents: pa.Table, answers: pa.Table) -> pa.Table:
    shards = (
        _decompress_lists(ids.as_py()).to_arrow()
        for ids in answers.sort_by("shard")["ids"]
    )
    lookup = Lists.from_arrow(pa.chunked_array(shards, pa.list_(pa.int32())))
    release_memory()
    token_ids = []
    for positions in (
        _decompress_lists(compressed.as_py()) for compressed in documents["positions"]
    ):
        word_tokens = lookup.take(positions.values)
        token_ids.append(
            Lists(word_tokens.values, word_tokens.bounds[positions.bounds]).to_arrow()
        )
    doc_ids = pc.list_flatten(documents["doc_ids"])
    return pa.table({"doc_id": doc_ids, "token_ids": pa.chunked_array(token_ids)})


def _rebatch_by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream of tokens so that no document spans two batches."""
    pending = []
    for batch in batches:
        starts = np.flatnonzero(batch["record"].is_valid())
        if len(starts) and sum(map(len, pending)) * _IDS_PER_ROW >= _BATCH_WORDS:
            yield pa.concat_batches([*pending, batch[: starts[-1]]])
            pending, batch = [], batch[starts[-1] :]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)
