"""Encode a corpus to token ids and decode it, with the same results as the tokenizers library.

The most frequent words in the corpus are encoded once and compiled into a transducer, which every
executor memory-maps. Other words fall back to the BPE merge rules, so the lexicon affects only
performance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from review_ledger.llm.bpe.splitting import PreTokenizer
from review_ledger.llm.bpe.transducer import MAX_WORD_BYTES, Lexicon, compile_lexicon
from review_ledger.llm.bpe.vocabulary import Vocabulary
from review_ledger.llm.common import arrays
from review_ledger.llm.common.counts import combine_counts, compute_count_thresholds
from review_ledger.llm.common.tasks import (
    map_slices,
    distribute_file,
    with_computed_columns,
)
from review_ledger.sources.files import scratch_table

# Each distinct word is looked up once per slice, so larger slices need fewer lookups.
_SLICE_BYTES = 2 << 20

_DECODED_SCHEMA = "decoded_text string"


def build_lexicon(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    max_words: int = 1 << 17,
    text_column: str = "text",
) -> bytes:
    """Compile a lexicon of the special tokens and the most frequent words in `docs`.

    Includes up to `max_words` words that occur at least twice; ties at the cutoff are excluded.
    The result can be saved and reused for any corpus with the same vocabulary.
    """
    special_tokens = list(vocabulary.special_ids)

    def count_words(slices: Iterator[list[pa.Array]]) -> Iterator[pa.Table]:
        pre_tokenizer = PreTokenizer(special_tokens)
        for (texts,) in slices:
            words, _ = pre_tokenizer.split(texts)
            yield pa.table(pc.value_counts(words).flatten(), ["word", "n"])

    counts_df = (
        map_slices(
            docs.select(text_column),
            lambda slices: combine_counts(count_words(slices)),
            "word binary, n bigint",
            _SLICE_BYTES,
        )
        .filter(length("word") <= MAX_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") > 1)
    )
    with scratch_table(counts_df, "word-counts") as counts_df:
        (min_count,) = compute_count_thresholds(counts_df, max_words)
        words = (
            counts_df.filter(col("n") >= min_count).toArrow()["word"].combine_chunks()
        )
    entries = dict(zip(words.to_pylist(), vocabulary.merge(words).to_pylist()))
    special_entries = {
        token.encode(): [token_id] for token, token_id in vocabulary.special_ids.items()
    }
    return compile_lexicon(entries | special_entries)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon: bytes,
    *,
    packed: bool = False,
    with_decoded: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add `token_ids` and `n_tokens`, replacing any existing columns with those names.

    The ids are an array or, with `packed`, a binary value of little-endian 32-bit integers.
    Special tokens in the text map to their ids, but none are inserted. Null text is treated as
    empty and produces no ids. Each row is encoded in full and independently, without a shuffle.

    `with_decoded` also adds the output of `decode`, without needing a second Python worker.
    """
    spark = docs.sparkSession
    encoder = _Encoder(vocabulary, distribute_file(spark, "lexicon", ".arrow", lexicon))
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_slice(texts: pa.Array) -> list:
        ids, offsets = broadcast_encoder.value.encode(texts)
        columns = [
            (
                arrays.from_bytes(ids.astype("<u4"), offsets * 4)
                if packed
                else arrays.to_list_array(ids, offsets)
            ),
            np.diff(offsets),
        ]
        if with_decoded:
            columns.append(
                _decode_tokens(broadcast_encoder.value.vocabulary.tokens, ids, offsets)
            )
        return columns

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    schema += f", {_DECODED_SCHEMA}" if with_decoded else ""
    return with_computed_columns(
        docs, encode_slice, [text_column], schema, _SLICE_BYTES
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace `decoded_text`, decoding ids in either format that `encode` produces.

    Special tokens are included in the text. Null and unknown ids are skipped, a null array
    decodes to an empty string, and invalid UTF-8 bytes become U+FFFD.
    """
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode_slice(sequences: pa.Array) -> list:
        if pa.types.is_list(sequences.type):
            ids = sequences.flatten().fill_null(-1).to_numpy()
            offsets = arrays.lengths_to_offsets(
                pc.list_value_length(sequences).fill_null(0).to_numpy()
            )
        else:
            data, offsets = arrays.to_bytes(sequences)
            if (offsets % 4).any():
                raise ValueError("packed ids must take four bytes each")
            ids, offsets = data.view("<u4"), offsets // 4
        return [_decode_tokens(broadcast_tokens.value, ids, offsets)]

    return with_computed_columns(df, decode_slice, [ids_column], _DECODED_SCHEMA)


def _decode_tokens(
    tokens: pa.BinaryArray, ids: np.ndarray, offsets: np.ndarray
) -> list[str]:
    masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
    data, token_offsets = arrays.to_bytes(tokens.take(masked_ids))
    byte_strings = arrays.from_bytes(data, token_offsets[offsets]).to_pylist()
    return [text.decode(errors="replace") for text in byte_strings]


@dataclass(frozen=True)
class _Encoder:
    vocabulary: Vocabulary
    lexicon_file: str

    @cached_property
    def _splitter(self) -> PreTokenizer:
        return PreTokenizer(list(self.vocabulary.special_ids))

    @cached_property
    def _lexicon(self) -> Lexicon:
        return Lexicon.open(SparkFiles.get(self.lexicon_file))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        words, word_offsets = self._splitter.split(texts)
        words = words.dictionary_encode()
        in_lexicon, lexicon_ids = self._lexicon.look_up(words.dictionary)
        fallback_ids = self.vocabulary.merge(words.dictionary.filter(~in_lexicon))
        positions = (
            np.where(
                in_lexicon,
                np.cumsum(in_lexicon),
                np.cumsum(~in_lexicon) + len(lexicon_ids),
            )
            - 1
        )
        ids = pa.concat_arrays([lexicon_ids, fallback_ids]).take(
            positions[words.indices.to_numpy()]
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets].astype(
            np.int64
        )
