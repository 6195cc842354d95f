"""Encode text to SentencePiece token ids and decode it, row by row and without a shuffle."""

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from haulcast.llm.piece_codec import PieceCodec
from haulcast.llm.piece_model import PieceModel
from haulcast.llm.workers import make_text_udf
from haulcast.sources.package import ship_package

DEFAULT_MODEL = "piece_bpe_32k.model"

_DECODE_BATCH_SIZE = 256


class Tokenizer:
    """A SentencePiece BPE model, read once from a local file and broadcast.

    The file defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, spark: SparkSession, model_file: str | None = None) -> None:
        model_bytes = Path(
            model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        self.model = PieceModel.parse(model_bytes)
        self._content = spark.sparkContext.broadcast(model_bytes)

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Encode ``text`` into a ``token_ids`` column, without BOS or EOS tokens.

        Null or empty text yields no ids. Rows are processed independently. An existing
        ``token_ids`` column is replaced and all other columns pass through.
        """
        broadcast_model = self._content
        encode_udf = make_text_udf(
            docs_df.sparkSession,
            lambda texts: _get_cached_codec(broadcast_model.value).encode(texts),
            "array<int>",
        )
        return docs_df.withColumn("token_ids", encode_udf("text"))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` column. Null ids yield an empty string.

        The result matches the original text, except that U+2581 decodes to a space. An
        out-of-vocabulary id fails the job.
        """
        ship_package(df.sparkSession)
        broadcast_model = self._content

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                    yield _get_cached_codec(broadcast_model.value).decode(
                        batch.slice(start, _DECODE_BATCH_SIZE)
                    )

        return df.withColumn(
            "decoded", arrow_udf(decode_batches, "string")("token_ids")
        )

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Encode and then decode in a single UDF, using one Python worker per task instead of two."""
        broadcast_model = self._content

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            codec = _get_cached_codec(broadcast_model.value)
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "text"])

        result = make_text_udf(
            docs_df.sparkSession, encode_and_decode, "ids array<int>, text string"
        )("text")
        return docs_df.withColumns(
            {"token_ids": result["ids"], "decoded": result["text"]}
        )


@lru_cache(maxsize=1)
def _get_cached_codec(model_bytes: bytes) -> PieceCodec:
    """Return this worker's codec, reused so that its cache persists across tasks."""
    return PieceCodec(PieceModel.parse(model_bytes))
