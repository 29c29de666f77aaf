"""Map-side byte-level BPE encoding and decoding of whole texts.

``pretokenizer`` splits text into pieces and ``merges`` tokenizes them. Only the vocabulary tables (a few
megabytes) are sent to the tasks, and there is no shuffle. Long texts are scanned and merged in chunks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnmeter.events import to_ddl
from turnmeter.llm.columns import utf8_bytes, with_struct_fields
from turnmeter.llm.merges import PieceEncoder, Vocabulary
from turnmeter.llm.pretokenizer import Pretokenizer
from turnmeter.llm.ragged import RaggedArray, iter_text_chunks


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text", decode: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the byte offset at which each token starts.

    The offsets map any token range back to its text span. With ``decode``, the IDs are also decoded into the
    binary column ``decoded`` in the same pass. There are no special tokens. Null text is treated as empty
    and yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently, and
    existing columns with the output names are overwritten.
    """
    fields = {"token_ids": "array<int>", "token_offsets": "array<int>"} | (
        {"decoded": "binary"} if decode else {}
    )
    pretokenizer = Pretokenizer()

    @F.arrow_udf(to_ddl(fields))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(vocabulary)
        for texts in iter_text_chunks(batches):
            flat_ids = np.concatenate(
                [
                    encoder.encode(pieces).values
                    for pieces in pretokenizer.piece_chunks(texts)
                ]
            )
            tokens = vocabulary.spell(flat_ids)
            ids = RaggedArray(flat_ids, np.searchsorted(tokens.offsets, texts.offsets))
            offsets = (
                tokens.offsets[:-1] - np.repeat(texts.offsets[:-1], ids.lengths)
            ).astype(np.int32)
            columns = [
                ids.to_lists(),
                RaggedArray(offsets, ids.offsets).to_lists(),
                tokens.joined(ids.offsets).to_binary(),
            ]
            yield pa.StructArray.from_arrays(columns[: len(fields)], list(fields))

    return with_struct_fields(docs, encode(utf8_bytes(F.make_valid_utf8(text))), fields)


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into the ``decoded`` column, overwriting it if present.

    The output is binary because a token sequence may end mid-character. A null list is treated as empty,
    and null or unknown IDs decode to U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.flatten().fill_null(-1)
            lengths = batch.value_lengths().fill_null(0)
            for ids in RaggedArray.from_lengths(
                values.to_numpy(), lengths.to_numpy()
            ).chunks():
                yield vocabulary.spell(ids.values).joined(ids.offsets).to_binary()

    return df.withColumn("decoded", decode(token_ids))
